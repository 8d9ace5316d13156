"""Detect the character encoding of text files from their bytes.

ASCII, UTF-8 and UTF-16 are detected from the byte structure. For other files, each single-byte
encoding is scored by naive Bayes over the file's byte pairs, based on how likely the decoded
characters are to be adjacent and how often they occur in stored files with a known encoding.
"""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    exp,
    explode,
    greatest,
    is_valid_utf8,
    least,
    length,
    lit,
    log,
    log1p,
    nvl,
    nvl2,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from ledgerloom.functions.characters import find_matches
from ledgerloom.functions.charsets import (
    UTF_8,
    UTF_16BE,
    UTF_16LE,
    WINDOWS_1252,
    detect_bom_encoding,
)
from ledgerloom.functions.columns import prevent_pushdown, constant_map
from ledgerloom.learning.encoding_model import predict_encoding
from ledgerloom.operators.relational import join_skewed
from ledgerloom.operators.storage import with_decoded_text

# Candidate single-byte encodings and their prior probabilities.
ENCODING_PRIORS = {
    WINDOWS_1252: 0.7,
    "windows-1250": 0.06,
    "windows-1251": 0.06,
    "koi8-r": 0.06,
    "macintosh": 0.06,
    "ibm850": 0.06,
}

# Prior weights for non-ASCII characters by Unicode category: lowercase and uppercase letters,
# quotes, dashes, other punctuation, currency symbols and spaces.
_CATEGORY_WEIGHTS = {
    "Ll": 1.0,
    "Lu": 0.2,
    "Pi": 1.0,
    "Pf": 1.0,
    "Pd": 1.0,
    "Po": 0.2,
    "Sc": 0.5,
    "Zs": 0.5,
}
_RARE, _UNDEFINED = 0.02, 1e-9

# UTF-16 has a NUL byte in most code units of Latin text, and at least in spaces for other scripts.
_NUL, _LEAST_NUL_SHARE = "\x00", 0.05
_CLEARLY_UTF_16, _MOST_CONTROL_SHARE = 0.7, 0.02

# Matches an incomplete UTF-8 sequence at the end of a truncated file.
_TRUNCATED_UTF8_PATTERN = (
    r"(?:[\xc2-\xf4]|[\xe0-\xf4][\x80-\xbf]|[\xf0-\xf4][\x80-\xbf]{2})\z"
)


def guess_encodings(files: DataFrame) -> DataFrame:
    """Infer the ``encoding`` and ``confidence`` (0 to 1) of each file without a byte-order mark."""
    files_without_bom = _with_unambiguous_encoding(
        files.where(detect_bom_encoding(col("content")).isNull())
    )
    is_unambiguous = col("evident").isNotNull()
    return (
        files_without_bom.where(is_unambiguous)
        .select("object_id", "evident.*")
        .unionByName(
            _infer_most_likely_encoding(
                files_without_bom.where(~is_unambiguous),
                _count_non_ascii_characters(files),
            )
        )
    )


def identify_encodings(files: DataFrame, model: DataFrame) -> DataFrame:
    """Detect the ``encoding``, ``confidence`` and, for code pages, ``language`` of any file.

    Code pages are predicted by a model from ``fit_encoding_model``. All three columns are null for
    files with no content and for non-text files.
    """
    bom_encoding = detect_bom_encoding(col("content"))
    structural_match = col("evident")
    control_count = regexp_count("octets", lit(r"[\x00-\x08\x0e-\x1f]"))
    is_text = (
        bom_encoding.isNotNull()
        | structural_match["encoding"].isin(UTF_16LE, UTF_16BE)
        & (structural_match["confidence"] > _CLEARLY_UTF_16)
        | (control_count < _MOST_CONTROL_SHARE * length("content"))
    )
    ambiguous_content = when(
        is_text & bom_encoding.isNull() & structural_match.isNull(), col("content")
    )
    return (
        _with_unambiguous_encoding(files)
        .withColumns(
            {"is_text": is_text, "reading": predict_encoding(model, ambiguous_content)}
        )
        .withColumn("evident", when(col("is_text"), structural_match))
        .select(
            "object_id",
            coalesce(bom_encoding, "evident.encoding", "reading.encoding").alias(
                "encoding"
            ),
            nvl2(
                bom_encoding, lit(1.0), nvl("evident.confidence", "reading.confidence")
            ).alias("confidence"),
            "reading.language",
        )
    )


def _with_unambiguous_encoding(files: DataFrame) -> DataFrame:
    """Detect ASCII, UTF-8 and UTF-16 from the byte structure.

    Adds ``octets`` (one character per byte) and ``evident`` (the detected encoding and its
    confidence, or null if ambiguous).
    """

    def build_match(encoding: str, confidence: Column | float) -> Column:
        return struct(
            lit(encoding).alias("encoding"), lit(confidence).alias("confidence")
        )

    def count_nul_bytes(group_ref: str) -> Column:
        count = regexp_count(
            regexp_replace("octets", "(?s)(.)(.?)", group_ref), lit(_NUL)
        )
        return when(col("octets").contains(_NUL), count).otherwise(0)

    trimmed_bytes = encode(
        regexp_replace("octets", _TRUNCATED_UTF8_PATTERN, ""), "iso-8859-1"
    )
    size = length("content")
    as_utf8 = trimmed_bytes.cast("string")
    byte_stats = {
        "first_nuls": count_nul_bytes("$1"),
        "second_nuls": count_nul_bytes("$2"),
        "continuations": when(
            is_valid_utf8(as_utf8), length(trimmed_bytes) - length(as_utf8)
        ),
    }
    first_nuls, second_nuls, continuations = map(col, byte_stats)
    is_utf16 = F.abs(first_nuls - second_nuls) > _LEAST_NUL_SHARE * size / 2
    utf16_confidence = (greatest(first_nuls, second_nuls) + 1) / (
        first_nuls + second_nuls + 2
    )
    # Each valid continuation byte makes an accidental UTF-8 match less likely.
    structural_match = (
        when(
            is_utf16 & (second_nuls > first_nuls),
            build_match(UTF_16LE, utf16_confidence),
        )
        .when(is_utf16, build_match(UTF_16BE, utf16_confidence))
        .when(~col("octets").rlike(r"[\x80-\xff]"), build_match("ascii", 1.0))
        .when(continuations > 0, build_match(UTF_8, 1 - F.pow(0.1, continuations)))
    )
    return (
        files.withColumn("octets", decode("content", "iso-8859-1"))
        .withColumns(byte_stats)
        .withColumn("evident", prevent_pushdown(structural_match))
    )


def _infer_most_likely_encoding(
    files: DataFrame, character_counts: DataFrame
) -> DataFrame:
    """Pick the best encoding by scoring each non-ASCII byte and its two neighbours per candidate."""
    padded = concat(lit(" "), "octets", lit(" "))
    trigrams = find_matches(padded, r"(?s)(?=(.[\x80-\xff].))", 1)

    def decode_byte_at(position: int) -> Column:
        return col("readings")[F.ascii(substring("context", position, 1))]

    decoding_tables = constant_map(
        {
            name: [_describe_decoded_byte(byte, name) for byte in range(256)]
            for name in ENCODING_PRIORS
        },
        "array<struct<character: string, category: string, script: string, weight: double>>",
    )
    prev_char = decode_byte_at(1)
    char = decode_byte_at(2)
    next_char = decode_byte_at(3)
    likelihoods = (
        files.select("object_id", explode(trigrams).alias("context"))
        .groupBy("object_id", "context")
        .count()
        .select("*", explode(decoding_tables).alias("encoding", "readings"))
        .select(
            "object_id",
            "encoding",
            "count",
            char["character"].alias("character"),
            (
                char["weight"]
                * _score_character_pair(prev_char, char)
                * _score_character_pair(char, next_char)
            ).alias("plausibility"),
        )
    )
    frequency_weight = 1 + log1p(zeroifnull("seen"))
    log_priors = constant_map(
        {name: math.log(prior) for name, prior in ENCODING_PRIORS.items()}, "double"
    )
    score = log_priors[col("encoding")] + F.sum(
        col("count") * log(col("plausibility") * frequency_weight)
    )
    softmax_denominator = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + exp(x - col("top"))
    )
    return (
        join_skewed(likelihoods, character_counts, ["character"], "left")
        .groupBy("object_id", "encoding")
        .agg(F.round(score, 6).alias("score"))
        .groupBy("object_id")
        .agg(
            F.max(struct("score", "encoding"))["encoding"].alias("encoding"),
            F.max("score").alias("top"),
            sort_array(collect_list("score")).alias("scores"),
        )
        .select("object_id", "encoding", (1 / softmax_denominator).alias("confidence"))
    )


def _count_non_ascii_characters(files: DataFrame) -> DataFrame:
    """Count occurrences (``seen``) of each non-ASCII character in files with a known encoding."""
    return (
        with_decoded_text(files)
        .where(col("encoding") != WINDOWS_1252)
        .select(explode(find_matches(col("text"), r"[^\x00-\x7f]")).alias("character"))
        .groupBy("character")
        .agg(F.count("*").alias("seen"))
    )


def _score_character_pair(left: Column, right: Column) -> Column:
    """Penalize rare pairs: mixed scripts, uppercase after lowercase, or two accented Latin letters."""
    is_unlikely = (left["script"] != right["script"]) | (
        (left["category"] == "Ll") & (right["category"] == "Lu")
    )
    both_accented = (
        (left["script"] == "LATIN")
        & (right["script"] == "LATIN")
        & (least(F.ascii(left["character"]), F.ascii(right["character"])) > 127)
    )
    return when(is_unlikely, _RARE).when(both_accented, 0.2).otherwise(1.0)


def _describe_decoded_byte(byte: int, encoding: str) -> dict:
    character = bytes([byte]).decode(encoding, errors="replace")
    category = unicodedata.category(character)
    return {
        "character": character,
        "category": category,
        "script": (
            unicodedata.name(character).split()[0] if character.isalpha() else None
        ),
        "weight": (
            _UNDEFINED
            if character == "\ufffd"
            else _CATEGORY_WEIGHTS.get(category, _RARE)
        ),
    }
