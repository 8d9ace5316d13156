"""Decode, clean and chunk texts of any size in parallel, matching whole-file processing.

Most cleaning rules need only a few words of context, so before each group of rules the part
boundaries are realigned to split points that no match can span. The other rules carry state across
boundaries: the open tag or comment, the previous word, and the running token count used to
position chunks.

The result differs from whole-file processing only around a run of ``LONGEST_STRETCH_BYTES`` with
no safe split point. For example, a single word of that length is treated as several words.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    greatest,
    last,
    length,
    lit,
    ltrim,
    repeat,
    sort_array,
    struct,
    substr,
    substring_index,
    trim,
    when,
    zeroifnull,
)

from ledgerloom.functions import charsets, markup, tidying
from ledgerloom.functions.characters import (
    DIGIT,
    NOT_SPACE,
    SPACE,
    empty_to_null,
    squeeze_space,
)
from ledgerloom.functions.number_words import NUMBER_WORD
from ledgerloom.functions.segments import (
    OVERLAP_TOKENS,
    WINDOW_TOKENS,
    count_tokens,
    token_windows,
)
from ledgerloom.operators import chunking
from ledgerloom.operators.cleaning import CleaningConfig, Step, apply_steps
from ledgerloom.operators.relational import checkpoint_lookup, exploded
from ledgerloom.operators.text_parts import (
    PART_KEY,
    realign_parts,
    with_preceding_aggregate,
    remove_spans,
)
from ledgerloom.session import checkpointed

RANGE_COLUMNS = ["range_start", "range_bytes"]

# Every safe split point precedes whitespace and is detected using only the text of its own part.

# No character reference, closing tag or leading font name continues past this split point.
_OUTSIDE_MARKUP = rf"(?s)(?<=.)(?=[ \t\n][^{SPACE};>&\\{{}}u])"

# No grouped amount ends before this split point or starts after it. Including U+10000 makes Java
# evaluate lookbehinds by whole code points.
_OUTSIDE_AMOUNTS = (
    f"(?s)(?<=...{NOT_SPACE})(?<!,{DIGIT}{{3}})"
    f"(?={SPACE}++(?!{DIGIT}{{0,3}},)(?:.|\U00010000){{4}})"
)
_OUTSIDE_IDENTIFIERS = f"(?<!(?i:ref)[:-]?)(?!(?<={DIGIT}){SPACE}{DIGIT})"

# The next token is fully within the part and does not continue a number or expanded abbreviation.
_OUTSIDE_PHRASES = f"(?<=.)(?= (?!{NUMBER_WORD}|(?i:account|number))[^ ]++ )"

_BETWEEN_TOKENS = "(?<=.)(?= )"
_PADDING = "\0 "


def clean_chunks(
    ranges: DataFrame,
    config: CleaningConfig = CleaningConfig(),
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Clean and chunk byte ranges like ``chunking.clean_chunks``; see ``decode_parts`` for input."""
    parts = clean_parts(decode_parts(ranges), config)
    windows = build_token_windows(parts, vocabulary).select(
        "file.*", "batch_id", "window"
    )
    return chunking.windows_to_chunks(windows, subwords=vocabulary is not None)


def decode_parts(ranges: DataFrame) -> DataFrame:
    """Decode byte ranges, given as ``RANGE_COLUMNS`` and ``content``, into text parts.

    ``content`` holds a range's bytes plus a few lookahead bytes. All other columns form the
    ``file`` struct. A file's encoding is detected from all of its ranges.
    """
    range_columns = [col(name) for name in ("content", *RANGE_COLUMNS)]
    files = ranges.withColumn("file", struct(*ranges.drop(*range_columns).columns))
    bom_encoding = F.max(
        when(col("range_start") == 0, charsets.detect_bom_encoding(col("content")))
    )
    inferred_encoding = when(
        bool_and(charsets.is_utf8_range(*range_columns)), charsets.UTF_8
    )
    encodings = files.groupBy("file").agg(
        coalesce(bom_encoding, inferred_encoding, lit(charsets.WINDOWS_1252)).alias(
            "encoding"
        )
    )
    return (
        files.join(checkpoint_lookup(encodings), "file")
        .select(
            "file",
            "range_start",
            charsets.decode_range(*range_columns, col("encoding")),
        )
        .toDF(*PART_KEY, "text")
    )


def clean_parts(
    parts: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Clean text parts so that together they match ``clean_texts`` applied to the whole text."""
    stages = config.stages()

    def get_steps(*names: str) -> list[Step]:
        return [step for name in names for step in stages.get(name, [])]

    parts = _apply_text_steps(
        realign_parts(parts, _OUTSIDE_MARKUP), markup.decode_entities
    )
    parts = checkpointed(remove_spans(parts, markup.HTML_SPANS))

    parts = _apply_text_steps(
        realign_parts(parts, _OUTSIDE_MARKUP),
        partial(markup.normalize_unicode, form="NFKC"),
    )
    parts = realign_parts(remove_spans(parts, markup.RTF_SPANS), _OUTSIDE_MARKUP)
    parts = checkpointed(
        _apply_text_steps(parts, markup.strip_rtf, *get_steps("symbols"))
    )

    parts = realign_parts(
        parts, (_OUTSIDE_IDENTIFIERS if config.mask_pii else "") + _OUTSIDE_AMOUNTS
    )
    parts = _apply_text_steps(
        parts, *get_steps("masking", "currency", "abbreviations", "units")
    )
    parts = checkpointed(
        _apply_text_steps(parts, tidying.tidy_characters, partial(concat, lit(" ")))
    )

    parts = _apply_text_steps(
        realign_parts(parts, _OUTSIDE_PHRASES),
        squeeze_space,
        tidying.drop_doubled_number,
    )
    return checkpointed(
        _apply_steps_with_lookback(
            _apply_text_steps(parts, *get_steps("numbers")), get_steps("polish")
        )
    )


def build_token_windows(
    parts: DataFrame,
    vocabulary: DataFrame | None = None,
    size: int = WINDOW_TOKENS,
    overlap: int = OVERLAP_TOKENS,
) -> DataFrame:
    """Build one token or subword ``window`` per ``file`` and ``batch_id`` from cleaned parts.

    Each part is left-padded to the start of the first window that overlaps it, then split like any
    other text. Fragments of a window that spans several parts are concatenated.
    """
    parts = realign_parts(parts, _BETWEEN_TOKENS)
    text = col("text")
    stride = size - overlap
    parts = _apply_text_steps(parts, trim)
    if vocabulary is not None:
        subwords = chunking.subword_pieces(parts, PART_KEY, vocabulary)
        parts = checkpointed(subwords.select(*PART_KEY, col("pieces").alias("text")))
    token_count = when(text != "", count_tokens(text))
    token_offset = zeroifnull("tokens_before")
    window_offset = floor((greatest(token_offset, lit(overlap)) - overlap) / stride)
    padded = concat(repeat(lit(_PADDING), token_offset - window_offset * stride), text)
    parts_with_offsets = with_preceding_aggregate(
        parts, "tokens_before", token_count, F.sum
    )
    fragment = struct("part", ltrim("window", lit(_PADDING)).alias("tokens"))
    return (
        exploded(
            parts_with_offsets,
            when(text != "", token_windows(padded, size, overlap)),
            "nth",
            "window",
        )
        .groupBy("file", (window_offset + col("nth") + 1).cast("int").alias("batch_id"))
        .agg(
            array_join(sort_array(collect_list(fragment))["tokens"], " ").alias(
                "window"
            )
        )
    )


def _apply_text_steps(parts: DataFrame, *steps: Step) -> DataFrame:
    return apply_steps(parts, steps, "text", "text")


def _apply_steps_with_lookback(parts: DataFrame, steps: list[Step]) -> DataFrame:
    """Apply steps that need the previous token by prepending it and stripping it afterwards.

    Input parts must be trimmed. Output parts have a leading space wherever the whole text would.
    """
    last_token = empty_to_null(substring_index("text", " ", -1))
    prefixed = with_preceding_aggregate(
        parts, "lead", last_token, partial(last, ignorenulls=True)
    )
    prefixed = _apply_text_steps(
        prefixed.withColumn("text", concat_ws(" ", "lead", "text")), *steps
    )
    prefix_length = zeroifnull(length("lead"))
    prefixed = apply_steps(prefixed, steps, "lead", "lead")
    return prefixed.select(*PART_KEY, substr("text", prefix_length + 1).alias("text"))
