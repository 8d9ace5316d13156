"""Split text into sentences and into overlapping chunks that fit a model's input size."""

from __future__ import annotations

from collections.abc import Container, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    substr,
    when,
)

from ledgerloom.functions.characters import find_matches, squeeze_space
from ledgerloom.functions.columns import prevent_pushdown, null_to_empty_array
from ledgerloom.functions.markup import normalize_unicode
from ledgerloom.functions.segments import (
    OVERLAP_TOKENS,
    WINDOW_TOKENS,
    WORD_OR_PUNCTUATION,
    count_tokens,
    split_sentences,
    text_hash,
    token_windows,
)
from ledgerloom.operators.cleaning import CleaningConfig, clean_texts
from ledgerloom.operators.relational import collect_if_small, exploded, join_skewed

CONTINUATION_PREFIX = "##"
UNKNOWN_PIECE = "<unknown>"
MAX_WORD_LENGTH = 100
MOST_BROADCAST_PIECES = 500_000


def explode_sentences(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``sentence``, with a 1-based ``sentence_no``."""
    return _explode_with_position(
        texts, split_sentences(col("text")), "sentence_no", "sentence"
    ).drop("text")


def token_chunks(
    texts: DataFrame, size: int = WINDOW_TOKENS, overlap: int = OVERLAP_TOKENS
) -> DataFrame:
    """Split ``text`` into one row per window of whitespace tokens, with a 1-based ``batch_id``."""
    windows = token_windows(squeeze_space(col("text")), size, overlap)
    return (
        _explode_with_position(texts, windows, "batch_id", "chunk_text")
        .withColumn("token_count", count_tokens(col("chunk_text")))
        .drop("text")
    )


def clean_chunks(
    texts: DataFrame,
    config: CleaningConfig = CleaningConfig(),
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Clean ``text`` and split it into chunks, each with its ``sentences`` and ``text_hash``.

    If ``vocabulary`` is given, ``piece_count`` counts subword tokens and the remaining columns
    must form a non-null key. Otherwise it counts whitespace tokens.
    """
    other_columns = texts.drop("text").columns
    cleaned = clean_texts(texts, config).select(
        *other_columns, col("clean_text").alias("text")
    )
    if vocabulary is None:
        tokenized = cleaned.withColumnRenamed("text", "pieces")
    else:
        tokenized = subword_pieces(cleaned, other_columns, vocabulary)
    windows = _explode_with_position(
        tokenized, token_windows(col("pieces")), "batch_id", "window"
    )
    return windows_to_chunks(windows.drop("pieces"), subwords=vocabulary is not None)


def windows_to_chunks(windows: DataFrame, subwords: bool) -> DataFrame:
    """Replace ``window`` with the ``clean_chunks`` columns, detokenizing if ``subwords`` is set."""
    window = col("window")
    return (
        windows.withColumn("piece_count", count_tokens(window))
        .withColumn("chunk_text", _detokenize(window) if subwords else window)
        .withColumn("sentences", split_sentences(col("chunk_text")))
        .withColumn("text_hash", text_hash(col("sentences")))
        .drop("window")
    )


def subword_chunks(
    texts: DataFrame,
    keys: Sequence[str],
    lexicon: DataFrame,
    size: int = WINDOW_TOKENS,
    overlap: int = OVERLAP_TOKENS,
) -> DataFrame:
    """Split ``text`` into one row per window of lowercased, accent-stripped WordPiece tokens.

    ``chunk_text`` is rebuilt from in-vocabulary tokens; unknown tokens are only counted.
    """
    window = col("window")
    windows = token_windows(col("pieces"), size, overlap)
    return _explode_with_position(
        subword_pieces(texts, keys, lexicon), windows, "batch_id", "window"
    ).select(
        *keys,
        "batch_id",
        count_tokens(window).alias("piece_count"),
        regexp_count(window, lit(UNKNOWN_PIECE)).alias("unknown_pieces"),
        _detokenize(window).alias("chunk_text"),
    )


def subword_pieces(
    texts: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Tokenize ``text`` with WordPiece and return ``keys`` and the space-separated ``pieces``."""
    text = col("text")
    unaccented = regexp_replace(normalize_unicode(text, "NFD"), r"\p{Mn}++", "")
    words = texts.select(*keys, prevent_pushdown(lower(text)).alias("text")).select(
        *keys,
        prevent_pushdown(
            null_to_empty_array(find_matches(unaccented, WORD_OR_PUNCTUATION))
        ).alias("words"),
    )
    vocabulary = lexicon.where("is_piece").select("term")
    return _with_pieces(words, keys, vocabulary).select(*keys, "pieces")


def _detokenize(window: Column) -> Column:
    known_pieces = rtrim(regexp_replace(window, f"{UNKNOWN_PIECE} ?", ""))
    return replace(known_pieces, lit(f" {CONTINUATION_PREFIX}"))


def _with_pieces(
    texts: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Add ``pieces``, the space-separated subword tokens of ``words``."""
    vocab_rows = collect_if_small(vocabulary, MOST_BROADCAST_PIECES)
    if vocab_rows is None:
        return _with_pieces_by_join(texts, keys, vocabulary)
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        frozenset(row.term for row in vocab_rows)
    )

    @arrow_udf("string")
    def tokenize(word_lists: pa.Array) -> pa.Array:
        words = word_lists.values.dictionary_encode()
        unique_word_pieces = [
            _tokenize_word(word, broadcast_vocab.value)
            for word in words.dictionary.to_pylist()
        ]
        word_pieces = pa.array(unique_word_pieces, pa.string()).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_pieces), " "
        )

    return texts.withColumn("pieces", tokenize("words"))


def _with_pieces_by_join(
    texts: DataFrame, keys: Sequence[str], vocabulary: DataFrame
) -> DataFrame:
    """Add ``pieces`` by joining each text's substrings to a vocabulary too large to broadcast."""
    word, start = col("word"), col("start")
    substring = substr(word, start, col("end") - start + 1)
    candidates = (
        texts.select(*keys, explode(array_distinct("words")).alias("word"))
        .where(F.length(word) <= MAX_WORD_LENGTH)
        .withColumn("start", explode(sequence(lit(1), F.length(word))))
        .withColumn("end", explode(sequence(start, F.length(word))))
        .withColumn(
            "term",
            concat(when(start > 1, CONTINUATION_PREFIX).otherwise(""), substring),
        )
    )
    vocab_per_text = (
        join_skewed(candidates, vocabulary, ["term"], "left_semi")
        .groupBy(*keys)
        .agg(collect_set("term").alias("known"))
    )

    @arrow_udf("string")
    def tokenize(word_lists: pa.Array, piece_lists: pa.Array) -> pa.Array:
        rows = zip(word_lists.to_pylist(), map(set, piece_lists.to_pylist()))
        tokenized = [
            " ".join(_tokenize_word(token, vocab) for token in words)
            for words, vocab in rows
        ]
        return pa.array(tokenized, pa.string())

    return texts.join(vocab_per_text, list(keys), "left").withColumn(
        "pieces", tokenize("words", null_to_empty_array("known"))
    )


def _tokenize_word(word: str, vocabulary: Container[str]) -> str:
    """Tokenize a word by greedy longest-prefix matching, or return ``UNKNOWN_PIECE`` on failure."""
    if len(word) > MAX_WORD_LENGTH:
        return UNKNOWN_PIECE
    pieces: list[str] = []
    while word:
        prefix = CONTINUATION_PREFIX if pieces else ""
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary), 0
        )
        if not length:
            return UNKNOWN_PIECE
        pieces.append(prefix + word[:length])
        word = word[length:]
    return " ".join(pieces)


def _explode_with_position(
    rows: DataFrame, array_col: Column, number: str, part: str
) -> DataFrame:
    return exploded(rows, array_col, number, part).withColumn(number, col(number) + 1)
