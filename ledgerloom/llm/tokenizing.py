"""Tokenize full texts with a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import find_runs
from ledgerloom.llm.plain_words import PlainWordEncoder
from ledgerloom.llm.texts import as_string

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_BLOCK_BYTES = 8 << 20
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 128
_WORD_CACHE_SCHEMA = pa.schema({"word": "string", "ids": "binary"})
_SEPARATOR = "~"
_SPACING_PROBE = " It's  a\tsmall,\n\nsmall wörld . 12 34 !? \r\n"


class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast to the executors.

    The path defaults to ``word_bpe_49k.json`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None, end_id: int):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer_json = file.read_text(encoding="utf-8")
        self.size = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._shelf = spark.sparkContext.broadcast(
            {"recipe": (tokenizer_json, self.id_type, end_id)}
        )

    def ids(self, text: Column | str) -> Column:
        """Return the token ids followed by the end id, as the bytes of an ``id_type`` array."""
        broadcast = self._shelf

        @arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            # Cache the encoder in the broadcast value, which a worker process reuses across tasks.
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _Encoder(*broadcast.value["recipe"])
            return pa.concat_arrays(
                list(map(broadcast.value["encoder"].encode, _split_into_blocks(texts)))
            )

        return token_ids(as_string(text))


class _Encoder:
    """Encodes texts, caching token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype, end_id: int):
        # Spark gives each task one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._end = np.array(end_id, id_type).tobytes()
        self._plain_words = PlainWordEncoder(self._tokenizer, id_type)
        self._separator = self._ids(_SEPARATOR)
        per_word_ids = np.concatenate(list(map(self._ids, _SPACING_PROBE.split())))
        self._ignores_spacing = np.array_equal(self._ids(_SPACING_PROBE), per_word_ids)
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        if self._ignores_spacing:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.values.dictionary_encode()
            per_word_ids = self._recall(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            ids = pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, per_word_ids), b""
            )
        else:
            ids = pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses.

        The cache is cleared when full; common words quickly repopulate it.
        """
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = self._learn(cache_misses)
        self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _learn(self, words: pa.Array) -> pa.Table:
        plain_entries = pa.table(
            [words, self._plain_words.ids(words)], schema=_WORD_CACHE_SCHEMA
        )
        remaining = words.filter(plain_entries["ids"].combine_chunks().is_null())
        batches = (
            remaining.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(remaining), _WORDS_PER_CALL)
        )
        ids = pa.chunked_array(map(self._ids_of_each, batches), pa.binary())
        tables = [
            plain_entries.drop_null(),
            pa.table([remaining, ids], schema=_WORD_CACHE_SCHEMA),
        ]
        return pa.concat_tables(tables).combine_chunks()

    def _ids_of_each(self, batch: pa.Array) -> list[bytes]:
        """Encode a batch of words in one tokenizer call, at half the cost of separate calls.

        Falls back to one call per word if the ids cannot be split, as when a word contains the
        separator.
        """
        words = batch.to_pylist()
        ids = self._ids("".join(f"{word} {_SEPARATOR} " for word in words))
        ends = (
            np.flatnonzero(ids == self._separator).tolist()
            if len(self._separator) == 1
            else []
        )
        if len(ends) != len(words):
            return [self._ids(word).tobytes() for word in words]
        return [
            ids[prev_end + 1 : end].tobytes()
            for prev_end, end in zip([-1, *ends], ends)
        ]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


def _split_into_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BLOCK_BYTES
    return map(texts.slice, *find_runs(block_ids))
