"""Fast path that encodes plain words directly with a tokenizer's model.

A tokenizer spends most of its time tracking character alignments through normalization and
pre-tokenization. Under the rules below, their output for letters followed by punctuation is known
in advance: the lowercased letters, then the punctuation. Only the BPE merges still need to run.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

_SUPPORTED_TOKENIZER_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin, Greek and Cyrillic letters that are NFC-normalized and lowercase to a single letter.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ"
# Excludes the apostrophe, which may start a contraction, and the brackets used in special tokens.
_PUNCTUATION = "!-&(-/:;=?@"
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]*)(?P<marks>[{_PUNCTUATION}]*)$"
_RUNS_PER_CALL = 256


class PlainWordEncoder:
    """Encodes words made of letters followed by punctuation, if the tokenizer is supported."""

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype):
        self._id_type, self._merger = id_dtype, None
        config = json.loads(tokenizer.to_str())
        if not _is_supported_tokenizer(config):
            return
        self._merger = Tokenizer(tokenizer.model)
        model = config["model"]
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._ends_run = np.zeros(max(model["vocab"].values()) + 1, bool)
        for token, token_id in model["vocab"].items():
            self._ends_run[token_id] = token.endswith(model["end_of_word_suffix"])

    def ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, or null if it needs the full tokenizer."""
        if self._merger is None:
            return pa.nulls(len(words), pa.binary())
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        parts = map(self._ids_of_runs, (pc.utf8_lower(letters), punctuation))
        return pc.binary_join_element_wise(*parts, b"")

    def _ids_of_runs(self, runs: pa.Array) -> pa.Array:
        dict_encoded = runs.dictionary_encode()
        id_batches = [np.empty(0, self._id_type)]
        distinct = dict_encoded.dictionary
        batch_offsets = np.append(
            np.arange(0, len(distinct), _RUNS_PER_CALL), len(distinct)
        )
        for text in pc.binary_join(
            pa.LargeListArray.from_arrays(batch_offsets, distinct), " "
        ).to_pylist():
            (encoding,) = self._merger.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, self._id_type))
        ids = np.concatenate(id_batches)
        byte_offsets = (
            np.append(0, np.flatnonzero(self._ends_run[ids]) + 1) * ids.itemsize
        )
        nonempty_counts = np.append(
            0, np.cumsum(pc.binary_length(distinct).to_numpy() > 0)
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[nonempty_counts].astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(distinct), buffers).take(
            dict_encoded.indices
        )


def _is_supported_tokenizer(config: dict) -> bool:
    """Check whether the tokenizer can use the fast path.

    The last token of a run must have the end-of-word suffix, and no added token may occur inside a
    plain word.
    """
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    return (
        all(config[step] == rule for step, rule in _SUPPORTED_TOKENIZER_RULES.items())
        and suffix == "</w>"
        and not model.get("ignore_merges")
        and all(
            byte + suffix in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["normalized"] or re.match(_PLAIN_WORD, token["content"])
            for token in config["added_tokens"]
        )
    )
