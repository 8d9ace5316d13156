"""Code page detection using per-language character bigram models.

Bigram frequencies are learned from samples and mapped through each code page to a weight for every
byte pair. Scoring a file's byte pairs predicts its language and code page jointly. Only pairs with
a byte above 127 are scored, so mixed-in English text does not affect the result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, lower, regexp_replace

from ledgerloom.functions.characters import find_matches
from ledgerloom.functions.matrices import as_matrix

# In order of preference, to break ties between code pages that decode a file identically.
CODE_PAGES = [
    *(f"windows-{number}" for number in (1252, 1250, 1251, 1253, 1254, 1256)),
    *("iso-8859-2", "koi8-r", "ibm850", "ibm866"),
]
MAX_CANDIDATES = 256

_MODEL_SCHEMA = pa.schema(
    {"language": "string", "encoding": "string", "weights": pa.list_(pa.float32())}
)
# A candidate code page must cover more than this fraction of a language's non-ASCII text.
_MIN_COVERAGE = 0.7
_UNSEEN_CHARACTER = 1e-6
_INNER_CAPITAL = 0.01
_BY_CHANCE = 0.1


def fit_encoding_model(samples: DataFrame) -> DataFrame:
    """Fit byte-pair ``weights`` for each ``language`` and each ``encoding`` that supports it."""
    encodable = "".join(
        sorted({char for page in CODE_PAGES for char in _decode_code_page(page)[128:]})
    )
    normalized = regexp_replace(lower("text"), rf"[^\x00-\x7f{encodable}]", "￼")
    return (
        samples.dropna(subset="language")
        .select(
            "language",
            explode(find_matches(normalized, "(?s)(?=(..)).", 1)).alias("pair"),
        )
        .groupBy("language", "pair")
        .count()
        .groupBy("language")
        .applyInArrow(
            _fit_language_weights,
            "language string, encoding string, weights array<float>",
        )
    )


def predict_encoding(model: DataFrame, content: Column) -> Column:
    """Predict the ``encoding``, ``confidence`` and ``language`` of binary content.

    The result is null for null or empty content, or an empty model. Confidence is the total
    probability of all candidates that decode the bytes to the same text as the best candidate.
    """
    model_table = model.limit(MAX_CANDIDATES + 1).toArrow().sort_by("language")
    if len(model_table) > MAX_CANDIDATES:
        raise ValueError(
            f"A model may have {MAX_CANDIDATES} pairs of language and code page."
        )
    languages = model_table["language"].to_pylist()
    page_ids = np.array(
        [CODE_PAGES.index(name) for name in model_table["encoding"].to_pylist()]
    )
    code_points = np.array(
        [list(map(ord, _decode_code_page(page))) for page in CODE_PAGES]
    )
    pair_weights = (
        as_matrix(model_table["weights"]).T.astype(np.float32, "C")
        if languages
        else None
    )
    broadcast_weights = model.sparkSession.sparkContext.broadcast([pair_weights])

    def detect_encoding(data: bytes) -> tuple[str, float, str]:
        octets = np.frombuffer(b" %b " % data, np.uint8)
        pairs, counts = np.unique(
            octets[:-1] * np.uint16(256) + octets[1:], return_counts=True
        )
        scores = counts @ broadcast_weights.value[0][pairs]
        likelihoods = np.exp(scores - scores.max())
        best = scores.argmax()
        decoded = code_points[:, np.unique(octets)]
        matches_best = (decoded == decoded[page_ids[best]]).all(axis=1)
        confidence = likelihoods[matches_best[page_ids]].sum() / likelihoods.sum()
        return CODE_PAGES[matches_best.argmax()], min(confidence, 1.0), languages[best]

    @arrow_udf("encoding string, confidence double, language string")
    def predict_batch(contents: pa.Array) -> pa.Array:
        predictions = [
            detect_encoding(data) if data and languages else None
            for data in contents.to_pylist()
        ]
        fields = {
            "encoding": pa.string(),
            "confidence": pa.float64(),
            "language": pa.string(),
        }
        return pa.array(predictions, pa.struct(fields))

    return predict_batch(content)


def _decode_code_page(code_page: str) -> str:
    return bytes(range(256)).decode(code_page, "replace")


def _fit_language_weights(pair_counts: pa.Table) -> pa.Table:
    """Fit one language's model rows. Input size is bounded by the code pages' character sets."""
    counts = pair_counts["count"].to_numpy()
    bigram_freqs = dict(zip(pair_counts["pair"].to_pylist(), counts / counts.sum()))
    unigram_freqs = Counter()
    for pair, freq in bigram_freqs.items():
        unigram_freqs[pair[0]] += freq
    non_ascii_freqs = {
        char: freq for char, freq in unigram_freqs.items() if not char.isascii()
    }
    rows = []
    for page in CODE_PAGES:
        characters = _decode_code_page(page)
        lowered = [char.lower()[0] for char in characters]
        covered_freq = sum(non_ascii_freqs.get(char, 0) for char in set(lowered))
        if covered_freq <= _MIN_COVERAGE * sum(non_ascii_freqs.values()):
            continue
        unigram_probs = np.array(
            [unigram_freqs[char] + _UNSEEN_CHARACTER for char in lowered]
        )
        bigram_probs = np.array(
            [[bigram_freqs.get(a + b, 0.0) for b in lowered] for a in lowered]
        )
        likelihood = bigram_probs + _BY_CHANCE * np.outer(unigram_probs, unigram_probs)
        is_lower, is_upper = (
            list(map(check, characters)) for check in (str.islower, str.isupper)
        )
        likelihood[np.outer(is_lower, is_upper)] *= _INNER_CAPITAL
        likelihood[:128, :128] = 1
        weights = np.log(likelihood, dtype=np.float32).ravel()
        rows.append(
            {
                "language": pair_counts["language"][0],
                "encoding": page,
                "weights": weights,
            }
        )
    return pa.Table.from_pylist(rows, _MODEL_SCHEMA)
