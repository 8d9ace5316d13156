"""An approximate set of hashes, stored as a size-capped bitmap so it can always be broadcast.

Lookups have no false negatives. The false positive rate grows as the bitmap fills up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

MAX_BITS = 1 << 28

_BITS_PER_MEMBER = 1024


def build_bitmap(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a bitmap from a column of 64-bit hashes. Evaluates ``df`` twice."""
    n_bits = min(1 << (_BITS_PER_MEMBER * max(df.count(), 1)).bit_length(), MAX_BITS)
    bit_idx = col(hash_col).bitwiseAND(n_bits - 1).cast("int")
    nonzero_words = (
        df.groupBy(shiftright(bit_idx, 6).alias("word"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx % 64)).alias(
                "bits"
            )
        )
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_idx = hashes.view(np.int64) & (64 * len(bitmap) - 1)
    return (bitmap[bit_idx >> 6] >> (bit_idx & 63) & 1).astype(bool)
