"""Bounded-size bitmasks (single-hash Bloom filters) that let tasks drop unmatched rows before a shuffle.

A mask has no false negatives. Once it reaches its maximum size, more hashes only raise the false positive rate.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A mask has this many bits per hash, up to 32 MB.
BITS_PER_HASH, MAX_WORDS = 32, 1 << 22


def build_hash_bitmask(df: DataFrame, column: str) -> np.ndarray:
    """Build a bitmask with a bit set for every 64-bit hash in a column. Scans ``df`` twice."""
    num_words = min(df.count() * BITS_PER_HASH // 64 + 1, MAX_WORDS)
    bits = df.groupBy(F.pmod(F.shiftright(column, 6), F.lit(num_words)))
    bits = bits.agg(F.expr(f"bit_or(shiftleft(1L, int({column} & 63)))")).toArrow()
    mask = np.zeros(num_words, np.int64)
    mask[bits[0].to_numpy()] = bits[1].to_numpy()
    return mask


def is_set(mask: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each signed hash for membership in the mask. False positives are possible."""
    return mask[(hashes >> 6) % len(mask)] >> (hashes & 63) & 1 == 1
