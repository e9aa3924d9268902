"""A Bloom filter over the stored keys that rejects most unknown keys without a lookup.

It is a split-block filter stored as a table. Each key hashes to one block, a row of eight 64-bit
words, and sets one bit in each word. Building is a bitwise-or aggregate and probing is a join on
the block number, so the filter grows with the table and never has to fit on one machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
# At 72 bytes per block this uses 2.6 bytes per key, for a false positive rate of about 1 in 2000.
KEYS_PER_BLOCK = 28

BLOOM_FILTER_SCHEMA = "block_count bigint, block_no bigint, words array<bigint>"


def _block_index(block_count: Column) -> Column:
    return F.pmod(F.xxhash64("item_id"), block_count)


def _bit_masks() -> list[Column]:
    # A second hash supplies six bits per word, which select the bit to set.
    bit_hash = F.xxhash64(F.lit("bits"), "item_id")
    one = F.lit(1).cast("bigint")
    return [
        F.call_function(
            "shiftleft",
            one,
            F.shiftright(bit_hash, 6 * word_index).bitwiseAND(63).cast("int"),
        )
        for word_index in range(WORDS_PER_BLOCK)
    ]


def build_bloom_filter(items: DataFrame) -> DataFrame:
    """Build a Bloom filter over the keys of ``items`` and return its non-empty blocks."""
    block_count = F.lit(max(1, math.ceil(items.count() / KEYS_PER_BLOCK))).cast(
        "bigint"
    )
    return (
        items.groupBy(_block_index(block_count).alias("block_no"))
        .agg(F.array(*(F.bit_or(mask) for mask in _bit_masks())).alias("words"))
        .select(block_count.alias("block_count"), "block_no", "words")
    )


def probe_bloom_filter(bloom_filter: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct keys: always true for stored keys, with rare false positives."""
    block_count = bloom_filter.agg(F.max("block_count")).scalar()
    all_bits_set = F.col("words").isNotNull()
    for word_index, mask in enumerate(_bit_masks()):
        all_bits_set &= F.col("words")[word_index].bitwiseAND(mask) != 0
    return (
        keys.withColumn("block_no", _block_index(block_count))
        .join(bloom_filter, "block_no", "left")
        .select(*keys.columns, all_bits_set.alias("maybe_stored"))
    )
