"""Exact filters that prune candidate pairs in oversized buckets without false negatives.

The filters are from Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
Shingles are globally ordered by ascending frequency. Two texts share nothing before their first common shingle, so
their overlap is bounded by the shorter suffix starting there. A text therefore only needs to be compared with texts
that share a shingle in its prefix and satisfy the size bound. Texts that share only a template have prefixes made up
of their unique shingles, so they produce no candidate pairs.

Shingles are never exploded into rows. Each block of texts shuffles its distinct shingles as packed records for
counting, and receives the counts of those that occur more than once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.shingle_bags import ShingleBags
from itemflow.llm.support.arrays import sizes_to_segment_ids, concat_ranges
from itemflow.llm.support.frames import arrow_schema
from itemflow.llm.support.parcels import (
    PACKED_RECORD_FIELDS,
    ShuffleRouter,
    surplus,
    unpack_records,
)
from itemflow.plans.materialize import saved

BLOCK_BYTES = 2 << 20
# Cap counts so that a shingle present in every block is not a hot key. Any order shared by all texts is correct.
NUM_COMMON_SHINGLES = 4096
# Larger than the worst-case double-precision rounding error in a size bound.
ROUNDING_TOLERANCE = 1e-4

_COUNT_DTYPE = np.dtype([("shingle", "<i8"), ("count", "<u2")])
_OCCURRENCE_DTYPE = np.dtype([("block", "<i4"), ("tally", _COUNT_DTYPE)])
_PREFIX_FIELDS = "bucket long, node long, root long, size long, own long, reach double"


def _compute_prefixes(
    rows: pa.Table, counts: np.ndarray, threshold: float, shingle_words: int
) -> list:
    """Return the shared shingles that could be a similar pair's first common shingle, as ``_PREFIX_FIELDS`` columns.

    ``reach`` is the maximum size of a bag that still meets the threshold if it shares the entire suffix starting at
    that shingle.
    """
    bags = ShingleBags.of(rows["text"].combine_chunks(), shingle_words)
    by_count_desc = counts["shingle"][
        np.lexsort((counts["shingle"], counts["count"]))[::-1]
    ]
    ranks = (
        pc.index_in(bags.as_sets().view(np.int64), pa.array(by_count_desc))
        .fill_null(-1)
        .to_numpy()
    )
    text_idx, rank = np.divmod(
        np.sort((sizes_to_segment_ids(bags.sizes) << 32 | ranks)[ranks >= 0]), 1 << 32
    )
    num_shared = np.bincount(text_idx, minlength=len(rows))
    size = bags.sizes[text_idx]
    max_size = (
        concat_ranges(1, num_shared) * (1 + 1 / threshold) - size + ROUNDING_TOLERANCE
    )
    prefix = np.flatnonzero(max_size >= threshold * size)
    nodes = rows.select(["node", "root"]).take(text_idx[prefix])
    return [
        by_count_desc[rank[prefix]],
        *nodes.columns,
        size[prefix],
        (size - num_shared[text_idx])[prefix],
        max_size[prefix],
    ]


def prefix_buckets(texts: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Assign ``(node, root, text)`` rows to buckets so that every pair meeting the threshold shares a bucket.

    Each output row has ``bucket``, ``node``, ``root``, the bag's ``size`` and ``own``, the number of its shingles that
    occur in no other text.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = arrow_schema(_PREFIX_FIELDS)
    num_blocks = max(
        total_bytes // BLOCK_BYTES,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shingle_router = ShuffleRouter(_OCCURRENCE_DTYPE, num_blocks)
    count_router = ShuffleRouter(_COUNT_DTYPE, num_blocks)

    def count_shingles(rows: pa.Table) -> pa.Table:
        bags = ShingleBags.of(rows["text"].combine_chunks(), shingle_words)
        shingles, counts = np.unique(bags.as_sets().view(np.int64), return_counts=True)
        records = np.empty(len(shingles), _OCCURRENCE_DTYPE)
        records["block"] = rows["block"][0].as_py()
        records["tally"]["shingle"], records["tally"]["count"] = shingles, np.minimum(
            counts, NUM_COMMON_SHINGLES
        )
        return pa.table(shingle_router.pack(records, shingles % num_blocks))

    def saturate_hot_keys(records: np.ndarray, _: np.ndarray) -> np.ndarray:
        saturated = surplus(NUM_COMMON_SHINGLES, records["tally"]["shingle"])
        records["tally"]["count"][saturated] = NUM_COMMON_SHINGLES
        return saturated

    def sum_shared_counts(packed: pa.Table) -> pa.Table:
        records = unpack_records(packed, _OCCURRENCE_DTYPE)
        shingle_counts = records["tally"]
        shingle_idx = np.unique(records["tally"]["shingle"], return_inverse=True)[1]
        shingle_counts["count"] = np.minimum(
            np.bincount(shingle_idx, shingle_counts["count"]), NUM_COMMON_SHINGLES
        )[shingle_idx]
        shared = records[shingle_counts["count"] > 1]
        return pa.table(count_router.pack(shared["tally"], shared["block"]))

    def build_prefix_table(rows: pa.Table, packed: pa.Table) -> pa.Table:
        return pa.table(
            _compute_prefixes(
                rows, unpack_records(packed, _COUNT_DTYPE), threshold, shingle_words
            ),
            schema=schema,
        )

    by_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks))
    ).groupBy("block")
    occurrences = shingle_router.deliver(
        by_block.applyInArrow(count_shingles, PACKED_RECORD_FIELDS), saturate_hot_keys
    )
    counts = count_router.deliver(
        occurrences.groupBy("bucket").applyInArrow(
            sum_shared_counts, PACKED_RECORD_FIELDS
        )
    )
    cogrouped = by_block.cogroup(counts.toDF("block", "records").groupBy("block"))
    prefixes = saved(
        cogrouped.applyInArrow(build_prefix_table, _PREFIX_FIELDS), "prefixes"
    )
    # In a similar pair, the smaller bag has reach >= its own size, and each bag has reach >= the other's size.
    smaller_bags = prefixes.where("reach >= size").groupBy("bucket")
    bounds = saved(
        smaller_bags.agg(F.min("size").alias("least"), F.max("reach").alias("most")),
        "prefix-bounds",
    )
    candidates = prefixes.join(bounds, "bucket").where(
        "reach >= least AND size <= most"
    )
    return candidates.select("bucket", "node", "root", "size", "own")
