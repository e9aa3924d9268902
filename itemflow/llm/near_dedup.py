"""Near-duplicate detection with BagMinHash: compute signatures, apply LSH banding, and verify the exact multiset overlap.

Documents with identical bags of shingles collapse into one node. Nodes whose signatures match in a band share a
bucket, and every pair of nodes in a bucket is eventually compared, transitively connected or proven dissimilar:

1. Small buckets compare all pairs. Oversized buckets compare each member with the bucket leader, which connects a
   large group of near-duplicates in linear time.
2. If many members remain outside the largest component, as happens with a shared template, prefix filtering
   re-buckets the members by their rarest shingles. This separates only provably dissimilar pairs. Step 1 is repeated.
3. Members of an oversized bucket that are still outside its largest component are compared with all other members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.prefix_filter import prefix_buckets
from itemflow.llm.shingle_bags import ShingleBags, overlap_matrix
from itemflow.llm.support.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    slices_by_size,
)
from itemflow.llm.support.frames import Columns, filter_by_keys, row_key, make_text_udf
from itemflow.llm.support.links import union_edges, merge_components, label_components
from itemflow.llm.support.memory import releasing_memory
from itemflow.llm.support.tiles import deal_tiles, split_tile_sides, rebatch_by_tile
from itemflow.llm.support.words import BLOCK_BYTES, text_bytes
from itemflow.plans.materialize import saved

CROWDED_BUCKET = 24
# Approximate number of shingles, and approximate maximum number of documents, on one side of a tile.
CHUNK_SHINGLES, CHUNK_DOCUMENTS = 1 << 19, 1024

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_MEMBER_COLUMNS = ["bucket", "node", "load"]


def _sketch(shingle_words: int, bands: int, band_size: int) -> Column:
    def compute_sketches(texts: pa.Array) -> Columns:
        bags = ShingleBags.of(texts, shingle_words)
        # Round to float32 because the low-order bits of a logarithm can differ between CPUs.
        signatures = (
            bags.signatures(bands * band_size).astype(np.float32).view(np.uint32)
        )
        salted = mix64(
            signatures + np.arange(bands * band_size, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        buckets = salted.reshape(-1, band_size).sum(axis=1).view(np.int64)
        digests = {
            name: half.view(np.int64)
            for name, half in zip(_DIGEST_COLUMNS, bags.digests())
        }
        return {
            **digests,
            "size": bags.sizes,
            "buckets": to_list_array(buckets, np.arange(len(texts) + 1) * bands),
        }

    return make_text_udf(
        compute_sketches,
        "digest_high long, digest_low long, size long, buckets array<long>",
    )("text")


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return edges ``(a, b)`` connecting each probe's ``root`` to the roots of similar members in the same ``cell``."""

    def compute_edges(rows: pa.RecordBatch, tile_offsets: np.ndarray) -> pa.RecordBatch:
        bags = ShingleBags.of(rows["text"], shingle_words)
        elements, sizes = bags.as_sets(), bags.sizes
        components, component_idx = np.unique(
            rows["root"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(components))
        for left, right in split_tile_sides(rows, tile_offsets):
            start = min(left[0], right[0])
            stop = max(left[-1], right[-1]) + 1
            tile_elements = elements[bags.offsets[start] : bags.offsets[stop]]
            overlap = overlap_matrix(
                tile_elements, sizes[start:stop], left - start, right - start
            )
            probe_idx, build_idx = np.nonzero(
                overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
            )
            union_edges(
                roots, component_idx[left[probe_idx]], component_idx[right[build_idx]]
            )
        merged_idx = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.record_batch(
            {"a": components[roots[merged_idx]], "b": components[merged_idx]}
        )

    @releasing_memory
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in rebatch_by_tile(batches):
            for block in slices_by_size(
                np.diff(text_bytes(batch["text"])[1][tile_offsets]), BLOCK_BYTES
            ):
                offsets = tile_offsets[block.start : block.stop + 1]
                yield compute_edges(
                    batch[offsets[0] : offsets[-1]], offsets - offsets[0]
                )

    # Compare buckets in the same cell together, so each text is shuffled once per cell rather than once per band.
    members = members.groupBy("cell", "node", "root", "load").agg(
        F.bool_or("probes").alias("probes")
    )
    tiled = deal_tiles(
        members.withColumn("resides", F.lit(True)), texts, CHUNK_SHINGLES
    )
    return tiled.mapInArrow(verify_tiles, "a long, b long")


def _find_candidate_buckets(assignments: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the bucket's ``leader`` and ``crowded`` flag.

    The leader is the member with the fewest unique shingles (``own``), as it is the most likely to match the others.
    """
    buckets = assignments.groupBy("bucket").agg(
        F.min_by(
            "node",
            F.col("own") + F.pmod(F.xxhash64("node"), F.lit(1 << 24)) / (1 << 24),
        ).alias("leader"),
        (F.count("*") > CROWDED_BUCKET).alias("crowded"),
        (F.min("root") != F.max("root")).alias("is_mixed"),
    )
    load = F.greatest("size", F.lit(CHUNK_SHINGLES // CHUNK_DOCUMENTS)).alias("load")
    candidate_buckets = saved(buckets.where("is_mixed").drop("is_mixed"), "buckets")
    return saved(
        assignments.select("bucket", "node", "root", load).join(
            candidate_buckets, "bucket"
        ),
        "bucket-members",
    )


def _assign_leader_cells(members: DataFrame) -> DataFrame:
    """Use the leader as the comparison group key (``cell``). In oversized buckets, only the leader is a probe."""
    return members.withColumns(
        {"cell": F.col("leader"), "probes": F.expr("NOT crowded OR node = leader")}
    )


def _get_unresolved_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components.

    The root of the largest component becomes the ``cell`` key, and members of the other components are probes.
    """
    members = saved(
        members.select(*_MEMBER_COLUMNS).join(nodes.select("node", "root"), "node"),
        "crowd-members",
    )
    largest = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("cell"),
            F.count("*").alias("classes"),
        )
        .where("classes > 1")
    )
    return members.join(saved(largest, "crowds"), "bucket").withColumn(
        "probes", F.col("root") != F.col("cell")
    )


def _merge_similar_nodes(
    nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    """Assign the same ``root`` to nodes connected through similar pairs within a bucket."""

    def verify_and_merge(current_nodes: DataFrame, cells: DataFrame) -> DataFrame:
        return merge_components(
            current_nodes, _find_verified_edges(cells, texts, threshold, shingle_words)
        )

    nodes = verify_and_merge(nodes, _assign_leader_cells(members))
    unresolved = members.where("crowded")
    if unresolved.isEmpty():
        return nodes
    unresolved = _get_unresolved_members(unresolved, nodes)
    probe_counts = (
        unresolved.where("probes")
        .groupBy("cell")
        .agg(F.count_distinct("node").alias("strays"))
    )
    fragmented_cells = saved(
        probe_counts.where(F.col("strays") > CROWDED_BUCKET), "loose-crowds"
    )
    # Probes that fit on one side of a tile need a single pass over their cell, which is cheaper than prefix filtering.
    if not fragmented_cells.where(F.col("strays") > CHUNK_DOCUMENTS).isEmpty():
        to_rebucket = (
            unresolved.join(fragmented_cells, "cell", "left_semi")
            .select("node", "root")
            .distinct()
        )
        members = _find_candidate_buckets(
            prefix_buckets(texts.join(to_rebucket, "node"), threshold, shingle_words)
        )
        nodes = verify_and_merge(nodes, _assign_leader_cells(members))
        others = unresolved.join(fragmented_cells, "cell", "left_anti").select(
            *_MEMBER_COLUMNS
        )
        unresolved = _get_unresolved_members(
            others.union(members.where("crowded").select(*_MEMBER_COLUMNS)), nodes
        )
    return verify_and_merge(nodes, unresolved)


def _cluster_documents(
    docs: DataFrame,
    key: Column,
    threshold: float,
    shingle_words: int,
    bands: int,
    band_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and the distinct shingle bags with the ``root`` of their connected component."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a similarity above 0 and at most 1")
    sketches = docs.select(
        key.alias("row"),
        "doc_id",
        _sketch(shingle_words, bands, band_size).alias("sketch"),
    )
    sketches = saved(sketches.select("row", "doc_id", "sketch.*"), "sketches")
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))
    nodes = sketches.where("size > 0").groupBy(*_DIGEST_COLUMNS, "size")
    nodes = nodes.agg(
        first_doc["row"].alias("node"),
        first_doc["doc_id"].alias("first_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = saved(nodes, "bags").withColumn("root", F.col("node"))
    members = _find_candidate_buckets(
        nodes.withColumns({"bucket": F.explode("buckets"), "own": F.lit(0)})
    )
    texts = filter_by_keys(
        docs.select(key.alias("node"), "text"),
        F.col("node"),
        members.select("node"),
        "left_semi",
    )
    texts = saved(texts.dropDuplicates(["node"]), "candidate-texts")
    nodes = _merge_similar_nodes(nodes, members, texts, threshold, shingle_words)
    return sketches.select("row", "doc_id", "size", *_DIGEST_COLUMNS), nodes.drop(
        "size", "buckets"
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 28,
    band_size: int = 5,
) -> DataFrame:
    """Cluster documents connected by a weighted Jaccard similarity of at least ``threshold`` over their word shingles.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are weighted by occurrence count.
    Every edge meets the threshold. With the default bands, one in 67,000 pairs at exactly 0.8 is missed.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest ID in its cluster), ``class_size`` and
    ``kept`` (whether ``doc_id`` equals ``class_id``). A text shorter than one shingle matches only the same words, and
    null or blank texts never match. IDs do not affect matching: they may be null, and repeated rows count as
    duplicates. Other columns are ignored.
    """
    rows, nodes = _cluster_documents(
        docs,
        row_key(docs, "doc_id", "text"),
        threshold,
        shingle_words,
        bands,
        band_size,
    )
    class_id = F.coalesce("class_id", "doc_id")
    return rows.join(label_components(nodes), _DIGEST_COLUMNS, "left").select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.col("doc_id").eqNullSafe(class_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 28,
    band_size: int = 5,
) -> DataFrame:
    """Keep one row with the smallest ID from each :func:`find_near_duplicates` cluster, preserving all columns."""
    key = row_key(docs, "doc_id", "text")
    rows, nodes = _cluster_documents(
        docs, key, threshold, shingle_words, bands, band_size
    )
    first_node = F.min(F.struct(F.isnull("first_id"), "first_id", "node"))["node"]
    canonical_keys = (
        nodes.groupBy("root")
        .agg(first_node.alias("row"))
        .select("row", F.lit(True).alias("wins"))
    )
    duplicate_keys = (
        rows.where("size > 0")
        .groupBy("row")
        .count()
        .join(canonical_keys, "row", "left")
    )
    duplicate_keys = saved(
        duplicate_keys.where("wins IS NULL OR count > 1"), "verdicts"
    )
    unique_docs = filter_by_keys(docs, key, duplicate_keys.select("row"), "left_anti")
    repeated_canonical_keys = duplicate_keys.where("wins").select("row")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    copies = filter_by_keys(docs, key, repeated_canonical_keys, "left_semi")
    return unique_docs.union(
        copies.groupBy(key.alias("key"))
        .agg(F.first(F.struct("*")).alias("row"))
        .select("row.*")
    )
