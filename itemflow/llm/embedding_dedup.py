"""Find near-duplicate embeddings: hash to lattice cells, probe neighbouring cells, then verify cosine similarity.

Identical vectors are deduplicated into one node. A node is a resident of the cells it hashes to (its home cells).
Near-duplicates collide in many cells across many tables, so cells only generate candidates. Comparisons run by block,
and each node belongs to exactly one: the densest cell it probes, or a singleton block if it probes no dense cell. A
node is compared with its own block, and once with each larger block that has a resident in any of its cells, so no
pair is compared twice.

A block's core is the members within half the threshold angle of its centre. By the triangle inequality they are all
pairwise similar, so a large cluster of near-duplicates costs one comparison per member. The remaining pairs are
compared in tiles, which emit per-node edge counts and a spanning forest instead of the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.e8 import LatticeHash
from itemflow.llm.support.arrays import (
    from_list_array,
    sizes_to_offsets,
    slices_by_size,
)
from itemflow.llm.support.frames import row_key
from itemflow.llm.support.links import union_edges, merge_components, label_components
from itemflow.llm.support.masks import is_set, build_hash_bitmask
from itemflow.llm.support.tiles import deal_tiles, split_tile_sides, rebatch_by_tile
from itemflow.plans.materialize import saved

CHUNK_VECTORS, STRIP_VECTORS = 1024, 128
DENSE_CELL_THRESHOLD = 16
MIN_RADIUS = 1e-3
# Exceeds the rounding error of a double-precision cosine similarity.
ROUNDING_TOLERANCE = 1e-9


def _matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    values, lengths = from_list_array(vectors)
    offsets = sizes_to_offsets(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = values[offsets[rows, None] + np.arange(length)].astype(np.float64)
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _build_lattice_hash(df: DataFrame) -> LatticeHash:
    """Size the hash for the largest ``group``, ignoring rows with a null group since they are never compared."""
    (max_group_size,) = (
        df.dropna(subset="group").groupBy("group").count().agg(F.max("count")).first()
    )
    return LatticeHash.for_rows(max_group_size or 0)


def _assign_cells(
    nodes: DataFrame, lattice: LatticeHash, threshold: float, masks: list[np.ndarray]
) -> DataFrame:
    """Return ``(node, cell, resides)`` rows for home cells in the first mask and probe-only cells in the second.

    Cell ids are namespaced by group and dimension, so vectors that differ in either do not share cells.
    """
    radius = max(math.sqrt(2 - 2 * threshold), MIN_RADIUS)
    broadcast_masks = nodes.sparkSession.sparkContext.broadcast(masks)

    def hash_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + CHUNK_VECTORS]
            for batch in batches
            for i in range(0, len(batch), CHUNK_VECTORS)
        ):
            for rows, matrix in _matrices_by_dimension(chunk["embedding"]):
                cells = lattice.cells(
                    matrix / np.linalg.norm(matrix, axis=1, keepdims=True), radius
                )
                cells ^= chunk["space"].to_numpy()[rows, None, None]
                in_mask = map(
                    is_set, broadcast_masks.value, np.split(cells, [1], axis=2)
                )
                row_idx, _, probe_idx = selected = np.nonzero(np.dstack(list(in_mask)))
                yield pa.record_batch(
                    {
                        "node": chunk["node"].take(rows[row_idx]),
                        "cell": cells[selected],
                        "resides": probe_idx == 0,
                    }
                )

    namespaced_nodes = nodes.select(
        "node", "embedding", F.xxhash64("group", F.size("embedding")).alias("space")
    )
    return namespaced_nodes.mapInArrow(
        hash_to_cells, "node long, cell long, resides boolean"
    )


def _find_cell_collisions(
    nodes: DataFrame, lattice: LatticeHash, threshold: float
) -> DataFrame:
    """Return probes that hit another node's home cell, with its size (``residents``) and minimum node (``first``)."""
    home_cells = _assign_cells(
        nodes, replace(lattice, probes=1), threshold, masks=[np.array([-1])] * 2
    )
    cell_stats = saved(
        home_cells.groupBy("cell").agg(
            F.count("*").alias("residents"), F.min("node").alias("first")
        ),
        "cells",
    )
    # Most cells have no collisions. Bitmasks filter them out before the shuffle on both sides of the join.
    masks = [
        build_hash_bitmask(cell_stats.where("residents > 1"), "cell"),
        build_hash_bitmask(cell_stats, "cell"),
    ]
    probes = saved(_assign_cells(nodes, lattice, threshold, masks), "visits")
    probed_mask = nodes.sparkSession.sparkContext.broadcast(
        build_hash_bitmask(probes, "cell")
    )
    is_probed = F.arrow_udf(
        lambda cells: pa.array(is_set(probed_mask.value, cells.to_numpy())), "boolean"
    )
    # Mark the UDF nondeterministic so Catalyst does not infer the same filter for the other side of the join.
    collisions = probes.join(
        cell_stats.where(is_probed.asNondeterministic()("cell")), "cell"
    )
    return saved(collisions.where("residents > 1 OR NOT resides"), "meetings")


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    cosines = np.empty(len(left))
    for (rows, x), (_, y) in zip(
        _matrices_by_dimension(left), _matrices_by_dimension(right)
    ):
        cosines[rows] = (x * y).sum(axis=1) / (
            np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        )
    return pa.array(cosines)


def _assign_blocks(
    nodes: DataFrame, collisions: DataFrame, threshold: float
) -> DataFrame:
    """Add ``block`` (a struct that sorts by size), ``is_core`` and ``root`` (the core's centre, or the node itself)."""
    assignments = collisions.where(F.col("residents") > DENSE_CELL_THRESHOLD).groupBy(
        "node"
    )
    assignments = assignments.agg(
        F.max(F.struct("residents", "cell")).alias("block"),
        F.sum(F.col("residents") * F.col("resides").cast("int")).alias("company"),
    )
    assignments = saved(assignments, "crowd-members")
    members = nodes.join(assignments, "node")
    centre = F.max_by(F.struct("node", "embedding"), F.struct("company", "node")).alias(
        "centre"
    )
    members = members.join(
        saved(members.groupBy("block").agg(centre), "centres"), "block"
    )
    cosine = F.arrow_udf(_cosine_similarities, "double")(
        "embedding", "centre.embedding"
    )
    members = members.withColumn(
        "is_core", cosine >= math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    )
    root = (
        F.when(F.col("is_core"), F.col("centre.node"))
        .otherwise(F.col("node"))
        .alias("root")
    )
    singleton_block = F.struct(
        F.lit(0).cast("long").alias("residents"), F.col("node").alias("cell")
    )
    singletons = nodes.join(assignments, "node", "left_anti").select(
        *nodes.columns, singleton_block, F.lit(False), "node"
    )
    return saved(
        members.select(*nodes.columns, "block", "is_core", root).union(singletons),
        "vectors",
    )


def _assign_block_cells(nodes: DataFrame, collisions: DataFrame) -> DataFrame:
    """Assign each block's members to one cell, probed by its non-core members and colliding nodes of smaller blocks."""
    blocks = nodes.select("node", "block")
    residents = collisions.select(
        "cell",
        F.when(F.col("resides"), F.col("node")).otherwise(F.col("first")).alias("node"),
    )
    blocks_by_cell = (
        residents.distinct()
        .join(blocks, "node")
        .groupBy("cell")
        .agg(F.collect_set("block").alias("hosts"))
    )
    # Materialize first: hot cells skew the join, and AQE only handles skew when both sides are plain shuffles.
    candidates = (
        collisions.join(saved(blocks_by_cell, "hosts"), "cell")
        .select("node", F.explode("hosts").alias("host"))
        .distinct()
    )
    cross_block_probes = (
        candidates.join(blocks, "node")
        .where("block < host")
        .selectExpr("host", "node", "true", "false")
    )
    members = nodes.selectExpr(
        "block",
        "node",
        "block.residents > 0 AND NOT is_core AS probes",
        "true AS resides",
    )
    assignments = members.union(cross_block_probes).select(
        F.xxhash64("block").alias("cell"), "node", "probes", "resides"
    )
    return saved(assignments, "appointments").withColumn("load", F.lit(1))


def _spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a subset of the edges in a bipartite adjacency matrix that preserves its connected components."""
    num_rows = len(adjacency)
    if min(adjacency.shape) == 1:
        return np.nonzero(adjacency)
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    first_edges = np.hstack(
        [
            [rows, adjacency.argmax(axis=1)[rows]],
            [adjacency.argmax(axis=0)[columns], columns],
        ]
    )
    roots = np.arange(sum(adjacency.shape))
    union_edges(roots, first_edges[0], num_rows + first_edges[1])
    return tuple(
        np.hstack(
            [
                first_edges,
                np.nonzero(adjacency & (roots[:num_rows, None] != roots[num_rows:])),
            ]
        )
    )


def _iter_probe_batches(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, rank: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probes with the residents ranked above at least one of them, halving a block's comparisons."""
    for left, right in split_tile_sides(batch, tile_offsets):
        left = left[np.argsort(rank[left])]
        for start in range(0, len(left), STRIP_VECTORS):
            yield left[start : start + STRIP_VECTORS], right[
                rank[right] > rank[left[start]]
            ]


def _count_edges(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, threshold: float
) -> pa.RecordBatch:
    sort_keys = [
        *batch["block"].flatten(),
        batch["is_core"].cast("int64"),
        batch["node"],
    ]
    rank = np.unique(np.column_stack(sort_keys), axis=0, return_inverse=True)[1]
    lengths = batch["embedding"].value_lengths().to_numpy()
    copies = batch["copies"].to_numpy().astype(float)
    matrix_rows = np.empty(len(batch), np.int64)
    norms = np.empty(len(batch))
    matrices = {}
    for rows, matrix in _matrices_by_dimension(batch["embedding"]):
        matrix_rows[rows], norms[rows] = np.arange(len(rows)), np.linalg.norm(
            matrix, axis=1
        )
        matrices[matrix.shape[1]] = matrix

    edge_counts = np.zeros(len(batch))
    edges = [np.zeros((2, 0), np.int64)]
    for left, right in _iter_probe_batches(batch, tile_offsets, rank):
        matrix = matrices[lengths[left[0]]]
        cosines = (
            matrix[matrix_rows[left]]
            @ matrix[matrix_rows[right]].T
            / (norms[left, None] * norms[right])
        )
        adjacency = (cosines >= threshold) & (rank[left, None] < rank[right])
        if adjacency.any():
            edge_counts[left] += adjacency @ copies[right]
            edge_counts[right] += copies[left] @ adjacency
            left_idx, right_idx = _spanning_edges(adjacency)
            edges.append([left[left_idx], right[right_idx]])
    root_ids, root_indices = np.unique(batch["root"].to_numpy(), return_inverse=True)
    roots = np.arange(len(root_ids))
    union_edges(roots, *root_indices[np.hstack(edges)])
    result = {
        "node": batch["node"],
        "links": edge_counts.astype(np.int64),
        "a": batch["root"],
        "b": root_ids[roots[root_indices]],
    }
    return pa.record_batch(result).filter(edge_counts > 0)


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    lattice: LatticeHash | None = None,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    If ``within`` is set, only rows with the same non-null value in that column are compared. There are no false
    positives; see :class:`LatticeHash` for the expected recall. By default the hash is sized for the largest group.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether its id is that minimum).
    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked, nor are vectors of
    different dimensions. Ids do not affect matching: they may be null, and duplicate rows link to each other. Other
    columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a cosine above 0 and at most 1")
    group = F.lit(0) if within is None else F.col(within)
    df = embeddings.select("vec_id", "embedding", group.alias("group"))
    lattice = lattice or _build_lattice_hash(df)
    # NaN sorts above infinity, so one comparison rules out both.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("group").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "group", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    df = df.withColumn("digest", F.when(is_valid, digest))

    nodes = df.where(is_valid).groupBy("digest", "group")
    nodes = nodes.agg(
        F.min(row_key(df, "vec_id", "group", "embedding")).alias("node"),
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    nodes = saved(nodes, "vectors")
    collisions = _find_cell_collisions(nodes, lattice, threshold)
    nodes = _assign_blocks(nodes, collisions, threshold)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in rebatch_by_tile(batches):
            for chunk in slices_by_size(np.diff(tile_offsets), 2 * CHUNK_VECTORS):
                offsets = tile_offsets[chunk.start : chunk.stop + 1]
                yield _count_edges(
                    batch[offsets[0] : offsets[-1]], offsets - offsets[0], threshold
                )

    payloads = nodes.select("node", "copies", "embedding", "block", "is_core", "root")
    tiled = deal_tiles(_assign_block_cells(nodes, collisions), payloads, CHUNK_VECTORS)
    tile_results = saved(
        tiled.mapInArrow(compare_tiles, "node long, links long, a long, b long"),
        "vector-links",
    )
    core_sizes = saved(
        nodes.where("is_core").groupBy("root").agg(F.sum("copies").alias("rows")),
        "cores",
    )
    nodes = nodes.select("digest", "node", "first_id", "copies", "root").join(
        core_sizes, "root", "left"
    )
    nodes = label_components(merge_components(nodes, tile_results.select("a", "b")))
    nodes = nodes.join(
        tile_results.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = F.coalesce("class_id", "vec_id")
    return df.join(nodes, "digest", "left").select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce("rows", "copies", F.lit(1)) - 1
        ).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
