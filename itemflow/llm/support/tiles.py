"""Pairwise comparison within hash cells, with bounded work per task regardless of cell size.

Every probe-side row (``probes``) of a cell must be compared with every build-side row (``resides``). Both sides are
split into chunks, and each pair of chunks is a tile. Row pairs are only materialised as a matrix inside a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.support.arrays import run_offsets
from itemflow.plans.materialize import saved


def deal_tiles(
    members_df: DataFrame, payloads_df: DataFrame, chunk_load: int
) -> DataFrame:
    """Replicate members across their cell's tiles so that each probe/build pair occurs in exactly one tile.

    ``members_df`` has ``cell``, ``node``, ``load`` and the flags ``probes`` and ``resides``, and is scanned twice.
    ``payloads_df`` has one row per ``node``. In the result, the flags give a row's roles in its ``tile``,
    each tile's rows are contiguous, and the loads on each side sum to about ``chunk_load``.
    """

    def count_chunks(role: str) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(F.col(role), F.col("load"))) / chunk_load),
            F.count_if(role),
        )

    def list_tiles(role: str, num_tiles: Column, to_tile_index) -> Column:
        return F.when(
            F.col(role), F.transform(F.sequence(F.lit(0), num_tiles - 1), to_tile_index)
        ).otherwise(F.array())

    # Materialise the grids because AQE only splits a skewed cell when both join inputs are plain shuffles.
    grids_df = members_df.groupBy("cell").agg(
        count_chunks("probes").alias("height"), count_chunks("resides").alias("width")
    )
    grids_df = saved(grids_df.where("height > 0 AND width > 0"), "grids")
    height = F.col("height")
    width = F.col("width")
    tile_index = F.col("place")
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    probe_tiles = list_tiles("probes", width, lambda i: row * width + i)
    build_tiles = list_tiles("resides", height, lambda i: i * width + column)
    tiled_df = (
        members_df.join(grids_df, "cell")
        .withColumn("place", F.explode(F.array_union(probe_tiles, build_tiles)))
        .withColumns(
            {
                "tile": F.xxhash64("cell", tile_index),
                "probes": F.col("probes")
                & (tile_index - tile_index % width == row * width),
                "resides": F.col("resides") & (tile_index % width == column),
            }
        )
        .drop("cell", "load", "height", "width", "place")
    )
    return (
        tiled_df.join(payloads_df, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign a task's batches to tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = run_offsets(batch["tile"].to_numpy())[:-1]
        pending = [batch[offsets[-1] :]]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def split_tile_sides(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe-side and build-side row indices of each tile that has both."""
    is_probe, is_build = (
        batch[role].to_numpy(zero_copy_only=False) for role in ("probes", "resides")
    )
    for start, stop in zip(offsets[:-1], offsets[1:]):
        left = start + is_probe[start:stop].nonzero()[0]
        right = start + is_build[start:stop].nonzero()[0]
        if len(left) and len(right):
            yield left, right
