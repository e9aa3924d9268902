"""Compute row positions in orderings that change over time, without sorting per timestamp or per direction.

Rows are range-partitioned into blocks by sort key. A row's position is the initial count of preceding rows plus the
net insertions and removals before it since then: those in its own block, and those in preceding blocks, for which
only aggregate counts are needed.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.barrier import optimization_barrier
from itemflow.plans.dominance import (
    get_block_size,
    compute_dominance_sums,
    compute_block_dominance_sums,
)
from itemflow.plans.materialize import saved
from itemflow.plans.slices import bigint_array, estimate_slice_boundaries, with_slice

SORT_DIRECTIONS = ("up", "down")

# Order-preserving string encoding of (sort_no, stamp, item_id). The stamp is terminated by 0x00 0x00, and zero bytes
# within it are escaped as 0x00 0x01.
_STAMP_END, _ZERO = b"\0\0", b"\0\1"
_SORT_KEY_SQL = "concat(sort_no, ':', replace(stamp, chr(0), chr(0) || chr(1)), chr(0), chr(0), item_id)"


def _with_blocks(
    intervals: DataFrame, sort_count: int, row_count: int
) -> tuple[DataFrame, list[Sequence[int]]]:
    """Add each row's ``block``, and return the block order for each of the ``SORT_DIRECTIONS``.

    A block holds either all rows of its stamps or part of a single stamp's rows, so it is contiguous in both directions.
    """

    def get_stamp_prefix(encoded_key: bytes) -> bytes:
        return encoded_key.partition(_STAMP_END)[0]

    spark = intervals.sparkSession
    sort_key = F.expr(_SORT_KEY_SQL)
    boundaries = [
        key
        for (key,) in estimate_slice_boundaries(
            intervals.select(sort_key.cast("binary")), get_block_size(spark, row_count)
        )
    ]
    boundaries_per_stamp = Counter(map(get_stamp_prefix, boundaries))
    block_starts = {f"{sort_no}:".encode() for sort_no in range(sort_count)} | set(
        boundaries_per_stamp
    )
    for boundary in boundaries:
        if boundaries_per_stamp[get_stamp_prefix(boundary)] > 1:
            block_starts |= {boundary, get_stamp_prefix(boundary) + _ZERO}
    block_starts = sorted(block_starts)
    descending_order = sorted(
        range(len(block_starts)),
        key=lambda block: get_stamp_prefix(block_starts[block]),
        reverse=True,
    )

    boundaries_df = spark.createDataFrame(
        pa.table(
            {
                "sort_no": pa.array(range(sort_count), pa.int32()),
                "_cuts": [block_starts] * sort_count,
            }
        )
    )
    boundaries_df = boundaries_df.withColumn(
        "_cuts", F.col("_cuts").cast("array<string>")
    )
    keyed = intervals.join(F.broadcast(boundaries_df), "sort_no").withColumn(
        "_place", optimization_barrier(sort_key)
    )
    sliced = with_slice(keyed, F.col("_place"), F.col("_cuts"), len(block_starts))
    return sliced.select(*intervals.columns, (F.col("_slice") - 1).alias("block")), [
        range(len(block_starts)),
        descending_order,
    ]


def _with_membership_flags(
    intervals: DataFrame, time_bounds: Sequence[int]
) -> DataFrame:
    """Flag the initially present rows as ``first`` per direction. A row that ``enters`` or ``leaves`` is ``moving``."""
    for direction_no, direction in enumerate(SORT_DIRECTIONS):
        start, end = (
            bigint_array(time_bounds)[
                F.col("sort_no") * len(SORT_DIRECTIONS) + direction_no + offset
            ]
            for offset in (0, 1)
        )
        since, until = F.col(f"since_{direction}"), F.col(f"until_{direction}")
        flags = {
            "first": since == start,
            "enters": since > start,
            "leaves": until < end,
        }
        intervals = intervals.withColumns(
            {
                f"{name}_{direction}": flag & (since < until)
                for name, flag in flags.items()
            }
        )
    return intervals.selectExpr(
        "*", "enters_up OR leaves_up OR enters_down OR leaves_down AS moving"
    )


def _with_preceding_counts(flagged: DataFrame) -> DataFrame:
    """Count the ``first`` rows and the ``moving`` rows that precede each row in its block, per direction.

    Both directions share one sort. The block total must still be added to the descending counts.
    """

    def build_count_exprs(direction: str, suffix: str, window: str) -> list[str]:
        flags = {"first": f"first_{direction}", "moving": "moving"}
        return [
            f"count_if({flag}) OVER (PARTITION BY {window}) AS {kind}_{suffix}"
            for kind, flag in flags.items()
        ]

    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    kinds = ("first", "moving")
    return (
        flagged.selectExpr(
            "*",
            *build_count_exprs(
                "up", "before_up", f"block ORDER BY stamp, item_id {preceding_frame}"
            ),
        )
        .selectExpr(
            "*",
            *build_count_exprs(
                "down", "in_tie", f"block, stamp ORDER BY item_id {preceding_frame}"
            ),
        )
        .selectExpr(
            "*", *build_count_exprs("down", "through_tie", "block ORDER BY stamp")
        )
        .selectExpr(
            "*",
            *(
                f"{kind}_in_tie - {kind}_through_tie AS {kind}_before_down"
                for kind in kinds
            ),
        )
        .drop(
            "stamp",
            *(f"{kind}_{scope}_tie" for kind in kinds for scope in ("in", "through")),
        )
    )


def compute_entry_positions(
    intervals: DataFrame,
    query_times: DataFrame,
    passthrough_columns: Sequence[str],
    time_bounds: Sequence[int],
    row_count: int,
) -> DataFrame:
    """Return each row's 1-based ``position`` on entering an ordering, with the passthrough and ``query_times`` columns.

    ``intervals`` has about ``row_count`` rows. Within each ``sort_no``, rows are ordered by the string ``stamp``, both
    ascending (up) and descending (down), with ``item_id`` as the tiebreaker. A row is in the ascending ordering during
    ``[since_up, until_up)`` and yields an output row for it if ``shown_up`` is true; the same applies to descending.
    Each ordering, indexed by sort and then direction, spans the times between two consecutive ``time_bounds``.
    ``query_times`` has one row for each ``time`` at which a row is shown.
    """
    sort_count = len(time_bounds) // len(SORT_DIRECTIONS)
    partitioned, block_orders = _with_blocks(intervals, sort_count, row_count)
    flagged = _with_membership_flags(partitioned, time_bounds)
    moving = _with_preceding_counts(
        flagged.withColumn(
            "row", F.when(F.col("moving"), F.struct(*passthrough_columns))
        )
    ).where("moving")
    moving = saved(moving.drop(*passthrough_columns), "moving-rows")
    count_exprs = (
        F.count_if(flag).alias(flag) for flag in ("first_up", "first_down", "moving")
    )
    block_stats = {
        row["block"]: row
        for row in flagged.groupBy("block", "sort_no").agg(*count_exprs).collect()
    }

    # A lane is a (block, direction) pair. Earlier orderings get higher lane numbers, so no other ordering counts them.
    lane_count = 0
    lookups = {
        direction: [[0] * len(block_orders[0]) for _ in range(3)]
        for direction in SORT_DIRECTIONS
    }
    for sort_no in reversed(range(sort_count)):
        for direction, order in reversed(list(zip(SORT_DIRECTIONS, block_orders))):
            (lanes, position_offsets, rank_offsets), preceding_count, is_descending = (
                lookups[direction],
                0,
                direction == "down",
            )
            for block in (
                block
                for block in order
                if block in block_stats and block_stats[block]["sort_no"] == sort_no
            ):
                initial_count = block_stats[block][f"first_{direction}"]
                lanes[block], position_offsets[block] = (
                    lane_count,
                    preceding_count + initial_count * is_descending + 1,
                )
                rank_offsets[block] = block_stats[block]["moving"] * is_descending
                lane_count = lane_count + 1
                preceding_count = preceding_count + initial_count

    def get_base_position(direction: str) -> Column:
        return (
            bigint_array(lookups[direction][1])[F.col("block")]
            + F.col(f"first_before_{direction}")
        ).alias("position")

    def build_initial_entry(direction: str) -> Column:
        return F.struct(
            F.expr(
                f"if(first_{direction} AND shown_{direction}, since_{direction}, NULL) AS time"
            ),
            get_base_position(direction),
        )

    def select_moving_rows(direction: str) -> DataFrame:
        lane, _, rank_offset = (
            bigint_array(values)[F.col("block")] for values in lookups[direction]
        )
        names = ("since", "until", "shown", "enters", "leaves")
        return moving.select(
            "row",
            lane.alias("lane"),
            get_base_position(direction),
            (rank_offset + F.col(f"moving_before_{direction}")).alias("rank"),
            *(F.col(f"{name}_{direction}").alias(name) for name in names),
        )

    rows = select_moving_rows("up").unionByName(select_moving_rows("down"))
    entries = rows.where("enters").selectExpr(
        "lane", "rank", "since AS time", "1 AS delta", "shown", "position", "row"
    )
    exits = rows.where("leaves").selectExpr(
        "lane", "rank", "until AS time", "-1 AS delta", "false AS shown"
    )
    events = entries.unionByName(exits, allowMissingColumns=True)
    lane_deltas = events.groupBy(F.col("lane").alias("rank"), "time").agg(
        F.sum("delta").alias("delta")
    )
    offsets = compute_dominance_sums(saved(lane_deltas, "lane-moves"), lane_count)
    offsets = offsets.selectExpr("rank AS lane", "time", "total AS ahead").join(
        query_times, "time"
    )
    positions = compute_block_dominance_sums(
        events,
        "lane",
        max((stats["moving"] for stats in block_stats.values()), default=0),
    ).where("shown")
    positions = positions.join(offsets, ["lane", "time"]).withColumn(
        "position", F.expr("position + total + ahead")
    )
    positions = positions.select("row.*", *query_times.columns, "position")
    start_times = query_times.where(F.col("time").isin(*time_bounds))
    if start_times.isEmpty():
        return positions
    initial_positions = _with_preceding_counts(flagged).select(
        *passthrough_columns,
        F.inline(F.array(*map(build_initial_entry, SORT_DIRECTIONS))),
    )
    return positions.unionByName(
        initial_positions.join(F.broadcast(start_times), "time")
    )
