"""Dominance sums over time and rank, using a fixed number of shuffles regardless of the event count."""

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.plans.keyed_log import MIN_HOT_ROWS, MIN_HOT_ROWS_SETTING
from itemflow.plans.slices import slice_by_range

DIGIT_BITS = 3


def get_block_size(spark: SparkSession, row_count: int) -> int:
    """Return the number of rows per block for an input of ``row_count`` rows.

    Block size grows with the square root of the row count, so there are always far fewer block pairs than rows.
    """
    return max(
        4 * isqrt(row_count),
        int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))),
        1,
    )


def compute_block_dominance_sums(
    events: DataFrame, block_column: str, max_rank: int
) -> DataFrame:
    """Add ``total``, the sum of ``delta`` over same-block events with a lower ``rank`` and an equal or earlier ``time``.

    Every lower rank first differs from an event's rank at exactly one digit, so one running sum over time per digit
    covers them all. Each block stays in the same partition for all digits.
    """
    base, columns = 1 << DIGIT_BITS, events.columns
    events = events.repartition(block_column).selectExpr("*", "0L AS total")
    for shift in range(0, max_rank.bit_length(), DIGIT_BITS):
        node_sql = f"bigint({block_column}) * {max_rank + 1} + shiftright(rank, {shift + DIGIT_BITS}) AS node"
        window_sql = f"OVER (PARTITION BY node, {block_column} ORDER BY time, rank ROWS UNBOUNDED PRECEDING)"
        when_clauses = (
            f"WHEN {bound} THEN sum(if(digit < {bound}, delta, 0)) {window_sql}"
            for bound in range(1, base)
        )
        events = events.selectExpr(
            "*", node_sql, f"shiftright(rank, {shift}) % {base} AS digit"
        )
        events = events.selectExpr(
            *columns, f"total + CASE digit {' '.join(when_clauses)} ELSE 0 END AS total"
        )
    return events


def compute_dominance_sums(events: DataFrame, max_rank: int) -> DataFrame:
    """Add ``total``, the sum of ``delta`` over all events with a lower ``rank`` and an equal or earlier ``time``.

    Ranks and times are non-negative bigints, and ``events`` should be cheap to scan more than once. Events are
    range-partitioned by time into similarly sized slices, each with one opening balance per rank. Ranks should
    therefore have low cardinality, such as block numbers.
    """
    events, last_slice = slice_by_range(
        events, "time", get_block_size(events.sparkSession, events.count())
    )
    rank_window = Window.partitionBy("rank").orderBy("_slice")
    carry_forward_cols = {
        "delta": F.sum("net").over(rank_window),
        "until": F.lead("_slice", default=last_slice).over(rank_window),
    }
    opening_balances = (
        events.groupBy("rank", "_slice")
        .agg(F.sum("delta").alias("net"))
        .withColumns(carry_forward_cols)
        .where("delta != 0 AND _slice < until")
        .selectExpr(
            "rank",
            "delta",
            "-1L AS time",
            "explode(sequence(_slice + 1, until)) AS _slice",
        )
    )
    events_with_balances = events.unionByName(
        opening_balances, allowMissingColumns=True
    )
    return (
        compute_block_dominance_sums(events_with_balances, "_slice", max_rank)
        .where("time >= 0")
        .drop("_slice")
    )
