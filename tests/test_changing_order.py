"""Test positions in time-varying sort orders against a full sort at every time step."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from itemflow.plans.changing_order import (
    SORT_DIRECTIONS,
    _with_blocks,
    compute_entry_positions,
)
from itemflow.plans.dominance import get_block_size, compute_dominance_sums
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.measures import last_non_null_before
from tests.frames import collect_multiset, create_df, rows

VALIDITY_INTERVAL_SCHEMA = "sort_no int, stamp string, item_id string, " + ", ".join(
    f"since_{direction} bigint, until_{direction} bigint, shown_{direction} boolean"
    for direction in SORT_DIRECTIONS
)
# Synthetic strings covering null bytes, prefixes of one another, and values that sort differently in UTF-16.
EDGE_CASE_STRINGS = [
    "",
    "\0",
    "\0\0",
    "\1",
    "a",
    "a\0",
    "a\0\0",
    "a\0\1",
    "a\1",
    "ab",
    "é",
    "\uffff",
    "\U0001f600",
]
NUM_TIME_STEPS = 12


def test_dominance_sums_accumulate_across_periods(spark, hot_keys):
    rng = random.Random(0)
    events = [
        (int(rng.expovariate(0.1)), rng.randrange(90), rng.randrange(-3, 4))
        for _ in range(900)
    ]
    expected = Counter(
        (rank, time, delta, sum(d for r, t, d in events if r < rank and t <= time))
        for rank, time, delta in events
    )
    sums_df = compute_dominance_sums(
        create_df(spark, "rank bigint, time bigint, delta bigint", events),
        max(events)[0],
    )
    assert collect_multiset(sums_df) == expected


@pytest.mark.parametrize("size", [0, 1, 4000])
def test_entry_positions_match_full_sort_at_every_time_step(spark, hot_keys, size):
    rng, intervals = random.Random(size), []
    for i in range(size):
        sort_no = rng.randrange(2)
        sort_key = rng.choice(
            ["", "a", "a\0", rng.choice(EDGE_CASE_STRINGS), str(rng.randrange(200))]
        )
        interval = [sort_no, sort_key, f"{rng.choice(EDGE_CASE_STRINGS)}{i}"]
        for order_no in (2 * sort_no, 2 * sort_no + 1):
            start, end = sorted(
                order_no * NUM_TIME_STEPS + rng.randint(0, NUM_TIME_STEPS)
                for _ in range(2)
            )
            interval += [start, end, start < end and i % 5 < 4]
        intervals.append(tuple(interval))

    expected = Counter()
    for offset, descending in ((3, False), (6, True)):
        sorted_intervals = sorted(
            sorted(intervals, key=lambda row: row[2]),
            key=lambda row: row[1],
            reverse=descending,
        )
        for time in range(4 * NUM_TIME_STEPS):
            active_rows = enumerate(
                (
                    row
                    for row in sorted_intervals
                    if row[offset] <= time < row[offset + 1]
                ),
                1,
            )
            expected.update(
                (row[2], time, position)
                for position, row in active_rows
                if row[offset] == time and row[offset + 2]
            )
    time_steps_df = spark.range(4 * NUM_TIME_STEPS).toDF("time")
    bounds = range(0, 5 * NUM_TIME_STEPS, NUM_TIME_STEPS)
    assert (
        collect_multiset(
            compute_entry_positions(
                create_df(spark, VALIDITY_INTERVAL_SCHEMA, intervals),
                time_steps_df,
                ["item_id"],
                bounds,
                size,
            )
        )
        == expected
    )


def test_rows_with_identical_timestamps_are_split_into_blocks(spark, hot_keys):
    num_rows = 40_000
    intervals_df = spark.range(num_rows).selectExpr(
        "0 AS sort_no", "'noon' AS stamp", "string(id) AS item_id"
    )
    blocks_df, _ = _with_blocks(intervals_df, 1, num_rows)
    assert (
        max(count for _, count in rows(blocks_df.groupBy("block").count()))
        < 3 * get_block_size(spark, num_rows)
        < num_rows / 10
    )


def test_last_non_null_before_propagates_across_slices(spark, hot_keys):
    log = KeyedLog.whole(spark.range(600).toDF("seq"))
    assert log.hot is not None
    scanned_df = log.scan(
        last=last_non_null_before(F.when(F.col("seq") % 7 == 0, F.col("seq")))
    ).rows()
    assert dict(rows(scanned_df.select("seq", "last"))) == {
        seq: (seq - 1) // 7 * 7 if seq else None for seq in range(600)
    }
