"""Test that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from itemflow.functions.status import STATUS_CODES
from itemflow.jobs.requests import save_key_screen
from itemflow.operators.key_screen import probe_bloom_filter
from itemflow.queries import estimates
from itemflow.reports.estimates import estimate_hot_items
from itemflow.sources.tables import table_path
from tests.frames import group_history_by_key, collect_records, read_table_rows


def test_active_item_counts_are_within_five_percent(spark, any_dir):
    keys_by_day = defaultdict(list)
    for row in read_table_rows(any_dir, "status_updates"):
        keys_by_day[(row["ts"] + timedelta(hours=8)).date()].append(row["item_id"])
    result = collect_records(estimates.approx_active_items(spark, any_dir))
    assert {row["local_day"]: row["delivered_rows"] for row in result} == {
        day: len(keys) for day, keys in keys_by_day.items()
    }
    for row in result:
        week_keys = {
            key
            for days_ago in range(7)
            for key in keys_by_day.get(row["local_day"] - timedelta(days=days_ago), [])
        }
        assert row["day_items"] == pytest.approx(
            len(set(keys_by_day[row["local_day"]])), rel=0.05
        )
        assert row["week_items"] == pytest.approx(len(week_keys), rel=0.05)


def test_hot_items_match_threshold_within_error_margin(spark, any_dir):
    log_tables = ("status_updates", "item_puts", "fetch_requests")
    hits = Counter(
        row["item_id"]
        for table in log_tables
        for row in read_table_rows(any_dir, table)
        if row["item_id"] is not None
    )
    result = collect_records(estimates.approx_hot_items(spark, any_dir))
    assert {key for key, count in hits.items() if count >= 0.004 * hits.total()} <= {
        row["item_id"] for row in result
    }
    for row in result:
        assert row["total_hits"] == hits.total()
        assert hits[row["item_id"]] >= 0.003 * hits.total()
        assert abs(row["estimated_hits"] - hits[row["item_id"]]) <= 0.001 * hits.total()


@pytest.mark.parametrize("min_share", [0.00003, 0.00002])
def test_small_min_share_finds_all_hot_keys(spark, min_share):
    key = F.when(F.col("id") < 40_000, F.col("id") % 10_000).otherwise(F.col("id"))
    hot_items_df = estimate_hot_items(
        [spark.range(100_000).select(key.cast("string").alias("item_id"))], min_share
    )
    assert {row["item_id"] for row in collect_records(hot_items_df)} == set(
        map(str, range(10_000))
    )


def test_recheck_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    waits_by_status = defaultdict(list)
    for history in group_history_by_key(
        read_table_rows(any_dir, "status_updates"), "ts", "seq"
    ).values():
        for row, next_row in pairwise(history):
            status_class = row["status"] if row["status"] in STATUS_CODES else "other"
            waits_by_status[status_class].append(
                (next_row["ts"] - row["ts"]) // timedelta(microseconds=1)
            )
    result = collect_records(estimates.approx_recheck_quantiles(spark, any_dir))
    assert sorted((row["status_class"], row["percent_point"]) for row in result) == [
        (status_class, percentile)
        for status_class in sorted(waits_by_status)
        for percentile in (50, 90, 99)
    ]
    for row in result:
        sorted_waits = sorted(waits_by_status[row["status_class"]])
        min_rank = bisect_left(sorted_waits, row["wait_micros"]) + 1
        max_rank = bisect_right(sorted_waits, row["wait_micros"])
        tolerance = 0.005 * len(sorted_waits) + 1
        assert row["wait_count"] == len(sorted_waits)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(sorted_waits) * row["percent_point"] / 100
            <= max_rank + tolerance
        )


def test_bloom_filter_has_no_false_negatives(spark, any_dir):
    stored_ids = {row["item_id"] for row in read_table_rows(any_dir, "stored_items")}
    requests_by_key = group_history_by_key(
        read_table_rows(any_dir, "fetch_requests"), "seq"
    )
    result = collect_records(estimates.approx_key_screen(spark, any_dir))
    assert {row["item_id"]: row["request_count"] for row in result} == {
        key: len(log) for key, log in requests_by_key.items()
    }
    assert all(row["maybe_stored"] for row in result if row["item_id"] in stored_ids)
    false_positive_flags = [
        row["maybe_stored"] for row in result if row["item_id"] not in stored_ids
    ]
    assert sum(false_positive_flags) <= 3 + 0.02 * len(false_positive_flags)


def test_saved_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, sample_dir, out_dir
):
    bloom_filter = save_key_screen(
        spark, table_path(sample_dir, "stored_items"), out_dir
    )
    size_bytes = sum(file.stat().st_size for file in Path(out_dir).iterdir())
    assert size_bytes <= 4 * len(read_table_rows(sample_dir, "stored_items")) + 4096
    unknown_keys_df = spark.range(20_000).select(
        F.format_string("stranger-%d", "id").alias("item_id")
    )
    assert (
        probe_bloom_filter(bloom_filter, unknown_keys_df).where("maybe_stored").count()
        < 60
    )
