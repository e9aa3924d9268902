"""Tests that skew-aware plans match standard plans without concentrating a hot key in a single task."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemflow import apply_status_updates, validate_items
from itemflow.operators.listing import get_latest_per_status
from itemflow.operators.seeds import parse_put_requests
from itemflow.plans.components import connected_components
from itemflow.plans.keyed_log import MIN_HOT_ROWS_SETTING, KeyedLog
from itemflow.plans.measures import (
    lead_columns,
    last_non_null,
    lag_columns,
    running_sum,
    total,
)
from itemflow.plans.positions import with_position
from itemflow.plans.quantiles import exact_quantiles
from itemflow.plans.slices import MAX_SLICES, with_running_max, with_slice
from itemflow.reports.quality import build_shared_image_edges
from itemflow.sources.tables import read_table, read_tables
from tests.frames import (
    NO_BROADCAST_CONF,
    collect_multiset,
    configured,
    create_df,
    get_physical_plan,
    collect_records,
    rows,
)


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row["partition"]
        for row in df.withColumn("partition", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sliced_scans_match_sequential_per_key_scans(spark, hot_keys):
    rng = random.Random(1)
    log = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(60))]),
            seq,
            rng.randrange(30),
        )
        for seq in range(600)
    ]
    keyed_log = KeyedLog.of(
        create_df(
            spark,
            "item_id string, seq bigint, value int",
            log + log[:50] + [log[0]] * 300,
        )
    )
    assert keyed_log.hot is not None
    value_col = F.col("value")
    scanned = keyed_log.distinct().scan(
        before=lag_columns("seq"),
        after=lead_columns("seq"),
        last_zero=last_non_null(F.when(value_col == 0, F.col("seq"))),
        so_far=running_sum(value_col),
        whole=total(value_col),
    )

    result = collect_records(scanned.rows())
    assert len(result) == len(log)
    for row in result:
        key_rows = [(seq, value) for key, seq, value in log if key == row["item_id"]]
        preceding = [{"seq": seq} for seq, _ in key_rows if seq < row["seq"]]
        following = [{"seq": seq} for seq, _ in key_rows if seq > row["seq"]]
        assert (row["before"], row["after"]) == (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        assert row["last_zero"] == max(
            (seq for seq, value in key_rows if seq <= row["seq"] and value == 0),
            default=None,
        )
        assert row["so_far"] == sum(
            value for seq, value in key_rows if seq <= row["seq"]
        )
        assert row["whole"] == sum(value for _, value in key_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_joins_match_standard_joins(spark, awkward_dir, hot_keys, how):
    items, puts = read_tables(spark, awkward_dir, "stored_items", "item_puts")
    lookup_df = items.select("item_id", F.col("name").alias("stored_name"))
    assert collect_multiset(
        KeyedLog.of(puts).join(lookup_df, how).rows()
    ) == collect_multiset(puts.join(lookup_df, "item_id", how))


def test_hot_key_is_distributed_across_partitions(spark, hot_keys, many_partitions):
    key = F.when(F.col("id") % 10 < 8, "hot").otherwise(F.col("id").cast("string"))
    log = spark.range(40_000, numPartitions=8).select(
        key.alias("item_id"), F.col("id").alias("seq")
    )
    with configured(spark, NO_BROADCAST_CONF):
        joined = KeyedLog.of(log).join(log.select("item_id").distinct(), "left_semi")
        assert largest_partition_share(joined.rows()) < 0.3
        assert (
            largest_partition_share(
                joined.distinct().scan(before=lag_columns("seq")).rows()
            )
            < 0.3
        )


def test_log_without_hot_keys_is_shuffled_once(spark, sample_dir):
    items, updates = read_tables(spark, sample_dir, "stored_items", "status_updates")
    with configured(spark, NO_BROADCAST_CONF):
        log = (
            KeyedLog.of(updates)
            .join(items.select("item_id"), "left_semi")
            .distinct()
            .scan(before=lag_columns("seq"))
        )
        assert (
            get_physical_plan(log.aggregate(F.count("before"))).count("Exchange") == 2
        )


def test_with_slice_handles_max_boundary_count(spark):
    boundaries = F.sequence(F.lit(0), F.lit(2 * MAX_SLICES - 1), F.lit(2))
    positions = spark.range(-1, 3 * MAX_SLICES, 997).withColumn("cuts", boundaries)
    for position, slice_id in rows(
        with_slice(positions, F.col("id"), F.col("cuts"), MAX_SLICES).drop("cuts")
    ):
        assert slice_id == min(position // 2 + 1, MAX_SLICES)


def test_plans_scale_to_max_slice_count(spark):
    log = spark.range(MAX_SLICES, numPartitions=2).selectExpr(
        "string(id * 0) AS item_id", "id AS seq", "-id AS value"
    )
    with configured(
        spark, {"spark.sql.shuffle.partitions": "2048", MIN_HOT_ROWS_SETTING: "1"}
    ):
        keyed_log = KeyedLog.of(log)
        running_max_df = with_running_max(log, "seq", "value", "peak")
    assert keyed_log.hot_keys.most_cuts == MAX_SLICES
    assert (
        keyed_log.scan(place=running_sum(F.lit(1)))
        .rows()
        .where("place = seq + 1")
        .count()
        == MAX_SLICES
    )
    assert running_max_df.where("peak = 0").count() == MAX_SLICES


def test_with_position_avoids_skew_when_leading_sort_key_is_constant(
    spark, many_partitions
):
    tied = spark.range(2000).select(
        (-F.col("id")).alias("key"), (F.col("id") * 0).alias("time")
    )
    numbered = with_position(tied, [F.asc("time"), F.desc("key")], "position")
    assert rows(numbered.select("position", "key")) == [
        (i + 1, -i) for i in range(2000)
    ]
    assert largest_partition_share(numbered) < 0.3


def test_exact_quantiles_interpolate(spark, hot_keys):
    rng = random.Random(2)
    groups = {
        None: [float(rng.randrange(40)) for _ in range(301)],
        "one": [5.0],
        "two": [1.0, 2.0],
    }
    values = create_df(
        spark,
        "name string, value double",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    result = rows(
        exact_quantiles(
            values, "name", "value", {"low": 0.0, "middle": 0.5, "high": 0.97}
        )
    )
    assert {name: quantiles for name, *quantiles in result} == {
        name: pytest.approx(list(np.quantile(xs, [0.0, 0.5, 0.97])))
        for name, xs in groups.items()
    }


def test_connected_components_on_chain_star_and_cycle_graphs(spark, hot_keys):
    chain = [f"chain-{i:03}" for i in random.Random(3).sample(range(200), 200)]
    edges = [
        *zip(chain, chain[1:]),
        *(("star", f"ray-{i:03}") for i in range(150)),
        *zip("xyz", "yzx"),
    ]
    result = connected_components(
        create_df(spark, "a string, b string", edges + edges[:9])
    )
    assert collect_multiset(result.select("component", "component_size")) == Counter(
        {("chain-000", 200): 200, ("ray-000", 151): 151, ("x", 3): 3}
    )


def test_json_is_parsed_once_regardless_of_filters(spark, sample_dir):
    create_requests, bulk_files = read_tables(
        spark, sample_dir, "create_requests", "bulk_files"
    )
    for result in (
        *validate_items(create_requests),
        *parse_put_requests(bulk_files, "asset-table"),
    ):
        assert get_physical_plan(result).count("parseJson") == 1


def test_updates_are_partially_aggregated_before_shuffle(spark, sample_dir):
    items, updates = read_tables(spark, sample_dir, "stored_items", "status_updates")
    plan = get_physical_plan(apply_status_updates(items, updates))
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_max_by")


def test_rank_limits_apply_before_shuffle(spark, sample_dir):
    items = read_table(spark, sample_dir, "stored_items")
    assert "50, Partial" in get_physical_plan(get_latest_per_status(items, 50))
    assert "21, Partial" in get_physical_plan(
        build_shared_image_edges(items.select("item_id", "image"), 20)
    )
