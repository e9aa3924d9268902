"""Tests for item table storage, the shared folder and incremental batch outputs."""

import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from itemflow import (
    ConstraintError,
    apply_status_updates,
    get_item,
    scan_items,
    write_items,
)
from itemflow.sources.batches import BatchLog, KeyedTable
from itemflow.sources.folders import SHARED_FOLDER_SETTING, get_shared_folder
from itemflow.sources.item_table import write_bucketed_items
from itemflow.sources.tables import read_tables
from tests.frames import (
    NO_BROADCAST_CONF,
    collect_multiset,
    configured,
    create_df,
    item,
    create_items_df,
    get_physical_plan,
    rows,
)
from tests.scans import count_scanned_rows, corrupt_snapshots_without_keys
from tests.shuffles import FULL_PATHS_CONF, find_shuffled_scans

KEY_VALUE_SCHEMA = "item_id string, value int"


def test_write_items_range_partitions_files_by_key(spark, out_dir, many_partitions):
    stored = [item(key) for key in ["7", "07", "7 ", "", *map(str, range(100, 140))]]
    assert collect_multiset(
        write_items(create_items_df(spark, stored), out_dir)
    ) == Counter(stored)
    files = sorted(Path(out_dir).glob("part-*"))
    assert len(files) > 1
    keys = [key for file in files for key in pq.read_table(file)["item_id"].to_pylist()]
    assert keys == sorted(row[0] for row in stored)
    assert "EqualTo(item_id,07)" in get_physical_plan(
        get_item(scan_items(spark, out_dir), "07")
    )


@pytest.mark.parametrize(
    "refused", [[item("1"), item("1")], [item("1", image=None)], [item(None)]]
)
def test_constraint_violation_leaves_no_output(spark, out_dir, refused):
    with pytest.raises(ConstraintError):
        write_items(create_items_df(spark, refused), out_dir)
    assert not os.path.exists(out_dir)


def test_write_items_does_not_overwrite_existing_table(spark, out_dir):
    write_items(create_items_df(spark, [item("1")]), out_dir)
    with pytest.raises(FileExistsError):
        write_items(create_items_df(spark, [item("2")]), out_dir)
    assert rows(scan_items(spark, out_dir)) == [item("1")]


def test_updates_do_not_shuffle_bucketed_table(spark, awkward_dir, out_dir):
    items, updates = read_tables(spark, awkward_dir, "stored_items", "status_updates")
    bucketed = write_bucketed_items(
        items.dropna(), "bucketed_items", out_dir, buckets=8
    )
    with configured(spark, NO_BROADCAST_CONF):
        updated = apply_status_updates(bucketed, updates)
        assert get_physical_plan(updated).count("Exchange") == 1
        assert collect_multiset(updated) == collect_multiset(
            apply_status_updates(items.dropna(), updates)
        )


def mock_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_setting_is_required_on_cluster():
    assert (
        get_shared_folder(
            mock_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_batch_writes_are_atomic_and_idempotent(spark, out_dir):
    log = BatchLog(spark, out_dir, KEY_VALUE_SCHEMA)
    failing_df = spark.range(1).select(
        F.lit("a").alias("item_id"),
        F.raise_error("disk full").cast("int").alias("value"),
    )
    with pytest.raises(PySparkException, match="disk full"):
        log.write(1, failing_df)
    assert (log.last_number(), rows(log.read())) == (-1, [])

    log.write(1, create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert rows(
        BatchLog(spark, out_dir, KEY_VALUE_SCHEMA).append(
            1, create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)])
        )
    ) == [("a", 1)]


def test_keyed_table_supports_time_travel_across_snapshots(spark, out_dir):
    table = KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA, batches_per_snapshot=2)
    table.start_from(create_df(spark, KEY_VALUE_SCHEMA, [("a", 0), ("b", 0)]))
    batches = [({"a": 1, "c": 1}, []), ({"c": 2}, ["b", "c"]), ({"b": 3}, ["a"])]
    for version, (upserts, deletes) in enumerate(batches, 1):
        table.publish(
            version,
            create_df(spark, KEY_VALUE_SCHEMA, upserts.items()),
            create_df(spark, "item_id string", zip(deletes)),
        )

    expected_states = [
        {"a": 0, "b": 0},
        {"a": 1, "b": 0, "c": 1},
        {"a": 1, "c": 2},
        {"b": 3, "c": 2},
    ]
    assert [collect_multiset(table.read(version + 1)) for version in range(4)] == [
        Counter(state.items()) for state in expected_states
    ]
    assert table.version() == 3
    assert {Path(file).parent.parent.name for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


@pytest.mark.parametrize("bucketed", [True, False])
def test_non_broadcast_lookup_shuffles_snapshot_unless_bucketed(
    spark, tmp_path, bucketed
):
    path = str(tmp_path / "it's 100% new")
    tables_before = spark.catalog.listTables()
    writer = KeyedTable(spark, path, KEY_VALUE_SCHEMA, bucketed=bucketed)
    with configured(spark, {"spark.sql.shuffle.partitions": "5"}):
        writer.start_from(
            create_df(spark, KEY_VALUE_SCHEMA, [(str(key), 0) for key in range(60)])
        )
    writer.publish(
        1,
        create_df(spark, KEY_VALUE_SCHEMA, [("2", 1), ("60", 1)]),
        create_df(spark, "item_id string", [("4",)]),
    )

    reader = KeyedTable(spark, path, KEY_VALUE_SCHEMA)
    keys = create_df(spark, "item_id string", [(str(key),) for key in range(0, 70, 2)])
    initial_state = {str(key): 0 for key in range(0, 60, 2)}
    updated_state = {
        key: value
        for key, value in (initial_state | {"2": 1, "60": 1}).items()
        if key != "4"
    }
    with configured(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        for before_version, expected in enumerate([initial_state, updated_state], 1):
            matches = reader.matching(keys, before_version)
            assert (
                any(
                    "/snapshots/" in scan
                    for scan in find_shuffled_scans(get_physical_plan(matches))
                )
                != bucketed
            )
            assert collect_multiset(matches) == Counter(expected.items())
    assert spark.catalog.listTables() == tables_before


def test_compaction_writes_overlay_for_small_changes_and_snapshot_for_large_changes(
    spark, out_dir
):
    def make_keyed_df(*bounds, value):
        return spark.range(*bounds).selectExpr(
            "md5(CAST(id AS STRING)) AS item_id", f"{value} AS value"
        )

    table = KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA, batches_per_snapshot=1)
    table.start_from(make_keyed_df(20_000, value=0))
    table.publish(1, make_keyed_df(3, value=1), removals=make_keyed_df(3, 5, value=1))
    with mock.patch.object(
        BatchLog, "_listed", side_effect=AssertionError("a writer knows its own past")
    ):
        table.publish(2, make_keyed_df(2, 4, value=2))
        matches = table.matching(make_keyed_df(6, value=0).drop("value"), 3)
    assert sorted(value for _, value in rows(matches)) == [0, 1, 1, 2, 2]
    table.publish(3, make_keyed_df(10_000, 20_000, value=3))
    batches_by_layer = {
        name: sorted(os.listdir(f"{out_dir}/{name}"))
        for name in ("snapshots", "overlays")
    }
    assert batches_by_layer == {
        "snapshots": ["batch=0", "batch=3"],
        "overlays": ["batch=1", "batch=2"],
    }
    value_counts = (
        KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA).read().groupBy("value").count()
    )
    assert dict(rows(value_counts)) == {0: 9995, 1: 2, 2: 2, 3: 10_000}


@pytest.mark.parametrize("key", [["item_id"], ["item_id", "value"]])
def test_lookup_prunes_buckets_when_keys_exceed_pushdown_limit(spark, out_dir, key):
    stored = spark.range(4000).selectExpr(
        "CAST(id AS STRING) AS item_id", "CAST(id % 3 AS INT) AS value"
    )
    table = KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA, key)
    requested_df = stored.where(F.pmod(F.hash(*key), F.lit(8)).isin(2, 5))
    table.start_from(stored)
    assert (
        corrupt_snapshots_without_keys(
            out_dir, {item_id for item_id, _ in rows(requested_df)}
        )
        == 6
    )
    assert collect_multiset(
        table.matching(requested_df.select(*key), 1)
    ) == collect_multiset(requested_df)


def test_small_lookup_prunes_parquet_pages_within_buckets(spark, out_dir):
    table = KeyedTable(spark, out_dir, KEY_VALUE_SCHEMA)
    with configured(spark, {"parquet.page.row.count.limit": "100"}):
        table.start_from(
            spark.range(200_000).selectExpr(
                "CAST(id AS STRING) AS item_id", "0 AS value"
            )
        )
    keys = create_df(
        spark,
        "item_id string",
        [(str(i),) for i in range(7, 200_000, 16_000)] + [(None,)],
    )
    assert table.matching(keys, 1).count() == 13
    assert count_scanned_rows(table.snapshot(1, keys)) <= 13 * 8 * 100
