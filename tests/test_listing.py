"""Tests for sorting and exporting the items table."""

import json
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from itemflow import (
    ITEM_COLUMNS,
    export_json,
    list_items,
    sort_by_created_at,
    sort_by_updated_at,
)
from itemflow.functions.clock import local_day
from itemflow.jobs import exports
from itemflow.operators.listing import (
    get_latest_per_status,
    rank_both_directions,
    summarise_listings,
)
from itemflow.sources.tables import table_path, table_paths
from tests.awkward_data import write_rows
from tests.frames import (
    collect_multiset,
    configured,
    create_df,
    item,
    create_items_df,
    get_physical_plan,
    collect_records,
    rows,
    written_plans,
)

TIED_ITEMS = [
    item("1", created_at="2021-01-01 00:00:00", updated_at="2021-03-01 00:00:00"),
    item("2", created_at="2021-01-02 00:00:00", updated_at="2021-02-01 00:00:00"),
    item("10", created_at="2021-01-03 00:00:00", updated_at="2021-02-01 00:00:00"),
]


def ids(listing_df):
    return [row["item_id"] for row in collect_records(listing_df)]


def read_json_part_files(path):
    return [
        json.loads(line)
        for file in sorted(Path(path).glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]


def get_complete_items(records):
    return sorted(
        (row for row in records if None not in row.values()),
        key=lambda row: row["item_id"],
    )


@pytest.mark.parametrize(
    ("updated_at", "created_at", "expected"),
    [
        ("ascend", "ascend", ["10", "2", "1"]),
        ("descend", "ascend", ["1", "10", "2"]),
        (None, "ascend", ["1", "2", "10"]),
        ("", "descend", ["10", "2", "1"]),
    ],
)
def test_updated_at_takes_precedence_and_key_breaks_ties(
    spark, updated_at, created_at, expected
):
    assert (
        ids(list_items(create_items_df(spark, TIED_ITEMS), created_at, updated_at))
        == expected
    )


@pytest.mark.parametrize(
    ("updated_at", "created_at"),
    [("asc", "ascend"), (" ", "ascend"), (None, None), ("", "desc")],
)
def test_invalid_or_missing_direction_leaves_listing_unsorted(
    spark, updated_at, created_at
):
    assert "Sort" not in get_physical_plan(
        list_items(create_items_df(spark, TIED_ITEMS), created_at, updated_at)
    )


def test_sort_functions_require_valid_direction(spark):
    items_df = create_items_df(spark, TIED_ITEMS)
    assert ids(sort_by_updated_at(items_df, "ascend")) == ["10", "2", "1"]
    assert ids(sort_by_created_at(items_df, "ascend")) == ["1", "2", "10"]
    with pytest.raises(ValueError, match="direction"):
        sort_by_updated_at(items_df, "down")


def test_json_export_preserves_special_characters_and_nulls(spark):
    edge_case_item = item(
        '"\\', name="two\nlines \u2028 \U0001f552", image="", status=None
    )
    [(line,)] = rows(export_json(create_items_df(spark, [edge_case_item])))
    assert list(json.loads(line).items()) == list(zip(ITEM_COLUMNS, edge_case_item))


def test_envelopes_contain_consecutive_pages(spark):
    pages_df = export_json(
        create_items_df(spark, TIED_ITEMS),
        envelope=True,
        order_by=("updated_at", "descend"),
        page_size=2,
    )
    assert [
        [row["item_id"] for row in json.loads(page)["data"]]
        for (page,) in rows(pages_df)
    ] == [["1", "10"], ["2"]]
    assert rows(export_json(create_items_df(spark, []), envelope=True)) == [
        ('{"data":[]}',)
    ]


def test_recently_changed_items_are_returned_in_listing_order(
    spark, awkward_dir, many_partitions
):
    listing = collect_records(
        exports.list_recently_changed(
            spark, *table_paths(awkward_dir, "stored_items", "status_updates")
        )
    )
    assert [row["list_position"] for row in listing] == list(range(1, len(listing) + 1))
    sorted_by_key = sorted(listing, key=lambda row: row["item_id"])
    assert listing == sorted(
        sorted_by_key,
        key=lambda row: (row["updated_at"] is not None, row["updated_at"]),
        reverse=True,
    )


def test_export_preserves_listing_order_across_files_and_splits(
    spark, awkward, awkward_dir, out_dir, many_partitions
):
    expected = sorted(
        get_complete_items(awkward["stored_items"]),
        key=lambda row: row["updated_at"],
        reverse=True,
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        listing_df = exports.list_and_export(
            spark,
            table_path(awkward_dir, "stored_items"),
            out_dir,
            updated_at="descend",
        )
    assert len(list(Path(out_dir, "listing").glob("part-*"))) > 1
    assert read_json_part_files(f"{out_dir}/listing") == expected
    assert collect_records(listing_df.orderBy("list_position")) == [
        {"list_position": position, **row} for position, row in enumerate(expected, 1)
    ]
    quarantined = collect_records(spark.read.parquet(f"{out_dir}/quarantine"))
    assert len(quarantined) + len(expected) == len(awkward["stored_items"])
    assert all(row["errors"] for row in quarantined)


def test_envelopes_are_written_in_page_order(
    spark, awkward, awkward_dir, out_dir, many_partitions
):
    exports.export_envelopes(
        spark, table_path(awkward_dir, "stored_items"), out_dir, page_size=7
    )
    pages = [
        envelope["data"] for envelope in read_json_part_files(f"{out_dir}/envelopes")
    ]
    assert {len(page) for page in pages[:-1]} == {7}
    assert [row for page in pages for row in page] == get_complete_items(
        awkward["stored_items"]
    )


def test_reexporting_one_day_overwrites_only_its_partition(
    spark, awkward, awkward_dir, out_dir, tmp_path
):
    items_path, updates_path = table_paths(
        awkward_dir, "stored_items", "status_updates"
    )
    corrected_path = tmp_path / "corrected.parquet"
    empty_path = tmp_path / "emptied.parquet"
    write_rows(
        corrected_path,
        "status_updates",
        [{**row, "status": "corrected"} for row in awkward["status_updates"]],
    )
    write_rows(empty_path, "status_updates", [])
    day = date(2024, 2, 15)
    other_day = date(2024, 3, 1)

    initial_df = exports.export_daily_deltas(spark, items_path, updates_path, out_dir)
    initial_rows = collect_multiset(initial_df)
    status = F.when(F.col("local_day") == day, "corrected").otherwise(F.col("status"))
    expected = collect_multiset(
        initial_df.withColumn("status", status).where(F.col("local_day") != other_day)
    )
    assert {day, other_day} <= {row["local_day"] for row in collect_records(initial_df)}

    def get_other_partition_mtimes():
        files = Path(out_dir).glob("local_day=*/part-*")
        return {
            file: file.stat().st_mtime_ns
            for file in files
            if file.parent.name != f"local_day={day}"
        }

    day_records = read_json_part_files(f"{out_dir}/local_day={day}")
    initial_mtimes = get_other_partition_mtimes()
    exports.export_daily_deltas(spark, items_path, str(corrected_path), out_dir, day)
    partition_df = spark.read.json(f"{out_dir}/local_day={day}").select(
        "item_id", "status"
    )
    assert collect_multiset(partition_df) == Counter(
        (record["item_id"], "corrected") for record in day_records
    )
    assert get_other_partition_mtimes() == initial_mtimes
    assert [
        read_json_part_files(backup_dir)
        for backup_dir in Path(out_dir).glob("_exports/*/replaced/*")
    ] == [day_records]

    assert (
        collect_multiset(
            exports.export_daily_deltas(
                spark, items_path, str(empty_path), out_dir, other_day
            )
        )
        == expected
    )
    assert list(Path(out_dir, f"local_day={other_day}").iterdir()) == []
    assert (
        collect_multiset(
            exports.export_daily_deltas(spark, items_path, updates_path, out_dir)
        )
        == initial_rows
    )


def test_single_day_export_uses_predicate_pushdown_and_partition_pruning(
    spark, awkward_dir, out_dir
):
    day = date(2024, 2, 15)
    log_path = table_path(awkward_dir, "status_updates")
    spark.read.parquet(log_path).withColumn(
        "local_day", local_day(F.col("ts"))
    ).write.parquet(out_dir, partitionBy="local_day")
    unpartitioned_df, partitioned_df = (
        exports.read_daily_updates(spark, path, day) for path in (log_path, out_dir)
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        assert (
            "GreaterThanOrEqual(ts,2024-02-14T16:00), LessThan(ts,2024-02-15T16:00)"
            in get_physical_plan(unpartitioned_df)
        )
        assert re.search(
            r"PartitionFilters: \[[^\]]*= 2024-02-15", get_physical_plan(partitioned_df)
        )
    assert (
        collect_multiset(unpartitioned_df)
        == collect_multiset(partitioned_df)
        == collect_multiset(spark.read.parquet(f"{out_dir}/local_day={day}"))
    )


@pytest.mark.parametrize("export", [exports.list_and_export, exports.export_envelopes])
def test_sorted_export_supports_large_shuffle_partition_count(
    spark, tmp_path, out_dir, export
):
    write_rows(
        tmp_path / "items",
        "stored_items",
        [dict(zip(ITEM_COLUMNS, row)) for row in TIED_ITEMS],
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "100001"}):
        export(spark, str(tmp_path / "items"), out_dir, updated_at="descend")
    records = (
        read_json_part_files(f"{out_dir}/listing")
        or read_json_part_files(f"{out_dir}/envelopes")[0]["data"]
    )
    assert [record["item_id"] for record in records] == ["1", "10", "2"]


def test_rank_both_directions_uses_one_sort_and_preserves_tie_order(spark):
    updated_at_by_key = {"2": "b", "10": "b", "3": None, "4": None, "5": "", "6": "c"}
    items_df = create_items_df(
        spark,
        [
            item(key, updated_at=timestamp)
            for key, timestamp in updated_at_by_key.items()
        ],
    )
    with written_plans() as plans:
        ranked_df = rank_both_directions(items_df, "updated_at")
    assert (
        "".join([*plans, get_physical_plan(ranked_df)]).count(
            "Exchange rangepartitioning"
        )
        == 1
    )
    assert sorted(
        rows(ranked_df.select("ascend_position", "descend_position", "item_id"))
    ) == [
        (1, 5, "3"),
        (2, 6, "4"),
        (3, 4, "5"),
        (4, 2, "10"),
        (5, 3, "2"),
        (6, 1, "6"),
    ]


def test_latest_per_status_is_consistent_for_large_and_small_limits(
    spark, awkward_dir, hot_keys
):
    items_df = spark.read.parquet(table_path(awkward_dir, "stored_items"))
    assert collect_multiset(get_latest_per_status(items_df, 1001)) == collect_multiset(
        get_latest_per_status(items_df, 1000)
    )


def test_summary_reports_first_and_last_ids_and_excludes_incomplete_items(spark):
    items_df = create_items_df(
        spark, [*TIED_ITEMS, item("0", name=None, updated_at="1999")]
    )
    request_rows = [
        (1, None, "ascend"),
        (2, "ascend", "descend"),
        (3, "descend", ""),
        (4, "ascend", " "),
    ]
    requests_df = create_df(
        spark, "seq bigint, created_at_arg string, updated_at_arg string", request_rows
    )
    assert sorted(rows(summarise_listings(items_df, requests_df))) == [
        (1, "updated_at", "ascend", 3, "10", "1"),
        (2, "updated_at", "descend", 3, "1", "2"),
        (3, "created_at", "descend", 3, "10", "1"),
        (4, None, None, 3, None, None),
    ]
