"""Tests for the outputs that batch jobs write to disk in addition to their return values."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from itemflow import ITEM_COLUMNS, scan_items
from itemflow.jobs import requests, upkeep
from itemflow.queries import sql_parts as sql
from itemflow.queries.upkeep import REBUILT_ITEMS_SQL
from itemflow.sources.tables import table_path, table_paths
from tests.awkward_data import write_rows
from tests.compare import assert_matches_sql
from tests.frames import collect_multiset, collect_records
from tests.plain_json import validate_body


def read_sorted_seqs(spark, path):
    return sorted(row["seq"] for row in collect_records(spark.read.parquet(path)))


def test_invalid_and_unmatched_update_requests_are_saved_with_reason(
    spark, awkward, awkward_dir, out_dir
):
    requests.update_items(
        spark, *table_paths(awkward_dir, "stored_items", "update_requests"), out_dir
    )
    stored_ids = {row["item_id"] for row in awkward["stored_items"]}
    requests_by_seq = {row["seq"]: row for row in awkward["update_requests"]}
    errors = {
        seq: validate_body(row["body"], ["status"])[0]
        for seq, row in requests_by_seq.items()
    }

    quarantined = collect_records(
        spark.read.parquet(f"{out_dir}/requests/outcome=invalid").orderBy("seq")
    )
    assert [(row["body"], row["errors"]) for row in quarantined] == [
        (requests_by_seq[seq]["body"], errors[seq])
        for seq in sorted(requests_by_seq)
        if errors[seq]
    ]
    unmatched_seqs = [
        seq
        for seq in sorted(requests_by_seq)
        if not errors[seq] and requests_by_seq[seq]["item_id"] not in stored_ids
    ]
    assert (
        read_sorted_seqs(spark, f"{out_dir}/requests/outcome=unmatched")
        == unmatched_seqs
    )


def test_failed_run_leaves_existing_table_readable(
    spark, awkward, awkward_dir, out_dir, tmp_path
):
    # Deliberately write a corrupt Parquet file.
    corrupt_path = tmp_path / "requests.parquet"
    corrupt_path.write_text("this is not Parquet")
    items_path = table_path(awkward_dir, "stored_items")
    with pytest.raises(Py4JJavaError):
        requests.update_items(spark, items_path, str(corrupt_path), out_dir)
    with pytest.raises(FileExistsError):
        requests.update_items(
            spark, items_path, table_path(awkward_dir, "update_requests"), awkward_dir
        )
    assert collect_records(scan_items(spark, items_path)) == awkward["stored_items"]
    assert not Path(out_dir, "items").exists()


def test_processing_route_partitions_matches_full_replay(spark, awkward_dir, tmp_path):
    items_path, traffic_path = table_paths(
        awkward_dir, "stored_items", "gateway_requests"
    )
    routes_dir = f"{tmp_path}/routes"
    requests.split_gateway_traffic(spark, traffic_path, routes_dir)

    updated_df = requests.update_items(
        spark, items_path, f"{routes_dir}/route=update", f"{tmp_path}/updated"
    )
    requests.replay_requests(spark, items_path, traffic_path, f"{tmp_path}/replayed")
    assert (
        collect_multiset(scan_items(spark, f"{tmp_path}/replayed/items"))
        == collect_multiset(updated_df)
        != collect_multiset(scan_items(spark, items_path))
    )
    fetched_df = requests.fetch_items(
        spark, items_path, f"{routes_dir}/route=fetch", f"{tmp_path}/fetched"
    )
    assert sorted(
        row["seq"] for row in collect_records(fetched_df)
    ) == read_sorted_seqs(spark, f"{routes_dir}/route=fetch")


def test_create_and_store_items_is_idempotent(spark, awkward_dir, tmp_path):
    items_path, creates_path = table_paths(
        awkward_dir, "stored_items", "create_requests"
    )
    first_run_df = requests.create_and_store_items(
        spark, items_path, creates_path, f"{tmp_path}/once"
    )
    second_run_df = requests.create_and_store_items(
        spark, f"{tmp_path}/once/items", creates_path, f"{tmp_path}/twice"
    )
    assert collect_multiset(second_run_df.select(*ITEM_COLUMNS)) == collect_multiset(
        first_run_df.select(*ITEM_COLUMNS)
    )


def test_puts_with_null_keys_are_quarantined(spark, awkward, awkward_dir, out_dir):
    upkeep.apply_puts(
        spark, *table_paths(awkward_dir, "stored_items", "item_puts"), out_dir
    )
    null_key_seqs = {
        row["seq"] for row in awkward["item_puts"] if row["item_id"] is None
    }
    assert read_sorted_seqs(spark, f"{out_dir}/quarantine") == sorted(null_key_seqs)


def test_rows_still_invalid_after_defaults_are_quarantined_with_source(
    spark, awkward_dir, out_dir
):
    saved_df = upkeep.save_with_defaults(
        spark, *table_paths(awkward_dir, "stored_items", "item_puts"), out_dir
    )
    assert all(None not in row.values() for row in collect_records(saved_df))
    quarantined = collect_records(spark.read.parquet(f"{out_dir}/quarantine"))
    assert {row["source"] for row in quarantined} == {"stored", "put"}
    assert {error for row in quarantined for error in row["errors"]} == {
        "item_id:null",
        "name:null",
        "image:null",
    }


def test_pending_updates_are_applied_by_later_run(
    spark, awkward, awkward_dir, tmp_path
):
    items_path, puts_path, updates_path = table_paths(
        awkward_dir, "stored_items", "item_puts", "status_updates"
    )
    upkeep.retry_updates(
        spark, items_path, puts_path, updates_path, f"{tmp_path}/first"
    )
    new_items_df = scan_items(spark, f"{tmp_path}/first/new_items")
    new_items_sql = (
        f"SELECT {sql.ITEM} FROM ({REBUILT_ITEMS_SQL}) WHERE NOT {sql.IS_STORED}"
    )
    assert_matches_sql(new_items_df, new_items_sql, awkward_dir)

    latest_pending = max(
        collect_records(spark.read.parquet(f"{tmp_path}/first/waiting")),
        key=lambda row: row["seq"],
    )
    write_rows(
        tmp_path / "puts.parquet", "item_puts", [{**latest_pending, "status": "as put"}]
    )
    upkeep.retry_updates(
        spark,
        items_path,
        f"{tmp_path}/puts.parquet",
        f"{tmp_path}/first/waiting",
        f"{tmp_path}/next",
    )
    [created_item] = collect_records(scan_items(spark, f"{tmp_path}/next/new_items"))
    assert (created_item["item_id"], created_item["status"]) == (
        latest_pending["item_id"],
        latest_pending["status"],
    )
