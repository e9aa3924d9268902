"""Tests for the command-line interface."""

import pytest

from itemflow import scan_items
from itemflow.cli import build_parser, run
from itemflow.queries.items import CURRENT_ITEMS_SQL
from itemflow.queries.upkeep import RESTORED_ITEMS_SQL
from itemflow.sources.tables import table_path, table_paths
from itemflow.streaming.items import StatusUpdateStream
from tests.awkward_data import write_rows
from tests.compare import assert_matches_sql
from tests.frames import collect_records


def run_cli_command(spark, *words, **options):
    flags = [
        arg
        for name, value in options.items()
        for arg in ("--" + name.replace("_", "-"), str(value))
    ]
    run(spark, build_parser().parse_args([*words, *flags]))


def test_job_accepts_paths_and_typed_options(spark, awkward_dir, out_dir):
    items_path, updates_path = table_paths(
        awkward_dir, "stored_items", "status_updates"
    )
    paths = {"items_path": items_path, "updates_path": updates_path, "out_dir": out_dir}
    run_cli_command(
        spark, "job", "restore_items", moment="2024-02-15T08:00+08:00", **paths
    )
    assert_matches_sql(
        scan_items(spark, f"{out_dir}/items"), RESTORED_ITEMS_SQL, awkward_dir
    )


def test_query_result_can_be_saved(spark, awkward_dir, out_dir):
    run_cli_command(
        spark, "query", "get_item", data_dir=awkward_dir, item_id="01", save_to=out_dir
    )
    assert [row["item_id"] for row in collect_records(scan_items(spark, out_dir))] == [
        "01"
    ]


def test_stream_processes_source_files_in_micro_batches(
    spark, awkward, awkward_dir, out_dir, tmp_path
):
    for part in range(3):
        write_rows(
            tmp_path / "inbox" / f"{part}.parquet",
            "status_updates",
            awkward["status_updates"][part::3],
        )
    items_path = table_path(awkward_dir, "stored_items")
    paths = {
        "items": items_path,
        "sources": tmp_path / "inbox",
        "checkpoint": tmp_path / "progress",
    }
    run_cli_command(
        spark, "stream", "status_updates", out_dir=out_dir, files_per_batch=1, **paths
    )
    job = StatusUpdateStream(spark, out_dir, scan_items(spark, items_path))
    assert job.table.version() == 3
    assert_matches_sql(job.result(), CURRENT_ITEMS_SQL, awkward_dir)


def test_missing_path_arguments_fail_before_spark_starts():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["job", "update_items", "--items-path", "items"])
