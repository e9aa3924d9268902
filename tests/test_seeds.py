"""Tests for loading and writing seed documents. The malformed files are synthetic test data."""

import json
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from itemflow import load_put_requests, put_items, scan_items
from itemflow.jobs import seeding
from itemflow.queries.seeds import (
    ITEM_TABLE,
    SEED_LEDGER_SQL,
    SEED_REJECTS_SQL,
    SEEDED_LISTING_SQL,
)
from itemflow.sources.seed_files import passed_over_files
from itemflow.sources.tables import table_path, table_paths
from itemflow.streaming.items import SeedStream
from tests.compare import assert_matches_sql
from tests.frames import collect_multiset, create_items_df, collect_records, rows


def make_put_request(**attributes):
    return {"PutRequest": {"Item": attributes}}


@pytest.fixture
def seed_folder(tmp_path):
    seed_dir = tmp_path / "seed files"
    (seed_dir / "later").mkdir(parents=True)
    entries = [
        make_put_request(item_id={"S": "1"}, name={"S": "first"}),
        {"DeleteRequest": {}},
        make_put_request(name={"S": "keyless"}),
        make_put_request(item_id={"S": "2"}, size={"N": "5"}),
    ]
    (seed_dir / "a+b%20.json").write_text(
        json.dumps(
            {"things": entries, "other": [make_put_request(item_id={"S": "9"})]},
            indent=2,
        )
    )
    (seed_dir / "later" / "b.json").write_text(
        json.dumps(
            {"things": [make_put_request(item_id={"S": "1"}, name={"S": "last"})]}
        )
    )
    (seed_dir / "cut.json").write_text('{"things": [')
    (seed_dir / "empty.json").write_text("")
    (seed_dir / "latin.json").write_bytes(b'{"caf\xe9": []}')
    (seed_dir / "notes.txt").write_text("not a seed file")
    for name in ("B.JSON", "d", "_c.json", "later/.e.json"):
        (seed_dir / name).write_text(
            json.dumps(
                {"named": [make_put_request(item_id={"S": name}, name={"S": name})]}
            )
        )
    return seed_dir


EXPECTED_FOLDER_REJECTS = [
    (".e.json", None, "hidden_file"),
    ("_c.json", None, "hidden_file"),
    ("a+b%20.json", 1, "no_put"),
    ("a+b%20.json", 2, "missing_key"),
    ("a+b%20.json", 3, "bad_tag"),
    ("cut.json", None, "malformed_file"),
    ("empty.json", None, "malformed_file"),
    ("latin.json", None, "malformed_file"),
    ("notes.txt", None, "malformed_file"),
]


def collect_sorted_rejects(rejects):
    return sorted(
        (Path(row["file_path"]).name, row["entry_no"], row["reason"])
        for row in collect_records(rejects)
    )


def quarantine(spark, entries_path):
    rejected = spark.read.parquet(entries_path).where("outcome = 'rejected'")
    return rejected.select("file_path", "table_name", "entry_no", "reason")


def test_load_put_requests_reads_recursively_and_reports_all_rejects(
    spark, seed_folder
):
    puts, rejects = load_put_requests(spark, str(seed_folder), "things")
    assert rows(put_items(create_items_df(spark, []), puts)) == [
        ("1", "last", None, None, None, None)
    ]
    assert collect_sorted_rejects(rejects) == EXPECTED_FOLDER_REJECTS
    nonstandard_file_puts = load_put_requests(spark, str(seed_folder), "named").valid
    assert collect_multiset(nonstandard_file_puts.select("name")) == Counter(
        zip(["B.JSON", "d"])
    )


def test_name_filter_selects_files_by_glob(spark, seed_folder):
    puts, rejects = load_put_requests(
        spark, str(seed_folder), "named", name_filter="*.json"
    )
    assert (rows(puts), collect_sorted_rejects(rejects)) == (
        [],
        EXPECTED_FOLDER_REJECTS[:-1],
    )


def test_ledger_lists_each_file_once(spark, seed_folder, out_dir):
    ledger = seeding.load_seeds_resumably(
        spark, str(seed_folder), out_dir, seed_format="json"
    )
    files = [str(file) for file in seed_folder.rglob("*") if file.is_file()]
    assert collect_multiset(ledger.select("file_path")) == Counter(zip(files))


def test_seed_stream_loads_or_rejects_each_file_exactly_once(
    spark, seed_folder, out_dir, tmp_path
):
    job = SeedStream(spark, out_dir)
    job.watch(str(seed_folder), str(tmp_path / "progress")).awaitTermination()
    expected = [
        ("things", "last"),
        ("other", None),
        ("named", "B.JSON"),
        ("named", "d"),
    ]
    assert collect_multiset(job.result().select("table_name", "name")) == Counter(
        expected
    )
    (seed_folder / "void").touch()
    job.watch(str(seed_folder), str(tmp_path / "progress")).awaitTermination()
    assert collect_sorted_rejects(quarantine(spark, f"{out_dir}/entries")) == [
        *EXPECTED_FOLDER_REJECTS,
        ("void", None, "malformed_file"),
    ]


def test_seed_stream_reports_all_skipped_files_with_periodic_scans(
    spark, out_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    document = json.dumps({"things": [make_put_request(item_id={"S": "1"})]})
    input_dir.mkdir()
    job, scan_counts = SeedStream(spark, out_dir), []
    with mock.patch(
        "itemflow.streaming.items.passed_over_files", wraps=passed_over_files
    ) as scan_spy:
        query = job.watch(
            str(input_dir),
            str(tmp_path / "progress"),
            every="0 seconds",
            batches_per_sweep=3,
        )
        for names in (["a"], [".hidden", "b"], ["c"], ["d"], ["void"]):
            for name in names:
                (tmp_path / name).write_text("" if name == "void" else document)
                (input_dir / name).hardlink_to(tmp_path / name)
            while job.tables.version() <= len(scan_counts):
                query.processAllAvailable()
            scan_counts.append(scan_spy.call_count)
        query.processAllAvailable()
        query.stop()
    assert scan_counts == [1, 1, 1, 2, 3]
    expected_rejects = [
        (".hidden", None, "hidden_file"),
        ("void", None, "malformed_file"),
    ]
    assert (
        collect_sorted_rejects(quarantine(spark, f"{out_dir}/entries"))
        == expected_rejects
    )
    assert rows(job.result().select("file_path")) == [(str(input_dir / "d"),)]


def test_load_seeds_is_idempotent(spark, awkward_dir, tmp_path):
    seeds_path, items_path = table_paths(awkward_dir, "bulk_files", "stored_items")
    first_load = seeding.load_seeds(
        spark, seeds_path, ITEM_TABLE, f"{tmp_path}/once", items_path
    )
    second_load = seeding.load_seeds(
        spark, seeds_path, ITEM_TABLE, f"{tmp_path}/twice", f"{tmp_path}/once/items"
    )
    assert collect_multiset(second_load) == collect_multiset(first_load)
    assert_matches_sql(
        quarantine(spark, f"{tmp_path}/once/entries"), SEED_REJECTS_SQL, awkward_dir
    )


def test_resumable_load_reads_each_file_once_across_restarts(
    spark, awkward, awkward_dir, out_dir
):
    seeds_path = table_path(awkward_dir, "bulk_files")
    for num_batches in (5, 2):
        assert (
            seeding.load_seeds_resumably(
                spark, seeds_path, out_dir, num_batches, stop_after=1
            )
            is None
        )
    ledger = seeding.load_seeds_resumably(spark, seeds_path, out_dir)
    assert collect_multiset(
        seeding.load_seeds_resumably(spark, seeds_path, out_dir)
    ) == collect_multiset(ledger)

    assert_matches_sql(ledger, SEED_LEDGER_SQL, awkward_dir)
    assert_matches_sql(
        quarantine(spark, f"{out_dir}/entries"), SEED_REJECTS_SQL, awkward_dir
    )
    batch_files = rows(
        spark.read.parquet(f"{out_dir}/entries").select("batch", "file_path").distinct()
    )
    assert len(batch_files) == len(awkward["bulk_files"])
    assert {batch_id for batch_id, _ in batch_files} == {0, 1, 2, 3}
    assert (
        sum(row["surviving"] for row in collect_records(ledger))
        == spark.read.parquet(f"{out_dir}/tables").count()
    )


def test_pipeline_resumes_from_first_incomplete_stage(spark, awkward_dir, out_dir):
    seeds_path, updates_path = table_paths(awkward_dir, "bulk_files", "status_updates")
    seeding.seed_update_and_export(
        spark, seeds_path, ITEM_TABLE, updates_path, out_dir, stop_after="update"
    )
    assert not Path(out_dir, "listing").exists()
    # Simulate the partial output left by a crash during the export.
    failed_attempt_dir = Path(out_dir, "listing", "attempt=0")
    failed_attempt_dir.mkdir(parents=True)
    (failed_attempt_dir / "part-00000.txt").write_text('{"item_id": "cut')

    listing = seeding.seed_update_and_export(
        spark, seeds_path, ITEM_TABLE, updates_path, out_dir
    )
    assert_matches_sql(listing, SEEDED_LISTING_SQL, awkward_dir)
    attempt_counts = Counter(
        attempt_dir.parent.name for attempt_dir in Path(out_dir).glob("*/attempt=*")
    )
    assert attempt_counts == {
        "entries": 1,
        "loaded": 1,
        "updated": 1,
        "unmatched": 1,
        "incomplete": 1,
        "listing": 2,
    }


def test_backup_and_restore_round_trip(spark, any_dir, tmp_path):
    items_path = table_path(any_dir, "stored_items")
    backup = seeding.back_up_items(spark, items_path, "a.b", f"{tmp_path}/backup")
    restored = seeding.load_seeds(
        spark, f"{tmp_path}/backup/documents", "a.b", f"{tmp_path}/restored"
    )
    assert (
        collect_multiset(restored)
        == collect_multiset(backup.drop("document_id"))
        == collect_multiset(scan_items(spark, items_path))
    )
    assert max(collect_multiset(backup.select("document_id")).values(), default=0) <= 25
