"""Streaming jobs match the batch result under out-of-order delivery, redelivery, restarts and failures."""

import json
import os
import random
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from itemflow import stream_status_updates
from itemflow.queries import items, requests, streams
from itemflow.queries.seeds import SEED_REJECTS_SQL
from itemflow.schemas import STATUS_UPDATE_SCHEMA
from itemflow.sources.batches import BatchLog
from itemflow.sources.tables import read_table
from itemflow.streaming.counts import HourlyUpdatesStream, StatusTotalsStream
from itemflow.streaming.faults import FaultFollowUpStream, OpenFaultStream
from itemflow.streaming.items import PutAndUpdateStream, SeedStream, StatusUpdateStream
from itemflow.streaming.job import get_processed_seqs, deduplicate_against_log
from itemflow.streaming.requests import CreateRequestStream, UpdateRequestStream
from itemflow.streaming.sessions import SessionStream
from tests.awkward_data import write_rows
from tests.compare import assert_matches_sql
from tests.deliveries import StreamTestHarness, fail_after_first_write
from tests.frames import (
    NO_BROADCAST_CONF,
    collect_multiset,
    configured,
    create_df,
    item,
    create_items_df,
    get_physical_plan,
    rows,
    written_plans,
)
from tests.scans import corrupt_snapshots_without_keys
from tests.shuffles import FULL_PATHS_CONF, find_shuffled_scans

NOON = datetime(2024, 1, 1, 12)

TABLE_BACKED_STREAMS = {
    StatusUpdateStream: items.CURRENT_ITEMS_SQL,
    PutAndUpdateStream: streams.ITEMS_AFTER_BOTH_LOGS_SQL,
    UpdateRequestStream: streams.UPDATE_LEDGER_SQL,
    StatusTotalsStream: streams.STATUS_TOTALS_SQL,
    OpenFaultStream: streams.OPEN_FAULTS_SQL,
}
FEED_ONLY_STREAMS = {
    SeedStream: streams.SEEDED_TABLES_SQL,
    CreateRequestStream: requests.CREATED_ITEMS_SQL,
    HourlyUpdatesStream: streams.HOURLY_UPDATES_SQL,
    SessionStream: streams.SESSIONS_SQL,
    FaultFollowUpStream: streams.FAULT_FOLLOW_UPS_SQL,
}


def update(seq, status, minutes=0, item_id="1"):
    return {
        "seq": seq,
        "item_id": item_id,
        "status": status,
        "ts": NOON + timedelta(minutes=minutes),
    }


@pytest.mark.parametrize("kind", [*TABLE_BACKED_STREAMS, *FEED_ONLY_STREAMS])
def test_matches_batch_after_reordering_redelivery_and_crash(
    spark, awkward, awkward_dir, out_dir, tmp_path, hot_keys, kind
):
    table_args = (
        [read_table(spark, awkward_dir, "stored_items")]
        if kind in TABLE_BACKED_STREAMS
        else []
    )
    logs = [
        random.Random(feed).sample(awkward[feed], len(awkward[feed]))
        for feed in kind.feeds
    ]
    harness = StreamTestHarness(tmp_path, lambda: kind(spark, out_dir, *table_args))

    harness.run(*(log[0::3] for log in logs))
    with fail_after_first_write(), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        harness.run(*(log[1::3] for log in logs))
    job = harness.run(*(log[2::3] + log[:30] for log in logs))

    assert_matches_sql(
        job.result(), {**TABLE_BACKED_STREAMS, **FEED_ONLY_STREAMS}[kind], awkward_dir
    )
    if kind is UpdateRequestStream:
        assert_matches_sql(
            job.items.result(), requests.ITEMS_AFTER_UPDATE_REQUESTS_SQL, awkward_dir
        )
    if kind is SeedStream:
        assert_matches_sql(job.quarantine(), SEED_REJECTS_SQL, awkward_dir)


@pytest.mark.parametrize("kind", TABLE_BACKED_STREAMS)
def test_batch_too_large_to_broadcast_does_not_shuffle_table(
    spark, awkward, awkward_dir, tmp_path, kind
):
    stored_df = read_table(spark, awkward_dir, "stored_items")
    harness = StreamTestHarness(
        tmp_path, lambda: kind(spark, str(tmp_path / "out"), stored_df)
    )
    harness.run(*(awkward[feed][0::2] for feed in kind.feeds))
    with configured(
        spark, NO_BROADCAST_CONF | FULL_PATHS_CONF
    ), written_plans() as plans:
        harness.run(*(awkward[feed][1::2] for feed in kind.feeds))
    assert any("Bucketed: true" in plan for plan in plans)
    assert [
        scan
        for plan in plans
        for scan in find_shuffled_scans(plan)
        if re.search("/snapshots/|/stored_", scan)
    ] == []


@pytest.mark.parametrize("kind", TABLE_BACKED_STREAMS)
def test_small_batch_reads_only_matching_buckets(spark, out_dir, tmp_path, kind):
    stored_df = create_items_df(spark, [item(str(i)) for i in range(2000)])
    keys = list(map(str, range(10)))
    with configured(spark, {"spark.sql.shuffle.partitions": "40"}):
        kind(spark, out_dir, stored_df).prepare()
    assert corrupt_snapshots_without_keys(out_dir, set(keys)) >= 30
    faults = [
        {**update(seq, "fault", item_id=key), "body": '{"status": "fault"}'}
        for seq, key in enumerate(keys)
    ]
    feed_batches = ([] if feed == "item_puts" else faults for feed in kind.feeds)
    StreamTestHarness(tmp_path, lambda: kind(spark, out_dir, stored_df)).run(
        *feed_batches
    )
    change_dfs = [
        spark.read.parquet(str(changes_dir))
        for changes_dir in Path(out_dir).glob("*/changes")
    ]
    assert change_dfs and all(
        collect_multiset(df.select("item_id")) == Counter(zip(keys))
        for df in change_dfs
    )


def test_seed_document_reads_only_matching_buckets(spark, out_dir, tmp_path):
    stored_df = create_items_df(spark, [item(str(i)) for i in range(200)])
    seeded_df = stored_df.selectExpr(
        "'t' AS table_name", "*", "'m' AS file_path", "0 AS entry_no"
    )
    SeedStream(spark, out_dir).tables.start_from(seeded_df)
    assert corrupt_snapshots_without_keys(out_dir, {"1", "2"}) >= 6
    documents = (
        json.dumps({"t": [{"PutRequest": {"Item": {"item_id": {"S": key}}}}]})
        for key in "12"
    )
    files = [
        {"file_path": path, "file_text": text} for path, text in zip("az", documents)
    ]
    job = StreamTestHarness(tmp_path, lambda: SeedStream(spark, out_dir)).run(files)
    assert rows(job.tables.upserts(1).select("item_id", "file_path")) == [("2", "z")]


def test_existing_output_rejects_different_checkpoint(spark, out_dir, tmp_path):
    stored_df = create_items_df(spark, [item("1")])
    StreamTestHarness(
        tmp_path, lambda: StatusUpdateStream(spark, out_dir, stored_df)
    ).run([update(1, "fault")])
    updates_df = spark.readStream.schema(STATUS_UPDATE_SCHEMA).parquet(
        str(tmp_path / "status_updates")
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        stream_status_updates(stored_df, updates_df, out_dir, str(tmp_path / "fresh"))


def test_update_is_buffered_until_put_creates_key(spark, out_dir, tmp_path):
    harness = StreamTestHarness(
        tmp_path, lambda: PutAndUpdateStream(spark, out_dir, create_items_df(spark, []))
    )
    assert rows(harness.run([], [update(5, "fault")]).result()) == []
    job = harness.run([{"seq": 5, "ts": NOON, "item_id": "1", "name": "fan"}], [])
    assert rows(job.result()) == [
        ("1", "fan", None, "fault", None, "2024-01-01 20:00:00")
    ]


def test_status_totals_sum_to_row_count_and_drop_zero_counts(spark, out_dir, tmp_path):
    stored_df = create_items_df(spark, [item("1", status=None), item("2")])
    harness = StreamTestHarness(
        tmp_path, lambda: StatusTotalsStream(spark, out_dir, stored_df)
    )
    assert collect_multiset(harness.run([update(1, "fault")]).result()) == Counter(
        [("fault", 1, 1), ("normal", 1, 0)]
    )
    assert rows(harness.run([update(2, "normal")]).result()) == [("normal", 2, 1)]


def test_non_fault_update_shortens_open_fault_if_late_and_closes_it_if_latest(
    spark, out_dir, tmp_path
):
    harness = StreamTestHarness(
        tmp_path,
        lambda: OpenFaultStream(spark, out_dir, create_items_df(spark, [item("1")])),
    )

    def run_and_collect_open_faults(*updates):
        return rows(
            harness.run(list(updates)).result().select("since_seq", "report_count")
        )

    assert run_and_collect_open_faults(
        update(1, "fault"), update(3, "fault"), update(4, "fault")
    ) == [(1, 3)]
    assert run_and_collect_open_faults(update(2, "Fault")) == [(3, 2)]
    assert run_and_collect_open_faults(update(5, "normal")) == []


def test_late_fetches_and_faults_join_at_window_boundary(spark, out_dir, tmp_path):
    harness = StreamTestHarness(tmp_path, lambda: FaultFollowUpStream(spark, out_dir))

    def run_and_collect_first_fetches(faults, fetch_minutes):
        job = harness.run(
            faults, [update(99, None, minutes) for minutes in fetch_minutes]
        )
        return {
            seq: ts and ts.minute
            for seq, ts in rows(job.result().select("seq", "first_fetch_ts"))
        }

    assert run_and_collect_first_fetches([update(1, "fault", 0)], [16, 45]) == {1: None}
    assert run_and_collect_first_fetches([], [15]) == {1: 15}
    assert run_and_collect_first_fetches([update(2, "fault", 30)], []) == {1: 15, 2: 45}


def create_updates_df(spark, *updates):
    return create_df(spark, STATUS_UPDATE_SCHEMA, [row.values() for row in updates])


def get_scanned_partitions(df, partition_col):
    return {
        int(re.search(rf"/{partition_col}=(\d+)/", file)[1]) for file in df.inputFiles()
    }


def test_deduplication_reads_only_batches_with_matching_seq_range(spark, out_dir):
    for batch_id in range(1, 51):
        attempt_dir = Path(out_dir, f"batch={batch_id}", "attempt=1")
        write_rows(
            attempt_dir / "part-0.parquet",
            "status_updates",
            [update(10 * batch_id + offset, "fault") for offset in (0, 5)],
        )
        (attempt_dir / "_SUCCESS").touch()
    log = BatchLog(spark, out_dir, STATUS_UPDATE_SCHEMA)
    batch_df = create_updates_df(
        spark, *(update(seq, "fault") for seq in (15, 16, 303, 510))
    )
    assert get_scanned_partitions(get_processed_seqs(batch_df, log, 51), "batch") == {
        1,
        30,
    }
    reopened_log = BatchLog(spark, out_dir, STATUS_UPDATE_SCHEMA)
    with mock.patch.object(
        reopened_log, "batch", side_effect=AssertionError("the ranges are on record")
    ):
        assert sorted(
            rows(deduplicate_against_log(batch_df, reopened_log, 51).select("seq"))
        ) == [(16,), (303,), (510,)]


def test_redelivered_non_fault_update_does_not_rescan_fault_reports(spark, out_dir):
    job = OpenFaultStream(spark, out_dir, create_items_df(spark, [item("1")]))
    job.prepare()
    job.process(create_updates_df(spark, update(1, "normal"), update(2, "fault")), 1)
    job.process(
        create_updates_df(
            spark,
            update(1, "normal"),
            update(3, "fault"),
            update(4, "normal", item_id="2"),
        ),
        2,
    )
    assert get_scanned_partitions(
        job.recent_reports(job.open.matching(job.cleared.upserts(2), 2), 2), "batch"
    ) == {2}
    assert rows(job.result().select("since_seq", "report_count")) == [(2, 2)]

    def get_reports_after_late_clears(*clear_events):
        return job.recent_reports(
            job.open.matching(
                create_df(spark, "item_id string, cleared_seq long", clear_events), 3
            ),
            3,
        )

    assert (
        get_scanned_partitions(
            get_reports_after_late_clears(("1", 0), ("2", 0)), "batch"
        )
        == set()
    )
    with configured(spark, FULL_PATHS_CONF):
        rescanned_df = get_reports_after_late_clears(("1", 2), ("2", 0))
        assert re.search(
            r"reports/batch=2/.*EqualTo\(item_id,1\)", get_physical_plan(rescanned_df)
        )
        assert "reports/batch=1/" not in get_physical_plan(rescanned_df)


def test_late_event_does_not_scan_intervening_day_partitions(spark, out_dir, tmp_path):
    daily_updates = [update(day, "fault", day * 24 * 60) for day in range(6)]
    job = StreamTestHarness(tmp_path, lambda: FaultFollowUpStream(spark, out_dir)).run(
        daily_updates, []
    )
    candidates_df = job.near(
        create_updates_df(spark, daily_updates[0], daily_updates[5]), version=2
    )
    first_day = (NOON - datetime(1970, 1, 1)).days
    assert get_scanned_partitions(candidates_df, "day") == {first_day, first_day + 5}
    assert (
        rows(
            job.near(
                create_updates_df(spark, update(9, "fault", 9 * 24 * 60)), version=2
            )
        )
        == []
    )


def test_session_time_filter_is_pushed_down_to_parquet(spark, out_dir):
    job = SessionStream(spark, out_dir)
    daily_updates = [update(day, "fault", day * 24 * 60) for day in range(6)]
    job.sessions.batches_per_snapshot = 1
    job.process(create_updates_df(spark, *daily_updates), 1)
    candidates_df = job.near(
        create_updates_df(spark, daily_updates[0], daily_updates[5]), version=2
    )
    assert re.search(
        r"PushedFilters: .*Or\(And\(GreaterThanOrEqual\(last_micros,",
        get_physical_plan(candidates_df),
    )
    assert sorted(rows(candidates_df.select("first_ts"))) == [
        (daily_updates[0]["ts"],),
        (daily_updates[5]["ts"],),
    ]


def test_file_is_read_regardless_of_modification_time(spark, out_dir, tmp_path):
    harness = StreamTestHarness(
        tmp_path,
        lambda: StatusUpdateStream(spark, out_dir, create_items_df(spark, [item("1")])),
    )
    harness.run([update(1, "normal")])
    archived_path = tmp_path / "status_updates" / "archived.parquet"
    write_rows(archived_path, "status_updates", [update(2, "fault")])
    os.utime(archived_path, (NOON.timestamp(), NOON.timestamp()))
    assert rows(harness.run([]).result().select("status")) == [("fault",)]


def test_late_update_merges_two_sessions(spark, out_dir, tmp_path):
    harness = StreamTestHarness(tmp_path, lambda: SessionStream(spark, out_dir))
    assert (
        harness.run([update(1, "fault", 0), update(2, "normal", 60)]).result().count()
        == 2
    )
    merged_df = harness.run([update(3, "fault", 30)]).result()
    assert rows(merged_df) == [("1", NOON, NOON + timedelta(hours=1), 3, 2, "normal")]
