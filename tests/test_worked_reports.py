"""Tests for the built-in reports on small datasets with hand-computed expected results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from itemflow import ITEM_COLUMNS
from itemflow.queries import history, quality, upkeep
from itemflow.reports.history import build_status_history
from itemflow.sources.tables import read_tables
from tests.awkward_data import write_data_folder
from tests.frames import (
    DEFAULT_TIMESTAMP,
    collect_multiset,
    item,
    get_physical_plan,
    written_plans,
)

START = datetime(2024, 1, 1)


def table(*items):
    return [dict(zip(ITEM_COLUMNS, row)) for row in items]


def log(*events):
    """Build status update records from (seq, item_id, status, seconds after START) tuples."""
    return [
        {
            "seq": seq,
            "item_id": key,
            "status": status,
            "ts": START + timedelta(seconds=seconds),
        }
        for seq, key, status, seconds in events
    ]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert collect_multiset(
            query(spark, write_data_folder(tmp_path, **tables))
        ) == Counter(expected)

    return assert_query_result


# Item 1 has a late update and a redelivery, item 2 has no updates, and one update references an unknown key.
TWO_ITEM_TABLES = {
    "stored_items": table(item("1", status=None, updated_at=None), item("2")),
    "status_updates": log(
        (7, "1", "fault", 5),
        (9, "1", "fault", 1.9),
        (7, "1", "fault", 5),
        (8, "01", "normal", 0),
    ),
}


def test_history_versions_follow_arrival_order_with_contiguous_ranges(expect):
    expected = [
        ("1", 0, None, None, None, 7, False),
        ("1", 1, "fault", "2024-01-01 08:00:05", 7, 9, False),
        ("1", 2, "fault", "2024-01-01 08:00:01", 9, None, True),
        ("2", 0, "normal", DEFAULT_TIMESTAMP, None, None, True),
    ]
    expect(history.item_status_history, expected, **TWO_ITEM_TABLES)


def test_history_with_hot_keys_adds_one_extra_log_scan(spark, awkward_dir, hot_keys):
    with written_plans() as plans:
        history_df = build_status_history(
            *read_tables(spark, awkward_dir, "stored_items", "status_updates")
        )
    log_scan = (
        "ReadSchema: struct<seq:bigint,item_id:string,status:string,ts:timestamp_ntz>"
    )
    assert "".join([*plans, get_physical_plan(history_df)]).count(log_scan) == 2


def test_transitions_include_null_source_status_and_self_transitions(expect):
    updates = TWO_ITEM_TABLES["status_updates"] + log(
        (10, "1", "fault", 0), (11, "1", "fault", 0), (12, "1", "Fault", 0)
    )
    expected = [
        (None, "fault", 1, 1, 1.0),
        ("fault", "fault", 3, 1, 0.75),
        ("fault", "Fault", 1, 1, 0.25),
    ]
    expect(
        history.status_transitions,
        expected,
        **{**TWO_ITEM_TABLES, "status_updates": updates},
    )


def test_null_name_group_is_distinct_from_grand_total(expect):
    stored_items = table(
        item("1", None),
        item("2", None),
        item("3", "", status=None),
        item("4", "", status="undetermined"),
    )
    expected = [
        (False, None, 2, 0, 1, 1, 0, 0.5),
        (False, "", 2, 1, 0, 0, 1, None),
        (True, None, 4, 1, 1, 1, 1, 0.5),
    ]
    expect(
        history.status_counts_by_name,
        expected,
        stored_items=stored_items,
        status_updates=TWO_ITEM_TABLES["status_updates"],
    )


def test_item_reverted_to_undetermined_is_not_counted_as_untouched(expect):
    undetermined_items = [
        item(key, status="undetermined", created_at="2023-12-x") for key in "123"
    ]
    stored_items = table(
        *undetermined_items,
        item("4", status=None, created_at="2023-13-01"),
        item("5", created_at=None),
    )
    updates = log(
        (1, "1", "normal", 0),
        (2, "2", "fault", 9),
        (3, "2", "undetermined", 0),
        (4, "4", "undetermined", 0),
    )
    expected = [("2023-12", 3, 3, 2, 1, 0, 1), ("unknown", 2, 0, 1, 0, 1, 0)]
    expect(
        history.undetermined_backlog,
        expected,
        stored_items=stored_items,
        status_updates=updates,
    )


def test_repair_quantiles_interpolate_and_skip_open_episodes(expect):
    events = [
        ("fault", 0),
        ("normal", 0),
        ("fault", 10),
        ("fault", 11),
        ("", 12.5),
        ("fault", 20),
        ("normal", 32.5),
    ]
    updates = log(*((seq, "1", *event) for seq, event in enumerate(events)))
    updates += log((8, "1", "fault", 40), (9, "2", "fault", 0))
    expected = [(None, 4, 1, 5.0, 2.5, 10.5), ("fan", 1, 1, None, None, None)]
    expect(
        history.repair_times_by_name,
        expected,
        stored_items=table(item("1", None), item("2")),
        status_updates=updates,
    )


def test_spike_detection_starts_on_day_seven_with_trailing_seven_day_baseline(expect):
    fault_counts_by_day = {0: 7, 6: 3, 7: 3, 13: 8, 14: 3, 22: 2}
    faults = [
        (str(key), "fault", 86_400 * day)
        for day, count in fault_counts_by_day.items()
        for key in range(count)
    ]
    updates = log(*((seq, *fault) for seq, fault in enumerate(faults)))
    expected = [(None, date(2024, 1, 8), 3, 10), (None, date(2024, 1, 14), 8, 6)]
    stored_items = table(*(item(str(key), None) for key in range(8)))
    expect(
        history.fault_spike_days,
        expected,
        stored_items=stored_items,
        status_updates=updates * 2,
    )


def test_column_profile_distinguishes_null_from_empty_and_counts_code_points(expect):
    stored_items = table(
        ("2", "", None, "b", "\U0001f552", "x"), ("10", None, None, "B", "～", "x")
    )
    expected = [
        ("item_id", 2, 0, 0, 2, 2, "10", 1),
        ("name", 2, 1, 1, 1, 0, "", 1),
        ("image", 2, 2, 0, 0, None, None, 0),
        ("status", 2, 0, 0, 2, 1, "B", 1),
        ("created_at", 2, 0, 0, 2, 1, "～", 1),
        ("updated_at", 2, 0, 0, 1, 1, "x", 2),
    ]
    expect(quality.item_column_profile, expected, stored_items=stored_items)


def test_status_suggestions_normalize_only_spaces_case_and_codes(expect):
    stored_items = table(
        item("1", status=" Fault "), item("2", status="\tfault"), item("3", status=None)
    )
    puts = [
        {"seq": seq, "ts": START, "item_id": None, "status": ""} for seq in (1, 1, 2)
    ]
    expected = [
        ("stored_items", " Fault ", 1, 1, "fault"),
        ("stored_items", "\tfault", 1, 1, None),
        ("item_puts", "", 2, 0, None),
        ("status_updates", "2 ", 2, 1, "normal"),
    ]
    updates = log((1, "1", "2 ", 0), (2, "1", "2 ", 0), (3, "1", "fault", 0))
    expect(
        quality.unknown_statuses,
        expected,
        stored_items=stored_items,
        item_puts=puts,
        status_updates=updates,
    )


def test_null_and_empty_string_are_distinct_versions(expect):
    records = table(
        item("1", None),
        item("1", ""),
        item("1", None),
        item("2"),
        item(None),
        item("3"),
        item("3"),
    )
    puts = [{"seq": seq, "ts": START, **record} for seq, record in enumerate(records)]
    expect(
        quality.write_violations,
        [("1", 3, 2, 2), (None, 1, 1, 1), ("3", 2, 1, 0)],
        item_puts=puts,
    )


def test_id_conflicts_match_numeric_and_string_ids_and_ignore_redeliveries(expect):
    submitted_items = [
        (1, item("1")),
        (2, item(7)),
        (3, item("7")),
        (4, item("7", "pump")),
        (5, item("7", None)),
    ]
    submitted_items += [(6, item("8")), (6, item("8"))]
    requests = [
        {"seq": seq, "ts": START, "body": json.dumps(table(row)[0])}
        for seq, row in submitted_items
    ]
    expected = [("1", True, 1, 1, 1, 1), ("7", False, 3, 2, 2, 4)]
    expect(
        quality.create_id_conflicts,
        expected,
        stored_items=table(item("1")),
        create_requests=requests,
    )


def test_stage_diff_distinguishes_null_from_empty_string(expect):
    stored_items = table(item("1", None, None), item("2"), item("3"))
    staged_items = table(item("1", "", None), item("2"), item("03"))
    expected = [
        ("1", "name", "changed", None, ""),
        ("3", "item_id", "only_stored", "3", None),
        ("03", "item_id", "only_staged", None, "03"),
    ]
    expect(
        upkeep.diff_stages,
        expected,
        stored_items=stored_items,
        staged_items=staged_items,
    )
