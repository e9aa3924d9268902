"""Tests for item lookups, status updates and upserts."""

from collections import Counter
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st

from itemflow import (
    apply_status_updates,
    get_item,
    get_items,
    put_items,
    unmatched_updates,
    update_status,
)
from itemflow.operators.mutations import compact_updates
from itemflow.operators.replay import replay_logs
from itemflow.operators.stages import merge_stages
from itemflow.schemas import PUT_SCHEMA, STATUS_UPDATE_SCHEMA
from itemflow.sources.tables import read_tables
from tests.frames import (
    collect_multiset,
    create_df,
    item,
    create_items_df,
    collect_records,
    rows,
)

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
STORED_ITEMS = [item("1"), item("01", name=None, status=None), item("x")]

keys = st.sampled_from(["1", "01", "x", "new"])
timestamps = st.datetimes(datetime(2024, 3, 9), datetime(2024, 3, 11))
seqs = st.integers(-5, 12)
update_logs = st.lists(
    st.tuples(seqs, keys, st.sampled_from(["fault", "normal", ""]), timestamps),
    min_size=4,
    max_size=8,
    unique_by=lambda update: update[0],
)
put_logs = st.lists(
    st.tuples(seqs, keys), min_size=2, max_size=5, unique_by=lambda put: put[0]
)


def test_get_item_matches_key_as_exact_string(spark):
    items = create_items_df(spark, STORED_ITEMS)
    assert rows(get_item(items, "1")) == [item("1")]
    assert rows(get_item(items, "001")) == []


def test_get_items_returns_one_row_per_request(spark):
    result = get_items(
        create_items_df(spark, STORED_ITEMS),
        create_df(spark, "item_id string", [("1",), ("1",), ("2",), (None,)]),
    )
    assert collect_multiset(result.select("item_id", "found", "name")) == Counter(
        [
            ("1", True, "fan"),
            ("1", True, "fan"),
            ("2", False, None),
            (None, False, None),
        ]
    )


def test_update_status_refreshes_timestamp_for_same_status_and_never_inserts(spark):
    items = create_items_df(spark, STORED_ITEMS)
    updated_item = item("1", updated_at="2024-01-01 08:00:00")
    assert rows(update_status(items, "1", "normal", EARLY)) == [
        updated_item,
        *STORED_ITEMS[1:],
    ]
    assert rows(update_status(items, "2", "fault", EARLY)) == STORED_ITEMS


def test_highest_seq_update_sets_status_and_timestamp(spark):
    items = create_items_df(spark, STORED_ITEMS[:1])
    log = [(1, "1", "normal", LATE), (2, "1", "fault", EARLY), (3, "2", "fault", LATE)]
    updates = create_df(spark, STATUS_UPDATE_SCHEMA, log)
    assert rows(apply_status_updates(items, updates)) == [
        item("1", status="fault", updated_at="2024-01-01 08:00:00")
    ]
    assert rows(unmatched_updates(items, updates)) == log[2:]


@given(update_logs)
def test_batch_updates_match_sequential_and_compacted_updates(spark, log):
    items = create_items_df(spark, STORED_ITEMS)
    updates = create_df(spark, STATUS_UPDATE_SCHEMA, log + log[:2])
    sequential_df = items
    for _, item_id, status, ts in sorted(log):
        sequential_df = update_status(sequential_df, item_id, status, ts)
    batch_df = apply_status_updates(items, updates)
    assert (
        collect_multiset(batch_df)
        == collect_multiset(sequential_df)
        == collect_multiset(apply_status_updates(batch_df, compact_updates(updates)))
    )


def test_put_items_replaces_entire_row_and_is_idempotent(spark):
    sparse_item = ("1", None, None, None, "then", None)
    log = [
        (-2, LATE, *item("1", name="old")),
        (-1, EARLY, *sparse_item),
        (3, EARLY, *item("")),
        (4, EARLY, *item(None)),
    ]
    puts = create_df(spark, PUT_SCHEMA, log)
    upserted = put_items(create_items_df(spark, STORED_ITEMS), puts)
    assert (
        collect_multiset(upserted)
        == collect_multiset(put_items(upserted, puts))
        == Counter([sparse_item, item(""), *STORED_ITEMS[1:]])
    )


@given(put_logs, update_logs)
def test_replaying_interleaved_logs_matches_sequential_writes(spark, puts, updates):
    table = {row[0]: (row[3], "stored") for row in STORED_ITEMS}
    applied_counts, lost_counts = Counter(), Counter()
    writes = [(seq, "put", key, f"put {seq}") for seq, key in puts]
    writes += [(seq, "update", key, status) for seq, key, status, _ in updates]
    for _, operation, key, status in sorted(writes):
        if operation == "update":
            (applied_counts if key in table else lost_counts)[key] += 1
        if operation == "put" or key in table:
            table[key] = (status, operation)

    replayed = replay_logs(
        create_items_df(spark, STORED_ITEMS),
        create_df(
            spark,
            PUT_SCHEMA,
            [(seq, EARLY, *item(key, status=f"put {seq}")) for seq, key in puts],
        ),
        create_df(spark, STATUS_UPDATE_SCHEMA, updates * 2),
    )
    assert collect_multiset(
        replayed.select(
            "item_id", "status", "last_write", "applied_updates", "lost_updates"
        )
    ) == Counter(
        (key, *state, applied_counts[key], lost_counts[key])
        for key, state in table.items()
    )


def test_merge_stages_is_idempotent(spark, awkward_dir):
    stored, staged = read_tables(spark, awkward_dir, "stored_items", "staged_items")
    merged = merge_stages(stored, staged).drop("taken_from")
    remerged = merge_stages(merged, staged)
    assert collect_multiset(remerged.drop("taken_from")) == collect_multiset(merged)
    assert {row["taken_from"] for row in collect_records(remerged)} == {"stored"}
