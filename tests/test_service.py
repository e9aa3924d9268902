"""Tests comparing the service stream, list responses and loader ledger with a sequential reference implementation."""

import json
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from itemflow import ITEM_COLUMNS
from itemflow.jobs.requests import answer_lists, read_list_answer
from itemflow.jobs.seeding import assess_loader_runs
from itemflow.operators.listing import DIRECTIONS, SORT_COLUMNS, resolve_ordering
from itemflow.operators.routing import ITEMS_PATH
from itemflow.queries.seeds import ITEM_TABLE, SEED_PUTS_SQL, SEED_REJECTS_SQL
from itemflow.queries.streams import stream_whole_service
from itemflow.sources.tables import read_table, table_path, table_paths
from itemflow.streaming.service import ServiceStream
from tests.awkward_data import write_data_folder, write_rows
from tests.compare import assert_matches_sql, connect
from tests.deliveries import StreamTestHarness, fail_after_first_write
from tests.frames import (
    collect_multiset,
    item,
    create_items_df,
    collect_records,
    rows,
    scratch_sizes,
    read_table_rows,
)
from tests.plain_json import validate_body
from tests.scans import corrupt_snapshots_without_keys

PAGE_SIZE = 40
OUTCOMES = {200: "ok", 404: "not_found", 422: "invalid", 500: "incomplete"}
ROUTES = {
    ("GET", True): "fetch",
    ("PATCH", True): "update",
    ("GET", False): "list",
    ("POST", False): "create",
}


def build_expected_listing(table, params):
    items = [table[key] for key in sorted(table) if None not in table[key].values()]
    ordering = (
        resolve_ordering(params["created_at"], params["updated_at"]) if params else None
    )
    if ordering:
        items.sort(
            key=lambda row: row[ordering.column],
            reverse=ordering.direction == "descend",
        )
    return items


def simulate_request(table, request):
    """Return the status code and response body (or None) for a request, applying any update to ``table`` in place."""
    method = request["http_method"]
    key = request["url_path"].removeprefix(ITEMS_PATH)
    if "/" in key:
        return 404, None
    if method not in (("GET", "PATCH") if key else ("GET", "POST")):
        return 405, None
    if method == "POST":
        errors, new_item = validate_body(
            request["body"], ITEM_COLUMNS, optional={"item_id"}
        )
        return (422, {"detail": errors}) if errors else (200, new_item)
    if not key:
        return 200, {"data": build_expected_listing(table, request["params"])}
    if method == "PATCH":
        errors, patch = validate_body(request["body"], ["status"])
        if errors:
            return 422, {"detail": errors}
        if key in table:
            table[key] = {
                **table[key],
                **patch,
                "updated_at": f"{request['ts'] + timedelta(hours=8):%F %T}",
            }
    if key not in table:
        return 404, None
    return (500, None) if None in table[key].values() else (200, table[key])


def deduplicate_and_sort_log(log):
    return sorted({row["seq"]: row for row in log}.values(), key=lambda row: row["seq"])


def collect_page_items(pages):
    return [
        row
        for page in collect_records(pages)
        for row in json.loads(page["value"])["data"]
    ]


class ReferenceService:
    """Replay a dataset sequentially to compute the expected responses, listings, loader ledger and final table."""

    def __init__(self, data_dir):
        self.table = {
            row["item_id"]: row for row in read_table_rows(data_dir, "stored_items")
        }
        self.responses = Counter()
        self.statuses = {}
        self.listings = {}
        self.ledger = Counter()
        self.undone = Counter()
        self._last_listings = {}
        self._last_updates = {}
        self._puts = defaultdict(dict)
        puts_sql = (
            f"{SEED_PUTS_SQL} WHERE table_name = '{ITEM_TABLE}' ORDER BY entry_no"
        )
        for path, _, _, *values in connect(data_dir).sql(puts_sql).fetchall():
            self._puts[path][values[0]] = dict(zip(ITEM_COLUMNS, values))
        file_statuses = {
            file["file_path"]: "loaded"
            for file in read_table_rows(data_dir, "bulk_files")
        }
        file_statuses |= {
            row[0]: "malformed"
            for row in connect(data_dir).sql(SEED_REJECTS_SQL).fetchall()
            if row[2] is None
        }
        run_counts = Counter()
        logs = (
            deduplicate_and_sort_log(read_table_rows(data_dir, name))
            for name in ("bulk_arrivals", "gateway_requests")
        )
        for event in sorted(
            (row for log in logs for row in log), key=lambda row: row["seq"]
        ):
            if path := event.get("file_path"):
                run_counts[path] += 1
                self.ledger[
                    event["seq"],
                    path,
                    run_counts[path],
                    file_statuses.get(path, "missing"),
                    *self._load(event),
                ] += 1
            else:
                self._answer(event)
        self.ledger.update(
            (None, path, None, "never_run", 0, 0, 0, 0)
            for path in file_statuses.keys() - run_counts
        )

    def _load(self, run):
        counts = Counter()
        for key, row in self._puts[run["file_path"]].items():
            existing = self.table.get(key)
            update_seq = self._last_updates.pop(key, None)
            counts[
                (
                    "added"
                    if existing is None
                    else "unchanged" if existing == row else "changed"
                )
            ] += 1
            if update_seq is not None and existing["status"] != row["status"]:
                counts["undone"] += 1
                overwritten_update = (
                    key,
                    update_seq,
                    existing["status"],
                    existing["updated_at"],
                    run["seq"],
                    run["file_path"],
                    row["status"],
                )
                self.undone[overwritten_update] += 1
            self.table[key] = row
        return [counts[name] for name in ("added", "changed", "unchanged", "undone")]

    def _answer(self, request):
        seq = request["seq"]
        key = request["url_path"].removeprefix(ITEMS_PATH)
        status, body = simulate_request(self.table, request)
        route = (
            "other"
            if "/" in key
            else ROUTES.get((request["http_method"], bool(key)), "bad_method")
        )
        self.statuses[seq] = status
        if route == "list":
            return self._list(seq, request["params"] or {}, body["data"])
        if route == "update" and status in (200, 500):
            self._last_updates[key] = seq
        item_fields = (
            body
            if status == 200
            else {"item_id": key if route in ("fetch", "update") else None}
        )
        outcome = OUTCOMES[status] if route in ROUTES.values() else "unrouted"
        self.responses[
            seq, route, outcome, *[None] * 4, *map(item_fields.get, ITEM_COLUMNS)
        ] += 1

    def _list(self, seq, params, listing):
        ordering = resolve_ordering(
            params.get("created_at"), params.get("updated_at")
        ) or (None, None)
        previous = self._last_listings.get(ordering, {})
        current = {row["item_id"]: row for row in listing}
        changes = [
            (ordering[0] and position, row)
            for position, row in enumerate(listing, 1)
            if previous.get(row["item_id"]) != row
        ]
        changes += [(None, {"item_id": key}) for key in previous.keys() - current]
        for position, row in changes or [(None, {})]:
            self.responses[
                seq,
                "list",
                "ok",
                *ordering,
                len(listing),
                position,
                *map(row.get, ITEM_COLUMNS),
            ] += 1
        self._last_listings[ordering], self.listings[seq] = current, listing


def check_and_drop_bodies(responses):
    """Assert that each body matches its row's item columns and return a multiset of responses without bodies.

    If the row's ``item_id`` is null, its body must contain a generated ID.
    """
    response_counts = Counter()
    for row in collect_records(responses.drop("http_status", "errors")):
        body = json.loads(row.pop("body") or "null")
        item_fields = {name: row[name] for name in ITEM_COLUMNS}
        if body and row["item_id"] is None:
            assert re.fullmatch("[0-9a-f-]{36}", body["item_id"])
            body["item_id"] = None
        assert body == (None if row["name"] is None else item_fields)
        response_counts[tuple(row.values())] += 1
    return response_counts


def test_responses_are_unaffected_by_late_data_duplicates_and_crash(
    spark, awkward, awkward_dir, out_dir, tmp_path
):
    stored = read_table(spark, awkward_dir, "stored_items")
    seeds_path = table_path(awkward_dir, "bulk_files")
    harness = StreamTestHarness(
        tmp_path, lambda: ServiceStream(spark, out_dir, stored, seeds_path, ITEM_TABLE)
    )
    late_seqs = set(random.Random(0).sample(range(300, 1200), 200))

    def get_on_time_events(cutoff_seq):
        return (
            [row for row in awkward[feed] if cutoff_seq > row["seq"] not in late_seqs]
            for feed in ServiceStream.feeds
        )

    harness.run(*get_on_time_events(600))
    with (
        fail_after_first_write(),
        pytest.raises(StreamingQueryException, match="power cut"),
    ):
        harness.run(*get_on_time_events(1000))
    job = harness.run(*map(awkward.get, ServiceStream.feeds))
    expected = ReferenceService(awkward_dir)

    assert check_and_drop_bodies(job.result()) == expected.responses
    assert any(
        row[1] == "list" and row[7] is not None and row[8] is None
        for row in expected.responses
    )
    assert dict(rows(job.result().select("seq", "http_status"))) == expected.statuses
    assert {
        row["item_id"]: row for row in collect_records(job.table.read())
    } == expected.table
    for seq in list(expected.listings)[2::25]:
        assert json.loads("".join(part for (part,) in rows(job.list_body(seq)))) == {
            "data": expected.listings[seq]
        }
    expected_rejects_sql = f"SELECT * FROM ({SEED_REJECTS_SQL}) WHERE file_path IN (SELECT file_path FROM bulk_arrivals)"
    assert_matches_sql(job.quarantine(), expected_rejects_sql, awkward_dir)


def test_service_backfill_matches_reference_with_hot_keys(spark, awkward_dir, hot_keys):
    assert (
        check_and_drop_bodies(stream_whole_service(spark, awkward_dir))
        == ReferenceService(awkward_dir).responses
    )


def write_listings_around_update(data_dir, num_items, copies=1):
    """Write a dataset with a list request per sort order before and after one update delivered ``copies`` times."""
    sort_params = [
        None,
        *({column: direction} for column in SORT_COLUMNS for direction in DIRECTIONS),
    ]
    list_requests = [
        {"http_method": "GET", "url_path": ITEMS_PATH, "params": params}
        for params in sort_params
    ]
    update = {
        "http_method": "PATCH",
        "url_path": f"{ITEMS_PATH}1",
        "body": '{"status": "fault"}',
    }
    requests = [
        {**request, "seq": seq, "ts": datetime(2024, 6, 1)}
        for seq, request in enumerate([*list_requests, update, *list_requests])
    ]
    requests += [requests[len(list_requests)]] * (copies - 1)
    stored = [dict(zip(ITEM_COLUMNS, item(str(i)))) for i in range(num_items)]
    return write_data_folder(data_dir, stored_items=stored, gateway_requests=requests)


def test_batch_materializes_table_once_for_all_sort_orders(spark, tmp_path):
    num_items, num_batches = 1000, 2
    data_dir = write_listings_around_update(tmp_path, num_items)
    with scratch_sizes() as sizes:
        responses = stream_whole_service(spark, data_dir)
    assert check_and_drop_bodies(responses) == ReferenceService(data_dir).responses
    assert sum(sizes) < 1.2 * num_items * num_batches


def test_reload_overwrites_update_and_batch_without_list_requests_prunes_buckets(
    spark, out_dir, tmp_path
):
    entry = {
        "PutRequest": {
            "Item": {name: {"S": value} for name, value in zip(ITEM_COLUMNS, item("1"))}
        }
    }
    write_rows(
        tmp_path / "seeds",
        "bulk_files",
        [{"file_path": "a", "file_text": json.dumps({ITEM_TABLE: [entry]})}],
    )
    stored = create_items_df(spark, [item(str(i), status="stored") for i in range(100)])
    job = ServiceStream(spark, out_dir, stored, str(tmp_path / "seeds"), ITEM_TABLE)
    job.prepare()
    assert corrupt_snapshots_without_keys(out_dir, {"1"}) == 7
    base_request = {
        "ts": datetime(2024, 1, 1),
        "url_path": f"{ITEMS_PATH}1",
        "body": '{"status": "fault"}',
    }
    requests = [
        {**base_request, "seq": seq, "http_method": method}
        for seq, method in enumerate(["GET", "PATCH", "GET", "GET"])
    ]
    StreamTestHarness(tmp_path, lambda: job).run(
        requests, [{"seq": seq, "file_path": "a"} for seq in (1, 3)]
    )
    assert rows(job.result().orderBy("seq").select("status")) == [
        *zip(["stored", "fault", "fault", "normal"])
    ]
    with pytest.raises(LookupError):
        job.listing(3)


def test_loader_ledger_and_overwritten_updates_match_reference(
    spark, any_dir, out_dir, request
):
    if "awkward" in any_dir:
        request.getfixturevalue("hot_keys")
    input_paths = table_paths(
        any_dir, "stored_items", "bulk_files", "bulk_arrivals", "gateway_requests"
    )
    expected = ReferenceService(any_dir)
    assert (
        collect_multiset(assess_loader_runs(spark, *input_paths, ITEM_TABLE, out_dir))
        == expected.ledger
    )
    assert (
        collect_multiset(spark.read.parquet(f"{out_dir}/undone_updates"))
        == expected.undone
    )
    assert expected.undone or "empty" in any_dir


def test_list_responses_are_deltas_between_full_listings(
    spark, any_dir, out_dir, request
):
    if "awkward" in any_dir:
        request.getfixturevalue("hot_keys")
    table = {row["item_id"]: row for row in read_table_rows(any_dir, "stored_items")}
    expected = Counter()
    last_listings = {}
    full_listings = {}
    for http_request in deduplicate_and_sort_log(
        read_table_rows(any_dir, "gateway_requests")
    ):
        listing = (simulate_request(table, http_request)[1] or {}).get("data")
        if listing is None:
            continue
        params = http_request["params"] or {}
        ordering = resolve_ordering(
            params.get("created_at"), params.get("updated_at")
        ) or (None, None)
        previous, last_listings[ordering] = last_listings.get(ordering, {}), {
            row["item_id"]: row for row in listing
        }
        changes = [
            (ordering[0] and position, *row.values())
            for position, row in enumerate(listing, 1)
            if previous.get(row["item_id"]) != row
        ]
        expected.update(
            (http_request["seq"], *ordering, len(listing), *row)
            for row in changes or [[None] * 7]
        )
        full_listings[ordering] = http_request["seq"], listing

    assert (
        collect_multiset(
            answer_lists(
                spark,
                *table_paths(any_dir, "stored_items", "gateway_requests"),
                out_dir,
            )
        )
        == expected
    )
    for seq, listing in full_listings.values():
        assert (
            collect_page_items(
                read_list_answer(spark, f"{out_dir}/answers", seq, PAGE_SIZE)
            )
            == listing
        )


def test_list_responses_materialize_table_once_without_duplicate_updates(
    spark, tmp_path, out_dir
):
    num_items = 1000
    input_paths = table_paths(
        write_listings_around_update(tmp_path, num_items, copies=num_items),
        "stored_items",
        "gateway_requests",
    )
    with scratch_sizes() as sizes:
        responses = answer_lists(spark, *input_paths, out_dir)
    assert dict(rows(responses.groupBy("seq").count())) == dict.fromkeys(
        range(5), num_items
    ) | dict.fromkeys(range(6, 11), 1)
    assert sum(sizes) < 1.2 * num_items
