"""Build delta-encoded responses to list requests from the table state at the time of each request.

A full snapshot per request would multiply the table size by the number of requests. Instead, the first request for
each ordering gets all items, and each later one gets only the items that changed since the previous response.
"""

from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.clock import local_stamp
from itemflow.operators.export import PAGE_SIZE, build_envelope_pages
from itemflow.operators.listing import (
    BY_KEY,
    DIRECTIONS,
    SORT_COLUMNS,
    Ordering,
    resolve_ordering_columns,
)
from itemflow.operators.routing import LIST, UPDATE
from itemflow.operators.validation import is_complete, validate_updates
from itemflow.plans.changing_order import SORT_DIRECTIONS, compute_entry_positions
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.latest import get_latest_per_key
from itemflow.plans.materialize import saved
from itemflow.plans.measures import lead_columns, last_non_null_before, running_sum
from itemflow.plans.slices import bigint_array, get_slice_size, slice_by_range
from itemflow.schemas import ITEM_COLUMNS, ITEM_SCHEMA, VALUE_COLUMNS, WRITE_ORDER

LIST_REQUEST_SCHEMA = "seq bigint, sort_column string, direction string, order_no int"
LIST_RESPONSE_SCHEMA = f"seq bigint, sort_column string, direction string, item_count bigint, list_position bigint, {ITEM_SCHEMA}"
# order_no is a 1-based index into this list; 0 means unsorted.
ORDERINGS = [
    Ordering(column, direction) for column in SORT_COLUMNS for direction in DIRECTIONS
]
_ORDER_NUMBERS = range(len(ORDERINGS) + 1)
_SINCE_COLUMNS = [f"since_{order_no}" for order_no in _ORDER_NUMBERS]
_UNTIL_COLUMNS = [f"until_{order_no}" for order_no in _ORDER_NUMBERS]


class _ResponseRange(NamedTuple):
    """The response numbers ``[first, end)`` of one ordering. Only those from ``wanted`` onward are emitted."""

    first: int
    wanted: int
    end: int


def select_list_requests(routed_requests: DataFrame) -> DataFrame:
    """Select the list requests from routed requests, as ``LIST_REQUEST_SCHEMA``."""
    list_requests = routed_requests.where(F.col("route") == LIST)
    list_requests = list_requests.withColumns(
        resolve_ordering_columns(F.col("created_at_arg"), F.col("updated_at_arg"))
    )
    orderings = F.array(*(F.lit(list(ordering)) for ordering in ORDERINGS))
    order_no = F.array_position(orderings, F.array("sort_column", "direction")).cast(
        "int"
    )
    return list_requests.select(
        "seq", "sort_column", "direction", order_no.alias("order_no")
    )


def _listed() -> Column:
    """Return a struct of the item's values, or null for an incomplete item, which listings exclude."""
    return F.when(is_complete(), F.struct(*VALUE_COLUMNS)).alias("listed")


def _build_timeline(
    list_requests: DataFrame, writes: DataFrame, is_emitted: Column
) -> tuple[DataFrame, list[_ResponseRange], int]:
    """Return a timeline of distinct list requests and writes, each ordering's response range, and the row count.

    Responses are numbered consecutively, one ordering after another. ``since_N`` is the number of the first response
    for ordering N at or after the row.
    """
    list_requests = list_requests.select(
        "seq", F.lit(True).alias("is_request"), "order_no"
    )
    writes = writes.select(*WRITE_ORDER, "item_id", _listed())
    events = saved(list_requests.distinct(), "lists").unionByName(
        writes, allowMissingColumns=True
    )
    size = events.count()
    events, last_slice = slice_by_range(
        events, "seq", get_slice_size(events.sparkSession, size)
    )
    request_counts = Counter()
    skipped_counts = Counter()
    by_slice = events.where(F.isnotnull("order_no")).groupBy("order_no", "_slice")
    for order_no, slice_no, count, skipped in by_slice.agg(
        F.count("*"), F.count_if(~is_emitted)
    ).collect():
        request_counts[order_no, slice_no] = count
        skipped_counts[order_no] += skipped

    preceding_window = (
        Window.partitionBy("_slice")
        .orderBy(*WRITE_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    response_ranges, since_columns, first = [], {}, 0
    for order_no in _ORDER_NUMBERS:
        *offsets, end = accumulate(
            (request_counts[order_no, slice_no] for slice_no in range(last_slice + 1)),
            initial=first,
        )
        index_in_slice = F.count(F.when(F.col("order_no") == order_no, 1)).over(
            preceding_window
        )
        since_columns[_SINCE_COLUMNS[order_no]] = (
            bigint_array(offsets)[F.col("_slice")] + index_in_slice
        )
        response_ranges.append(
            _ResponseRange(first, first + skipped_counts[order_no], end)
        )
        first = end
    return (
        saved(events.withColumns(since_columns).drop("_slice"), "timeline"),
        response_ranges,
        size,
    )


def _build_item_versions(
    items: DataFrame, writes: DataFrame, answers: list[_ResponseRange], write_count: int
) -> DataFrame:
    """Build one row per item version, visible to responses ``[since_N, until_N)`` of ordering N.

    ``gain_N`` is the change in listing size, and is null unless the version differs from the previous response. Values
    are set only if ``is_listed``. Items with no writes keep only their timestamps, unless they are emitted.
    """
    visibility_exprs = [
        f"since_{order_no} < until_{order_no}" for order_no in _ORDER_NUMBERS
    ]
    until_exprs = [
        f"coalesce(next.since_{i}, {bounds.end}L) AS until_{i}"
        for i, bounds in enumerate(answers)
    ]

    def with_count_deltas(df: DataFrame, previous_exprs: list[str]) -> DataFrame:
        delta_exprs = (
            f"if({visible} AND NOT listed <=> {prev}, int(isnotnull(listed)) - int(isnotnull({prev})), NULL) AS gain_{i}"
            for i, (visible, prev) in enumerate(zip(visibility_exprs, previous_exprs))
        )
        return df.selectExpr(
            "item_id",
            "listed.*",
            "isnotnull(listed) AS is_listed",
            *_SINCE_COLUMNS,
            *_UNTIL_COLUMNS,
            *delta_exprs,
        )

    first_writes = writes.groupBy("item_id").agg(
        F.struct(*(F.min(name).alias(name) for name in _SINCE_COLUMNS)).alias("next")
    )
    stored = (
        items.where(is_complete())
        .select(*ITEM_COLUMNS)
        .join(first_writes, "item_id", "left")
    )
    if not any(bounds.first == bounds.wanted < bounds.end for bounds in answers):
        non_sort_columns = (name for name in VALUE_COLUMNS if name not in SORT_COLUMNS)
        stored = stored.withColumns(
            {
                name: F.when(F.isnotnull("next"), F.col(name))
                for name in non_sort_columns
            }
        )
    since_exprs = (
        f"{bounds.first}L AS {name}" for name, bounds in zip(_SINCE_COLUMNS, answers)
    )
    stored = saved(stored, "stored-versions").withColumn(
        "listed", F.struct(*VALUE_COLUMNS)
    )
    stored = stored.selectExpr("item_id", "listed", "next", *since_exprs, *until_exprs)

    # The stored version has a null seq, so it sorts before every write.
    overwritten = stored.where(F.isnotnull("next")).select(
        "item_id", "listed", *_SINCE_COLUMNS
    )
    written = (
        KeyedLog.of(
            writes.unionByName(overwritten, allowMissingColumns=True),
            order=WRITE_ORDER,
            size=2 * write_count,
        )
        .scan(next=lead_columns(*_SINCE_COLUMNS))
        .apply(
            lambda df: df.selectExpr(
                "item_id", *WRITE_ORDER, "listed", *_SINCE_COLUMNS, *until_exprs
            )
        )
        .where(F.expr(" OR ".join(visibility_exprs)))
        .scan(
            **{
                f"were_{i}": last_non_null_before(
                    F.when(F.expr(visible), F.struct("listed"))
                )
                for i, visible in enumerate(visibility_exprs)
            }
        )
        .where(F.isnotnull("seq"))
        .rows()
    )
    written = saved(
        with_count_deltas(
            written, [f"were_{order_no}.listed" for order_no in _ORDER_NUMBERS]
        ),
        "written-versions",
    )
    return with_count_deltas(stored, ["NULL" for _ in _ORDER_NUMBERS]).unionByName(
        written
    )


def _with_item_counts(
    requests: DataFrame, versions: DataFrame, request_count: int
) -> DataFrame:
    """Add each listing's ``item_count`` and its net change, ``added``, which is null if no item changed."""
    delta_exprs = (
        f"struct(since_{order_no} AS answer_no, gain_{order_no} AS gain)"
        for order_no in _ORDER_NUMBERS
    )
    changes = versions.selectExpr(f"inline(array({', '.join(delta_exprs)}))").where(
        F.isnotnull("gain")
    )
    count_deltas = requests.join(
        changes.groupBy("answer_no").agg(F.sum("gain").alias("added")),
        "answer_no",
        "left",
    )
    by_ordering = KeyedLog.of(
        saved(count_deltas, "list-growth"), "order_no", size=request_count
    )
    return by_ordering.scan(item_count=running_sum(F.zeroifnull("added"))).rows()


def _is_emitted_sql(order_no: int, answers: list[_ResponseRange]) -> str:
    return f"gain_{order_no} IS NOT NULL AND since_{order_no} >= {answers[order_no].wanted}"


def _get_unranked_changes(
    versions: DataFrame, requests: DataFrame, answers: list[_ResponseRange], size: int
) -> DataFrame:
    """Return the changes that have no list position: rows of unsorted responses and tombstones for removed items."""
    response_no_exprs = [
        f"if({_is_emitted_sql(order_no, answers)}, since_{order_no}, NULL)"
        for order_no in _ORDER_NUMBERS
    ]
    unsorted = versions.where("is_listed").selectExpr(
        f"{response_no_exprs[0]} AS answer_no", *ITEM_COLUMNS
    )
    tombstones = versions.where("NOT is_listed").selectExpr(
        f"explode(array({', '.join(response_no_exprs)}))", *ITEM_COLUMNS
    )
    changes = unsorted.union(tombstones).where(F.isnotnull("answer_no"))
    return (
        KeyedLog.of(changes, "answer_no", ["item_id"], size)
        .join(requests, "inner")
        .rows()
    )


def _get_ranked_changes(
    versions: DataFrame, requests: DataFrame, answers: list[_ResponseRange], size: int
) -> DataFrame:
    """Return the changes that have a list position. Both directions of a timestamp column reuse the same sorts."""
    case_branches = {
        name: []
        for name in (
            "stamp",
            *(
                f"{prefix}_{suffix}"
                for prefix in ("since", "until", "shown")
                for suffix in SORT_DIRECTIONS
            ),
        )
    }
    for sort_no, column in enumerate(SORT_COLUMNS):
        value_exprs = {"stamp": column}
        for suffix, direction in zip(SORT_DIRECTIONS, DIRECTIONS):
            order_no = ORDERINGS.index(Ordering(column, direction)) + 1
            value_exprs |= {
                f"{prefix}_{suffix}": f"{prefix}_{order_no}"
                for prefix in ("since", "until")
            }
            value_exprs[f"shown_{suffix}"] = _is_emitted_sql(order_no, answers)
        for name, expr in value_exprs.items():
            case_branches[name].append(f"WHEN {sort_no} THEN {expr}")
    case_exprs = (
        f"CASE sort_no {' '.join(branches)} END AS {name}"
        for name, branches in case_branches.items()
    )
    value_exprs = (
        f"if(shown_up OR shown_down, {name}, NULL) AS {name}" for name in VALUE_COLUMNS
    )
    intervals = (
        versions.where("is_listed")
        .withColumn("sort_no", F.explode(F.lit(list(range(len(SORT_COLUMNS))))))
        .selectExpr("sort_no", *ITEM_COLUMNS, *case_exprs)
        .where("since_up < until_up OR since_down < until_down")
        .selectExpr("sort_no", "item_id", *case_branches, *value_exprs)
    )
    request_times = requests.where("order_no > 0").selectExpr(
        "answer_no AS time", "seq", "order_no", "item_count"
    )
    ranked = compute_entry_positions(
        intervals,
        request_times,
        ITEM_COLUMNS,
        [bounds.end for bounds in answers],
        len(SORT_COLUMNS) * size,
    )
    return ranked.withColumnRenamed("position", "list_position")


def build_list_responses(
    items: DataFrame,
    writes: DataFrame,
    list_requests: DataFrame,
    from_seq: int | None = None,
) -> DataFrame:
    """Build a response for each distinct request from :func:`select_list_requests`.

    Each response reflects all earlier full-row ``writes``. A listing contains the items with no null fields, and
    ``item_count`` is its size. Each item that is new or changed since the previous listing with the same ordering gets
    one row, with its ``list_position`` in the full listing if sorted. Each removed item gets a key-only tombstone row.
    A request with no changes gets one row with null item columns.
    Requests before ``from_seq`` emit no rows and serve only as the baseline for later ones. ``writes`` should be
    cheap to scan more than once.
    """
    is_emitted = F.lit(True) if from_seq is None else F.col("seq") >= from_seq
    is_list = F.isnotnull("order_no")
    timeline, response_ranges, event_count = _build_timeline(
        list_requests, writes, is_emitted
    )
    versions = _build_item_versions(
        items,
        timeline.where(~is_list).drop("order_no"),
        response_ranges,
        event_count - response_ranges[-1].end,
    )
    requests = timeline.where(is_list).select(
        "seq",
        "order_no",
        F.array(*_SINCE_COLUMNS)[F.col("order_no")].alias("answer_no"),
    )
    requests = saved(
        _with_item_counts(requests, versions, response_ranges[-1].end).where(
            is_emitted
        ),
        "list-requests",
    )

    size = versions.count()
    requests_with_changes = requests.where(F.isnotnull("added"))
    responses = requests.where(F.isnull("added"))
    for get_changes in (_get_ranked_changes, _get_unranked_changes):
        responses = responses.unionByName(
            get_changes(versions, requests_with_changes, response_ranges, size),
            allowMissingColumns=True,
        )
    sort_column, direction = (
        F.get(F.lit(list(names)), F.col("order_no") - 1) for names in zip(*ORDERINGS)
    )
    responses = responses.withColumns(
        {"sort_column": sort_column, "direction": direction}
    )
    return responses.select(
        "seq", "sort_column", "direction", "item_count", "list_position", *ITEM_COLUMNS
    )


def replay_list_requests(items: DataFrame, routed_requests: DataFrame) -> DataFrame:
    """Run :func:`build_list_responses` on routed requests, using their valid updates to stored keys as the only writes."""
    updates = validate_updates(routed_requests.where(F.col("route") == UPDATE)).valid
    updates = updates.select(
        "seq", "item_id", "status", local_stamp(F.col("ts")).alias("updated_at")
    )
    updates = KeyedLog.of(saved(updates.distinct(), "updates"))
    writes = saved(
        updates.join(
            items.select("item_id", "name", "image", "created_at"), "inner"
        ).rows(),
        "writes",
    )
    return build_list_responses(
        items,
        writes.withColumn("is_request", F.lit(True)),
        select_list_requests(routed_requests),
    )


def reconstruct_listing(
    answers: DataFrame, seq: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Rebuild a request's full listing from response deltas, as envelope pages. Unsorted listings are paged by key."""
    request = (
        answers.where(F.col("seq") == seq).select("sort_column", "direction").first()
    )
    if request is None:
        raise LookupError(f"there is no answer to a list request {seq}")
    same_order = F.col("sort_column").eqNullSafe(request[0]) & F.col(
        "direction"
    ).eqNullSafe(request[1])
    deltas = answers.where(
        same_order & (F.col("seq") <= seq) & F.col("item_id").isNotNull()
    )
    ordering = BY_KEY if request[0] is None else Ordering(*request)
    return build_envelope_pages(
        get_latest_per_key(deltas.select("seq", *ITEM_COLUMNS)).where(is_complete()),
        ordering,
        page_size,
    )
