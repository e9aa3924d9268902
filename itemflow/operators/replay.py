"""Replay a request log against the item table without processing the requests sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.operators.lookup import join_lookup_table
from itemflow.operators.mutations import status_update_columns_from_struct
from itemflow.operators.routing import FETCH, UPDATE
from itemflow.operators.validation import INVALID, validate_update_bodies, is_valid
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.materialize import saved
from itemflow.plans.measures import lead_columns, last_non_null
from itemflow.schemas import ITEM_COLUMNS, VALUE_COLUMNS

OK = "ok"
NOT_FOUND = "not_found"

WAITING = "waiting"
APPLIED = "applied"


def _resolve_item_states_with_puts(
    items: DataFrame, requests: DataFrame, puts: DataFrame, row_count: int
) -> DataFrame:
    """Add to each request its item's latest put or stored row, a ``found`` flag, and the latest ``update`` since."""
    put_rows = puts.select(
        "seq", "item_id", F.struct("seq", *VALUE_COLUMNS).alias("written")
    )
    # A put has a null route, so it sorts before a request with the same seq.
    log = KeyedLog.of(
        requests.unionByName(put_rows, allowMissingColumns=True),
        order=["seq", "route"],
        size=row_count,
    )
    log = log.scan(
        put=last_non_null(F.col("written")), update=last_non_null(F.col("change"))
    )
    put, update = F.col("put"), F.col("update")
    state_columns = {
        **{
            name: F.when(put.isNull(), F.col(name)).otherwise(put[name])
            for name in VALUE_COLUMNS
        },
        "found": F.col("found") | put.isNotNull(),
        "update": F.when(put["seq"].isNull() | (update["seq"] >= put["seq"]), update),
    }
    return (
        join_lookup_table(log.where(F.col("route").isNotNull()), items)
        .rows()
        .withColumns(state_columns)
    )


def replay_item_requests(
    items: DataFrame, routed_requests: DataFrame, puts: DataFrame | None = None
) -> DataFrame:
    """Compute the response to each distinct fetch and update request as if they ran in ``seq`` order.

    ``outcome`` is 'invalid' (with ``errors``) for an update with an invalid body, otherwise 'not_found'
    or 'ok'. An 'ok' row holds the item's state just after the request: the stored row with the latest valid
    update so far applied. ``puts`` are interleaved full-row upserts, applied before requests with the same ``seq``.
    """
    is_update = F.col("route") == UPDATE

    def parse_bodies(df: DataFrame) -> DataFrame:
        return validate_update_bodies(df).select(
            "seq",
            "ts",
            "route",
            "item_id",
            F.when(is_update & ~is_valid(), F.col("errors")).alias("errors"),
            F.when(is_update & is_valid(), F.struct("seq", "status", "ts")).alias(
                "change"
            ),
        )

    requests = routed_requests.where(F.col("route").isin(FETCH, UPDATE))
    items = items.select(*ITEM_COLUMNS)
    if puts is None:
        log = KeyedLog.of(requests).apply(parse_bodies).distinct()
        states = join_lookup_table(
            log.scan(update=last_non_null(F.col("change"))), items
        ).rows()
    else:
        # Materialize to avoid reparsing the bodies: hot key detection and both parts of the log scan these rows.
        requests = saved(parse_bodies(requests).distinct(), "item-requests")
        states = _resolve_item_states_with_puts(
            items, requests, puts, requests.count() + puts.count()
        )
    outcome = (
        F.when(F.col("errors").isNotNull(), INVALID)
        .when(F.col("found"), OK)
        .otherwise(NOT_FOUND)
    )
    return states.withColumns(
        {**status_update_columns_from_struct("update"), "outcome": outcome}
    ).select(
        "seq",
        "ts",
        "route",
        "item_id",
        "outcome",
        "errors",
        *(
            F.when(F.col("outcome") == OK, F.col(column)).alias(column)
            for column in VALUE_COLUMNS
        ),
    )


def applied_updates(responses: DataFrame) -> DataFrame:
    """Select the successfully applied status updates from the output of :func:`replay_item_requests`."""
    return responses.where(
        (F.col("route") == UPDATE) & (F.col("outcome") == OK)
    ).select("seq", "item_id", "status", "ts")


def replay_logs(items: DataFrame, puts: DataFrame, updates: DataFrame) -> DataFrame:
    """Replay interleaved puts and updates, returning the final table with lineage columns.

    Puts are applied before updates with the same ``seq``. ``last_write`` is the source of the row's latest
    write. An update counts as lost if it precedes the first put of a key that is not stored, and as applied
    otherwise, even if it is later overwritten.
    """
    writes = items.unionByName(
        puts.where(F.col("item_id").isNotNull()).select("seq", *ITEM_COLUMNS),
        allowMissingColumns=True,
    )
    # Stored rows have a null seq. Wrap it in a struct so they sort before every put instead of being skipped.
    sort_key = F.struct("seq")
    last_writes = writes.groupBy("item_id").agg(
        F.max_by(F.struct("seq", *VALUE_COLUMNS), sort_key).alias("row")
    )
    insert_seqs = (
        writes.groupBy("item_id")
        .agg(F.min(sort_key)["seq"].alias("born_seq"))
        .where(F.col("born_seq").isNotNull())
    )

    precedes_insert = F.coalesce(F.col("seq") < F.col("born_seq"), F.lit(False))
    update_stats = (
        KeyedLog.of(updates)
        .distinct()
        .join(insert_seqs, "left")
        .aggregate(
            F.max_by(F.struct("seq", "status", "ts"), "seq").alias("update"),
            F.count_if(~precedes_insert).alias("applied_updates"),
            F.count_if(precedes_insert).alias("lost_updates"),
        )
    )
    update_is_latest = F.col("seq").isNull() | (F.col("update.seq") >= F.col("seq"))
    last_write = (
        F.when(F.col("update").isNotNull(), "update")
        .when(F.col("seq").isNotNull(), "put")
        .otherwise("stored")
    )
    return (
        last_writes.select("item_id", "row.*")
        .join(update_stats, "item_id", "left")
        .withColumn("update", F.when(update_is_latest, F.col("update")))
        .withColumns(status_update_columns_from_struct("update"))
        .select(
            *ITEM_COLUMNS,
            last_write.alias("last_write"),
            "applied_updates",
            "lost_updates",
        )
        .fillna(0, ["applied_updates", "lost_updates"])
    )


def retry_unmatched_updates(
    items: DataFrame, puts: DataFrame, updates: DataFrame
) -> DataFrame:
    """Re-evaluate each distinct unmatched update against puts that may have inserted its key.

    ``put_seq`` identifies the key's last put. ``verdict`` is 'waiting' if there is no put, 'stale' if that put
    came later, 'superseded' if the key has a later update, and 'applied' otherwise.
    """
    last_puts = puts.groupBy("item_id").agg(F.max("seq").alias("put_seq"))
    retry_outcome = (
        F.when(F.col("put_seq").isNull(), WAITING)
        .when(F.col("put_seq") > F.col("seq"), "stale")
        .when(F.col("next").isNotNull(), "superseded")
        .otherwise(APPLIED)
    )
    return (
        KeyedLog.of(updates)
        .join(items.select("item_id"), "left_anti")
        .distinct()
        .scan(next=lead_columns("seq"))
        .join(last_puts, "left")
        .rows()
        .select(
            "seq", "item_id", "status", "ts", "put_seq", retry_outcome.alias("verdict")
        )
    )
