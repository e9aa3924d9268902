"""Batch processing of fetch, update and create request logs.

A job parses each body once and writes all requests partitioned by ``outcome`` in the same pass. The
``requests/outcome=invalid`` partition is its quarantine: rejected requests with their bodies and errors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.export import PAGE_SIZE
from itemflow.operators.key_screen import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from itemflow.operators.list_answers import (
    LIST_RESPONSE_SCHEMA,
    replay_list_requests,
    reconstruct_listing,
)
from itemflow.operators.lookup import get_items
from itemflow.operators.mutations import apply_status_updates
from itemflow.operators.replay import replay_item_requests, applied_updates
from itemflow.operators.requests import (
    ACCEPTED,
    CREATE_NAMESPACE,
    classify_create_requests,
    classify_update_requests,
    select_created_items,
    upsert_created_items,
)
from itemflow.operators.routing import FETCH, route_requests
from itemflow.operators.throttling import (
    ADMITTED,
    BURST_LIMIT,
    MONTHLY_QUOTA,
    RATE_LIMIT,
    UsagePlan,
    throttle,
)
from itemflow.operators.validation import (
    validate_item_bodies,
    validate_update_bodies,
    is_complete,
    with_outcome,
    clear_valid_bodies,
)
from itemflow.plans.materialize import saved
from itemflow.schemas import (
    CREATE_REQUEST_SCHEMA,
    FETCH_REQUEST_SCHEMA,
    GATEWAY_REQUEST_SCHEMA,
    UPDATE_REQUEST_SCHEMA,
    VALUE_COLUMNS,
)
from itemflow.sources.folders import require_path_absent, join_path
from itemflow.sources.item_table import scan_items, write_snapshot
from itemflow.sources.json_lines import write_json_lines
from itemflow.sources.tables import read_parquet, write_table


def _write_by_outcome(requests: DataFrame, out_dir: str) -> DataFrame:
    return write_table(requests, join_path(out_dir, "requests"), split_by="outcome")


def throttle_requests(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    burst: int = BURST_LIMIT,
    rate: int = RATE_LIMIT,
    quota: int = MONTHLY_QUOTA,
) -> DataFrame:
    """Enforce the usage plan on gateway traffic: a burst limit, a rate per second and a monthly quota per caller.

    Writes the ``admitted`` requests unchanged, ready for ``split_gateway_traffic``, and the ``refused`` ones
    with their outcome. Returns each request's outcome with the caller's remaining tokens and quota.
    """
    require_path_absent(spark, out_dir)
    requests = read_parquet(spark, requests_path, GATEWAY_REQUEST_SCHEMA)
    decisions = saved(
        throttle(requests, UsagePlan(burst, rate, quota)), "judged-requests"
    )
    is_admitted = F.col("outcome") == ADMITTED
    write_table(
        decisions.where(is_admitted).select(*requests.columns),
        join_path(out_dir, "admitted"),
    )
    write_table(
        decisions.where(~is_admitted).select(*requests.columns, "outcome"),
        join_path(out_dir, "refused"),
    )
    return decisions.select(
        "seq", "caller_id", "ts", "outcome", "microtokens_left", "quota_left"
    )


def split_gateway_traffic(
    spark: SparkSession, requests_path: str, out_dir: str
) -> DataFrame:
    """Deduplicate gateway requests and write them partitioned by route.

    ``route=fetch``, ``route=update`` and ``route=create`` are the inputs to the corresponding jobs.
    Unsupported requests are written to ``route=bad_method`` and ``route=other``.
    """
    require_path_absent(spark, out_dir)
    routed = route_requests(
        read_parquet(spark, requests_path, GATEWAY_REQUEST_SCHEMA)
    ).distinct()
    return write_table(routed, out_dir, split_by="route")


def check_create_requests(
    spark: SparkSession, requests_path: str, out_dir: str
) -> DataFrame:
    """Validate a log of create requests, splitting it into valid items and rejects without deduplicating."""
    require_path_absent(spark, out_dir)
    validated = validate_item_bodies(
        read_parquet(spark, requests_path, CREATE_REQUEST_SCHEMA)
    )
    return _write_by_outcome(with_outcome(clear_valid_bodies(validated)), out_dir)


def check_update_requests(
    spark: SparkSession, requests_path: str, out_dir: str
) -> DataFrame:
    """Validate a log of update requests, splitting it into status updates and rejects without deduplicating."""
    require_path_absent(spark, out_dir)
    validated = validate_update_bodies(
        read_parquet(spark, requests_path, UPDATE_REQUEST_SCHEMA)
    )
    return _write_by_outcome(with_outcome(clear_valid_bodies(validated)), out_dir)


def fetch_items(
    spark: SparkSession, items_path: str, requests_path: str, out_dir: str
) -> DataFrame:
    """Look up every requested key and write one JSON line per request to ``answers``.

    The ``complete`` flag distinguishes items that can be served from those stored with a null column.
    """
    require_path_absent(spark, out_dir)
    results = get_items(
        scan_items(spark, items_path),
        read_parquet(spark, requests_path, FETCH_REQUEST_SCHEMA),
    )
    responses = results.select(
        "seq", "item_id", "found", is_complete().alias("complete"), *VALUE_COLUMNS
    )
    return write_json_lines(responses, join_path(out_dir, "answers"))


def update_items(
    spark: SparkSession, items_path: str, requests_path: str, out_dir: str
) -> DataFrame:
    """Validate raw status update requests and merge them into a new ``items`` snapshot.

    Valid requests for unknown keys are kept in ``requests/outcome=unmatched``.
    """
    require_path_absent(spark, out_dir)
    items = scan_items(spark, items_path)
    requests = read_parquet(spark, requests_path, UPDATE_REQUEST_SCHEMA)
    classified = _write_by_outcome(classify_update_requests(items, requests), out_dir)
    updated_items = apply_status_updates(
        items, classified.where(F.col("outcome") == ACCEPTED)
    )
    return write_snapshot(updated_items, join_path(out_dir, "items"))


def _process_create_requests(
    spark: SparkSession, requests_path: str, out_dir: str, namespace: str
) -> DataFrame:
    require_path_absent(spark, out_dir)
    requests = read_parquet(spark, requests_path, CREATE_REQUEST_SCHEMA)
    return select_created_items(
        _write_by_outcome(classify_create_requests(requests, namespace), out_dir)
    )


def create_items(
    spark: SparkSession,
    requests_path: str,
    out_dir: str,
    namespace: str = CREATE_NAMESPACE,
) -> DataFrame:
    """Write the item for each valid create request to ``answers`` as JSON Lines, without updating the item table."""
    return write_json_lines(
        _process_create_requests(spark, requests_path, out_dir, namespace),
        join_path(out_dir, "answers"),
    )


def create_and_store_items(
    spark: SparkSession,
    items_path: str,
    requests_path: str,
    out_dir: str,
    namespace: str = CREATE_NAMESPACE,
) -> DataFrame:
    """Validate create requests, assign missing ids and upsert the items into a new ``items`` snapshot."""
    merged = upsert_created_items(
        scan_items(spark, items_path),
        _process_create_requests(spark, requests_path, out_dir, namespace),
    )
    return write_snapshot(merged, join_path(out_dir, "items"))


def replay_requests(
    spark: SparkSession, items_path: str, requests_path: str, out_dir: str
) -> DataFrame:
    """Replay the gateway's fetch and update requests in arrival order.

    Writes each request's response to ``answers`` and the final table state to ``items``.
    Returns the responses.
    """
    require_path_absent(spark, out_dir)
    items = scan_items(spark, items_path)
    routed = route_requests(read_parquet(spark, requests_path, GATEWAY_REQUEST_SCHEMA))
    responses = write_table(
        replay_item_requests(items, routed).drop("name", "image", "created_at"),
        join_path(out_dir, "answers"),
    )
    write_snapshot(
        apply_status_updates(items, applied_updates(responses)),
        join_path(out_dir, "items"),
    )
    http_method = F.when(F.col("route") == FETCH, "GET").otherwise("PATCH")
    return responses.select(
        "seq",
        http_method.alias("http_method"),
        "item_id",
        "outcome",
        "status",
        "updated_at",
    )


def answer_lists(
    spark: SparkSession, items_path: str, requests_path: str, out_dir: str
) -> DataFrame:
    """Respond to each gateway list request with the full table after all preceding updates.

    Each response is written to ``answers`` as a delta from the previous response with the same ordering.
    """
    require_path_absent(spark, out_dir)
    routed = route_requests(read_parquet(spark, requests_path, GATEWAY_REQUEST_SCHEMA))
    return write_table(
        replay_list_requests(scan_items(spark, items_path), routed),
        join_path(out_dir, "answers"),
    )


def read_list_answer(
    spark: SparkSession, answers_path: str, seq: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Reconstruct one list request's full listing as JSON envelopes, using only the stored responses."""
    return reconstruct_listing(
        read_parquet(spark, answers_path, LIST_RESPONSE_SCHEMA), seq, page_size
    )


def save_key_screen(spark: SparkSession, items_path: str, out_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored keys (under three bytes per key) for ``screen_fetch_requests``."""
    require_path_absent(spark, out_dir)
    return write_table(build_bloom_filter(scan_items(spark, items_path)), out_dir)


def screen_fetch_requests(
    spark: SparkSession, screen_path: str, requests_path: str
) -> DataFrame:
    """Check which requested keys may exist, using only a saved Bloom filter."""
    requests = read_parquet(spark, requests_path, FETCH_REQUEST_SCHEMA)
    keys = requests.groupBy("item_id").agg(
        F.count_distinct("seq").alias("request_count")
    )
    return probe_bloom_filter(
        read_parquet(spark, screen_path, BLOOM_FILTER_SCHEMA), keys
    )
