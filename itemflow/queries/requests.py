"""Queries that route, validate and build responses for raw request logs."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs import requests
from itemflow.operators.validation import flatten_errors
from itemflow.queries import sql_parts as sql
from itemflow.queries.items import REQUESTED_ITEMS_SQL
from itemflow.schemas import ITEM_COLUMNS
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import table_path, table_paths


def route_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gateway requests to one directory per route and read them back with their route."""
    traffic_path = table_path(data_dir, "gateway_requests")
    return requests.split_gateway_traffic(
        spark, traffic_path, new_scratch_path(spark, "routes")
    )


ROUTED_REQUESTS_SQL = """
WITH routed AS (
    SELECT DISTINCT *,
           CASE WHEN url_path = '/api/v1/items/'
                THEN CASE http_method WHEN 'GET' THEN 'list' WHEN 'POST' THEN 'create' ELSE 'bad_method' END
                WHEN regexp_full_match(url_path, '/api/v1/items/[^/]+')
                THEN CASE http_method WHEN 'GET' THEN 'fetch' WHEN 'PATCH' THEN 'update' ELSE 'bad_method' END
                ELSE 'other' END AS route
    FROM gateway_requests
)
SELECT seq, ts, route, if(route IN ('fetch', 'update'), split_part(url_path, '/', 5), NULL) AS item_id,
       if(route = 'list', params.created_at, NULL) AS created_at_arg,
       if(route = 'list', params.updated_at, NULL) AS updated_at_arg,
       if(route IN ('create', 'update'), body, NULL) AS body
FROM routed
"""


def validate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each create request body and return the parsed item or all validation errors."""
    out_dir = new_scratch_path(spark, "checked-creates")
    validated = requests.check_create_requests(
        spark, table_path(data_dir, "create_requests"), out_dir
    )
    return validated.select("seq", *flatten_errors(), *ITEM_COLUMNS)


CHECKED_CREATES_SQL = f"""
SELECT seq, errors = '' AS is_valid, errors, {sql.ITEM}
FROM {sql.validate_bodies("create_requests", sql.ITEM, optional="item_id")}
"""


def validate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each update request body and return the parsed status or the validation errors."""
    out_dir = new_scratch_path(spark, "checked-updates")
    validated = requests.check_update_requests(
        spark, table_path(data_dir, "update_requests"), out_dir
    )
    return validated.select("seq", "item_id", "ts", *flatten_errors(), "status")


CHECKED_UPDATES_SQL = f"""
SELECT seq, item_id, ts, errors = '' AS is_valid, errors, status FROM {sql.validate_bodies("update_requests", "status")}
"""


def fetch_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the response to each fetch request."""
    paths = table_paths(data_dir, "stored_items", "fetch_requests")
    return requests.fetch_items(spark, *paths, new_scratch_path(spark, "fetches"))


FETCH_ANSWERS_SQL = f"SELECT seq, item_id, found, {sql.IS_COMPLETE} AS complete, {sql.VALUES} FROM ({REQUESTED_ITEMS_SQL})"


def status_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge the raw update requests, then write and return the item table."""
    paths = table_paths(data_dir, "stored_items", "update_requests")
    return requests.update_items(spark, *paths, new_scratch_path(spark, "updates"))


ITEMS_AFTER_UPDATE_REQUESTS_SQL = f"""
WITH valid AS (SELECT * FROM ({CHECKED_UPDATES_SQL}) WHERE is_valid)
SELECT * FROM {sql.apply_updates("stored_items", "valid")}
"""


def create_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the response to each valid create request."""
    return requests.create_items(
        spark,
        table_path(data_dir, "create_requests"),
        new_scratch_path(spark, "creates"),
    )


CREATED_ITEMS_SQL = f"""
SELECT DISTINCT seq, item_id AS given_id, coalesce(item_id, {sql.deterministic_id("creates")}) AS item_id, {sql.VALUES}
FROM ({CHECKED_CREATES_SQL}) WHERE is_valid
"""


def create_and_store_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the items from valid create requests, then write and return the item table."""
    paths = table_paths(data_dir, "stored_items", "create_requests")
    return requests.create_and_store_items(
        spark, *paths, new_scratch_path(spark, "stored-creates")
    )


ITEMS_AFTER_CREATES_SQL = f"""
WITH created AS ({CREATED_ITEMS_SQL})
SELECT given_id, seq AS source_seq, {sql.ITEM} FROM {sql.latest_per_key("created")}
UNION ALL
SELECT item_id, NULL, {sql.ITEM} FROM stored_items ANTI JOIN created USING (item_id)
"""


def replay_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay gateway fetch and update requests in arrival order and return their responses."""
    paths = table_paths(data_dir, "stored_items", "gateway_requests")
    return requests.replay_requests(spark, *paths, new_scratch_path(spark, "replay"))


REPLAYED_ANSWERS_SQL = f"""
WITH on_items AS (SELECT * FROM ({ROUTED_REQUESTS_SQL}) WHERE route IN ('fetch', 'update')),
decided AS (
    SELECT *, CASE WHEN route = 'update' AND errors <> '' THEN 'invalid'
                   WHEN {sql.IS_STORED} THEN 'ok' ELSE 'not_found' END AS outcome
    FROM {sql.validate_bodies("on_items", "status")}
),
carried AS (
    SELECT seq, route, item_id, outcome, last_value(status IGNORE NULLS) OVER {sql.ARRIVAL_WINDOW} AS new_status,
           last_value(if(status IS NULL, NULL, {sql.LOCAL_TIMESTAMP_TEXT}) IGNORE NULLS) OVER {sql.ARRIVAL_WINDOW} AS new_stamp
    FROM decided
)
SELECT seq, if(route = 'fetch', 'GET', 'PATCH') AS http_method, item_id, outcome,
       if(outcome = 'ok', coalesce(new_status, status), NULL) AS status,
       if(outcome = 'ok', coalesce(new_stamp, updated_at), NULL) AS updated_at
FROM carried LEFT JOIN stored_items USING (item_id)
"""


def list_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each list response as a diff against the previous one with the same sort order."""
    paths = table_paths(data_dir, "stored_items", "gateway_requests")
    return requests.answer_lists(spark, *paths, new_scratch_path(spark, "list-answers"))


def throttle_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway request's throttling decision and the caller's remaining usage plan allowance."""
    return requests.throttle_requests(
        spark,
        table_path(data_dir, "gateway_requests"),
        new_scratch_path(spark, "throttled"),
    )
