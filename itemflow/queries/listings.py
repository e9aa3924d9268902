"""Queries for sorted item listings and their JSON exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.jobs import exports
from itemflow.operators import export, listing
from itemflow.operators.routing import LIST, route_requests
from itemflow.queries import sql_parts as sql
from itemflow.queries.items import apply_status_updates, scan_items
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import read_table, table_path, table_paths


def recently_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all items with status updates applied, most recently updated first."""
    return exports.list_recently_changed(
        spark, *table_paths(data_dir, "stored_items", "status_updates")
    )


RECENTLY_CHANGED_SQL = f"SELECT row_number() OVER ({sql.NEWEST_FIRST}) AS list_position, * FROM {sql.CURRENT_ITEMS}"


def _bidirectional_positions_sql(column: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {column} NULLS FIRST, item_id) AS ascend_position,
           row_number() OVER (ORDER BY {column} DESC NULLS LAST, item_id) AS descend_position, {sql.ITEM}
    FROM stored_items
    """


def sort_by_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by ``updated_at`` in both ascending and descending order."""
    return listing.rank_both_directions(scan_items(spark, data_dir), "updated_at")


POSITIONS_BY_UPDATED_AT_SQL = _bidirectional_positions_sql("updated_at")


def sort_by_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by ``created_at`` in both ascending and descending order."""
    return listing.rank_both_directions(scan_items(spark, data_dir), "created_at")


POSITIONS_BY_CREATED_AT_SQL = _bidirectional_positions_sql("created_at")


def list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sort order, item count, and first and last item IDs for each list request."""
    routed_df = route_requests(read_table(spark, data_dir, "gateway_requests"))
    requests_df = (
        routed_df.where(F.col("route") == LIST)
        .select("seq", "created_at_arg", "updated_at_arg")
        .distinct()
    )
    return listing.summarise_listings(scan_items(spark, data_dir), requests_df)


LISTING_SUMMARIES_SQL = f"""
WITH listed AS (SELECT * FROM stored_items WHERE {sql.IS_COMPLETE}),
times AS (UNPIVOT listed ON created_at, updated_at INTO NAME sort_column VALUE stamp),
ends AS (
    SELECT sort_column, 'ascend' AS direction, first(item_id ORDER BY stamp, item_id) AS first_item_id,
           last(item_id ORDER BY stamp, item_id) AS last_item_id
    FROM times GROUP BY sort_column
    UNION ALL
    SELECT sort_column, 'descend', first(item_id ORDER BY stamp DESC, item_id),
           last(item_id ORDER BY stamp DESC, item_id)
    FROM times GROUP BY sort_column
),
asked AS (
    SELECT DISTINCT seq, if(params.updated_at <> '', 'updated_at', 'created_at') AS deciding,
           if(params.updated_at <> '', params.updated_at, params.created_at) AS argument
    FROM gateway_requests WHERE http_method = 'GET' AND url_path = '/api/v1/items/'
),
resolved AS (
    SELECT seq, if(argument IN ('ascend', 'descend'), deciding, NULL) AS sort_column,
           if(argument IN ('ascend', 'descend'), argument, NULL) AS direction
    FROM asked
)
SELECT seq, sort_column, direction, (SELECT count(*) FROM listed) AS item_count, first_item_id, last_item_id
FROM resolved LEFT JOIN ends USING (sort_column, direction)
"""


def newest_items_per_status(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the ``count`` most recently updated items per status class, with status updates applied."""
    return listing.get_latest_per_status(apply_status_updates(spark, data_dir), count)


NEWEST_PER_STATUS_SQL = f"""
SELECT {sql.STATUS_CLASS} AS status_class,
       CAST(row_number() OVER (PARTITION BY status_class {sql.NEWEST_FIRST}) AS INTEGER) AS list_position, {sql.ITEM}
FROM {sql.CURRENT_ITEMS}
QUALIFY list_position <= 50
"""


def list_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the items with no null fields as sorted JSON Lines and read them back with line numbers."""
    return exports.list_and_export(
        spark,
        table_path(data_dir, "stored_items"),
        new_scratch_path(spark, "listing"),
        created_at=listing.ASCEND,
        updated_at=listing.DESCEND,
    )


EXPORTED_LISTING_SQL = f"""
SELECT row_number() OVER ({sql.NEWEST_FIRST}) AS list_position, {sql.ITEM} FROM stored_items WHERE {sql.IS_COMPLETE}
"""


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each item as a JSON object."""
    return export.export_json(scan_items(spark, data_dir))


ITEMS_AS_JSON_SQL = f"SELECT CAST(to_json(struct_pack({sql.ITEM})) AS VARCHAR) AS value FROM stored_items"


def export_json_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the items with no null fields, oldest first, as JSON envelopes of 100 items per page."""
    items_path = table_path(data_dir, "stored_items")
    return exports.export_envelopes(
        spark,
        items_path,
        new_scratch_path(spark, "envelopes"),
        created_at=listing.ASCEND,
    )


ENVELOPE_PAGES_SQL = f"""
WITH listed AS (
    SELECT row_number() OVER (ORDER BY created_at, item_id) AS place, * FROM stored_items WHERE {sql.IS_COMPLETE}
)
SELECT (place - 1) // 100 + 1 AS page_no, CAST(count(*) AS INTEGER) AS item_count,
       arg_min(item_id, place) AS first_item_id, arg_max(item_id, place) AS last_item_id,
       CAST(json_object('data', list(struct_pack({sql.ITEM}) ORDER BY place)) AS VARCHAR) AS value
FROM listed GROUP BY page_no
UNION ALL
SELECT 1, 0, NULL, NULL, '{{"data":[]}}' WHERE NOT EXISTS (FROM listed)
"""
