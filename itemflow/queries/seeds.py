"""Queries that load, report on and export seed documents."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs import seeding
from itemflow.operators.seeds import parse_put_requests
from itemflow.queries import sql_parts as sql
from itemflow.queries.requests import ROUTED_REQUESTS_SQL
from itemflow.schemas import ITEM_COLUMNS
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.seed_files import read_seed_files
from itemflow.sources.tables import table_path, table_paths

ITEM_TABLE = "asset-table"

SEED_TABLES_SQL = f"""
WITH files AS (
    SELECT file_path,
           CASE WHEN list_filter(json_type(doc, '$.*'), lambda kind: kind <> 'ARRAY') = [] THEN doc END AS doc
    FROM {sql.with_json_document("bulk_files", "file_text")}
),
arrays AS (
    SELECT file_path, unnest(json_keys(doc)) AS table_name, unnest(json_extract(doc, '$.*')) AS entries FROM files
),
places AS (
    SELECT *, CAST(unnest(range(CAST(json_array_length(entries) AS BIGINT))) AS INTEGER) AS entry_no FROM arrays
),
entries AS (
    SELECT file_path, table_name, entry_no,
           json_extract(entries, '$[' || entry_no || '].PutRequest.Item') AS item,
           CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'no_put'
                WHEN json_type(item, '$.item_id.S') IS DISTINCT FROM 'VARCHAR' THEN 'missing_key'
                WHEN len(list_filter(json_type(item, '$.*.S'), lambda kind: kind = 'VARCHAR')) < len(json_keys(item))
                THEN 'bad_tag' END AS reason
    FROM places
),
puts AS (
    SELECT file_path, table_name, entry_no,
           {", ".join(f"json_extract_string(item, '$.{name}.S') AS {name}" for name in ITEM_COLUMNS)}
    FROM entries WHERE reason IS NULL
),
survivors AS (
    SELECT * FROM puts
    QUALIFY row_number() OVER (PARTITION BY table_name, item_id ORDER BY file_path DESC, entry_no DESC) = 1
),
loaded AS (SELECT {sql.ITEM} FROM survivors WHERE table_name = '{ITEM_TABLE}')
"""


def load_put_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid seed entry as a flat item row with its source metadata."""
    return parse_put_requests(
        read_seed_files(spark, table_path(data_dir, "bulk_files"))
    ).valid.drop("seq")


SEED_PUTS_SQL = f"{SEED_TABLES_SQL} SELECT * FROM puts"


def seed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected seed files and entries with the rejection reason."""
    return parse_put_requests(
        read_seed_files(spark, table_path(data_dir, "bulk_files"))
    ).rejects


SEED_REJECTS_SQL = f"""{SEED_TABLES_SQL}
SELECT file_path, table_name, entry_no, reason FROM entries WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, NULL, NULL, 'malformed_file' FROM files WHERE doc IS NULL
"""


def seed_load_job(
    spark: SparkSession, data_dir: str, table_name: str = ITEM_TABLE
) -> DataFrame:
    """Bulk load all seed documents and return the resulting item table."""
    seeds_path, items_path = table_paths(data_dir, "bulk_files", "stored_items")
    return seeding.load_seeds(
        spark, seeds_path, table_name, new_scratch_path(spark, "seed-load"), items_path
    )


ITEMS_AFTER_SEEDS_SQL = f"""{SEED_TABLES_SQL}
SELECT * FROM loaded UNION ALL SELECT {sql.ITEM} FROM stored_items ANTI JOIN loaded USING (item_id)
"""


def seed_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a bulk load of all tables, then return its per-file audit log."""
    seeds_path = table_path(data_dir, "bulk_files")
    out_dir = new_scratch_path(spark, "seed-resume")
    seeding.load_seeds_resumably(spark, seeds_path, out_dir, stop_after=1)
    return seeding.load_seeds_resumably(spark, seeds_path, out_dir)


SEED_LEDGER_SQL = f"""{SEED_TABLES_SQL}
SELECT file_path, if(doc IS NULL, 'malformed', 'loaded') AS outcome,
       (SELECT count(*) FROM puts p WHERE p.file_path = f.file_path) AS accepted,
       (SELECT count(reason) FROM entries e WHERE e.file_path = f.file_path) AS rejected,
       (SELECT count(*) FROM survivors s WHERE s.file_path = f.file_path) AS surviving
FROM files f
"""


def seed_update_and_export(
    spark: SparkSession, data_dir: str, table_name: str = ITEM_TABLE
) -> DataFrame:
    """Seed a table, apply updates and export a listing, stopping and resuming after the load step."""
    seeds_path, updates_path = table_paths(data_dir, "bulk_files", "status_updates")
    out_dir = new_scratch_path(spark, "life-cycle")
    seeding.seed_update_and_export(
        spark, seeds_path, table_name, updates_path, out_dir, stop_after="load"
    )
    return seeding.seed_update_and_export(
        spark, seeds_path, table_name, updates_path, out_dir
    )


SEEDED_LISTING_SQL = f"""{SEED_TABLES_SQL}
SELECT row_number() OVER ({sql.NEWEST_FIRST}) AS list_position, *
FROM {sql.apply_updates("loaded", "status_updates")} WHERE {sql.IS_COMPLETE}
"""


def backup_as_seed_documents(
    spark: SparkSession, data_dir: str, table_name: str = ITEM_TABLE
) -> DataFrame:
    """Back up the item table as seed documents and read each item back with its source document."""
    return seeding.back_up_items(
        spark,
        table_path(data_dir, "stored_items"),
        table_name,
        new_scratch_path(spark, "backup"),
    )


def load_impact_job(
    spark: SparkSession, data_dir: str, table_name: str = ITEM_TABLE
) -> DataFrame:
    """Report inserts, changes and overwritten status updates per bulk load, plus files never processed."""
    paths = table_paths(
        data_dir, "stored_items", "bulk_files", "bulk_arrivals", "gateway_requests"
    )
    return seeding.assess_loader_runs(
        spark, *paths, table_name, new_scratch_path(spark, "load-impact")
    )


ITEM_VERSIONS_SQL = f"""{SEED_TABLES_SQL},
routed AS ({ROUTED_REQUESTS_SQL}),
runs AS (SELECT DISTINCT seq, file_path FROM bulk_arrivals),
on_items AS (
    SELECT seq, ts, route, item_id, route = 'update' AND errors <> '' AS is_invalid, status AS new_status
    FROM {sql.validate_bodies("(FROM routed WHERE route IN ('fetch', 'update'))", "status")}
),
whole_rows AS (
    SELECT -9223372036854775808 AS seq, {sql.ITEM} FROM stored_items UNION ALL
    SELECT seq, {sql.ITEM} FROM runs JOIN puts USING (file_path) WHERE table_name = '{ITEM_TABLE}'
    QUALIFY row_number() OVER (PARTITION BY seq, item_id ORDER BY entry_no DESC) = 1
),
writes AS (
    SELECT seq, false AS is_request, {sql.ITEM} FROM whole_rows UNION ALL
    SELECT seq, true, item_id, name, image, new_status, created_at, {sql.LOCAL_TIMESTAMP_TEXT}
    FROM on_items ASOF JOIN whole_rows USING (item_id, seq) WHERE new_status IS NOT NULL
),
versions AS (
    SELECT *, lag(writes) OVER by_key AS old, lead(seq) OVER by_key AS next_seq FROM writes
    WINDOW by_key AS (PARTITION BY item_id ORDER BY seq, is_request)
)
"""

LOADER_LEDGER_SQL = f"""{ITEM_VERSIONS_SQL},
effects AS (
    SELECT seq, old.seq IS NULL AS is_new, old.is_request AND status IS DISTINCT FROM old.status AS undoes,
           [{sql.VALUES}] IS DISTINCT FROM [old.name, old.image, old.status, old.created_at, old.updated_at] AS differs
    FROM versions WHERE NOT is_request
)
SELECT seq, file_path, if(seq IS NULL, NULL, row_number() OVER (PARTITION BY file_path ORDER BY seq)) AS run_no,
       CASE WHEN seq IS NULL THEN 'never_run' ELSE coalesce(kind, 'missing') END AS outcome,
       count(*) FILTER (is_new) AS added_items, count(*) FILTER (differs AND NOT is_new) AS changed_items,
       count(*) FILTER (NOT differs AND NOT is_new) AS unchanged_items, count(*) FILTER (undoes) AS undone_verdicts
FROM runs FULL JOIN (SELECT file_path, if(doc IS NULL, 'malformed', 'loaded') AS kind FROM files) USING (file_path)
LEFT JOIN effects USING (seq)
GROUP BY seq, file_path, kind
"""
