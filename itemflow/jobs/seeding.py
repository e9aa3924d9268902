"""Jobs that bulk-load tables from seed documents and write backups in the same format."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.jobs.exports import export_listing, read_listing
from itemflow.operators.listing import NEWEST_FIRST
from itemflow.operators.loader_runs import (
    get_loaded_rows,
    build_run_ledger,
    build_write_log,
    find_updates_overwritten_by_loads,
)
from itemflow.operators.mutations import (
    apply_status_updates,
    put_items,
    unmatched_updates,
)
from itemflow.operators.replay import replay_item_requests
from itemflow.operators.routing import UPDATE, route_requests
from itemflow.operators.seeds import (
    ACCEPTED,
    ENTRY_ORDER,
    ENTRY_SCHEMA,
    REJECTED,
    SEEDED_ROW_SCHEMA,
    TABLE_KEY,
    select_accepted_entries,
    to_seed_documents,
    file_outcome,
    parse_seed_entries,
    get_seeded_items,
)
from itemflow.operators.validation import project_items
from itemflow.plans.latest import get_latest_per_key
from itemflow.plans.materialize import saved
from itemflow.schemas import (
    GATEWAY_REQUEST_SCHEMA,
    ITEM_COLUMNS,
    ITEM_SCHEMA,
    SEED_ARRIVAL_SCHEMA,
    STATUS_UPDATE_SCHEMA,
)
from itemflow.sources.batches import BatchLog
from itemflow.sources.folders import require_path_absent, join_path, write_once
from itemflow.sources.item_table import scan_items, write_snapshot
from itemflow.sources.seed_files import read_seed_files
from itemflow.sources.tables import read_parquet, write_table

LOAD_AUDIT_SCHEMA = "file_path string, outcome string, accepted bigint, rejected bigint, surviving bigint"
LIFE_CYCLE_STAGES = ("load", "update", "export")
PATHS_SAMPLED_PER_BATCH = 100


def load_seeds(
    spark: SparkSession,
    seeds_path: str,
    table_name: str,
    out_dir: str,
    items_path: str | None = None,
    seed_format: str = "parquet",
) -> DataFrame:
    """Bulk-load one table from seed documents, upserting into an existing table or starting from scratch.

    The last entry per key, ordered by file path and then position, is upserted as a full row.
    Writes ``items`` and ``entries``, with rejects quarantined in ``entries/outcome=rejected``.
    """
    require_path_absent(spark, out_dir)
    files = read_seed_files(spark, seeds_path, seed_format)
    entries = write_table(
        parse_seed_entries(files), join_path(out_dir, "entries"), split_by="outcome"
    )
    if items_path is None:
        items = get_seeded_items(entries, table_name)
    else:
        items = put_items(
            scan_items(spark, items_path),
            select_accepted_entries(entries, table_name),
            ENTRY_ORDER,
        )
    return write_snapshot(items, join_path(out_dir, "items"))


def _build_file_audit(entries: DataFrame, latest_entries: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    return (
        entries.select("file_path", "outcome", "entry_no")
        .unionByName(
            latest_entries.select("file_path", F.lit(True).alias("survives")),
            allowMissingColumns=True,
        )
        .groupBy("file_path")
        .agg(
            file_outcome().alias("outcome"),
            F.count_if(outcome == ACCEPTED).alias("accepted"),
            F.count_if((outcome == REJECTED) & F.isnotnull("entry_no")).alias(
                "rejected"
            ),
            F.count("survives").alias("surviving"),
        )
    )


def _path_range_filters(files: DataFrame, num_batches: int) -> list[Column]:
    """Build pushdown-friendly path range filters that split files into at most ``num_batches`` of similar size."""
    sample = (
        files.select("file_path")
        .orderBy(F.xxhash64("file_path"))
        .take(PATHS_SAMPLED_PER_BATCH * num_batches)
    )
    paths = sorted(path for (path,) in sample)
    boundaries = (
        sorted({paths[len(paths) * i // num_batches] for i in range(num_batches)})
        if paths
        else []
    )
    start_filters = [
        F.col("file_path") >= start if i else F.lit(True)
        for i, start in enumerate(boundaries)
    ]
    return [
        start_filter & ~next_filter
        for start_filter, next_filter in pairwise([*start_filters, F.lit(False)])
    ]


def load_seeds_resumably(
    spark: SparkSession,
    seeds_path: str,
    out_dir: str,
    instalments: int = 2,
    stop_after: int | None = None,
    seed_format: str = "parquet",
) -> DataFrame | None:
    """Bulk-load every table named in the seed documents, resuming where an earlier run stopped.

    Files not yet in ``entries`` are parsed in up to ``instalments`` batches, each appended in a single
    write. A file is therefore either fully committed, including its rejects, or unprocessed, and a crash
    loses at most one batch. With ``stop_after``, the run stops after that many batches and returns None.
    Otherwise it writes ``tables`` (one row per table name and key) and ``ledger`` (one row per file), and
    returns the ledger. Both get a new ``batch=N`` partition whenever a later run finds new files.
    """
    entry_log = BatchLog(
        spark, join_path(out_dir, "entries"), ENTRY_SCHEMA, split_by="outcome"
    )
    processed_files = entry_log.read().select("file_path").distinct()
    pending_files = read_seed_files(spark, seeds_path, seed_format).join(
        processed_files, "file_path", "left_anti"
    )
    for batch_filter in _path_range_filters(pending_files, instalments)[:stop_after]:
        entry_log.write(
            entry_log.last_number() + 1,
            parse_seed_entries(pending_files.where(batch_filter)),
        )
    if stop_after is not None:
        return None

    entries = entry_log.read()
    version = entry_log.last_number() + 1
    latest_entries = get_latest_per_key(
        select_accepted_entries(entries), TABLE_KEY, ENTRY_ORDER
    ).sortWithinPartitions(*TABLE_KEY)
    tables = BatchLog(spark, join_path(out_dir, "tables"), SEEDED_ROW_SCHEMA).append(
        version, latest_entries
    )
    return BatchLog(spark, join_path(out_dir, "ledger"), LOAD_AUDIT_SCHEMA).append(
        version, _build_file_audit(entries, tables)
    )


def seed_update_and_export(
    spark: SparkSession,
    seeds_path: str,
    table_name: str,
    updates_path: str,
    out_dir: str,
    stop_after: str = "export",
    seed_format: str = "parquet",
) -> DataFrame:
    """Load a table from seed documents, apply the update log and export the items, most recently updated first.

    The 'load' stage writes ``entries``, with rejects quarantined in ``outcome=rejected``, and ``loaded``.
    'update' writes ``updated`` and saves updates for unknown keys to ``unmatched``. 'export' quarantines
    items with a null column in ``incomplete`` and writes ``listing``. Rerunning with the same ``out_dir``
    after a crash or an early ``stop_after`` skips completed outputs. Returns the result of the last
    requested stage.
    """
    if stop_after not in LIFE_CYCLE_STAGES:
        raise ValueError(
            f"stop_after must be one of {LIFE_CYCLE_STAGES}, not {stop_after!r}"
        )

    def materialize(
        name: str,
        schema: str,
        compute: Callable[[], DataFrame],
        partition_by: str | None = None,
    ) -> DataFrame:
        def write(path: str) -> None:
            compute().write.parquet(path, partitionBy=partition_by)

        return read_parquet(
            spark, write_once(spark, join_path(out_dir, name), write), schema
        )

    entries = materialize(
        "entries",
        ENTRY_SCHEMA,
        lambda: parse_seed_entries(read_seed_files(spark, seeds_path, seed_format)),
        "outcome",
    )
    loaded_items = materialize(
        "loaded", ITEM_SCHEMA, lambda: get_seeded_items(entries, table_name)
    )
    if stop_after == "load":
        return loaded_items

    updates = read_parquet(spark, updates_path, STATUS_UPDATE_SCHEMA)
    updated_items = materialize(
        "updated", ITEM_SCHEMA, lambda: apply_status_updates(loaded_items, updates)
    )
    materialize(
        "unmatched",
        STATUS_UPDATE_SCHEMA,
        lambda: unmatched_updates(loaded_items, updates),
    )
    if stop_after == "update":
        return updated_items

    complete_items, incomplete_items = project_items(updated_items)
    materialize("incomplete", ITEM_SCHEMA, lambda: incomplete_items)
    listing_path = write_once(
        spark,
        join_path(out_dir, "listing"),
        partial(export_listing, complete_items, NEWEST_FIRST),
    )
    return read_listing(spark, listing_path)


def assess_loader_runs(
    spark: SparkSession,
    items_path: str,
    seeds_path: str,
    arrivals_path: str,
    requests_path: str,
    table_name: str,
    out_dir: str,
    seed_format: str = "parquet",
) -> DataFrame:
    """Audit every bulk loader run, including reruns, by replaying the runs interleaved with gateway updates.

    Writes and returns ``ledger``, which reports the items each run added, changed or left unchanged, the verdicts
    it overwrote, and the files that were never loaded. ``undone_updates`` pairs each overwritten verdict with the run
    that overwrote it, so it can be reapplied. Rejects are quarantined in ``entries/outcome=rejected``.
    """
    require_path_absent(spark, out_dir)
    items = scan_items(spark, items_path)
    files = read_seed_files(spark, seeds_path, seed_format)
    entries = write_table(
        parse_seed_entries(files), join_path(out_dir, "entries"), split_by="outcome"
    )
    runs = saved(
        read_parquet(spark, arrivals_path, SEED_ARRIVAL_SCHEMA).drop("ts").distinct(),
        "runs",
    )
    loaded_rows = saved(get_loaded_rows(runs, entries, table_name), "loads")
    updates = route_requests(
        read_parquet(spark, requests_path, GATEWAY_REQUEST_SCHEMA)
    ).where(F.col("route") == UPDATE)
    responses = saved(replay_item_requests(items, updates, loaded_rows), "answers")
    loader_writes = saved(
        build_write_log(items, loaded_rows, responses).where("NOT is_request"), "writes"
    )
    write_table(
        find_updates_overwritten_by_loads(loader_writes, runs),
        join_path(out_dir, "undone_updates"),
    )
    return write_table(
        build_run_ledger(loader_writes, runs, entries), join_path(out_dir, "ledger")
    )


def back_up_items(
    spark: SparkSession, items_path: str, table_name: str, out_dir: str
) -> DataFrame:
    """Back up the table as seed documents that ``load_seeds`` can restore.

    Documents are stored as rows in ``documents``, since one file per 25 items would create too many small
    files. Returns the items parsed from the backup; evaluating that result fails if any entry is rejected.
    """
    require_path_absent(spark, out_dir)
    items = scan_items(spark, items_path)
    documents = write_table(
        to_seed_documents(items, table_name), join_path(out_dir, "documents")
    )
    load_error = F.raise_error(
        F.concat_ws(": ", F.lit("the backup does not load"), "file_path", "reason")
    )
    return (
        parse_seed_entries(documents)
        .where(F.when(F.col("outcome") == ACCEPTED, True).otherwise(load_error))
        .select(F.col("file_path").alias("document_id"), *ITEM_COLUMNS)
    )
