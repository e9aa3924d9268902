"""Compute the writes and table changes from bulk loader runs interleaved with gateway requests.

Every run reloads its file, so a stale or repeated file overwrites data from more recent loads and updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.operators.replay import OK
from itemflow.operators.routing import UPDATE
from itemflow.operators.seeds import select_accepted_entries, file_outcome
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.latest import get_latest_per_key
from itemflow.plans.measures import lag_columns, running_sum
from itemflow.schemas import ITEM_COLUMNS, ITEM_SCHEMA, VALUE_COLUMNS, WRITE_ORDER

MISSING, NEVER_RUN = "missing", "never_run"

_BEFORE_IMAGE_TYPE = f"struct<seq: bigint, is_request: boolean, {', '.join(f'{name}: string' for name in VALUE_COLUMNS)}>"
WRITE_SCHEMA = (
    f"seq bigint, is_request boolean, {ITEM_SCHEMA}, before {_BEFORE_IMAGE_TYPE}"
)


def get_loaded_rows(
    loader_runs: DataFrame, entries: DataFrame, table: str
) -> DataFrame:
    """Return the rows upserted by each distinct ``(seq, file_path)`` run: the last entry per key in its file."""
    last_entries = get_latest_per_key(
        select_accepted_entries(entries, table), ["file_path", "item_id"], ["entry_no"]
    )
    rows_by_file = last_entries.groupBy("file_path").agg(
        F.collect_list(F.struct(*ITEM_COLUMNS)).alias("rows")
    )
    return (
        KeyedLog.of(loader_runs, "file_path")
        .join(rows_by_file, "inner")
        .rows()
        .select("seq", F.inline("rows"))
    )


def build_write_log(
    items: DataFrame, loaded_rows: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build a ``WRITE_SCHEMA`` log of loaded rows and successful updates, with full before and after images.

    ``before`` is null for a new key, and has a null ``seq`` if it is the originally stored row.
    """
    updates = responses.where((F.col("route") == UPDATE) & (F.col("outcome") == OK))
    writes = loaded_rows.select("seq", F.lit(False).alias("is_request"), *ITEM_COLUMNS)
    writes = writes.union(updates.select("seq", F.lit(True), *ITEM_COLUMNS))
    stored = items.select(
        "item_id",
        F.struct(F.lit(None), F.lit(False), *VALUE_COLUMNS)
        .cast(_BEFORE_IMAGE_TYPE)
        .alias("stored"),
    )
    log = KeyedLog.of(writes, order=WRITE_ORDER).scan(
        before=lag_columns(*WRITE_ORDER, *VALUE_COLUMNS)
    )
    return (
        log.join(stored, "left")
        .rows()
        .select(*writes.columns, F.coalesce("before", "stored").alias("before"))
    )


def roll_back_writes(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Roll back the latest writes from :func:`build_write_log`, restoring each key's earliest before image."""
    before_images = writes.groupBy("item_id").agg(
        F.min_by("before", F.struct(*WRITE_ORDER)).alias("before")
    )
    restored = (
        before_images.dropna(subset="before")
        .select("item_id", "before.*")
        .select(*ITEM_COLUMNS)
    )
    return (
        items.select(*ITEM_COLUMNS)
        .join(before_images, "item_id", "left_anti")
        .union(restored)
    )


def _load_overwrites_status() -> Column:
    return (
        ~F.col("is_request")
        & F.col("before.is_request")
        & ~F.col("status").eqNullSafe(F.col("before.status"))
    )


def find_updates_overwritten_by_loads(
    writes: DataFrame, loader_runs: DataFrame
) -> DataFrame:
    """Return each update whose status was overwritten by a load, with that load and the status it wrote."""
    overwrites = writes.where(_load_overwrites_status()).join(loader_runs, "seq")
    return overwrites.selectExpr(
        "item_id",
        "before.seq AS update_seq",
        "before.status AS status",
        "before.updated_at AS updated_at",
        "seq AS load_seq",
        "file_path",
        "status AS loaded_status",
    )


def build_run_ledger(
    writes: DataFrame, loader_runs: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each run's ``outcome`` and added, changed and unchanged key counts, plus one row per file never run."""
    is_new = F.col("before").isNull()
    is_unchanged = F.struct(*VALUE_COLUMNS).eqNullSafe(
        F.col("before").dropFields(*WRITE_ORDER)
    )
    metric_conditions = {
        "added_items": is_new,
        "changed_items": ~is_new & ~is_unchanged,
        "unchanged_items": is_unchanged,
        "undone_verdicts": _load_overwrites_status(),
    }
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in metric_conditions.items()
    )
    counts = writes.where("NOT is_request").groupBy("seq").agg(*count_exprs)
    files = entries.groupBy("file_path").agg(file_outcome().alias("outcome"))
    runs = (
        KeyedLog.of(loader_runs, "file_path")
        .scan(run_no=running_sum(F.lit(1)))
        .join(files, "left")
        .rows()
    )
    unprocessed_files = files.join(
        loader_runs.select("file_path").distinct(), "file_path", "left_anti"
    )
    return (
        runs.join(counts, "seq", "left")
        .unionByName(
            unprocessed_files.withColumn("outcome", F.lit(NEVER_RUN)),
            allowMissingColumns=True,
        )
        .fillna({"outcome": MISSING, **dict.fromkeys(metric_conditions, 0)})
        .select("seq", "file_path", "run_no", "outcome", *metric_conditions)
    )
