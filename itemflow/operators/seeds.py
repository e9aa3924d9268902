"""Type-tagged seed documents, the bulk format for loading and backing up whole tables.

A document maps table names to arrays of entries, and the tag ``S`` marks a string::

    {"asset-table": [{"PutRequest": {"Item": {"item_id": {"S": "7"}, "name": {"S": "fan"}}}}]}

Each document is parsed by a single task, so load parallelism depends on the number of documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.barrier import optimization_barrier
from itemflow.functions.strict_json import with_parsed_json
from itemflow.operators.validation import ValidationResult
from itemflow.plans.latest import get_latest_per_key
from itemflow.schemas import ITEM_COLUMNS, ITEM_SCHEMA

ACCEPTED = "accepted"
REJECTED = "rejected"
EMPTY = "empty"
MALFORMED_FILE = "malformed_file"
HIDDEN_FILE = "hidden_file"

# S is read as binary so that it is null for anything but a JSON string.
DOCUMENT_SCHEMA = "map<string, array<struct<PutRequest: struct<Item: map<string, struct<S: binary>>>>>>"

ENTRY_SOURCE_COLUMNS = ("file_path", "table_name", "entry_no")
ENTRY_ORDER = ("file_path", "entry_no")
ENTRY_SCHEMA = f"file_path string, table_name string, entry_no int, {ITEM_SCHEMA}, reason string, outcome string"

# Table names are arbitrary strings from the data, so all seeded tables share one directory and a composite key.
TABLE_KEY = ("table_name", "item_id")
SEEDED_ROW_SCHEMA = f"table_name string, {ITEM_SCHEMA}, file_path string, entry_no int"

# Maximum number of entries per document that a bulk write accepts.
MAX_DOCUMENT_ENTRIES = 25
SHARDS_PER_PARTITION = 8


def parse_seed_entries(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse ``(file_path, file_text)`` rows into seed entries, returning at least one row per file.

    Each entry has the ``outcome`` 'accepted' and its item columns, or 'rejected' and the first
    matching ``reason``: 'no_put', 'missing_key' or 'bad_tag'. A file that is not a valid document
    yields one rejected row with the reason its reader set in ``unread_because``, or otherwise
    'malformed_file'. A document or table without entries yields one 'empty' row. Input columns
    listed in ``passthrough_columns`` are preserved.
    """
    read_error = (
        F.col("unread_because") if "unread_because" in files.columns else F.lit(None)
    )
    tables = F.col("_tables")
    attributes = F.col("_entry.PutRequest.Item")
    is_document = tables.isNotNull() & F.forall(
        F.map_values(tables), lambda entries: entries.isNotNull()
    )
    reason = (
        F.when(~F.col("_is_document"), F.coalesce(read_error, F.lit(MALFORMED_FILE)))
        .when(F.col("entry_no").isNull(), None)
        .when(attributes.isNull(), "no_put")
        .when(attributes["item_id"]["S"].isNull(), "missing_key")
        .when(
            F.exists(
                F.map_values(attributes), lambda attribute: attribute["S"].isNull()
            ),
            "bad_tag",
        )
    )
    is_valid = F.col("reason").isNull()
    outcome = (
        F.when(~is_valid, REJECTED)
        .when(F.col("entry_no").isNull(), EMPTY)
        .otherwise(ACCEPTED)
    )
    return (
        with_parsed_json(files, "file_text", "_tables", DOCUMENT_SCHEMA)
        .withColumn("_is_document", is_document)
        .select(
            "*",
            F.explode_outer(F.when(F.col("_is_document"), tables)).alias(
                "table_name", "_entries"
            ),
        )
        .select("*", F.posexplode_outer("_entries").alias("entry_no", "_entry"))
        .withColumn("reason", optimization_barrier(reason))
        .select(
            *passthrough_columns,
            *ENTRY_SOURCE_COLUMNS,
            *(
                F.when(is_valid, attributes[column]["S"].cast("string")).alias(column)
                for column in ITEM_COLUMNS
            ),
            "reason",
            outcome.alias("outcome"),
        )
    )


def select_accepted_entries(entries: DataFrame, table: str | None = None) -> DataFrame:
    """Return the accepted put requests with their source columns, optionally filtered to one table."""
    puts = entries.where(F.col("outcome") == ACCEPTED).select(
        *ENTRY_SOURCE_COLUMNS, *ITEM_COLUMNS
    )
    return puts if table is None else puts.where(F.col("table_name") == table)


def get_seeded_items(entries: DataFrame, table: str) -> DataFrame:
    """Return the latest accepted item per key for one table, ordered by file path and then entry position."""
    return get_latest_per_key(
        select_accepted_entries(entries, table), order=ENTRY_ORDER
    ).select(*ITEM_COLUMNS)


def select_rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the files and entries that cannot be loaded, with the rejection reason."""
    return entries.where(F.col("outcome") == REJECTED).select(
        *ENTRY_SOURCE_COLUMNS, "reason"
    )


def file_outcome() -> Column:
    """Aggregate one file's entries to 'loaded', or 'malformed' if the file is not a valid document."""
    return F.when(
        F.bool_or((F.col("outcome") == REJECTED) & F.isnull("entry_no")), "malformed"
    ).otherwise("loaded")


def parse_put_requests(files: DataFrame, table: str | None = None) -> ValidationResult:
    """Flatten seed documents into puts and rejects. The puts include a ``seq`` column for ``put_items``."""
    entries = parse_seed_entries(files)
    puts = select_accepted_entries(entries, table).withColumn(
        "seq", F.struct(*ENTRY_ORDER)
    )
    return ValidationResult(puts, select_rejected_entries(entries))


def to_seed_documents(
    items: DataFrame, table: str, entries_per_document: int = MAX_DOCUMENT_ENTRIES
) -> DataFrame:
    """Serialize a table to ``(file_path, file_text)`` documents that round-trip to exactly the same rows.

    Items are hash-sharded by key and batched into documents within each shard. This needs one
    shuffle and no global sort, and the output is deterministic across task retries.
    """
    num_shards = SHARDS_PER_PARTITION * int(
        items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    row_index = F.row_number().over(Window.partitionBy("shard").orderBy("item_id")) - 1
    attributes = (
        F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("S"))).alias(name)
        for name in ITEM_COLUMNS
    )
    entry = F.struct(F.struct(F.struct(*attributes).alias("Item")).alias("PutRequest"))
    return (
        items.withColumn("shard", F.pmod(F.xxhash64("item_id"), F.lit(num_shards)))
        .withColumn("document_no", F.floor(row_index / entries_per_document))
        .groupBy("shard", "document_no")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            F.format_string("backup-%d-%d.json", "shard", "document_no").alias(
                "file_path"
            ),
            F.to_json(
                F.create_map(F.lit(table), "entries"), {"ignoreNullFields": "true"}
            ).alias("file_text"),
        )
    )
