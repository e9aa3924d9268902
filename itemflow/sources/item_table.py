"""Read and write the keyed item table as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.operators.validation import is_complete
from itemflow.schemas import ITEM_COLUMNS, ITEM_SCHEMA
from itemflow.sources.buckets import save_bucketed_table
from itemflow.sources.folders import require_path_absent
from itemflow.sources.tables import read_parquet, write_table


class ConstraintError(ValueError):
    """Raised when rows cannot be written as an item table because of duplicate keys or null values."""


def scan_items(spark: SparkSession, path: str) -> DataFrame:
    """Read the full item table. Row order is not guaranteed."""
    return read_parquet(spark, path, ITEM_SCHEMA)


def check_constraints(items: DataFrame) -> None:
    """Raise :class:`ConstraintError` unless keys are unique and no item column is null."""
    duplicate_key_count, incomplete_row_count = (
        items.groupBy("item_id")
        .agg(F.count("*").alias("rows"), F.count_if(~is_complete()).alias("incomplete"))
        .agg(F.count_if(F.col("rows") > 1), F.sum("incomplete"))
        .first()
    )
    if duplicate_key_count or incomplete_row_count:
        raise ConstraintError(
            f"{duplicate_key_count} repeated keys and {incomplete_row_count} rows with a null column"
        )


def write_items(items: DataFrame, path: str) -> DataFrame:
    """Check constraints, write the items to a new table and return a DataFrame that reads it.

    All checks run before the write, so a failed check leaves no partial output. Each file holds one
    sorted key range, which lets a lookup skip the other files using their min/max statistics.
    """
    require_path_absent(items.sparkSession, path)
    check_constraints(items)
    return write_table(items.select(*ITEM_COLUMNS).orderBy("item_id"), path)


def write_bucketed_items(
    items: DataFrame, table_name: str, path: str, buckets: int
) -> DataFrame:
    """Like :func:`write_items`, but write a catalog table bucketed by key.

    Lookups, updates and puts against the returned DataFrame, or ``spark.table(table_name)``, shuffle only
    the incoming rows and never the table. This is worthwhile when many logs are applied to one large table.
    """
    require_path_absent(items.sparkSession, path)
    check_constraints(items)
    save_bucketed_table(
        items.select(*ITEM_COLUMNS), table_name, path, ["item_id"], buckets
    )
    return items.sparkSession.table(table_name)


def write_snapshot(items: DataFrame, path: str) -> DataFrame:
    """Write the result of a merge by key and return a DataFrame that reads it.

    Constraints are not checked: keys are unique by construction, and nulls allowed by bulk loads are
    preserved. Rows are sorted by key within partitions to avoid another shuffle.
    """
    return write_table(items.sortWithinPartitions("item_id"), path)
