"""Look up items by key. Keys use exact string matching: '1', '01' and '1 ' are three different items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.plans.keyed_log import KeyedLog
from itemflow.schemas import ITEM_COLUMNS, VALUE_COLUMNS


def get_item(items: DataFrame, item_id: str) -> DataFrame:
    """Return the item with this key, or an empty DataFrame. The filter is pushed down to the scan."""
    return items.where(F.col("item_id") == F.lit(str(item_id)))


def join_lookup_table(log: KeyedLog, lookup_table: DataFrame) -> KeyedLog:
    """Left join a log to a lookup table, adding a ``found`` flag for whether the key matched."""
    joined = log.join(lookup_table.withColumn("found", F.lit(True)), "left")
    return joined.apply(lambda df: df.withColumn("found", F.col("found").isNotNull()))


def get_items(items: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each row of ``keys``, including duplicates, with a ``found`` flag and the item's values.

    Unknown keys get null values, so one bad key cannot fail a job.
    """
    joined = join_lookup_table(
        KeyedLog.of(keys, order=["item_id"]), items.select(*ITEM_COLUMNS)
    )
    return joined.rows().select(*keys.columns, "found", *VALUE_COLUMNS)
