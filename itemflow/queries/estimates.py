"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs.requests import save_key_screen, screen_fetch_requests
from itemflow.reports import estimates
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import read_table, read_tables, table_path


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys updated per day and per trailing week."""
    return estimates.estimate_active_items(
        read_table(spark, data_dir, "status_updates")
    )


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: keys that account for a large share of all reads and writes."""
    return estimates.estimate_hot_items(
        read_tables(spark, data_dir, "status_updates", "item_puts", "fetch_requests")
    )


def approx_recheck_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time until an item's next update, by status."""
    return estimates.estimate_recheck_quantiles(
        read_table(spark, data_dir, "status_updates")
    )


def approx_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an approximate membership filter of the stored keys and test each requested key against it."""
    filter_path = new_scratch_path(spark, "key-screen")
    save_key_screen(spark, table_path(data_dir, "stored_items"), filter_path)
    return screen_fetch_requests(
        spark, filter_path, table_path(data_dir, "fetch_requests")
    )
