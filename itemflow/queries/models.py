"""Forecast, prediction and ranking queries based on the item table and its update log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from itemflow.models import behaviour, fault_risk, status_chain
from itemflow.sources.tables import read_tables

_TABLE_AND_LOG = ("stored_items", "status_updates")


def long_run_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the steady-state status distribution per item name from the observed transitions."""
    return status_chain.long_run_status_mix(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


def unusual_item_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by how anomalous their status history is among items with the same name."""
    return status_chain.unusual_histories(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG)
    )


def predict_next_fault(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return the fault probability and actual outcome of each item's first update at or after the cutoff."""
    return fault_risk.predict_next_fault(
        *read_tables(spark, data_dir, *_TABLE_AND_LOG), cutoff
    )


def triage_undetermined_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank undetermined items by fault probability and include the status each first resolved to."""
    items, updates = read_tables(spark, data_dir, *_TABLE_AND_LOG)
    ranked = fault_risk.with_first_verdict(
        fault_risk.triage_undetermined(items), updates
    )
    return ranked.select("item_id", "first_verdict", "fault_chance", "review_position")


def cluster_item_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into four clusters by behaviour."""
    return behaviour.cluster_behaviour(*read_tables(spark, data_dir, *_TABLE_AND_LOG))
