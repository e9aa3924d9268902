"""Helpers that materialize a result in the shared folder, so it is computed once and survives executor loss."""

from pyspark.sql import DataFrame

from itemflow.sources.folders import new_scratch_path, get_shared_folder
from itemflow.sources.tables import write_table


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, preserving the partitions and the row order within them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table, giving downstream steps column pruning and accurate size statistics."""
    return write_table(df, new_scratch_path(df.sparkSession, label))
