"""Fill missing fields with defaults. Only nulls are filled; empty or unusual strings are left unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.clock import local_stamp
from itemflow.functions.ids import deterministic_id
from itemflow.functions.status import UNDETERMINED


def apply_defaults(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Default a null status to 'undetermined' and fill null timestamps from a single clock value."""
    timestamp = local_stamp(now)
    defaults = {
        "status": F.lit(UNDETERMINED),
        "created_at": timestamp,
        "updated_at": timestamp,
    }
    return records.withColumns(
        {column: F.coalesce(column, value) for column, value in defaults.items()}
    )


def assign_ids(records: DataFrame, namespace: str | None = None) -> DataFrame:
    """Assign a unique id to each record with a null ``item_id``.

    With a namespace, the id is derived from it and the record's ``seq``, so reruns produce the same ids.
    Without one the id is random, and the result should be written before it is used.
    """
    new_id = (
        F.uuid() if namespace is None else deterministic_id(namespace, F.col("seq"))
    )
    return records.withColumn("item_id", F.coalesce("item_id", new_id))
