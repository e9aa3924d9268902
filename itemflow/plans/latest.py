"""Last-write-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: Sequence[str] = ("item_id",), order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Partial aggregation runs before the shuffle, so a hot or heavily duplicated key shuffles only
    one row per task.
    """
    value_cols = [column for column in df.columns if column not in key]
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*value_cols), sort_key).alias("_last"))
        .select(*key, "_last.*")
    )
