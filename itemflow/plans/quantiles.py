"""Exact quantiles per group, without holding a group's values in memory as ``percentile`` does."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.measures import running_sum, total


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, including the null group, with a column for each named quantile.

    ``value_col`` must not contain nulls.
    Quantile ``p`` of ``n`` sorted values is interpolated linearly at position ``p * (n - 1)``.
    """
    histogram = (
        KeyedLog.of(df.select(group_col, value_col), group_col, [value_col])
        .apply(
            lambda part_df: part_df.groupBy(group_col, value_col).agg(
                F.count("*").alias("_copies")
            )
        )
        .scan(_through=running_sum(F.col("_copies")), _size=total(F.col("_copies")))
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("_size") - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return histogram.aggregate(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )
