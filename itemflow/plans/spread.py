"""Repartitioning that lets CPU-intensive per-row work use every core."""

from pyspark.sql import DataFrame

SPLITS_PER_CORE = 4


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique key; return a large scan unchanged.

    JSON compresses so well that a single row group can take minutes to parse. A scan with
    several splits per core already has enough parallelism, so large inputs are never shuffled here.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    return (
        df
        if num_splits > SPLITS_PER_CORE * num_cores
        else df.repartition(max(num_cores, num_splits), key)
    )
