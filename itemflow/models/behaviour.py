"""Cluster items by status behaviour, such as stable, often faulty or frequently changing."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.status import FAULT, UNDETERMINED
from itemflow.plans.materialize import checkpoint_reliably, saved
from itemflow.plans.measures import lag_columns
from itemflow.reports.timeline import ARRIVAL_ORDER, get_stored_item_updates

SHARE_COLUMNS = ("fault_share", "undetermined_share", "change_share")
MIN_UPDATES = 5
MAX_ITERATIONS = 50
# Shares lie between 0 and 1, and centroids that move less than this have converged.
TOLERANCE = 1e-3
SEED = 7


def behaviour_shares(
    items: DataFrame, updates: DataFrame, min_updates: int = MIN_UPDATES
) -> DataFrame:
    """Compute the shares of fault, undetermined and status-changing updates for each item with enough updates."""
    status = F.col("status")
    update_count = F.count("*")
    return (
        get_stored_item_updates(items, updates, ARRIVAL_ORDER)
        .scan(before=lag_columns("status"))
        .aggregate(
            update_count.alias("updates"),
            (F.count_if(status == FAULT) / update_count).alias("fault_share"),
            (F.count_if(status == UNDETERMINED) / update_count).alias(
                "undetermined_share"
            ),
            F.try_divide(
                F.count_if(F.col("before.status") != status), update_count - 1
            ).alias("change_share"),
        )
        .where(F.col("updates") >= max(min_updates, 2))
        .drop("updates")
    )


def cluster_behaviour(
    items: DataFrame, updates: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return the output of :func:`behaviour_shares` with a zero-based k-means ``cluster_no``.

    The shares are simple fractions that many items have in common, so k-means runs over the distinct
    points, weighted by item count. Clusters are numbered in ascending order of fault share.
    """
    shares = saved(behaviour_shares(items, updates), "shares")
    points = checkpoint_reliably(
        shares.groupBy(*SHARE_COLUMNS)
        .agg(F.count("*").alias("items"))
        .sortWithinPartitions(*SHARE_COLUMNS)
    )
    if len(points.take(2)) < 2:
        return shares.withColumn("cluster_no", F.lit(0))

    assembler = VectorAssembler(inputCols=list(SHARE_COLUMNS), outputCol="features")
    kmeans = KMeans(
        k=num_clusters,
        weightCol="items",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=SEED,
    )
    model = kmeans.fit(assembler.transform(points))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(assembler.transform(shares)).select(
        *shares.columns, F.get(cluster_ranks, "prediction").alias("cluster_no")
    )
