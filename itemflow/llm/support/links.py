"""Cluster near-duplicates by finding the connected components of verified matches."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.plans.components import connected_components
from itemflow.plans.materialize import saved


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a union-find forest where ``roots[i]`` is the smallest element connected to ``i``.

    Tasks emit this forest instead of their edges: it preserves connectivity with at most one edge per row.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def merge_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign the same ``root`` to all nodes whose current roots are connected by the edges ``(a, b)``."""
    components_df = connected_components(edges_df.where("a != b").distinct()).select(
        F.col("vertex").alias("root"), "component"
    )
    joined_df = nodes_df.join(saved(components_df, "components"), "root", "left")
    return joined_df.withColumn("root", F.coalesce("component", "root")).drop(
        "component"
    )


def label_components(nodes_df: DataFrame) -> DataFrame:
    """Add ``class_id`` (minimum ``first_id``) and ``class_size`` (sum of ``copies``), aggregated per ``root``."""
    clusters_df = nodes_df.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    return nodes_df.join(saved(clusters_df, "classes"), "root")
