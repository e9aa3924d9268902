"""Connected components by randomised contraction.

The algorithm follows Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each iteration merges every vertex into the lowest-hash vertex of its neighbourhood, which shrinks
any graph by a constant factor. A chain of n edges takes about log2(n) iterations instead of n, and
the total cost is a small multiple of the first iteration's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.materialize import saved


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_vertex(vertex: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), vertex).alias("lot"),
            F.col(vertex).alias("vertex"),
        )

    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("vertex"),
            F.least(hash_vertex("a"), hash_vertex("b")).alias("lowest"),
        )
        .groupBy("vertex")
        .agg(F.min("lowest")["vertex"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, edge_count: int) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        keyed_edges = KeyedLog.of(edges, endpoint, [other_endpoint], size=edge_count)
        edges = keyed_edges.join(
            leaders.toDF(endpoint, f"leader_{endpoint}"), "left"
        ).rows()
    return (
        edges.where(F.col("leader_a") != F.col("leader_b"))
        .select(
            F.least("leader_a", "leader_b").alias("a"),
            F.greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of edges ``(a, b)``, identifying each by its smallest vertex.

    Returns one row per vertex, with the columns ``vertex``, ``component`` and ``component_size``.
    """
    levels = []
    edges = saved(edges, "edges")
    while edge_count := edges.count():
        leaders = _select_leaders(edges, len(levels))
        levels.append((leaders, 2 * edge_count))
        edges = saved(_contract_edges(edges, leaders, edge_count), "edges")

    # Propagate roots back from the smallest graph: each vertex inherits its leader's root.
    roots = edges.toDF("vertex", "root")
    for leaders, max_vertices in reversed(levels):
        vertices_by_leader = KeyedLog.of(
            leaders, "leader", ["vertex"], size=max_vertices
        )
        joined = vertices_by_leader.join(roots.toDF("leader", "root"), "left").rows()
        roots = joined.select("vertex", F.coalesce("root", "leader").alias("root"))
        # A join with hot keys references its table twice, so materialize to avoid doubling the plan at every level.
        if vertices_by_leader.hot is not None or leaders is levels[0][0]:
            roots = saved(roots, "roots")

    components = roots.groupBy("root").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    return (
        KeyedLog.of(roots, "root", ["vertex"])
        .join(components, "inner")
        .rows()
        .drop("root")
    )
