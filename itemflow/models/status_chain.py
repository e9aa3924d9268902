"""Model the items that share a name as a Markov chain over the four status classes.

A transition is a pair of consecutive updates of one item. The counts of the 16 transition kinds are stored
in an array in row-major order: source class, then target class.
"""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.status import STATUS_CLASSES, status_code
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.materialize import saved
from itemflow.plans.measures import lag_columns
from itemflow.plans.positions import with_position
from itemflow.reports.timeline import ARRIVAL_ORDER, get_stored_item_updates

NUM_CLASSES = len(STATUS_CLASSES)
# Per-name probabilities are smoothed towards the global ones, with a prior weight of this many transitions.
PRIOR_TRANSITIONS = 20
SCORE_DIGITS = 6


def _per_transition_array(template: str) -> Column:
    """Build an array column by formatting a SQL template for each transition kind."""
    return F.expr(
        f"array({', '.join(template.format(kind=kind) for kind in range(NUM_CLASSES * NUM_CLASSES))})"
    )


def _sum_transitions() -> Column:
    return _per_transition_array("sum(moves[{kind}])")


def _outgoing_count_sql(counts_col: str, source: int | str) -> str:
    """Return SQL for the number of transitions out of the ``source`` class."""
    return (
        "("
        + " + ".join(
            f"{counts_col}[{source} * {NUM_CLASSES} + {target}]"
            for target in range(NUM_CLASSES)
        )
        + ")"
    )


def _count_item_transitions(items: DataFrame, updates: DataFrame) -> DataFrame:
    class_no = F.coalesce(status_code(F.col("status")), F.lit(NUM_CLASSES)) - 1
    transition_counts = _per_transition_array(
        f"sum(int(before.class_no * {NUM_CLASSES} + class_no = {{kind}}))"
    )
    classified_updates = updates.select("seq", "item_id", class_no.alias("class_no"))
    return (
        get_stored_item_updates(
            items, classified_updates, ARRIVAL_ORDER, carrying=["name"]
        )
        .scan(before=lag_columns("class_no"))
        .where(F.col("before").isNotNull())
        .aggregate(
            F.count("*").alias("move_count"),
            transition_counts.alias("moves"),
            by=["name"],
        )
    )


def _rooted_spanning_trees(root: int) -> Iterator[dict[int, int]]:
    """Yield every spanning tree directed towards ``root``, as a mapping from each other class to its parent."""
    non_root_nodes = [node for node in range(NUM_CLASSES) if node != root]
    for targets in product(range(NUM_CLASSES), repeat=len(non_root_nodes)):
        parents = dict(zip(non_root_nodes, targets))
        frontier = set(non_root_nodes)
        for _ in non_root_nodes:
            frontier = {parents.get(node, root) for node in frontier}
        if frontier == {root}:
            yield parents


def _tree_weight_sql(root: int) -> str:
    """Return SQL for the unnormalized stationary probability of the ``root`` class.

    A tree's probability is the product of its transition counts divided by the outgoing totals of all
    non-root classes. Multiplying every weight by all four totals leaves only the root's total as a factor.
    """
    products = (
        " * ".join(
            f"(moves[{source * NUM_CLASSES + target}] + 1D)"
            for source, target in tree.items()
        )
        for tree in _rooted_spanning_trees(root)
    )
    return f"({_outgoing_count_sql('moves', root)} + {NUM_CLASSES}) * ({' + '.join(products)})"


def long_run_status_mix(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the stationary distribution over status classes for each name.

    Add-one smoothing of the transition counts makes the distribution unique. By the Markov chain tree
    theorem, a class's share is proportional to the summed probabilities of the spanning trees rooted
    at it. This is exact, needs no iteration and adds only positive terms.
    """
    weights = F.expr(f"array({', '.join(map(_tree_weight_sql, range(NUM_CLASSES)))})")
    weights_by_class = F.map_from_arrays(F.lit(list(STATUS_CLASSES)), "weights")
    return (
        _count_item_transitions(items, updates)
        .groupBy("name")
        .agg(F.sum("move_count").alias("move_count"), _sum_transitions().alias("moves"))
        .withColumn("weights", weights)
        .withColumn(
            "all_weights",
            F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight),
        )
        .select("*", F.explode(weights_by_class).alias("status_class", "weight"))
        .select(
            "name",
            "status_class",
            "move_count",
            (F.col("weight") / F.col("all_weights")).alias("long_run_share"),
        )
    )


def _expected_transitions() -> Column:
    """Return an item's expected count for each transition kind under its peers' transition probabilities."""
    source = f"int(kind / {NUM_CLASSES})"
    item_total, name_total, global_total = (
        _outgoing_count_sql(counts_col, source)
        for counts_col in ("moves", "name_moves", "all_moves")
    )
    global_probability = f"(all_moves[kind] + 1) / ({global_total} + {NUM_CLASSES})"
    smoothed_peer_count = (
        f"(name_moves[kind] - observed + {PRIOR_TRANSITIONS} * {global_probability})"
    )
    peer_probability = (
        f"{smoothed_peer_count} / ({name_total} - {item_total} + {PRIOR_TRANSITIONS})"
    )
    return F.expr(
        f"transform(moves, (observed, kind) -> {item_total} * {peer_probability})"
    )


def _g_statistic_term(observed: Column, kind: Column) -> Column:
    """Return one transition kind's term of the G statistic, or null if it was never observed for the item."""
    expected = F.get("expected", kind)
    term = 2 * observed * F.log(observed / expected)
    return F.when(observed > 0, F.struct(term.alias("term"), kind.alias("kind")))


def unusual_histories(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Rank items with at least one transition by how far they deviate from other items with the same name.

    ``departure`` is the G statistic of the item's transitions against a leave-one-out chain, so a hot
    item cannot mask its own anomalies and a short history needs strong evidence to rank high. Rare
    names are smoothed towards the global chain. ``from_class`` and ``to_class`` identify the transition
    that contributes most to the score, reported with its observed and expected counts.
    """
    # Use a non-null join key so that items without a name form one peer group.
    peer_group = F.coalesce(F.concat(F.lit("named "), "name"), F.lit("unnamed"))
    item_transitions = saved(
        _count_item_transitions(items, updates), "moves"
    ).withColumn("peer_group", peer_group)
    name_transitions = item_transitions.groupBy("peer_group").agg(
        _sum_transitions().alias("name_moves")
    )

    score = F.aggregate(
        "terms", F.lit(0.0), lambda acc, transition: acc + transition["term"]
    )
    top_transition = F.array_max("terms")["kind"]
    class_names = F.lit(list(STATUS_CLASSES))
    scored = (
        KeyedLog.of(item_transitions, "peer_group", ["item_id"])
        .join(name_transitions, "inner")
        .rows()
        .withColumn("all_moves", item_transitions.agg(_sum_transitions()).scalar())
        .withColumn("expected", _expected_transitions())
        .withColumn("terms", F.array_compact(F.transform("moves", _g_statistic_term)))
        .select(
            "item_id",
            "name",
            "move_count",
            F.round(score, SCORE_DIGITS).alias("departure"),
            F.get(class_names, (top_transition / NUM_CLASSES).cast("int")).alias(
                "from_class"
            ),
            F.get(class_names, top_transition % NUM_CLASSES).alias("to_class"),
            F.get("moves", top_transition).alias("observed_moves"),
            F.get("expected", top_transition).alias("expected_moves"),
        )
    )
    return with_position(
        scored, [F.desc("departure"), F.asc("item_id")], "review_position"
    )
