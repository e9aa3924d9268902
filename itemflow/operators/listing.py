"""Sort and rank the item table by a timestamp column.

Timestamps are compared as strings and never parsed, so malformed values sort like any other. Nulls sort lower
than any string, and ties are broken by ascending ``item_id`` in both directions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.status import status_class
from itemflow.operators.validation import is_complete
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.measures import running_sum
from itemflow.plans.positions import with_position
from itemflow.schemas import ITEM_COLUMNS

# Sort direction values accepted in list requests.
ASCEND = "ascend"
DESCEND = "descend"
DIRECTIONS = (ASCEND, DESCEND)
SORT_COLUMNS = ("updated_at", "created_at")


class Ordering(NamedTuple):
    """A sort column and direction."""

    column: str
    direction: str

    def sort_keys(self) -> list[Column]:
        """Return the ``orderBy`` expressions that define a total order."""
        if self.direction not in DIRECTIONS:
            raise ValueError(
                f"direction must be one of {DIRECTIONS}, not {self.direction!r}"
            )
        sort_key = (
            F.asc_nulls_first(self.column)
            if self.direction == ASCEND
            else F.desc_nulls_last(self.column)
        )
        return [sort_key, F.asc("item_id")]


BY_KEY = Ordering("item_id", ASCEND)
NEWEST_FIRST = Ordering("updated_at", DESCEND)


def resolve_ordering(
    created_at: str | None = None, updated_at: str | None = None
) -> Ordering | None:
    """Return the ordering specified by the list request arguments, if any.

    A non-empty ``updated_at`` takes precedence, so even an invalid value causes a valid ``created_at`` to be ignored.
    """
    ordering = (
        Ordering("updated_at", updated_at)
        if updated_at
        else Ordering("created_at", created_at)
    )
    return ordering if ordering.direction in DIRECTIONS else None


def resolve_ordering_columns(
    created_at: Column, updated_at: Column
) -> dict[str, Column]:
    """Express :func:`resolve_ordering` as ``sort_column`` and ``direction`` columns, both null if unsorted."""
    has_updated_at = updated_at != ""
    direction = F.when(has_updated_at, updated_at).otherwise(created_at)
    is_sorted = direction.isin(*DIRECTIONS)
    return {
        "sort_column": F.when(
            is_sorted, F.when(has_updated_at, "updated_at").otherwise("created_at")
        ),
        "direction": F.when(is_sorted, direction),
    }


def sort_by_updated_at(items: DataFrame, direction: str) -> DataFrame:
    """Sort items by ``updated_at``; ``direction`` is 'ascend' or 'descend'."""
    return items.orderBy(*Ordering("updated_at", direction).sort_keys())


def sort_by_created_at(items: DataFrame, direction: str) -> DataFrame:
    """Sort items by ``created_at``; ``direction`` is 'ascend' or 'descend'."""
    return items.orderBy(*Ordering("created_at", direction).sort_keys())


def list_items(
    items: DataFrame, created_at: str | None = None, updated_at: str | None = None
) -> DataFrame:
    """Return items in the order given by the list request arguments, or unsorted if they specify no ordering."""
    ordering = resolve_ordering(created_at, updated_at)
    return items if ordering is None else items.orderBy(*ordering.sort_keys())


def rank_items(
    items: DataFrame, ordering: Ordering, position_column: str = "list_position"
) -> DataFrame:
    """Sort items by ``ordering`` and prepend a position column."""
    return with_position(items, ordering.sort_keys(), position_column)


def rank_both_directions(items: DataFrame, column: str) -> DataFrame:
    """Compute each item's ``ascend_position`` and ``descend_position`` with a single sort.

    Descending order reverses the groups of tied timestamps but preserves the order within each group.
    """
    ascending = rank_items(items, Ordering(column, ASCEND), "ascend_position")
    # The prefix gives null timestamps a distinct, non-null join key.
    ascending = ascending.withColumn("_tie", F.concat_ws(":", F.lit("time"), column))
    ties = ascending.groupBy("_tie").agg(
        (F.min("ascend_position") + F.max("ascend_position")).alias("_ends")
    )
    item_count = items.count()
    descend_position = (
        item_count + 1 - F.col("_ends") + F.col("ascend_position")
    ).alias("descend_position")
    ranked = KeyedLog.of(ascending, "_tie", ["ascend_position"], item_count).join(
        ties, "inner"
    )
    return ranked.rows().select("ascend_position", descend_position, *items.columns)


def get_latest_per_status(items: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently updated items in each status class.

    Spark applies a small rank limit in every task before the shuffle, so the four window partitions
    stay small. For larger limits, each class is ranked in slices like any other hot key.
    """
    classified = items.withColumn("status_class", status_class(F.col("status")))
    if limit <= int(
        items.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy("status_class").orderBy(*NEWEST_FIRST.sort_keys())
        )
        ranked = classified.withColumn("list_position", row_number)
    else:
        by_class = KeyedLog.of(
            rank_items(classified, NEWEST_FIRST, "_place"), "status_class", ["_place"]
        )
        ranked = by_class.scan(list_position=running_sum(F.lit(1))).rows()
    position = F.col("list_position")
    return ranked.where(position <= limit).select(
        "status_class", position.cast("int"), *ITEM_COLUMNS
    )


def summarise_listings(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ordering, item count, and first and last item IDs for each routed list request.

    There are only four orderings, and their first and last items have the minimum or maximum
    timestamp. Two scans find them without sorting, regardless of the number of requests.
    """
    complete_items = items.where(is_complete())
    item_count, *timestamp_bounds = complete_items.agg(
        F.count("*"),
        *(F.array(F.min(column), F.max(column)) for column in SORT_COLUMNS),
    ).first()

    def get_boundary_ids(
        column: str, first_timestamp: str | None, last_timestamp: str | None
    ) -> Column:
        def item_id_at(timestamp: str | None) -> Column:
            return F.when(F.col(column) == F.lit(timestamp), F.col("item_id"))

        first_id = F.min(item_id_at(first_timestamp))
        last_id = F.max(item_id_at(last_timestamp))
        return F.struct(first_id.alias("first_item_id"), last_id.alias("last_item_id"))

    map_entries = []
    for column, (min_timestamp, max_timestamp) in zip(SORT_COLUMNS, timestamp_bounds):
        map_entries += [
            F.lit([column, ASCEND]),
            get_boundary_ids(column, min_timestamp, max_timestamp),
        ]
        map_entries += [
            F.lit([column, DESCEND]),
            get_boundary_ids(column, max_timestamp, min_timestamp),
        ]
    boundary_ids_by_ordering = complete_items.agg(F.create_map(*map_entries)).scalar()

    return (
        requests.withColumns(
            resolve_ordering_columns(F.col("created_at_arg"), F.col("updated_at_arg"))
        )
        .withColumn(
            "ends",
            F.try_element_at(
                boundary_ids_by_ordering, F.array("sort_column", "direction")
            ),
        )
        .select(
            "seq",
            "sort_column",
            "direction",
            F.lit(item_count).cast("bigint").alias("item_count"),
            "ends.*",
        )
    )
