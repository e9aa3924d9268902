"""Ordered update history per item, the input to most reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from itemflow.plans.keyed_log import KeyedLog

# The table applies updates in arrival order; event time is the order in which they occurred on the equipment.
ARRIVAL_ORDER = ("seq",)
EVENT_TIME_ORDER = ("ts", "seq")


def get_stored_item_updates(
    items: DataFrame,
    updates: DataFrame,
    order: Sequence[str],
    carrying: Sequence[str] = (),
) -> KeyedLog:
    """Return deduplicated updates for the keys in ``items``, with the item columns listed in ``carrying``."""
    stored_items = items.select("item_id", *carrying)
    return (
        KeyedLog.of(updates, order=order)
        .join(stored_items, "inner" if carrying else "left_semi")
        .distinct()
    )
