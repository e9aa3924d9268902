"""Export items as JSON: one object per row, or paginated in ``{"data": [...]}`` envelopes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.operators.listing import BY_KEY, Ordering, rank_items
from itemflow.plans.positions import repartition_by_order
from itemflow.schemas import ITEM_COLUMNS

PAGE_SIZE = 100


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct as compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def item_to_json() -> Column:
    """Serialize a row's six item columns as one JSON object, in schema order."""
    return to_json_with_nulls(F.struct(*ITEM_COLUMNS))


def build_envelope_pages(
    items: DataFrame, ordering: Ordering = BY_KEY, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the full listing into envelopes of at most ``page_size`` items, in page order.

    A single envelope would hold the whole table in one row. Pagination keeps the format and bounds the row size.
    An empty listing produces one empty envelope.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    page_no = F.call_function("div", F.col("list_position") - 1, F.lit(page_size)) + 1
    entry = F.struct("list_position", F.struct(*ITEM_COLUMNS).alias("item"))
    first_page = items.sparkSession.range(1, 2, numPartitions=1).toDF("page_no")
    entries = rank_items(items, ordering).select(
        page_no.alias("page_no"), entry.alias("entry")
    )
    return (
        repartition_by_order(
            entries.unionByName(first_page, allowMissingColumns=True), "page_no"
        )
        .groupBy("page_no")
        .agg(F.sort_array(F.collect_list("entry"))["item"].alias("data"))
        .select(
            "page_no",
            F.size("data").alias("item_count"),
            F.try_element_at("data", F.lit(1))["item_id"].alias("first_item_id"),
            F.try_element_at("data", F.lit(-1))["item_id"].alias("last_item_id"),
            to_json_with_nulls(F.struct("data")).alias("value"),
        )
        .sortWithinPartitions("page_no")
    )


def merge_envelope_pages(pages: DataFrame) -> DataFrame:
    """Merge :func:`build_envelope_pages` output into one JSON document: consecutive ``value`` rows, none larger than a page."""
    prefix = '{"data":['
    suffix = "]}"
    page_json = F.col("value")
    items_json = F.substring(
        page_json, len(prefix) + 1, F.length(page_json) - len(prefix + suffix)
    )
    fragments = pages.select(
        F.concat(
            F.when(F.col("page_no") == 1, prefix).otherwise(","), items_json
        ).alias("value")
    )
    return fragments.union(
        pages.sparkSession.range(1, numPartitions=1).select(F.lit(suffix))
    )


def export_json(
    items: DataFrame,
    envelope: bool = False,
    order_by: tuple[str, str] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a single text column, ``value``, ready for ``write.text``: one item or one page envelope per row.

    ``order_by`` is a column and a sort direction, such as ``("updated_at", "descend")``.
    """
    ordering = None if order_by is None else Ordering(*order_by)
    if envelope:
        return build_envelope_pages(items, ordering or BY_KEY, page_size).select(
            "value"
        )
    if ordering is not None:
        items = repartition_by_order(items, *ordering.sort_keys()).sortWithinPartitions(
            *ordering.sort_keys()
        )
    return items.select(item_to_json().alias("value"))
