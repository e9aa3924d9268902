"""Data quality checks. The store enforces only its key and bulk loads skip validation, so rows may be invalid."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.clock import check_stamp
from itemflow.functions.status import STATUS_CODES, intended_status
from itemflow.operators.validation import is_complete, validate_items
from itemflow.plans.components import connected_components
from itemflow.schemas import ITEM_COLUMNS, VALUE_COLUMNS

# An image shared by more keys than this is treated as a placeholder, not as evidence of duplicate items.
MAX_KEYS_PER_IMAGE = 20


def profile_columns(items: DataFrame) -> DataFrame:
    """Profile each item column: null, empty and distinct counts, maximum length and most frequent value."""
    value, frequency = F.col("value"), F.col("rows")
    value_counts = (
        items.unpivot([], list(ITEM_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Add a zero-count null row per column so that every column is reported even for an empty table.
    default_rows = items.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(ITEM_COLUMNS))).alias("column_name"),
        F.lit(0).alias("rows"),
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("negated_rows"), value))
    )
    return (
        value_counts.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", frequency).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias("top_count"),
        )
    )


def audit_timestamp_strings(items: DataFrame) -> DataFrame:
    """Return items that sort incorrectly in listings because their timestamps are malformed or reversed."""
    both_valid = (F.col("created_check") == "ok") & (F.col("updated_check") == "ok")
    return (
        items.select(
            "item_id",
            "created_at",
            "updated_at",
            check_stamp(F.col("created_at")).alias("created_check"),
            check_stamp(F.col("updated_at")).alias("updated_check"),
        )
        .withColumn(
            "is_reversed", both_valid & (F.col("updated_at") < F.col("created_at"))
        )
        .where(~both_valid | F.col("is_reversed"))
    )


def find_unknown_statuses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the statuses not in ``STATUS_CODES`` for each named table or log, with a suggested correction."""

    def select_unknown_status_rows(name: str, table: DataFrame) -> DataFrame:
        unknown = table.where(~F.col("status").isin(*STATUS_CODES))
        deduplicated = (
            unknown.select("seq", "item_id", "status").distinct()
            if "seq" in table.columns
            else unknown
        )
        return deduplicated.select(
            F.lit(name).alias("source_table"), "status", "item_id"
        )

    return (
        reduce(
            DataFrame.unionByName,
            (select_unknown_status_rows(name, table) for name, table in tables.items()),
        )
        .groupBy("source_table", "status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("item_id").alias("item_count"),
        )
        .withColumn("suggestion", intended_status(F.col("status")))
    )


def find_constraint_violations(records: DataFrame) -> DataFrame:
    """Return keys with duplicate or incomplete rows; empty if and only if the batch can be stored as is."""
    return (
        records.groupBy(*ITEM_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("item_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.sum(F.when(is_complete(), 0).otherwise(F.col("copies"))).alias(
                "incomplete_rows"
            ),
        )
        .where((F.col("row_count") > 1) | (F.col("incomplete_rows") > 0))
    )


def find_create_id_conflicts(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Return caller-supplied IDs in valid create requests that conflict with a stored item or with each other."""
    requests_with_id = validate_items(requests).valid.where(
        F.col("item_id").isNotNull()
    )
    return (
        requests_with_id.select("seq", *ITEM_COLUMNS)
        .distinct()
        .groupBy("item_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct(*VALUE_COLUMNS).alias("version_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .join(
            items.select("item_id", F.lit(True).alias("is_stored")), "item_id", "left"
        )
        .withColumn("is_stored", F.col("is_stored").isNotNull())
        .where(F.col("is_stored") | (F.col("request_count") > 1))
        .select(
            "item_id",
            "is_stored",
            "request_count",
            "version_count",
            "first_seq",
            "last_seq",
        )
    )


def build_shared_image_edges(
    item_images: DataFrame, max_keys_per_image: int = MAX_KEYS_PER_IMAGE
) -> DataFrame:
    """Build edges ``(a, b)`` from each image's smallest key to its other keys, skipping placeholder images.

    One key over the limit is enough to identify a placeholder. Spark applies that rank limit in each
    task before the shuffle, so placeholder images do not cause partition skew.
    """
    image_window = Window.partitionBy("image").orderBy("item_id")
    unbounded_window = image_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        item_images.where(F.col("image") != "")
        .distinct()
        .withColumn("holder_no", F.row_number().over(image_window))
        .where(F.col("holder_no") <= max_keys_per_image + 1)
        .select(
            F.first("item_id").over(unbounded_window).alias("a"),
            F.col("item_id").alias("b"),
            F.count("*").over(unbounded_window).alias("holders"),
        )
        .where((F.col("holders") <= max_keys_per_image) & (F.col("a") != F.col("b")))
        .drop("holders")
    )


def group_items_by_shared_image(
    items: DataFrame, puts: DataFrame, max_keys_per_image: int = MAX_KEYS_PER_IMAGE
) -> DataFrame:
    """Group keys into connected components linked by shared images, using the smallest key as the group ID."""
    item_images = (
        items.select("item_id", "image")
        .union(puts.select("item_id", "image"))
        .dropna(subset="item_id")
    )
    groups = connected_components(
        build_shared_image_edges(item_images, max_keys_per_image)
    ).withColumnRenamed("vertex", "item_id")
    return (
        item_images.select("item_id")
        .distinct()
        .join(groups, "item_id", "left")
        .select(
            "item_id",
            F.coalesce("component", "item_id").alias("group_id"),
            F.coalesce("component_size", F.lit(1)).alias("group_size"),
        )
    )
