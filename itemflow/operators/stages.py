"""Compare and merge the item tables of two deployment stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.schemas import VALUE_COLUMNS


def _full_join_stages(stored: DataFrame, staged: DataFrame) -> DataFrame:
    def nest_values(items: DataFrame, name: str) -> DataFrame:
        return items.select("item_id", F.struct(*VALUE_COLUMNS).alias(name))

    return nest_values(stored, "stored").join(
        nest_values(staged, "staged"), "item_id", "full"
    )


def merge_stages(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge both tables by key, keeping the whole row with the lexicographically greater ``updated_at``.

    Nulls sort first and ties keep the stored row, so the merge is idempotent.
    ``taken_from`` identifies the source of each row.
    """
    stored_ts = F.col("stored.updated_at")
    staged_ts = F.col("staged.updated_at")
    use_staged = (
        F.col("stored").isNull()
        | (staged_ts > stored_ts)
        | (stored_ts.isNull() & staged_ts.isNotNull())
    )
    return (
        _full_join_stages(stored, staged)
        .withColumn(
            "row", F.when(use_staged, F.col("staged")).otherwise(F.col("stored"))
        )
        .select(
            "item_id",
            "row.*",
            F.when(use_staged, "staged").otherwise("stored").alias("taken_from"),
        )
    )


def diff_stages(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per key found in only one table, and one per differing column for keys in both."""

    def build_diff(
        column: str, difference: str, stored_value: Column, staged_value: Column
    ) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(difference).alias("difference"),
            stored_value.alias("stored_value"),
            staged_value.alias("staged_value"),
        )

    old = F.col("stored")
    new = F.col("staged")
    key = F.col("item_id")
    null_string = F.lit(None).cast("string")
    diffs = (
        F.when(
            new.isNull(),
            F.array(build_diff("item_id", "only_stored", key, null_string)),
        )
        .when(
            old.isNull(),
            F.array(build_diff("item_id", "only_staged", null_string, key)),
        )
        .otherwise(
            F.array(
                *(
                    build_diff(column, "changed", old[column], new[column])
                    for column in VALUE_COLUMNS
                )
            )
        )
    )
    return (
        _full_join_stages(stored, staged)
        .where(~old.eqNullSafe(new))
        .select("item_id", F.inline(diffs))
        .where(~F.col("stored_value").eqNullSafe(F.col("staged_value")))
    )
