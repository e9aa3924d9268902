"""Read and write JSON Lines folders, keeping nulls distinct from empty strings."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from itemflow.plans.positions import number_sorted_runs


def json_reader(spark: SparkSession, schema) -> DataFrameReader:
    """Return a JSON Lines reader that uses an explicit schema and fails on malformed records."""
    return (
        spark.read.format("json")
        .schema(schema)
        .options(mode="FAILFAST", encoding="UTF-8")
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row to a new folder and return a DataFrame that reads it."""
    df.write.json(path, mode="errorifexists", ignoreNullFields=False)
    return json_reader(df.sparkSession, df.schema).load(path)


def write_ordered_lines(lines: DataFrame, path: str) -> None:
    """Write a text column to a new folder, preserving row order when the files are read in name order.

    The input must be partitioned with ``repartition_by_order`` and sorted.
    """
    lines.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def read_ordered_lines(
    spark: SparkSession, path: str, schema: str, index_col: str
) -> DataFrame:
    """Read JSON Lines, adding each line's 1-based position across all files as ``index_col``."""
    lines = json_reader(spark, schema).load(path)
    splits = lines.select("*", "_metadata.file_name", "_metadata.file_block_start")
    return number_sorted_runs(
        splits, ["file_name", "file_block_start"], index_col
    ).select(index_col, *lines.columns)
