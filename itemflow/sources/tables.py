"""Parquet table I/O. Reads always use an explicit schema and writes always go to a new path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from itemflow.schemas import TABLE_SCHEMAS
from itemflow.sources.folders import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table or log in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the :func:`table_path` of each named table."""
    return [table_path(data_dir, name) for name in names]


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    return spark.read.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with :func:`read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads it.

    If ``split_by`` is set, the output is partitioned by that column. A single pass then produces
    several outputs, such as accepted and quarantined rows, which succeed or fail together.
    """
    rows.write.parquet(path, mode="errorifexists", partitionBy=split_by)
    written = read_parquet(rows.sparkSession, path, rows.schema)
    return written if split_by is None else written.select(*rows.columns)
