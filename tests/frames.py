"""Helpers for building small DataFrames and inspecting results and query plans."""

import io
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemflow import ITEM_SCHEMA
from itemflow.plans import materialize
from itemflow.sources.tables import table_path

DEFAULT_TIMESTAMP = "2023-01-01 00:00:00"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_df(spark, schema: str, values):
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in values], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def item(
    item_id,
    name="fan",
    image="a.jpg",
    status="normal",
    created_at=DEFAULT_TIMESTAMP,
    updated_at=DEFAULT_TIMESTAMP,
) -> tuple:
    """Build an item row with defaults for unspecified fields."""
    return item_id, name, image, status, created_at, updated_at


def create_items_df(spark, values):
    """Create a DataFrame from item rows."""
    return create_df(spark, ITEM_SCHEMA, values)


def collect_records(df) -> list[dict]:
    """Collect rows as dictionaries, preserving their order."""
    return df.toArrow().to_pylist()


def rows(df) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(record.values()) for record in collect_records(df)]


def collect_multiset(df) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(rows(df))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from ``data_dir`` without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def group_history_by_key(log: list[dict], *sort_columns: str) -> dict[str, list[dict]]:
    """Deduplicate log rows by ``seq`` and group them by ``item_id``, sorted by the given columns."""
    rows_by_key = defaultdict(list)
    for row in sorted(
        {row["seq"]: row for row in log}.values(),
        key=lambda row: [row[name] for name in sort_columns],
    ):
        rows_by_key[row["item_id"]].append(row)
    return rows_by_key


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def written_plans():
    """Capture the plan of every DataFrame written or checkpointed within the context, including in micro-batches."""
    plans = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    with mock.patch.multiple(
        DataFrame,
        write=property(capture_plan(original_write)),
        checkpoint=capture_plan(original_checkpoint),
    ):
        yield plans


@contextmanager
def scratch_sizes():
    """Capture the row count of every scratch table materialized within the context, including in micro-batches."""
    row_counts = []
    original_write = materialize.write_table

    def write_and_count(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    with mock.patch.object(materialize, "write_table", write_and_count):
        yield row_counts


@contextmanager
def configured(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
