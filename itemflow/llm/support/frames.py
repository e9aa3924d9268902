"""Schema-agnostic DataFrame helpers for adding columns to a corpus, deriving row keys and filtering by key."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemflow.llm.support.memory import release_free_memory, releasing_memory
from itemflow.llm.support.words import BLOCK_BYTES, text_blocks
from itemflow.plans.materialize import saved

MAX_BROADCAST_ROWS = 1_000_000

Columns = Mapping[str, pa.Array | np.ndarray | list]


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """The Arrow form of a schema such as ``"doc_id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def make_text_udf(
    func: Callable[..., Columns], schema_ddl: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct of type ``schema_ddl`` per text.

    ``func`` takes a block of texts and the matching rows of any other columns, and returns the fields by name.
    """
    schema = arrow_schema(schema_ddl)

    def process_blocks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[block] for column in columns))
            for block in text_blocks(columns[0], block_bytes)
        )
        batch = pa.concat_batches(
            [pa.record_batch(result, schema=schema) for result in results]
        )
        release_free_memory()
        return batch.to_struct_array()

    # Mark the UDF nondeterministic, or Catalyst would inline it into each filter on its result and re-evaluate it.
    return F.arrow_udf(
        process_blocks, StructType.fromDDL(schema_ddl)
    ).asNondeterministic()


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows, sized by the ``text`` column, to any number of rows matching ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)

    @releasing_memory
    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], block_bytes):
                yield pa.record_batch(func(batch[block]), schema=schema)

    return df.mapInArrow(process_blocks, schema_ddl)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_column = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_column, struct)
    return struct_df.withColumns(
        {
            name: struct_df[temp_column][name]
            for name in struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def row_key(df: DataFrame, id_column: str, *content: str) -> Column:
    """Return a non-null long key for joining results back to their source rows.

    The key is the id if ids are unique and non-null. Otherwise it is a hash of the id and
    content, shared only by rows that should get the same result.
    """
    is_unique_key = df.agg(F.count("*") == F.count_distinct(id_column)).first()[0]
    return (
        F.coalesce(F.col(id_column).cast("long"), F.lit(0))
        if is_unique_key
        else F.xxhash64(id_column, *content)
    )


def broadcast_if_small(numbers: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a small, narrow numeric table to avoid shuffling the texts joined to it. Large tables get no hint."""
    return F.broadcast(numbers) if row_count <= MAX_BROADCAST_ROWS else numbers


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose key is in the single-column ``keys_df``."""
    keys_df = saved(keys_df.toDF("key").distinct(), "keys")
    keys_df = broadcast_if_small(keys_df, keys_df.count())
    return (
        df.select(key.alias("key"), F.struct("*").alias("row"))
        .join(keys_df, "key", how)
        .select("row.*")
    )
