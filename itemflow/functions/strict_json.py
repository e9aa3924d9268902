"""Strict JSON parsing on top of Spark's variant type.

``from_json`` cannot validate: it coerces objects to strings and treats a missing field like a
null one. Variants preserve these distinctions, and their parser rejects duplicate keys in an object.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.functions.barrier import optimization_barrier


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, schema: str
) -> DataFrame:
    """Parse ``json_col`` as the Spark type ``schema`` and add the result as ``output_col``.

    The result is null unless the entire string is one JSON value of the expected top-level type. Nested
    values that do not match their type are null. Any JSON value casts to ``string``, but only a JSON
    string casts to ``binary``, which makes that type a cheap check for strings.
    """
    # The variant parser ignores anything after the first complete value. Parse "[json,sentinel]", using the
    # input's own hash as the sentinel: finding it at index 1 proves there was no trailing content.
    sentinel = F.xxhash64(json_col)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["), F.col(json_col), F.lit(","), sentinel.cast("string"), F.lit("]")
        )
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_sealed", optimization_barrier(wrapped))
        .withColumn(
            output_col,
            optimization_barrier(
                F.when(is_valid, F.try_variant_get("_sealed", "$[0]", schema))
            ),
        )
        .drop("_sealed")
    )
