"""Validate records and request bodies against the item schema.

``validate_records`` and the ``validate_*_bodies`` functions add an ``errors`` array to every row, with
entries such as ``name:missing``. Functions that return a ``ValidationResult`` split their input into
valid rows and rejects, with each row in exactly one of the two.
Only the structure is validated: empty strings, unknown statuses and invalid timestamps all pass.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.barrier import optimization_barrier
from itemflow.functions.strict_json import with_parsed_json
from itemflow.schemas import ITEM_COLUMNS

VALID = "valid"
INVALID = "invalid"

# String literals are also matched and emitted unchanged, so digits inside them are not quoted.
_BODY_WITH_QUOTED_NUMBERS = (
    r"""regexp_replace(body, r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*)', '"$1$2"')"""
)


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the rejected rows with their reasons."""

    valid: DataFrame
    rejects: DataFrame


def is_complete() -> Column:
    """Return whether all six item columns are non-null."""
    return reduce(and_, (F.col(column).isNotNull() for column in ITEM_COLUMNS))


def is_valid() -> Column:
    """Return whether a validated row has no errors."""
    return F.size("errors") == 0


def flatten_errors() -> tuple[Column, Column]:
    """Return ``is_valid`` and comma-separated ``errors`` for consumers that do not support arrays."""
    return is_valid().alias("is_valid"), F.array_join("errors", ",").alias("errors")


def with_outcome(validated: DataFrame) -> DataFrame:
    """Add an ``outcome`` of 'valid' or 'invalid', so both kinds of row can be written in one pass."""
    return validated.withColumn("outcome", F.when(is_valid(), VALID).otherwise(INVALID))


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``errors`` with ``COLUMN:null`` for each null item column."""
    null_errors = (
        F.when(F.col(column).isNull(), f"{column}:null") for column in ITEM_COLUMNS
    )
    return records.withColumn("errors", F.array_compact(F.array(*null_errors)))


def project_items(records: DataFrame) -> ValidationResult:
    """Project complete records to the six item columns, and reject the rest with their original columns."""
    return ValidationResult(
        records.where(is_complete()).select(*ITEM_COLUMNS),
        validate_records(records.where(~is_complete())),
    )


def _field_type_sql(field: str) -> str:
    return f"substring_index(schema_of_variant(_members.{field}), '<', 1) AS {field}"


def _field_error_sql(field: str, required: bool) -> str:
    return f"""
        CASE WHEN _types.{field} IS NULL AND {required} THEN '{field}:missing'
             WHEN _types.{field} = 'VOID' THEN '{field}:null'
             WHEN _types.{field} IN ('OBJECT', 'ARRAY') THEN '{field}:type' END
    """


def _field_text_sql(field: str) -> str:
    # A variant stores very long or large numbers as doubles, which loses precision, so read those from the raw body.
    return f"""
        CASE WHEN size(errors) > 0 THEN NULL
             WHEN _types.{field} = 'DOUBLE' THEN get_json_object({_BODY_WITH_QUOTED_NUMBERS}, '$.{field}')
             ELSE CAST(_members.{field} AS string) END AS {field}
    """


def _validate_bodies(
    requests: DataFrame, fields: Sequence[str], optional: Collection[str] = ()
) -> DataFrame:
    fields_ddl = ", ".join(f"{field}: variant" for field in fields)
    types_sql = ", ".join(map(_field_type_sql, fields))
    checks_sql = ", ".join(
        _field_error_sql(field, field not in optional) for field in fields
    )
    errors_sql = f"if(_members IS NULL, array('body:malformed'), array_compact(array({checks_sql})))"
    return (
        with_parsed_json(requests, "body", "_members", f"struct<{fields_ddl}>")
        .withColumn("_types", optimization_barrier(F.expr(f"struct({types_sql})")))
        .withColumn("errors", optimization_barrier(F.expr(errors_sql)))
        .select(
            *requests.columns,
            *(F.expr(_field_text_sql(field)) for field in fields),
            "errors",
        )
    )


def validate_item_bodies(requests: DataFrame) -> DataFrame:
    """Add ``errors`` and the six item columns, which are null unless the JSON in ``body`` is a valid item.

    Every field must be a string, number or boolean; only ``item_id`` is optional. Unknown fields
    are dropped, and no defaults apply.
    """
    return _validate_bodies(requests, ITEM_COLUMNS, optional={"item_id"})


def validate_update_bodies(requests: DataFrame) -> DataFrame:
    """Add ``errors`` and ``status``, which is null unless the JSON in ``body`` is a valid update."""
    return _validate_bodies(requests, ["status"])


def clear_valid_bodies(validated: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid rows, as it is already parsed and makes up most of a request's size."""
    return validated.withColumn("body", F.when(~is_valid(), F.col("body")))


def _split_by_validity(requests: DataFrame, validated: DataFrame) -> ValidationResult:
    return ValidationResult(
        validated.where(is_valid()).drop("body", "errors"),
        validated.where(~is_valid()).select(*requests.columns, "errors"),
    )


def validate_items(requests: DataFrame) -> ValidationResult:
    """Split create requests into items, with the requests' other columns, and rejects with their body."""
    return _split_by_validity(requests, validate_item_bodies(requests))


def validate_updates(requests: DataFrame) -> ValidationResult:
    """Split update requests into typed status updates and rejects with their body."""
    return _split_by_validity(requests, validate_update_bodies(requests))
