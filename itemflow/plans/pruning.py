"""Pushdown filters that let a scan skip data that a join on a small set of keys would discard."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_PUSHED_KEYS = 200
# Parquet prunes by each value of an IN list up to this length, but only by the min and max of a longer one.
_VALUES_PER_LIST = 10
_PUSHED_TYPES = ("string", "bigint", "int")


def _is_in(column: str, values: list) -> Column:
    chunks = (
        values[start : start + _VALUES_PER_LIST]
        for start in range(0, len(values), _VALUES_PER_LIST)
    )
    return reduce(or_, map(F.col(column).isin, chunks), F.lit(False))


def build_pushdown_filter(column: str, values: Sequence) -> Column:
    """Build a filter on the non-null ``values`` to prune row groups and pages. It keeps all rows if there are too many values."""
    distinct_values = set(values) - {None}
    return (
        _is_in(column, sorted(distinct_values))
        if len(distinct_values) <= MAX_PUSHED_KEYS
        else F.lit(True)
    )


def collect_pushdown_keys(keys_df: DataFrame) -> list[Row]:
    """Collect up to ``MAX_PUSHED_KEYS + 1`` rows; the extra row signals that there are too many to push down."""
    return keys_df.take(MAX_PUSHED_KEYS + 1)


def build_key_pushdown_filter(
    keys_df: DataFrame, key_rows: list[Row] | None = None
) -> Column:
    """Combine :func:`build_pushdown_filter` over the supported columns of a DataFrame of distinct keys.

    Pass the result of :func:`collect_pushdown_keys` as ``key_rows`` to avoid collecting it again.
    """
    key_rows = collect_pushdown_keys(keys_df) if key_rows is None else key_rows
    pushdown_cols = [
        name
        for name, dtype in keys_df.dtypes
        if dtype in _PUSHED_TYPES and len(key_rows) <= MAX_PUSHED_KEYS
    ]
    return reduce(
        and_,
        (
            build_pushdown_filter(name, [row[name] for row in key_rows])
            for name in pushdown_cols
        ),
        F.lit(True),
    )
