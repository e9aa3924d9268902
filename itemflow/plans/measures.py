"""Window measures: values that depend on the preceding or following rows of the same key.

Each can be computed over a single window, or slice by slice for a hot key.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the expressions needed to combine its results across slices.

    Attributes:
        within: computes the value within one ordered window partition.
        summary: builds the per-slice aggregate that other slices need, given the sort key.
        inherited: computes the value carried into a slice from the summaries, over a window of the key's slices.
        combine: merges the slice-local value and the carried value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def lag_columns(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns``, as a struct that is null for a key's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lag(row).over(window),
        summary=lambda sort_key: F.max_by(row, sort_key),
        inherited=lambda summary, window: F.lag(summary).over(window),
    )


def lead_columns(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns``, as a struct that is null for a key's last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda window: F.lead(row).over(window),
        summary=lambda sort_key: F.min_by(row, sort_key),
        inherited=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value``, including the current row."""
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        inherited=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def last_non_null_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` before the current row."""
    return replace(
        last_non_null(value),
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the running sum of ``value``, including the current row. ``value`` must not be null."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=lambda sort_key: F.sum(value),
        inherited=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, preceding_sum: local_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def total(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over all rows of the key."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=lambda sort_key: F.sum(value),
        inherited=lambda summary, window: F.sum(summary).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=lambda local_sum, key_total: key_total,
    )
