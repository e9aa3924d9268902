"""Skew-aware joins and ordered windows over a log in which one key may hold a large share of the rows.

A plain join or ``Window.partitionBy(key)`` sends all rows of a key to one task. :class:`KeyedLog`
keeps that cheap plan for ordinary keys and handles the few hot keys separately: joins use a
broadcast, and windows run on range slices whose results are combined through one-row summaries.
Without hot keys the plan is identical to the plain one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from itemflow.functions.barrier import optimization_barrier
from itemflow.plans.materialize import checkpoint_reliably, saved
from itemflow.plans.measures import WindowMeasure
from itemflow.plans.slices import sample_for_boundaries, get_slice_size, with_slice

# A key is hot if it spans at least this many slices, which is a quarter of an average shuffle partition.
MIN_HOT_SLICES = 8
# A key with fewer rows than this fits easily in one task, regardless of its share of the data.
MIN_HOT_ROWS_SETTING = "spark.itemflow.minHotKeyRows"
MIN_HOT_ROWS = 50_000


@dataclass(frozen=True)
class _HotKeys:
    """The hot-key predicate and each hot key's slice boundaries, at most about ``MAX_SLICES`` in total."""

    holds: Column
    cuts: DataFrame
    most_cuts: int


def _find_hot_keys(
    df: DataFrame, key: str, order: Sequence[str], size: int
) -> _HotKeys | None:
    spark = df.sparkSession
    rows_per_slice = get_slice_size(spark, size)
    hot_threshold = max(
        MIN_HOT_SLICES * rows_per_slice,
        int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))),
    )
    if size < hot_threshold:
        return None
    sort_keys_df = df.select(
        F.col(key).alias("_hot_key"), F.struct(*order).alias("_place")
    )
    sample_df, stride = sample_for_boundaries(sort_keys_df, rows_per_slice)
    boundaries_df = (
        sample_df.withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("_hot_key").orderBy("_place")),
        )
        .where(F.col("_rank") % stride == 0)
        .groupBy("_hot_key")
        .agg(
            F.sort_array(F.collect_set("_place")).alias("_cuts"),
            F.count("*").alias("_slices"),
        )
        .where(F.col("_slices") * rows_per_slice >= hot_threshold)
        .drop("_slices")
    )
    # Collect the boundaries so that every branch of a plan and every retried task uses the same ones.
    boundaries_table = boundaries_df.toArrow()
    if boundaries_table.num_rows == 0:
        return None
    keys = boundaries_table["_hot_key"].to_pylist()
    boundary_counts = [
        len(key_boundaries) for key_boundaries in boundaries_table["_cuts"]
    ]
    # Slice IDs are unique across all hot keys, because Spark sorts by a single integer much faster.
    slice_offsets = pa.array(
        accumulate((count + 1 for count in boundary_counts[:-1]), initial=0), pa.int32()
    )
    schema = StructType(
        [
            *boundaries_df.schema,
            StructField("_first_slice", IntegerType(), nullable=False),
        ]
    )
    is_non_null_hot_key = F.col(key).isNotNull() & F.col(key).isin(
        [value for value in keys if value is not None]
    )
    return _HotKeys(
        holds=(
            is_non_null_hot_key | F.col(key).isNull()
            if None in keys
            else is_non_null_hot_key
        ),
        cuts=spark.createDataFrame(
            boundaries_table.append_column("_first_slice", slice_offsets), schema
        ),
        most_cuts=max(boundary_counts),
    )


@dataclass(frozen=True)
class KeyedLog:
    """A log ordered within each key, split into one DataFrame for ordinary keys and one for hot keys."""

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_keys: _HotKeys | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "item_id",
        order: Sequence[str] = ("seq",),
        size: int | None = None,
    ) -> KeyedLog:
        """Build a log by detecting the hot keys of ``df``, which should be cheap to scan more than once.

        Pass the row count, or a slight overestimate, as ``size`` to avoid running a count.
        """
        hot_keys = _find_hot_keys(df, key, order, df.count() if size is None else size)
        if hot_keys is None:
            return cls(key, tuple(order), df)
        return cls(
            key,
            tuple(order),
            df.where(~hot_keys.holds),
            df.where(hot_keys.holds),
            hot_keys,
        )

    @classmethod
    def whole(cls, df: DataFrame, order: Sequence[str] = ("seq",)) -> KeyedLog:
        """Build a log with a single constant key, for measures over a global window."""
        return cls.of(
            df.withColumn("_whole", optimization_barrier(F.lit(0))), "_whole", order
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot DataFrames."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> KeyedLog:
        """Apply a row-wise transformation or a per-key aggregation to both DataFrames."""
        return self._each(transform, transform)

    def where(self, condition: Column) -> KeyedLog:
        """Filter rows by a condition."""
        return self.apply(lambda df: df.where(condition))

    def aggregate(
        self, *aggregates: Column, by: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Aggregate by the key and ``by``. After :meth:`scan`, ordinary keys need no additional shuffle."""
        return self.apply(lambda df: df.groupBy(self.key, *by).agg(*aggregates)).rows()

    def distinct(self) -> KeyedLog:
        """Deduplicate redelivered rows, which match on the last order column and therefore on all columns.

        Ordinary keys reuse the shuffle and sort that a subsequent :meth:`scan` needs anyway. Hot keys
        aggregate before the shuffle, because the duplicates themselves may be the cause of the skew.
        """
        dedup_key = F.col(self.order[-1])
        is_duplicate = F.coalesce(
            F.lag(dedup_key).over(self._window(self.key)) == dedup_key, F.lit(False)
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("_repeat", is_duplicate)
                .where("NOT _repeat")
                .drop("_repeat")
            )

        return self._each(deduplicate, lambda df: df.distinct())

    def join(self, lookup_df: DataFrame, how: str) -> KeyedLog:
        """Join a table with at most one row per key; ``how`` is inner, left, left_semi or left_anti.

        Hot rows are not shuffled. Instead, one lookup row per hot key is broadcast.
        """
        return self._each(
            lambda df: df.join(lookup_df, self.key, how),
            lambda df: df.join(
                F.broadcast(lookup_df.where(self.hot_keys.holds)), self.key, how
            ),
        )

    def scan(self, **measures: WindowMeasure) -> KeyedLog:
        """Add one column per measure, computed over each key's ordered window."""
        window = self._window(self.key)
        return self._each(
            lambda df: df.withColumns(
                {name: measure.within(window) for name, measure in measures.items()}
            ),
            lambda df: self._scan_slices(df, measures),
        )

    def recut(self) -> KeyedLog:
        """Recompute the hot keys and slice boundaries after a transformation has changed the order columns."""
        if self.hot is None:
            return self
        resliced_log = KeyedLog.of(checkpoint_reliably(self.hot), self.key, self.order)
        return replace(
            resliced_log, ordinary=self.ordinary.unionByName(resliced_log.ordinary)
        )

    def _scan_slices(
        self, hot_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        joined_df = hot_df.join(
            F.broadcast(self.hot_keys.cuts),
            F.col(self.key).eqNullSafe(F.col("_hot_key")),
        )
        sliced_df = (
            with_slice(joined_df, sort_key, F.col("_cuts"), self.hot_keys.most_cuts)
            .withColumn("_slice", F.col("_slice") + F.col("_first_slice"))
            .drop("_hot_key", "_cuts")
        )
        # Materialize the slices so that the summaries and the windows do not each rescan and rejoin the log.
        sliced_df = saved(sliced_df, "hot-slices")

        across_slices = Window.partitionBy("_first_slice").orderBy("_slice")
        within_slice = self._window("_slice")
        summary_cols = [F.max("_first_slice").alias("_first_slice")]
        carry_cols = []
        result_cols = []
        for name, measure in measures.items():
            summary_cols.append(measure.summary(sort_key).alias(name))
            carry_cols.append(
                measure.inherited(F.col(name), across_slices).alias(
                    f"_inherited_{name}"
                )
            )
            result_cols.append(
                measure.combine(
                    measure.within(within_slice), F.col(f"_inherited_{name}")
                ).alias(name)
            )
        # Safe to broadcast: one row per slice, so it has the same size limit as the boundaries.
        carry_df = (
            sliced_df.groupBy("_slice").agg(*summary_cols).select("_slice", *carry_cols)
        )
        return sliced_df.join(F.broadcast(carry_df), "_slice").select(
            *hot_df.columns, *result_cols
        )

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _each(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> KeyedLog:
        return replace(
            self,
            ordinary=ordinary_fn(self.ordinary),
            hot=None if self.hot is None else hot_fn(self.hot),
        )
