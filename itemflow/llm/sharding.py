"""Shard a corpus along a Hilbert curve over its metadata columns, using only built-in Spark functions.

A multi-column sort clusters only the first column. A Hilbert curve moves between adjacent grid cells, so any contiguous
range of it is compact in all dimensions, and a filter on any of them can skip most files using min/max statistics.

Each dimension is quantised by exact rank, then rows are sorted once by Hilbert index and split into contiguous ranges.
Only cell boundaries, one total per sorted partition and the shard start positions are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.plans.materialize import saved
from itemflow.plans.slices import bigint_array, with_slice
from itemflow.sources.folders import join_path
from itemflow.sources.tables import write_table

GRID_BITS, MAX_GRID_BITS = 8, 12
ROWS_PER_FILE = 200_000
# Number of low bits in ``monotonically_increasing_id`` that hold the row number within a partition.
_ROW_BITS = 33
# Shard readers ignore directories whose names start with an underscore.
_FILE_LIST = "_manifest/files"
_EMPTY_SHARD = "_manifest/schema"


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace coordinate columns in ``[0, 2 ** bits)`` with their Hilbert index, ``curve``.

    Implements Skilling, "Programming the Hilbert curve" (2004). Each step is a separate projection,
    so the generated code grows only linearly with the number of bits.
    """
    first = F.col(axes[0])
    df = df.withColumns({axis: F.col(axis).cast("long") for axis in axes})
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = F.getbit(axis, F.lit(level)) == 1
            diff_bits = first.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            updates = {
                axis: F.col(axis).bitwiseXOR(F.when(is_set, 0).otherwise(diff_bits))
            }
            updates[axes[0]] = first.bitwiseXOR(
                F.when(is_set, low_mask).otherwise(diff_bits)
            )
            df = df.withColumns(updates)
    bit_cols = [
        F.getbit(axis, F.lit(level)).cast("long")
        for level in range(bits)
        for axis in reversed(axes)
    ]
    df = df.withColumn(
        "curve", sum(F.shiftleft(bit, shift) for shift, bit in enumerate(bit_cols))
    ).drop(*axes)
    # The interleaved bits are the Gray code of the index.
    for step in range((len(bit_cols) - 1).bit_length()):
        df = df.withColumn(
            "curve", F.col("curve").bitwiseXOR(F.shiftright("curve", 1 << step))
        )
    return df


def _materialize_sorted(
    df: DataFrame, sort_cols: Sequence[str], label: str
) -> DataFrame:
    """Sort and materialize rows, adding the partition id (``run``) and the row number within it (``number``)."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position_cols = {
        "run": F.spark_partition_id(),
        "number": F.monotonically_increasing_id() % (1 << _ROW_BITS),
    }
    return saved(sorted_df.withColumns(position_cols), label)


def _partition_weight_offset(
    sorted_df: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return the cumulative weight of the partitions preceding each row's partition, and the total weight."""
    weights = dict(sorted_df.groupBy("run").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (weights.get(pid, 0) for pid in range(max(weights, default=0) + 1)),
            initial=0,
        )
    )
    return bigint_array(offsets)[F.col("run")], offsets[-1]


def _cumulative_weight_midpoint(sorted_df: DataFrame) -> tuple[Column, int]:
    """Return the cumulative ``weight`` at each row's midpoint, and the total weight."""
    partition_offset, total = _partition_weight_offset(sorted_df, F.col("weight"))
    running_weight = F.sum("weight").over(Window.partitionBy("run").orderBy("number"))
    return (
        partition_offset + running_weight - F.shiftright(F.col("weight") + 1, 1),
        total,
    )


def _bucket_index(value: Column, total: int, num_buckets: int) -> Column:
    """Return the bucket containing ``value`` when ``total`` is split into ``num_buckets`` equal-width buckets."""
    return F.call_function(
        "div", value.cast("decimal(20)") * num_buckets, F.lit(max(total, 1))
    )


def _compute_cell_boundaries(
    df: DataFrame, axes: Sequence[str], bits: int
) -> list[list[tuple]]:
    """Return sorted ``(cell, min value)`` pairs for each axis's non-empty cells. Values are binned by midrank."""
    entries = (
        F.struct(
            F.lit(i).alias("axis"),
            *(F.when(F.lit(axis == axes[i]), df[axis]).alias(axis) for axis in axes),
        )
        for i in range(len(axes))
    )
    counts = (
        df.select(F.inline(F.array(*entries)))
        .groupBy("axis", *axes)
        .agg(F.count("*").alias("weight"))
    )
    counts = _materialize_sorted(counts, ["axis", *axes], "grid-values")
    midpoint, total = _cumulative_weight_midpoint(counts)
    num_rows = total // len(axes)
    cell = _bucket_index(
        midpoint - F.col("axis").cast("long") * num_rows, num_rows, 1 << bits
    )
    bounds = (
        counts.withColumn("cell", cell)
        .dropna("all", subset=axes)
        .groupBy("axis", "cell")
    )
    bounds = bounds.agg(*(F.min(axis).alias(axis) for axis in axes)).collect()
    return [
        sorted((row["cell"], row[axis]) for row in bounds if row[axis] is not None)
        for axis in axes
    ]


def _quantise(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace each axis value with its grid cell index. Nulls map to cell 0."""
    for axis, bounds in zip(axes, _compute_cell_boundaries(df, axes, bits)):
        min_values = F.lit([value for _, value in bounds]).cast(
            f"array<{df.schema[axis].dataType.simpleString()}>"
        )
        cell = bigint_array([0, *(cell for cell, _ in bounds)])[F.col("_slice")]
        df = (
            with_slice(df, F.col(axis), min_values, len(bounds))
            .withColumn(axis, cell)
            .drop("_slice")
        )
    return df


def _to_sortable_column(docs: DataFrame, dimension: Column | str) -> Column:
    """Convert a dimension so its order survives a Python round trip, which reorders timestamps in some time zones."""
    column = F.col(dimension) if isinstance(dimension, str) else dimension
    dtype = docs.select(dimension).dtypes[0][1]
    if dtype == "timestamp_ntz":
        return column.cast("string")
    return F.unix_micros(column) if dtype == "timestamp" else column


def _shard_starts_by_weight(
    sorted_df: DataFrame, position: Column, num_shards: int, num_rows: int
) -> list[int]:
    """Return each shard's start position, assigning rows to shards by their cumulative weight midpoint."""
    midpoint, total = _cumulative_weight_midpoint(sorted_df)
    assigned = sorted_df.select(
        _bucket_index(midpoint, total, num_shards).alias("shard"),
        position.alias("position"),
    )
    starts = dict(assigned.groupBy("shard").min("position").collect())
    return list(
        accumulate(
            (starts.get(shard, num_rows) for shard in reversed(range(num_shards))), min
        )
    )[::-1]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = GRID_BITS,
) -> DataFrame:
    """Add or replace ``curve_index`` and the zero-based ``shard`` and ``slot`` (row position within the shard).

    Shards are contiguous ranges of the Hilbert curve over ``dimensions``, which may be strings, numbers, dates or
    timestamps. Their row counts differ by at most one. Given a ``weight``, such as text size in bytes, each shard's
    weight instead deviates from the mean by at most the largest row weight. Null weights and those below 1 count as 1.

    Nulls sort first in each dimension. Rows within a cell are ordered by a hash of ``text``, which keeps identical
    texts adjacent, and then by ``doc_id``. A dense cell can be split across shards, so a hot source or many duplicates
    cause no skew. Duplicate rows get distinct slots, and ``text`` and all other columns are unchanged.
    """
    if (
        num_shards < 1
        or not 1 <= bits <= MAX_GRID_BITS
        or not 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"sharding needs a shard, 1 to {MAX_GRID_BITS} bits per dimension and 1 to 63 bits in all"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    keyed = docs.select(
        *(
            _to_sortable_column(docs, dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes)
        ),
        F.xxhash64("text").alias("content"),
        "doc_id",
        # Break ties by input partition so range partitioning can split even large groups of identical rows.
        F.spark_partition_id().alias("origin"),
        F.greatest(F.lit(weight).cast("long"), F.lit(1)).alias("weight"),
        F.struct("*").alias("row"),
    )
    indexed = with_hilbert_index(_quantise(keyed, axes, bits), axes, bits)
    sorted_df = _materialize_sorted(
        indexed, ["curve", "content", "doc_id", "origin"], "curve-order"
    )
    partition_offset, num_rows = _partition_weight_offset(sorted_df, F.lit(1))
    position = partition_offset + F.col("number")
    if weight is None:
        starts = bigint_array(
            -(-shard * num_rows // num_shards) for shard in range(num_shards)
        )
    else:
        starts = bigint_array(
            _shard_starts_by_weight(sorted_df, position, num_shards, num_rows)
        )
    sharded = with_slice(sorted_df, position, starts, num_shards)
    shard = F.col("_slice") - 1
    shard_cols = {
        "curve_index": F.col("curve"),
        "shard": shard,
        "slot": position - starts[shard],
    }
    row = reduce(
        lambda acc, field: acc.withField(*field), shard_cols.items(), F.col("row")
    )
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame,
    path: str,
    dimensions: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write :func:`assign_shards` output to new ``shard=N`` partitions without a shuffle and return the manifest.

    The manifest lists each file's ``file_path``, ``shard``, ``n_rows`` and a ``min``/``max`` struct per dimension.
    It is written last, to ``_manifest``, where :func:`read_shards` and other loaders use it for file pruning.
    """
    writer = sharded.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(path, mode="errorifexists", partitionBy="shard")
    written_df = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    bounds = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    file_path = written_df.metadataColumn("_metadata")["file_path"].alias("file_path")
    write_table(sharded.limit(0), join_path(path, _EMPTY_SHARD))
    manifest = written_df.groupBy(file_path, "shard").agg(
        F.count("*").alias("n_rows"), *bounds
    )
    return write_table(manifest, join_path(path, _FILE_LIST))


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read :func:`write_shards` output, filtered to inclusive ``(lower, upper)`` ranges on its dimensions.

    A bound of None is unbounded, and nulls never match a range that has a bound. Only files that overlap every range
    are opened. Spark alone would list every file and read its footer; this collects only the matching file names.
    """
    manifest, empty_df = (
        spark.read.parquet(join_path(path, name)) for name in (_FILE_LIST, _EMPTY_SHARD)
    )
    predicate = F.lit(True)
    for name, (lower, upper) in ranges.items():
        if lower is not None:
            manifest = manifest.where(F.col(name)["max"] >= lower)
            predicate = predicate & (F.col(name) >= lower)
        if upper is not None:
            manifest = manifest.where(F.col(name)["min"] <= upper)
            predicate = predicate & (F.col(name) <= upper)
    matching_files = manifest.select("shard", "file_path").collect()
    paths = [
        join_path(path, f"shard={shard}", basename(file_path))
        for shard, file_path in matching_files
    ]
    df = (
        spark.read.schema(empty_df.schema).option("basePath", path).parquet(*paths)
        if paths
        else empty_df
    )
    return df.where(predicate).to(empty_df.schema)
