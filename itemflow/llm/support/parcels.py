"""Shuffle large numbers of small fixed-width records by packing them into one row per bucket.

The storage and CPU overhead of a Spark row outweighs a record of a dozen bytes. Each task therefore packs all its
records for a bucket into one binary value, and ``groupBy("bucket")`` co-locates the packed rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from itemflow.llm.support.arrays import mix64, concat_ranges, run_offsets
from itemflow.llm.support.words import text_bytes

PACKED_RECORD_FIELDS = "bucket long, records binary"
MAX_DIRECT_BUCKETS = 1 << 13


def _transpose_bytes(
    data: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Transpose each packed value in place. Grouping bytes by their position in the record compresses far better."""
    for i in np.flatnonzero(np.diff(offsets) > max(shape)):
        payload = data[offsets[i] : offsets[i + 1]]
        payload[:] = payload.reshape(shape).T.ravel()
    return data


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``PACKED_RECORD_FIELDS`` row per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    offsets = run_offsets(buckets)
    byte_offsets = (offsets * records.itemsize).astype(np.int32)
    data = _transpose_bytes(
        records.take(order).view(np.uint8), byte_offsets, (-1, records.itemsize)
    )
    payloads = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (byte_offsets, data))]
    )
    return pa.record_batch({"bucket": buckets[offsets[:-1]], "records": payloads})


def unpack_records(packed_table: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Unpack a table of packed rows into a single record array."""
    data, offsets = text_bytes(packed_table["records"].combine_chunks())
    return _transpose_bytes(data.copy(), offsets, (record_dtype.itemsize, -1)).view(
        record_dtype
    )


def surplus(limit: int, *keys: np.ndarray) -> np.ndarray:
    """Return the indices of all records beyond the first ``limit`` for each key."""
    order = np.lexsort(keys)
    return order[
        concat_ranges(0, np.diff(run_offsets(*(key[order] for key in keys)))) >= limit
    ]


class ShuffleRouter:
    """Route records of one dtype to buckets, avoiding single-record packed rows when there are many buckets.

    Above ``MAX_DIRECT_BUCKETS``, records are shuffled in two stages through a square grid of intermediate buckets,
    with a column per group of map tasks and a row per group of destination buckets. In each stage a sender then
    emits only about ``sqrt(buckets)`` packed rows.
    """

    def __init__(self, record_dtype: np.dtype, buckets: int):
        self._side = math.isqrt(buckets) if buckets > MAX_DIRECT_BUCKETS else None
        self._addressed = np.dtype([("bucket", "<i8"), ("record", record_dtype)])

    def pack(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack a task's records for :meth:`deliver`."""
        if self._side is None:
            return pack(records, buckets)
        keyed_records = np.empty(len(records), self._addressed)
        keyed_records["bucket"], keyed_records["record"] = buckets, records
        row = mix64(buckets.astype(np.uint64)) % self._side
        column = TaskContext.get().partitionId() % self._side
        return pack(keyed_records, row * self._side + column)

    def deliver(
        self,
        packed_df: DataFrame,
        select_resolved: Callable[..., np.ndarray] | None = None,
    ) -> DataFrame:
        """Return packed rows keyed by destination bucket, ready to be grouped and unpacked.

        ``select_resolved`` takes an intermediate bucket's records and their destinations, and selects those that no
        longer need to be co-located. These keep the intermediate bucket's id, which reduces skew on hot buckets.
        """

        def forward(group: pa.Table) -> pa.Table:
            keyed_records = unpack_records(group, self._addressed)
            if select_resolved:
                keyed_records["bucket"][
                    select_resolved(keyed_records["record"], keyed_records["bucket"])
                ] = group["bucket"][0].as_py()
            return pa.table(pack(keyed_records["record"], keyed_records["bucket"]))

        return (
            packed_df
            if self._side is None
            else packed_df.groupBy("bucket").applyInArrow(forward, PACKED_RECORD_FIELDS)
        )
