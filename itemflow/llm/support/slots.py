"""Sum sparse updates from many tasks into one fixed-size array, such as a model's weights."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from itemflow.llm.support.parcels import PACKED_RECORD_FIELDS, pack, unpack_records

SLOTS_PER_BUCKET = 1 << 14


class SlotAggregator:
    """Aggregate sparse updates into a ``(size, width)`` array. Updates are shuffled as ``shuffle_dtype``."""

    def __init__(self, size: int, width: int = 1, shuffle_dtype: type = np.float32):
        self.size, self.width = size, width
        self._record = np.dtype([("slot", "<u2"), ("values", shuffle_dtype, (width,))])

    def parcels(self, slots: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Pack one task's updates into ``PACKED_RECORD_FIELDS`` rows."""
        records = np.empty(len(slots), self._record)
        records["slot"], records["values"] = slots % SLOTS_PER_BUCKET, values.reshape(
            -1, self.width
        )
        return pack(records, slots // SLOTS_PER_BUCKET)

    def collect(self, packed_df: DataFrame, encode=np.float32) -> np.ndarray:
        """Sum and encode each range of slots on the executors, then collect the totals to the driver."""

        def sum_bucket(bucket: pa.Table) -> pa.Table:
            records = unpack_records(bucket, self._record)
            sums = [
                np.bincount(records["slot"], column, SLOTS_PER_BUCKET)
                for column in records["values"].T
            ]
            compressed = zlib.compress(encode(np.column_stack(sums)).tobytes(), level=1)
            return pa.table({"bucket": bucket["bucket"][:1], "records": [compressed]})

        totals = np.zeros(
            (-(-self.size // SLOTS_PER_BUCKET), SLOTS_PER_BUCKET * self.width),
            encode(np.zeros(2)).dtype,
        )
        for bucket, sums in (
            packed_df.groupBy("bucket")
            .applyInArrow(sum_bucket, PACKED_RECORD_FIELDS)
            .collect()
        ):
            totals[bucket] = np.frombuffer(zlib.decompress(sums), totals.dtype)
        return totals.reshape(-1, self.width)[: self.size]
