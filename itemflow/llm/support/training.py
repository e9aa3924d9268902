"""Utilities for training small NumPy classifiers on a bounded sample of labelled rows."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.support.memory import release_free_memory

SEED = 20_240_101
MAX_LABELS = 10_000
_SAMPLE_HASH_RANGE = 2**53


def sample_per_label(df: DataFrame, content_hash: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows with a non-null ``label``, balanced across labels with enough rows.

    ``content_hash`` determines whether a row is sampled, so partitioning and retries do not change the sample.
    Neither do duplicates: each label's sampling rate is based on its number of distinct hashes.
    """
    df = df.where(F.col("label").isNotNull())
    label_counts = (
        df.groupBy("label")
        .agg(F.count_distinct(content_hash))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a classifier can tell {MAX_LABELS} labels apart at most")
    if not label_counts:
        return df
    fraction_entries, remaining_rows = [], max_rows
    for i, (label, count) in enumerate(sorted(label_counts, key=lambda row: row[::-1])):
        quota = min(count, remaining_rows / (len(label_counts) - i))
        fraction_entries += [F.lit(label), F.lit(quota / count)]
        remaining_rows -= quota
    rank = (
        F.pmod(content_hash, F.lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        / F.create_map(*fraction_entries)[F.col("label")]
    )
    return df.where(rank < 1).distinct().orderBy(rank, "label").limit(max_rows)


def map_shards(
    examples_df: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema_ddl: str,
) -> DataFrame:
    """Hash-partition examples on ``lot`` and run ``func`` in one task per shard, sorted by hash and ``label``."""

    def process_shard(shard: pa.Table) -> pa.Table:
        release_free_memory()
        result = func(
            shard.sort_by([(name, "ascending") for name in ("turn", "label")])
        )
        release_free_memory()
        return pa.table(result)

    shuffle_key = F.xxhash64("lot")
    sharded_df = examples_df.withColumns(
        {
            "turn": shuffle_key,
            "shard": F.pmod(shuffle_key, F.lit(num_shards)).cast("int"),
        }
    )
    return (
        sharded_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema_ddl)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of a batch's mean cross-entropy loss with respect to its logits."""
    gradient = softmax(logits)
    gradient[np.arange(len(targets)), targets] -= 1
    return gradient / len(targets)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with linear learning rate decay to zero over ``steps`` updates."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, steps: int):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._done = 0

    def update(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        rate *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
