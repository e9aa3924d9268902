"""Backfill a streaming job from archived logs before it goes live."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.sources.folders import require_path_absent, join_path
from itemflow.streaming.job import StreamJob

QUANTILE_ACCURACY = 100


def _build_chunk_filters(archive: DataFrame, num_chunks: int) -> list[Column]:
    """Build range filters that split an archive into roughly equal chunks; rows with null ``seq`` go in the first."""
    # Raw seed documents have no arrival order, and the stream that consumes them is order-independent.
    range_key = F.col("seq") if "seq" in archive.columns else F.xxhash64("file_path")
    quantiles = [i / num_chunks for i in range(num_chunks)]
    bounds = (
        archive.agg(
            F.percentile_approx(range_key, quantiles, QUANTILE_ACCURACY)
        ).first()[0]
        or [0] * num_chunks
    )
    bound_filters = [
        F.lit(True),
        *(range_key.isNotNull() & (range_key > bound) for bound in bounds[1:]),
        F.lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(bound_filters)
    ]


def backfill(
    job: StreamJob, archives: Sequence[DataFrame], work_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Run a job over complete archives, one per feed, in chunks and return its result.

    The job stops after each chunk and resumes from its checkpoint for the next, which bounds the
    batch size. Afterwards it can continue streaming from ``work_dir/inbox/FEED`` with the
    checkpoint ``work_dir/checkpoint``.
    """
    require_path_absent(job.spark, work_dir)
    input_dirs = [join_path(work_dir, "inbox", feed) for feed in job.feeds]
    if job.feeds_share_seq:
        filters_per_feed = [_build_chunk_filters(archives[0], num_chunks)] * len(
            archives
        )
    else:
        filters_per_feed = [
            _build_chunk_filters(archive, num_chunks) for archive in archives
        ]
    for chunk_filters in zip(*filters_per_feed):
        for archive, chunk_filter, input_dir in zip(
            archives, chunk_filters, input_dirs, strict=True
        ):
            archive.where(chunk_filter).write.parquet(input_dir, mode="append")
        job.follow(
            *input_dirs, checkpoint=join_path(work_dir, "checkpoint")
        ).awaitTermination()
    return job.result()
