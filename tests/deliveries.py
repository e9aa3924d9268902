"""Test helpers that feed rows to a streaming job, restarting it for each delivery."""

import uuid
from collections.abc import Callable
from pathlib import Path
from unittest import mock

from itemflow.sources.batches import BatchLog
from itemflow.streaming.job import StreamJob
from tests.awkward_data import write_rows


class StreamTestHarness:
    """Run a job with its inputs and checkpoint under ``folder``, rebuilding it each time to simulate a restart."""

    def __init__(self, folder: Path, build_job: Callable[[], StreamJob]):
        self.folder = folder
        self.build_job = build_job

    def run(self, *rows_per_feed: list[dict]) -> StreamJob:
        """Write one file per feed and run the job until all available input is processed."""
        job = self.build_job()
        for feed, rows in zip(job.feeds, rows_per_feed, strict=True):
            write_rows(self.folder / feed / f"{uuid.uuid4()}.parquet", feed, rows)
        input_dirs = (str(self.folder / feed) for feed in job.feeds)
        job.follow(
            *input_dirs, checkpoint=str(self.folder / "checkpoint")
        ).awaitTermination()
        return job


def fail_after_first_write():
    """Make a batch fail after writing one output but before Spark commits the batch to its checkpoint."""
    original_write = BatchLog.write

    def write_and_fail(*args):
        original_write(*args)
        if args[1] > 0:
            raise OSError("power cut")

    return mock.patch.object(BatchLog, "write", write_and_fail)
