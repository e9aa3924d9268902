"""Limit the memory footprint of Python workers between tasks.

Spark reuses workers across stages, and both the Arrow and C library allocators retain freed memory.
Neither can reuse what the other holds, so a worker would grow to the sum of their peaks and never shrink.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_free_memory() -> None:
    """Release freed memory to the operating system, as far as the allocators allow."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing_memory(task: BatchMap) -> BatchMap:
    """Wrap a ``mapInArrow`` function to release freed memory before and after it runs."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_free_memory()
        yield from task(batches)
        release_free_memory()

    return wrapper
