"""Spark session setup for the command line, tests and notebooks.

The library gives the same results in any session; these settings only reduce run time and memory use.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each expression costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more classes than the default 100-entry codegen cache can retain for the next one.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming state has one row per key, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("itemflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
