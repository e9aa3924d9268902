"""Test helpers for measuring how much of a table a job scans."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.frames import configured


def corrupt_snapshots_without_keys(out_dir: str, keys: set[str]) -> int:
    """Corrupt snapshot files containing none of `keys` so that reading them fails, and return their count."""
    files = Path(out_dir).glob("**/snapshots/**/part-*")
    unmatched_files = [
        file
        for file in files
        if keys.isdisjoint(pq.ParquetFile(file).read()["item_id"].to_pylist())
    ]
    for file in unmatched_files:
        file.write_bytes(bytes(file.stat().st_size))
    return len(unmatched_files)


def count_scanned_rows(df) -> int:
    """Execute `df` and count the rows its Parquet scans decode after file, row group and page skipping."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_plan = df.select("*")._jdf.queryExecution().executedPlan()
        executed_plan.execute().count()
    leaves = executed_plan.collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
