"""Test helper for finding which tables a physical plan shuffles."""

import re

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the file scans that feed a shuffle with no join or aggregation in between."""
    return re.findall(
        r"- Exchange .*\n(?:[ :+-]*(?:Project|Filter|Union).*\n)*[ :+-]*(FileScan .*)",
        plan,
    )
