"""Id generation for records that arrive without a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_id(namespace: str, seq: Column) -> Column:
    """Generate a UUID-formatted (8-4-4-4-12) id that depends only on ``namespace`` and ``seq``.

    Redeliveries, task retries and reruns all produce the same id, so none of them creates a duplicate item.
    """
    digest = F.md5(F.concat(F.lit(f"{namespace}:"), seq.cast("string")))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
