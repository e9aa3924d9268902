"""Timestamp arithmetic that is independent of the session time zone.

Timestamps are ``timestamp_ntz`` values in UTC. ``date_format``, ``date_trunc`` and ``unix_micros``
convert such values through the session time zone and shift those in a daylight-saving gap,
so everything here is built from interval arithmetic and casts.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Item timestamps are stored in local time (UTC+8) as 'yyyy-MM-dd HH:mm:ss'.
LOCAL_OFFSET_HOURS = 8
TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])-"

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def interval(micros: int | Column) -> Column:
    """Convert microseconds to an interval that can be added to a timestamp."""
    return F.expr("INTERVAL '0.000001' SECOND") * micros


def clock(dt: datetime | None = None) -> Column:
    """Return ``dt`` as a UTC timestamp column, defaulting to the query start time.

    A naive datetime is assumed to be in UTC.
    """
    if dt is None:
        return clock(_EPOCH) + interval(F.unix_micros(F.current_timestamp()))
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval(1))


def epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(clock(_EPOCH), ts)


def floor_to(ts: Column, window_micros: int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned window of ``window_micros`` microseconds."""
    return ts - interval(F.pmod(epoch_micros(ts), F.lit(window_micros)))


def _to_local_time(ts: Column) -> Column:
    return ts + interval(LOCAL_OFFSET_HOURS * HOUR)


def local_stamp(ts: Column | datetime | None = None) -> Column:
    """Format a timestamp for an item's time columns: local time, truncated (not rounded) to the second."""
    utc_ts = ts if isinstance(ts, Column) else clock(ts)
    return F.substring(_to_local_time(utc_ts).cast("string"), 1, TIMESTAMP_LENGTH)


def local_day(ts: Column) -> Column:
    """Return the local date of a UTC timestamp."""
    return _to_local_time(ts).cast("date")


def on_local_day(ts: Column, day: date) -> Column:
    """Check whether a timestamp falls on a local date, using a range predicate that can be pushed down to the scan."""
    start = clock(datetime.combine(day, time())) - interval(LOCAL_OFFSET_HOURS * HOUR)
    return (ts >= start) & (ts < start + interval(DAY))


def check_stamp(text: Column) -> Column:
    """Classify a stored timestamp string as 'missing', 'bad_format', 'impossible' or 'ok'."""
    return (
        F.when(text.isNull(), "missing")
        .when(~text.rlike(TIMESTAMP_PATTERN), "bad_format")
        .when(
            text.startswith("0000") | text.try_cast("timestamp_ntz").isNull(),
            "impossible",
        )
        .otherwise("ok")
    )


def extract_year_month(text: Column) -> Column:
    """Return the 'yyyy-MM' prefix of a stored timestamp string, or 'unknown' if it has no valid prefix."""
    return F.when(
        text.rlike(MONTH_PATTERN), F.substring(text, 1, len("yyyy-MM"))
    ).otherwise("unknown")
