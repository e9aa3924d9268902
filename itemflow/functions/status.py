"""Expressions for the three known statuses. The table accepts any string, so each function handles unknown values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The known statuses and their numeric codes.
UNDETERMINED = "undetermined"
NORMAL = "normal"
FAULT = "fault"
STATUS_CODES = {UNDETERMINED: 1, NORMAL: 2, FAULT: 3}

OTHER = "other"
STATUS_CLASSES = (*STATUS_CODES, OTHER)
VERDICTS = (NORMAL, FAULT)


def _map_value(value: Column, mapping: dict) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(part) for pair in mapping.items() for part in pair)), value
    )


def status_code(status: Column) -> Column:
    """Return the numeric code for a status, or null if the status is unknown."""
    return _map_value(status, STATUS_CODES)


def status_name(code: Column) -> Column:
    """Return the status for a numeric code, or null if the code is unknown."""
    return _map_value(code, {number: name for name, number in STATUS_CODES.items()})


def status_class(status: Column) -> Column:
    """Keep known statuses and map everything else, including null, to 'other'."""
    return F.when(status.isin(*STATUS_CODES), status).otherwise(OTHER)


def intended_status(status: Column) -> Column:
    """Normalize a padded, mixed-case or numeric string to a known status, or null if none matches."""
    normalized = F.translate(
        F.trim(status), string.ascii_uppercase, string.ascii_lowercase
    )
    aliases = {
        alias: name
        for name, code in STATUS_CODES.items()
        for alias in (name, str(code))
    }
    return _map_value(normalized, aliases)
