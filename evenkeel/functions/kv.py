"""Parsing headerless ``key,value`` lines without quoting.

A line is split at every comma and empty fields at the end are dropped.  The
typed reading wants a first field of an optional sign and ASCII digits that
fits a signed 64-bit integer, and at least two fields.  Nothing is trimmed:
quotes, spaces and a trailing carriage return are ordinary characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 64-bit key: optional sign, then ASCII digits, nothing else.  ``\z`` is the
# very end: ``$`` would also match before a trailing carriage return.
LONG_KEY_PATTERN = r"^[+-]?[0-9]+\z"


def kv_fields(line: Column | str) -> Column:
    """Fields of a line: split at every comma, trailing empty fields dropped."""
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(line, ",+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def parse_long_key(field: Column) -> Column:
    """The field as a BIGINT, or null if it is not a plain 64-bit integer."""
    return F.when(field.rlike(LONG_KEY_PATTERN), field.try_cast("bigint"))


def kv_reject_reason(fields: Column) -> Column:
    """Why a line fails the typed reading: 'bad_key', 'missing_value' or null."""
    key = parse_long_key(F.get(fields, 0))
    return (
        F.when(key.isNull(), F.lit("bad_key"))
        .when(F.size(fields) < 2, F.lit("missing_value"))
    )
