"""Moving between wall-clock (TIMESTAMP_NTZ) times and instants.

Streaming watermarks need TIMESTAMP instants.  A wall-clock value is read as
UTC by arithmetic on microseconds since 1970, and windows are cut on that
count, so an hourly window starts on the wall-clock hour whatever the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time ``col``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", _epoch(), col)


def bucket_instant(col: Column | str, micros: int) -> Column:
    """Instant of the start of the ``micros``-long bucket holding wall time ``col``."""
    m = wall_micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def instant_to_wall(col: Column | str) -> Column:
    """The wall-clock TIMESTAMP_NTZ (UTC reading) of an instant."""
    col = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch())


def millis_to_wall(millis: int) -> Column:
    """The wall-clock TIMESTAMP_NTZ ``millis`` milliseconds after 1970 (UTC)."""
    return F.timestamp_add("MILLISECOND", F.lit(millis).cast("bigint"), _epoch())
