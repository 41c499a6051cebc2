"""The pinned placement rule for integer keys.

Twelve partitions; the eight heavy keys 9500000, 9500012, ..., 9500084 would
all fall in partition 8 under ``key mod 12``, so each is pinned to a
partition of its own (0 to 7).  Every other key goes to ``key mod 12`` taken
non-negative, and a null key to partition 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pinned keys are PINNED_BASE + PINNED_STEP * i for i in 0 .. PINNED_COUNT-1.
PINNED_BASE = 9500000
PINNED_STEP = 12
PINNED_COUNT = 8
PINNED_PARTITIONS = 12


def pinned_pid(
    key: Column | str,
    partitions: int = PINNED_PARTITIONS,
    base: int = PINNED_BASE,
    step: int = PINNED_STEP,
    count: int = PINNED_COUNT,
) -> Column:
    """INT partition id of a BIGINT key under the pinned rule."""
    key = F.col(key) if isinstance(key, str) else key
    last = base + step * (count - 1)
    # No arithmetic on keys outside the pinned range, so extreme 64-bit keys
    # cannot overflow.
    pinned = key.between(base, last) & (F.pmod(key, F.lit(step)) == F.lit(base % step))
    return (
        F.when(key.isNull(), F.lit(0))
        .when(pinned, (key - F.lit(base)).cast("bigint") / F.lit(step))
        .otherwise(F.pmod(key, F.lit(partitions)))
    ).cast("int")
