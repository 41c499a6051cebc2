"""Salt and routing expressions.

Salts are hashes of row values rather than random draws, so a retried or
recomputed task gives every row the same salt again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_salt(n: int, *cols: Column | str, seed: int = 0) -> Column:
    """An INT salt in ``[0, n)`` from a 64-bit hash of the given columns."""
    if n < 1:
        raise ValueError("the number of salts must be at least 1")
    if n == 1:
        return F.lit(0).cast("int")
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    if seed:
        cols = [F.lit(seed).cast("bigint")] + cols
    return F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")


def salt_route(keys: list[Column | str], salt: Column | str, partitions: int) -> Column:
    """Partition id for a (key, salt) pair: consecutive salts of one key land
    on consecutive partitions, so ``n <= partitions`` salts never collide."""
    keys = [F.col(c) if isinstance(c, str) else c for c in keys]
    salt = F.col(salt) if isinstance(salt, str) else salt
    return F.pmod(F.hash(*keys).cast("bigint") + salt, F.lit(partitions)).cast("int")
