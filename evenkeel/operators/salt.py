"""Salting: spread one key's rows over several groups, and undo it.

The salt is its own INT column, never glued into the key, so keys that
contain underscores, empty keys and null keys pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.salt import hash_salt

SALT = "salt"


def free_name(df: DataFrame, base: str = SALT) -> str:
    """``base``, or ``base`` with underscores prepended until no column has it."""
    name = base
    while name in df.columns:
        name = "_" + name
    return name


def add_salt(
    df: DataFrame,
    n: int,
    by: list[str] | None = None,
    name: str | None = None,
    seed: int = 0,
    mode: str = "hash",
) -> DataFrame:
    """Add an INT salt in ``[0, n)``.

    ``mode="hash"`` (the default) hashes the ``by`` columns (every column by
    default): a rerun, a retried task or another input partitioning gives
    each row the same salt, and equal rows share a salt.  ``by`` must vary
    within a key for the salt to spread that key.  ``mode="random"`` draws
    the salt from a seeded uniform generator, which spreads even identical
    rows but repeats only over the same input partitioning.
    """
    if mode == "random":
        salt = F.floor(F.rand(seed) * F.lit(n)).cast("int")
    elif mode == "hash":
        salt = hash_salt(n, *(by or list(df.columns)), seed=seed)
    else:
        raise ValueError(f"unknown salt mode: {mode}")
    return df.withColumn(name or free_name(df), salt)


def replicate(df: DataFrame, n: int, name: str | None = None) -> DataFrame:
    """Copy every row once per salt ``0 .. n-1`` (the even side of a salted join)."""
    if n < 1:
        raise ValueError("the number of salts must be at least 1")
    return df.withColumn(
        name or free_name(df), F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    )


def remove_salt(df: DataFrame, name: str = SALT) -> DataFrame:
    """Drop the salt column, restoring the original rows."""
    return df.drop(name)
