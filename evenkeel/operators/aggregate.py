"""Aggregations per key, plain and skew-resistant.

Spark already combines sums map-side, so a plain ``groupBy`` copes with a hot
key for mergeable aggregates.  The salted forms add a first stage per
``(key, salt)`` that many tasks share and a second stage per key; they matter
when the first stage itself is heavy (large partial states, or a task that
must not hold more than a given number of a key's rows).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.salt import hash_salt
from evenkeel.operators.profile import collect_hot_keys, key_counts, split_hot_cold
from evenkeel.operators.salt import free_name
from evenkeel.session import DEFAULT_BROADCAST_ROWS


@dataclass(frozen=True)
class Agg:
    """A mergeable aggregate: kind is rows, count, sum, min, max or avg."""

    kind: str
    col: str | None
    name: str

    def partial(self, prefix: str) -> list[Column]:
        c = F.col(self.col) if self.col else None
        p = f"{prefix}{self.name}"
        if self.kind == "rows":
            return [F.count(F.lit(1)).alias(p)]
        if self.kind == "count":
            return [F.count(c).alias(p)]
        if self.kind in ("sum", "min", "max"):
            return [getattr(F, self.kind)(c).alias(p)]
        if self.kind == "avg":
            return [F.sum(c).alias(p + "_s"), F.count(c).alias(p + "_n")]
        raise ValueError(f"not a mergeable aggregate: {self.kind}")

    def merge(self, prefix: str) -> Column:
        p = f"{prefix}{self.name}"
        if self.kind in ("rows", "count"):
            return F.sum(p).cast("bigint").alias(self.name)
        if self.kind in ("sum", "min", "max"):
            return getattr(F, self.kind)(p).alias(self.name)
        # avg: the plain average from merged sums and counts, not a mean of means
        return (F.sum(p + "_s") / F.sum(p + "_n")).cast("double").alias(self.name)

    def plain(self) -> Column:
        c = F.col(self.col) if self.col else None
        if self.kind == "rows":
            return F.count(F.lit(1)).alias(self.name)
        if self.kind == "count":
            return F.count(c).alias(self.name)
        if self.kind == "avg":
            return F.avg(c).cast("double").alias(self.name)
        return getattr(F, self.kind)(c).alias(self.name)


def totals_aggs(value: str = "amount_cents") -> list[Agg]:
    """Row count and sum of ``value``, the totals every sum query reports."""
    return [Agg("rows", None, "n_rows"), Agg("sum", value, "total_cents")]


def aggregate(df: DataFrame, keys: list[str], aggs: list[Agg]) -> DataFrame:
    """The plain ``groupBy(keys).agg(...)``; null keys form their own group."""
    return df.groupBy(*keys).agg(*[a.plain() for a in aggs])


def salted_partial(
    df: DataFrame, keys: list[str], aggs: list[Agg], salt: Column, salt_name: str = "salt"
) -> DataFrame:
    """First stage: partial aggregates per (keys, salt), at most one row per salt."""
    return df.withColumn(salt_name, salt).groupBy(*keys, salt_name).agg(
        *[p for a in aggs for p in a.partial("__p_")]
    )


def merge_partials(partials: DataFrame, keys: list[str], aggs: list[Agg]) -> DataFrame:
    """Second stage: merge the salt groups of each key."""
    return partials.groupBy(*keys).agg(*[a.merge("__p_") for a in aggs])


def salted_aggregate(
    df: DataFrame,
    keys: list[str],
    aggs: list[Agg],
    salts: int = 10,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Two-stage aggregation over ``salts`` hash salts; equals :func:`aggregate`."""
    salt_by = salt_by or list(df.columns)
    name = free_name(df)
    partials = salted_partial(df, keys, aggs, hash_salt(salts, *salt_by), name)
    return merge_partials(partials, keys, aggs)


def combine_salted(
    df: DataFrame,
    keys: list[str],
    partial: Callable[[DataFrame, list[str]], DataFrame],
    merge: Callable[[DataFrame, list[str]], DataFrame],
    salts: int = 10,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Two-stage grouping by rules of the caller, for results that do not simply add up.

    ``partial`` gets the rows and the columns to group them by, the keys and
    a salt, and returns rows that keep these columns.  ``merge`` gets what
    that gave, with the keys alone.  A hot key's rows are thus shared by
    ``salts`` tasks, and ``merge`` sees only what they have left.
    """
    name = free_name(df)
    salted = df.withColumn(name, hash_salt(salts, *(salt_by or df.columns)))
    return merge(partial(salted, [*keys, name]).drop(name), keys)


def salted_partial_sum(
    df: DataFrame, key: str, salt: Column, value: str = "amount_cents"
) -> DataFrame:
    """First stage of a salted sum with a caller-given salt: key, salt, n_rows, total_cents."""
    return df.withColumn("salt", salt.cast("int")).groupBy(key, "salt").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("total_cents")
    )


def split_aggregate(
    df: DataFrame,
    key: str,
    aggs: list[Agg],
    hot: list | None = None,
    k: int = 2,
    salts: int = 10,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Aggregate the hot keys' rows with salts and the others plainly, then append.

    ``hot`` defaults to the ``k`` hottest keys of a 10% sample, found once.
    Every key, the null key included, appears exactly once in the result.
    """
    if hot is None:
        hot = collect_hot_keys(df, key, k)
    hot_rows, cold_rows = split_hot_cold(df, key, hot)
    hot_part = salted_aggregate(hot_rows, [key], aggs, salts, salt_by)
    cold_part = aggregate(cold_rows, [key], aggs)
    return hot_part.unionByName(cold_part)


def bounded_partials(
    df: DataFrame, key: str, aggs: list[Agg], max_group_rows: int, salt_by: list[str] | None = None
) -> DataFrame:
    """Partial aggregates per key and ``__salt``, each of at most ``max_group_rows`` rows.

    ``__p___rows`` tells each group's rows.  Keys within the limit (the null
    key is one, too) are not salted.  A heavier key is spread by a hash of
    ``salt_by``.  Where that leaves a group above the limit, since many of
    its rows are equal, the group's rows are numbered and cut into blocks.
    """
    aggs = [*aggs, Agg("rows", None, "__rows")]
    counts = key_counts(df.select(F.col(key).alias("__key")), "__key", "__n")
    # Twice the salts that would just do, so that hardly a group exceeds the limit by chance.
    salts = F.ceil(2 * F.col("__n") / max_group_rows).cast("int").alias("__s")
    heavy = counts.where(F.col("__n") > max_group_rows).select("__key", salts).checkpoint()
    side = F.broadcast(heavy) if heavy.count() <= DEFAULT_BROADCAST_ROWS else heavy
    sized = df.join(side, F.col(key).eqNullSafe(F.col("__key")), "left")
    salt = F.pmod(F.xxhash64(*(salt_by or df.columns)), F.coalesce("__s", F.lit(1)))
    salted = sized.select(*df.columns, salt.alias("__salt"))
    partials = _partials(salted, key, aggs).checkpoint()
    over = partials.where(F.col("__p___rows") > max_group_rows)
    if over.isEmpty():
        return partials
    names = over.select(F.col(key).alias("__key"), F.col("__salt").alias("__over"))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__salt") == F.col("__over"))
    # The numbers are written down, so a task that runs again sees the same ones.
    rows = salted.join(names, same, "left_semi").withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    blocks = rows.withColumn("__salt", -1 - F.floor(F.col("__row") / max_group_rows))
    return partials.where(F.col("__p___rows") <= max_group_rows).unionByName(_partials(blocks, key, aggs))


def _partials(salted: DataFrame, key: str, aggs: list[Agg]) -> DataFrame:
    return salted.groupBy(key, "__salt").agg(*[p for a in aggs for p in a.partial("__p_")])


def recursive_salt_aggregate(
    df: DataFrame,
    key: str,
    aggs: list[Agg],
    max_group_rows: int = 50_000,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Aggregate per key with as many salts per key as its size needs.

    No first-stage group has more than ``max_group_rows`` rows, see
    :func:`bounded_partials`; equals :func:`aggregate`.
    """
    return merge_partials(bounded_partials(df, key, aggs, max_group_rows, salt_by), [key], aggs)


def group_values(
    df: DataFrame,
    key: str,
    value: str,
    salts: int | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """All non-null values of each key in one ascending list, duplicates kept.

    ``n_rows`` counts every row, null values included.  A key's list is
    necessarily built by one task.  With ``salts``, partial lists are sorted
    per (key, salt) by many tasks first, so the final task only merges
    ``salts`` sorted runs (the sort is adaptive to runs) instead of sorting
    the hot key's values from scratch.
    """
    if not salts:
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list(value)).alias("vals")
        )
    return salted_group_values(df, key, value, salts, salt_by).select(key, "n_rows", "vals")


def salted_group_values(
    df: DataFrame, key: str, value: str, salts: int, salt_by: list[str] | None = None
) -> DataFrame:
    """:func:`group_values` from sorted lists per salt, and what these took over.

    ``n_parts`` is the number of non-empty lists merged into ``vals`` and
    ``largest_part`` the length of the longest.
    """
    salt_by = salt_by or list(df.columns)
    partial = (
        df.withColumn("__salt", hash_salt(salts, *salt_by))
        .groupBy(key, "__salt")
        .agg(F.count(F.lit(1)).alias("__n"), F.sort_array(F.collect_list(value)).alias("__vals"))
    )
    return partial.groupBy(key).agg(
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.sort_array(F.flatten(F.collect_list("__vals"))).alias("vals"),
        F.count_if(F.size("__vals") > 0).cast("int").alias("n_parts"),
        F.max(F.size("__vals")).cast("bigint").alias("largest_part"),
    )


def last_value_by_key(
    df: DataFrame, key: str | list[str], order: str | list[str], cols: list[str]
) -> DataFrame:
    """One row per non-null key: the ``cols`` of the row greatest in ``order``.

    Rows that tie in ``order`` must be identical for the result to be
    deterministic.  ``max`` of a struct is map-side combined.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [order] if isinstance(order, str) else list(order)
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in cols]))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    agg = df.filter(cond).groupBy(*keys).agg(best.alias("__best"))
    return agg.select(
        *keys,
        *[F.col(f"__best.{c}").alias(c) for c in order],
        *[F.col(f"__best.__v_{c}").alias(c) for c in cols],
    )
