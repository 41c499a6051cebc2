"""Equi-joins that keep a hot key from overloading one task.

* :func:`broadcast_join` sends a small side, whose size is checked first, to
  every task, so the skewed side is never shuffled.
* :func:`salted_join` gives each left row one of ``n`` salts, copies each
  right row once per salt, and places every (key, salt) pair on a partition
  of its own, so one key's rows spread over ``n`` tasks.
* :func:`split_skew_join` salts only the hot keys and joins the rest plainly.
* :func:`sized_salted_join` gives each key as many salts as its row count
  needs, in a single join.

Each returns the rows of the plain join.  Joins are on column names; rename
clashing non-key columns first.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.salt import hash_salt, salt_route
from evenkeel.operators.aggregate import last_value_by_key
from evenkeel.operators.profile import collect_hot_key_sizes, fair_salts, key_is_in, not_null
from evenkeel.operators.salt import replicate
from evenkeel.session import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, shuffle_partitions

log = logging.getLogger(__name__)

SALTABLE_JOINS = ("inner", "left", "left_outer", "left_semi", "left_anti")


def _keys(on: str | list[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _free(base: str, *dfs: DataFrame) -> str:
    taken = {c for d in dfs for c in d.columns}
    name = base
    while name in taken:
        name = "_" + name
    return name


def _row_bytes(df: DataFrame) -> Column:
    """A row's size estimated from its values' text length."""
    width = F.lit(0)
    for c in df.columns:
        width = width + F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8)
    return width


def estimate_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a DataFrame, bytes estimated from the values' text length.

    One aggregation pass; meant for the small side of a join.
    """
    row = df.agg(F.count(F.lit(1)).alias("r"), F.sum(_row_bytes(df)).alias("b")).first()
    return int(row["r"]), int(row["b"] or 0)


def fits_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """Whether ``df`` is small enough to send whole to every task."""
    rows, size = estimate_size(df)
    return rows <= max_rows and size <= max_bytes


# Largest right-side share of one placed partition that is held in memory.
HASH_SHARE_BYTES = 64 * 1024 * 1024


def _placed_join_hint(right: DataFrame, keys: list[str], copies: int, partitions: int) -> str:
    """Join strategy inside co-placed partitions, from the measured right side.

    A partition receives about ``bytes * copies / partitions`` of the right
    side, and the whole of its largest key on top of that.  A small share is
    hashed in memory (no sort of the skewed left side); a large one goes to a
    sort-merge join, which spills.  Never a broadcast, which would leave the
    left side's placement unused.
    """
    per_key = right.groupBy(*keys).agg(F.sum(_row_bytes(right)).alias("__bytes"))
    size = per_key.agg(F.sum("__bytes").alias("all"), F.max("__bytes").alias("largest")).first()
    share = (size["all"] or 0) * min(copies, partitions) / partitions + (size["largest"] or 0)
    return "shuffle_hash" if share <= HASH_SHARE_BYTES else "merge"


def shuffle_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """The plain equi-join; null keys never match."""
    return left.join(right, _keys(on), how)


def _matchable(right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """What a left row can match: no null keys, and for a semi or anti join each key once."""
    right = right.where(not_null(keys))
    return right.select(*keys).distinct() if how in ("left_semi", "left_anti") else right


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    salts: int = 100,
    salt_by: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join with every left row salted and every right row copied per salt.

    Supports inner, left outer, left semi and left anti joins: each left row
    carries one salt, so an unmatched row is kept exactly once.  Right and
    full joins would repeat unmatched right rows and are rejected.

    Both sides are placed by ``pmod(hash(key) + salt, partitions)``, with
    ``partitions`` at least ``salts``, so the salts of one key occupy
    distinct partitions and the join needs no further shuffle.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(f"a salted join cannot be a {how} join")
    keys = _keys(on)
    spark = left.sparkSession
    parts = max(salts, partitions or shuffle_partitions(spark))
    salt = _free("salt", left, right)
    pid = _free("pid", left, right)
    salt_by = salt_by or list(left.columns)
    lhs = left.withColumn(salt, hash_salt(salts, *salt_by))
    right = _matchable(right, keys, how)
    rhs = replicate(right, salts, salt)
    lhs = lhs.withColumn(pid, salt_route(keys, salt, parts)).repartitionById(parts, pid)
    rhs = rhs.withColumn(pid, salt_route(keys, salt, parts)).repartitionById(parts, pid)
    out = lhs.join(rhs.hint(_placed_join_hint(right, keys, salts, parts)), [pid, *keys, salt], how)
    out = out.drop(pid, salt)
    if how in ("left_semi", "left_anti"):
        return out.select(*left.columns)
    return out


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    salts_per_key: DataFrame,
    salt_by: list[str] | None,
    partitions: int,
) -> DataFrame:
    """Join in which ``salts_per_key`` (the keys and ``__salts``) says how far each key spreads.

    Keys it does not list have one salt.  Left rows with a null key match
    nothing, so they are spread over all partitions, or dropped where the
    join drops them.  The table is sent to every task.
    """
    salt = _free("salt", left, right)
    pid = _free("pid", left, right)
    matches = not_null(keys)
    columns = left.columns
    if how in ("inner", "left_semi"):
        left = left.where(matches)
    right = _matchable(right, keys, how)
    listed = F.broadcast(salts_per_key)
    n = F.when(matches, F.coalesce("__salts", F.lit(1))).otherwise(partitions)
    row = F.xxhash64(*[F.col(c) for c in salt_by or columns])
    lhs = left.join(listed, keys, "left").withColumn(salt, F.pmod(row, n).cast("int")).drop("__salts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1))
    rhs = right.join(listed, keys, "left").withColumn(salt, copies).drop("__salts")
    lhs = lhs.withColumn(pid, salt_route(keys, salt, partitions)).repartitionById(partitions, pid)
    rhs = rhs.withColumn(pid, salt_route(keys, salt, partitions)).repartitionById(partitions, pid)
    out = lhs.join(rhs.hint("merge"), [pid, *keys, salt], how).drop(pid, salt)
    return out.select(*columns) if how in ("left_semi", "left_anti") else out


def sized_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    rows_per_task: int = 2_000_000,
    salt_by: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One join in which each key gets as many salts as its left rows need.

    A counting pass over the left keys (map-side combined) finds the keys
    that hold more than a task's load: ``rows_per_task`` rows, or an even
    share of all rows where that is more.  Such a key gets one salt per load,
    its left rows one salt each and its right rows one copy per salt.  All
    other keys keep a single copy.  Both sides are placed by
    ``pmod(hash(key) + salt, partitions)`` and joined without a further
    shuffle.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(f"a salted join cannot be a {how} join")
    keys = _keys(on)
    parts = partitions or shuffle_partitions(left.sparkSession)
    heavy = fair_salts(left, keys, parts, rows_per_task, "__salts")
    return _join_with_salts(left, right, keys, how, heavy, salt_by, parts)


def hot_key_salts(sized: list[tuple[object, int]], salts: int) -> dict[object, int]:
    """``salts`` for the most frequent key, and for the others in proportion to their rows."""
    top = max((rows for _, rows in sized), default=0)
    return {key: max(1, round(salts * rows / max(top, 1))) for key, rows in sized}


def split_skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    hot: list | None = None,
    k: int = 1,
    salts: int | None = 100,
    fraction: float = 0.1,
    seed: int = 17,
    salt_by: list[str] | None = None,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Salt only the hot keys' rows; join the others plainly; append both.

    ``hot`` defaults to the ``k`` most frequent keys of a ``fraction`` sample
    of ``left``, picked once; the first gets ``salts`` salts and the others
    fewer, in proportion to their sampled rows.  Given keys get ``salts``
    each.  With ``salts`` None the first key's salts follow its estimated
    rows, ``rows_per_task`` per salt (at least one).  Rows with a null key
    are spread like a hot key's.  The picked keys are logged.  The result
    equals the plain join whichever keys are picked, also when a picked key
    is absent on the right or the sample is empty.
    """
    if how not in SALTABLE_JOINS:
        raise ValueError(f"a split join cannot be a {how} join")
    if hot is None:
        sized = collect_hot_key_sizes(left, on, k, fraction, seed)
        if salts is None:
            salts = max(1, -(-max((rows for _, rows in sized), default=0) // rows_per_task))
        per_key = hot_key_salts(sized, salts)
    elif salts is None:
        raise ValueError("give salts when the hot keys are given")
    else:
        per_key = dict.fromkeys(hot, salts)
    log.info("salts of the hot keys: %s", per_key)
    if not per_key and how in ("inner", "left_semi"):
        return left.join(right, on, how)
    spark = left.sparkSession
    table = spark.createDataFrame(list(per_key.items()), f"`{on}` {left.schema[on].dataType.simpleString()}, __salts int")
    apart = key_is_in(on, list(per_key)) | F.col(on).isNull()
    parts = max([shuffle_partitions(spark), *per_key.values()])
    hot_part = _join_with_salts(left.where(apart), right.where(apart), [on], how, table, salt_by, parts)
    return hot_part.unionByName(left.where(~apart).join(right.where(~apart), on, how))


def broadcast_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    size_of: DataFrame | None = None,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Join with ``small`` sent whole to every task when its size allows.

    The size of ``size_of`` (default ``small``; pass the raw input when
    ``small`` is derived from it and never larger) is measured first.  Beyond
    the limits the join falls back to :func:`sized_salted_join`, which
    spreads the heavy keys of ``big`` instead.
    """
    keys = _keys(on)
    if fits_broadcast(size_of if size_of is not None else small, max_rows, max_bytes):
        out = big.join(F.broadcast(small), keys, how)
    else:
        out = sized_salted_join(big, small, keys, how, rows_per_task)
    if how in ("left_semi", "left_anti"):
        return out.select(*big.columns)
    return out


def broadcast_lookup(
    big: DataFrame,
    small: DataFrame,
    on: str,
    order: str | list[str],
    cols: list[str],
    **limits,
) -> DataFrame:
    """Left lookup: one output row per ``big`` row with ``small``'s latest values.

    ``small`` is first reduced to its greatest row per key under ``order``;
    a miss or a null key gives nulls.
    """
    latest = last_value_by_key(small, on, order, cols)
    return broadcast_join(big, latest, on, "left", size_of=small, **limits)


def membership_filter(big: DataFrame, small: DataFrame, on: str | list[str], **limits) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``small``, each kept once (a semi join)."""
    keys = _keys(on)
    key_set = small.select(*keys).distinct()
    return broadcast_join(big, key_set, keys, "left_semi", size_of=small.select(*keys), **limits)
