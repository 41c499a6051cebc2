"""Profiling key skew: sampling, key counts, hot keys and skew summaries.

Only bounded results reach the driver: at most ``k`` hot keys.  Everything
else stays a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from evenkeel.operators.ordering import rank_rows


def _cols(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Bernoulli sample: each row, repeats separately, kept with ``fraction``.

    A fixed seed gives the same sample again over the same input files.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def hash_sample(df: DataFrame, fraction: float, by: list[str]) -> DataFrame:
    """Keep the rows whose MD5 of the ``by`` columns falls below ``fraction``.

    The same rows are kept on every run, whatever the partitioning, and any
    engine that computes MD5 can reproduce the sample.  Rows equal in ``by``
    are kept or dropped together.
    """
    text = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in by])
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return df.filter(bucket < F.lit(int(fraction * 0x100000000)))


def key_counts(df: DataFrame, keys: str | list[str], name: str = "n") -> DataFrame:
    """Rows per key; null keys form their own group (map-side combined)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def fair_salts(df: DataFrame, keys: list[str], partitions: int, rows_per_task: int, name: str) -> DataFrame:
    """Keys that hold more rows than a task should, and in ``name`` how many tasks they need.

    A task's load is ``rows_per_task`` rows, or a quarter of an even share
    of all rows where that is more.  Fewer than ``4 * partitions`` keys can
    exceed that, so the table stays small however large ``df`` is; no key is
    given more than ``partitions`` tasks.  Null keys are left out.
    """
    seen = Observation()
    counts = key_counts(df, keys, "__rows").observe(seen, F.sum("__rows").alias("rows"))
    large = counts.where(not_null(keys) & (F.col("__rows") > rows_per_task)).checkpoint()
    load = max(rows_per_task, -(-(seen.get["rows"] or 0) // (4 * partitions)))
    tasks = F.least(F.ceil(F.col("__rows") / load), F.lit(partitions)).cast("int")
    return large.where(F.col("__rows") > load).select(*keys, tasks.alias(name))


def key_frequency(df: DataFrame, key: str) -> DataFrame:
    """Rows per key ranked by count descending, then key, null key last among equals."""
    counts = key_counts(df, key)
    order = [F.col("n").desc(), F.col(key).asc_nulls_last()]
    return rank_rows(counts, order, "rank")


def top_keys(df: DataFrame, keys: str | list[str], k: int = 2, name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-null keys: ``rank``, keys, count.

    Ties go to the smaller key.  Spark plans ``orderBy().limit()`` as a
    per-partition top-k merged once, never a full sort.
    """
    keys = _cols(keys)
    counts = key_counts(df.filter(not_null(keys)), keys, name)
    top = counts.orderBy(F.col(name).desc(), *[F.col(c).asc() for c in keys]).limit(k)
    w = Window.orderBy(F.col(name).desc(), *[F.col(c).asc() for c in keys])
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *keys, name)


def hot_keys(
    df: DataFrame,
    keys: str | list[str],
    k: int = 2,
    fraction: float = 0.1,
    seed: int = 17,
) -> DataFrame:
    """The ``k`` hottest keys of a ``fraction`` sample, with estimated row counts.

    Returns ``rank``, keys, ``est_rows`` = sampled count / ``fraction``.
    """
    keys = _cols(keys)
    top = top_keys(sample_rows(df, fraction, seed), keys, k, "sampled")
    est = F.round(F.col("sampled") / F.lit(fraction)).cast("bigint")
    return top.select("rank", *keys, est.alias("est_rows"))


def collect_hot_keys(
    df: DataFrame,
    key: str,
    k: int = 1,
    fraction: float | None = 0.1,
    seed: int = 17,
) -> list:
    """The hot key values, brought to the driver once (at most ``k``).

    With ``fraction`` None the exact counts are used instead of a sample.
    """
    if fraction is None:
        top = top_keys(df, key, k)
    else:
        top = hot_keys(df, key, k, fraction, seed)
    return [r[key] for r in top.orderBy("rank").collect()]


def collect_hot_key_sizes(
    df: DataFrame, key: str, k: int = 1, fraction: float = 0.1, seed: int = 17
) -> list[tuple[object, int]]:
    """The ``k`` hottest keys of a sample with their estimated rows (at most ``k``)."""
    top = hot_keys(df, key, k, fraction, seed).orderBy("rank").collect()
    return [(r[key], int(r["est_rows"])) for r in top]


def key_is_in(key: str, values: list) -> Column:
    """Null-safe membership: a null key is never in the list."""
    if not values:
        return F.lit(False)
    return F.coalesce(F.col(key).isin(values), F.lit(False))


def split_hot_cold(df: DataFrame, key: str, hot: list) -> tuple[DataFrame, DataFrame]:
    """The rows of the hot keys, and all other rows (null keys included).

    Each row lands in exactly one of the two parts.
    """
    is_hot = key_is_in(key, hot)
    return df.filter(is_hot), df.filter(~is_hot)


@dataclass
class DroppedKey:
    key: object
    rows: int


def drop_hot_keys(df: DataFrame, key: str, k: int = 1) -> tuple[DataFrame, list[DroppedKey]]:
    """Remove the rows of the ``k`` most frequent non-null keys (exact counts).

    Changes the answer by design.  Returns the remaining rows (null keys
    kept) and the dropped keys with their row counts.
    """
    top = top_keys(df, key, k).collect()
    dropped = [DroppedKey(r[key], r["n"]) for r in top]
    _, rest = split_hot_cold(df, key, [d.key for d in dropped])
    return rest, dropped


def top_rows(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str | None = None) -> DataFrame:
    """The first ``k`` distinct rows of each key in ``order``, with their position from 1 in ``name``.

    ``order`` tells distinct rows apart.  Spark drops later rows of a key
    before the shuffle already.  Null keys count as a key.
    """
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    top = df.withColumn("__place", place).where(F.col("__place") <= k).dropDuplicates()
    return top.withColumnRenamed("__place", name) if name else top.drop("__place")


def skew_profile(df: DataFrame, key: str) -> DataFrame:
    """One row summarising how skewed ``key`` is.

    n_rows, n_null_key, n_keys (distinct non-null), top_key (most rows, ties
    to the smaller key), top_rows, top_share, mean_rows_per_key.  Without
    non-null keys the last four are null.
    """
    counts = key_counts(df, key)
    nonnull = F.col(key).isNotNull()
    top = F.min(F.when(nonnull, F.struct((-F.col("n")).alias("neg"), F.col(key).alias("k"))))
    agg = counts.agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("n"))), F.lit(0)).alias("n_null_key"),
        F.count_if(nonnull).alias("n_keys"),
        top.alias("top"),
    )
    return agg.select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_null_key").cast("bigint"),
        F.col("n_keys").cast("bigint"),
        F.col("top.k").alias("top_key"),
        (-F.col("top.neg")).alias("top_rows"),
        F.try_divide(-F.col("top.neg"), F.col("n_rows")).cast("double").alias("top_share"),
        F.try_divide(F.col("n_rows") - F.col("n_null_key"), F.col("n_keys")).cast("double").alias("mean_rows_per_key"),
    )


def approx_top_keys(df: DataFrame, key: str, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Estimated ``k`` most frequent non-null keys in one bounded-memory pass.

    Uses Spark's frequent-items sketch, which keeps at most ``tracked``
    counters per task whatever the data size.
    """
    sketch = df.filter(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(tracked)})").alias("top")
    )
    items = sketch.select(F.posexplode("top").alias("pos", "item"))
    return items.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias(key),
        F.col("item.count").cast("bigint").alias("est_n"),
    )


def approx_distinct_keys(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null keys: ``est_keys``."""
    return df.agg(F.approx_count_distinct(key, rsd).cast("double").alias("est_keys"))


def approx_key_count_quantiles(
    df: DataFrame,
    key: str,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999, 1.0),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles of rows per non-null key: ``q``, ``rows_per_key``.

    Counting per key is a map-side combined aggregation; the quantiles come
    from a bounded-memory summary.  The 1.0 quantile is the exact maximum.
    """
    counts = key_counts(df.filter(F.col(key).isNotNull()), key)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = counts.agg(
        F.percentile_approx("n", qs, accuracy).alias("vals"), F.max("n").alias("top")
    )
    rows = summary.select(
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("vals").alias("v"))).alias("i", "p"),
        "top",
    )
    return rows.select(
        F.col("p.q").alias("q"),
        F.when(F.col("p.q") >= 1.0, F.col("top")).otherwise(F.col("p.v")).cast("bigint").alias("rows_per_key"),
    )


def join_fanout(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Per non-null key on both sides: left_rows, right_rows and their product.

    Both sides are counted per key first, so the hot key costs one counter,
    not its rows, in the join.
    """
    lc = key_counts(left.filter(F.col(key).isNotNull()), key, "left_rows")
    rc = key_counts(right.filter(F.col(key).isNotNull()), key, "right_rows")
    j = lc.join(rc, key)
    return j.select(key, "left_rows", "right_rows", (F.col("left_rows") * F.col("right_rows")).alias("out_rows"))
