"""Choosing a join remedy, and showing what a remedy does to task loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import join as J
from evenkeel.operators.profile import key_counts, skew_profile
from evenkeel.session import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, shuffle_partitions
from evenkeel.sources.tables import read_table

# Adaptive execution splits a join partition only when it is this many times
# the median partition; a key below that share of a task's fair load is left alone.
SKEW_FACTOR = 5
# Beyond this many hot keys, salting every key beats isolating the hot ones.
MAX_SPLIT_KEYS = 16


def advise_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    partitions: int | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """One row: the sizes, the key skew of ``left`` and the advised remedy.

    * broadcast: the right side is small enough to send to every task;
    * adaptive: no key is heavier than ``SKEW_FACTOR`` fair task loads, so
      the plain join with adaptive skew handling is enough;
    * split: a few hot keys; salt them and join the rest plainly;
    * salted: many hot keys; salt each in proportion to its rows
      (:func:`evenkeel.operators.join.sized_salted_join`).
    """
    spark = left.sparkSession
    parts = partitions or shuffle_partitions(spark)
    right_rows, right_bytes = J.estimate_size(right)
    prof = skew_profile(left, key).first()
    n_rows = prof["n_rows"] or 0
    fair = max(1, n_rows // parts)
    counts = key_counts(left.filter(F.col(key).isNotNull()), key)
    n_hot = counts.filter(F.col("n") > SKEW_FACTOR * fair).count()
    if right_rows <= max_rows and right_bytes <= max_bytes:
        remedy, reason = "broadcast", f"right side of {right_rows} rows, about {right_bytes} bytes, fits in every task"
    elif n_hot == 0:
        remedy, reason = "adaptive", f"no key exceeds {SKEW_FACTOR} fair task loads of {fair} rows"
    elif n_hot <= MAX_SPLIT_KEYS:
        remedy, reason = "split", f"{n_hot} hot keys exceed {SKEW_FACTOR} fair task loads"
    else:
        remedy, reason = "salted", f"{n_hot} hot keys: too many to isolate"
    row = (
        int(n_rows), int(right_rows), int(right_bytes), int(prof["n_keys"] or 0),
        prof["top_key"], prof["top_share"], int(n_hot), remedy, reason,
    )
    schema = (
        "left_rows bigint, right_rows bigint, right_bytes bigint, left_keys bigint, "
        f"top_key {left.schema[key].dataType.simpleString()}, top_share double, "
        "hot_keys bigint, remedy string, reason string"
    )
    return spark.createDataFrame([row], schema)


def task_balance(left: DataFrame, right: DataFrame, key: str, salts: int = 100) -> DataFrame:
    """Rows handled by each join task under the plain, salted, split and sized joins.

    ``strategy``, ``task`` (the join's output partition), ``rows`` and
    ``hot_rows`` (rows of the hottest left key).  The plain join is planned
    as a shuffle join so that its tasks are visible.
    """
    from evenkeel.operators.profile import top_keys

    top = [r[key] for r in top_keys(left, key, 1).collect()]
    hot = top[0] if top else None

    def tally(joined: DataFrame, name: str) -> DataFrame:
        is_hot = F.coalesce(F.col(key) == F.lit(hot), F.lit(False)) if hot is not None else F.lit(False)
        return joined.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(is_hot).alias("hot_rows")
        ).select(F.lit(name).alias("strategy"), "task", "rows", "hot_rows")

    plain = left.hint("merge").join(right.hint("merge"), key)
    salted = J.salted_join(left, right, key, "inner", salts)
    split = J.split_skew_join(left, right, key, "inner", hot=top, salts=salts)
    fair = max(1, left.count() // shuffle_partitions(left.sparkSession))
    sized = J.sized_salted_join(left, right, key, "inner", rows_per_task=fair)
    return (
        tally(plain, "shuffle")
        .unionByName(tally(salted, "salted"))
        .unionByName(tally(split, "split"))
        .unionByName(tally(sized, "sized"))
    )


def layout_balance(df: DataFrame, key: str, salts: int = 100) -> DataFrame:
    """Largest and mean partition under three layouts of ``df``.

    By key into 12 and into 120 partitions (more partitions cannot split
    one key), and by key and ``salts`` hash salts into 12.  Counts come from
    the real partitions: ``layout``, ``partitions``, ``max_rows``,
    ``mean_rows``, ``max_over_mean``.
    """
    from evenkeel.functions.salt import hash_salt

    layouts = [
        ("key", 12, df.repartition(12, key)),
        ("key", 120, df.repartition(120, key)),
        (f"key+{salts} salts", 12, df.repartition(12, F.col(key), hash_salt(salts, *df.columns))),
    ]
    out = None
    for name, parts, placed in layouts:
        sizes = placed.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"))
        row = sizes.agg(
            F.lit(name).alias("layout"),
            F.lit(parts).alias("partitions"),
            F.max("n").alias("max_rows"),
            (F.sum("n") / F.lit(parts)).cast("double").alias("mean_rows"),
        ).withColumn("max_over_mean", F.col("max_rows") / F.col("mean_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    left = read_table(spark, folder, "left_pairs").select("key", "rec_id", F.col("value").alias("left_value"))
    right = read_table(spark, folder, "right_pairs").select("key", "version", F.col("value").alias("right_value"))
    return left, right


def skew_remedy_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """The advised join remedy for left_pairs with right_pairs."""
    left, right = _sides(spark, folder)
    return advise_join(left, right, "key")


def key_layout_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Largest partition of left_pairs by key at 12 and 120 partitions, and salted."""
    return layout_balance(read_table(spark, folder, "left_pairs"), "key")


def join_task_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per join task for left_pairs with right_pairs, plain and salted."""
    left, right = _sides(spark, folder)
    return task_balance(left, right, "key")
