"""Placing rows in partitions: pinned, fixed-width, size-driven and balanced."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evenkeel.functions.placement import PINNED_PARTITIONS, pinned_pid
from evenkeel.functions.salt import salt_route
from evenkeel.operators import greedy
from evenkeel.operators.greedy import run_start_loads
from evenkeel.operators.ordering import rank_rows
from evenkeel.operators.profile import key_counts
from evenkeel.session import DEFAULT_BROADCAST_ROWS, partitions_for


def place_by_id(df: DataFrame, pid: Column, partitions: int, name: str = "pid") -> DataFrame:
    """Put each row in partition ``pid`` (an INT in ``[0, partitions)``) exactly.

    The id column is kept: grouping by ``(pid, key)`` afterwards reuses the
    placement instead of shuffling again.
    """
    return df.withColumn(name, pid).repartitionById(partitions, name)


def pin_partitions(
    df: DataFrame, key: str, partitions: int = PINNED_PARTITIONS, name: str = "pid"
) -> DataFrame:
    """Place rows by the pinned rule: eight heavy keys get partitions 0 to 7."""
    return place_by_id(df, pinned_pid(key, partitions), partitions, name)


def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Rows held by each physical partition ``0 .. partitions-1``, empty ones included."""
    spark = df.sparkSession
    sizes = df.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n"))
    all_pids = spark.range(partitions).select(F.col("id").cast("int").alias("pid"))
    return all_pids.join(sizes, "pid", "left").select(
        "pid", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )


def set_parallelism(df: DataFrame, partitions: int, keys: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` into exactly ``partitions`` partitions.

    All rows of a key share a partition; adaptive execution does not merge
    partitions whose number the caller chose.
    """
    return df.repartition(partitions, *keys)


def adaptive_parallelism(
    df: DataFrame,
    key: str,
    target_rows: int,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Repartition by key into ``max(1, ceil(rows / target_rows))`` partitions.

    Rows of one key (null is one, too) stay together, except a key holding
    more than ``target_rows`` rows, which is spread over
    ``ceil(its rows / target_rows)`` partitions.  Costs one counting pass;
    fewer keys are oversized than there are partitions, so their table is
    sent to every task.
    """
    counts = key_counts(df.select(F.col(key).alias("__key")), "__key", "__n").checkpoint(eager=True)
    n = partitions_for(counts.agg(F.sum("__n")).first()[0] or 0, target_rows)
    salts = F.ceil(F.col("__n") / F.lit(target_rows)).cast("int")
    big = counts.filter(F.col("__n") > target_rows).select("__key", salts.alias("__s"))
    sized = df.join(F.broadcast(big), F.col(key).eqNullSafe(F.col("__key")), "left")
    salt = F.pmod(F.xxhash64(*(salt_by or df.columns)), F.coalesce("__s", F.lit(1)))
    return place_by_id(sized, salt_route([key], salt, n), n, "__pid").select(*df.columns)


def balanced_key_placement(df: DataFrame, key: str, partitions: int = 12) -> DataFrame:
    """Assign whole keys to partitions greedily by row count.

    Keys are taken by count descending (ties to the smaller key) and each
    goes to the partition with the fewest rows so far (ties to the lowest
    id).  Returns key, n, pid and the partition's final load.

    Exact and distributed: keys of equal count form a run, and within a run
    the j-th key's partition follows from the loads at the run's start.  The
    driver walks only the distinct counts (at most ``sqrt(2 * rows)``), and
    each key's place is computed in parallel from its global rank.
    """
    spark = df.sparkSession
    counts = key_counts(df.filter(F.col(key).isNotNull()), key, "n")
    ranked = rank_rows(counts, [F.col("n").desc(), F.col(key).asc()], "__g")
    run_sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("m")).orderBy(F.col("n").desc())
    runs = [(int(r["n"]), int(r["m"])) for r in run_sizes.collect()]
    starts, final = run_start_loads(runs, partitions)
    first = 1
    run_rows = []
    for (c, m), start in zip(runs, starts):
        run_rows.append((c, first, [int(x) for x in start]))
        first += m
    run_df = spark.createDataFrame(
        run_rows, "n bigint, __first bigint, __loads array<bigint>"
    )

    # Ship the arithmetic with the UDF, so workers need not import this package.
    cloudpickle.register_pickle_by_value(greedy)

    @F.pandas_udf(T.IntegerType())
    def place(j: pd.Series, c: pd.Series, loads: pd.Series) -> pd.Series:
        L = np.stack(loads.to_numpy()).astype(np.int64)
        pid, _ = greedy.pick(j.to_numpy(np.int64), c.to_numpy(np.int64), L)
        return pd.Series(pid.astype(np.int32))

    # One row per distinct count: bounded by sqrt(2 * rows), and counted.
    runs_side = F.broadcast(run_df) if len(runs) <= DEFAULT_BROADCAST_ROWS else run_df
    placed = ranked.join(runs_side, "n").select(
        key, "n", place(F.col("__g") - F.col("__first"), F.col("n"), F.col("__loads")).alias("pid")
    )
    load_df = spark.createDataFrame(
        [(i, int(x)) for i, x in enumerate(final)], "pid int, load bigint"
    )
    return placed.join(F.broadcast(load_df), "pid").select(key, "n", "pid", "load")
