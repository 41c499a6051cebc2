"""Global ranking without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
:func:`rank_rows` sorts with a range-partitioned distributed sort instead,
counts the rows of each sorted partition (a table with one row per
partition), and adds each partition's offset to the row's position in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position ``name`` under ``order``, without gaps or ties.

    ``order`` must be a total order over the rows for the result to be
    deterministic.  The sorted rows are checkpointed to the session's
    checkpoint folder so both uses of them see one and the same sort.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = sorted_df.groupBy("__part").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    # One row per partition of the sort: small by construction.
    ranked = sorted_df.join(F.broadcast(parts), "__part")
    position = F.col("__row") - F.col("__first") + F.col("__before") + 1
    return ranked.select(*df.columns, position.alias(name))
