"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies.  Laid end to
end in order of size, these expectations form a line; a document is taken
once for each whole number that its piece of the line, moved by one random
offset, crosses.  Large and small documents are thus taken in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.operators.ordering import rank_rows


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """One row per source: ``source_size``, ``target`` and where its rows begin.

    Sources in order of code points, null last, get ``weights`` in turn, and
    share ``share`` times the size of all of them.  A target stops at
    ``most`` times its source's size; the excess goes to the others by
    weight until none is above.  That is the level at which
    ``min(most * size, weight * level)`` adds up to the whole: sources are
    filled up in order of size per weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("__rows"))
    # One row per source from here on, not per document.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = by_name.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.lit(len(weights))
    held = sources.withColumns({
        "__weight": F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % turn + 1).cast("int")),
        "__first": F.coalesce(F.sum("__rows").over(before), F.lit(0)),
        "__cap": F.col("source_size") * F.lit(float(most)),
    })
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("__cap") / F.col("__weight"), F.col("source").asc_nulls_last())
    done = filled.rowsBetween(Window.unboundedPreceding, -1)
    to_come = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("__cap").over(done), F.lit(0.0))
    held = held.withColumn("__level", left / F.sum("__weight").over(to_come))
    # The first source that the level does not fill sets it for all after it.
    whole = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_open = F.col("__cap") > F.col("__weight") * F.col("__level")
    open_level = F.first(F.when(is_open, F.col("__level")), ignorenulls=True).over(whole)
    target = F.least(F.col("__cap"), F.coalesce(F.col("__weight") * open_level, F.col("__cap")))
    return held.select("source", "source_size", target.alias("target"), "__first")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each row.

    ``copies`` is how often the mix takes the row, at most ``most`` rounded
    up.  Reruns agree: the offset comes from ``seed`` and the source's name.
    Rows of size 0 may be taken but add nothing; a source of size 0 has
    target 0.  Equal rows share their copies in no particular order.
    """
    rows = docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(rows, weights, share, most)
    # The hash spreads rows of one size, so that a hot source is sorted in many tasks.
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    ranked = rank_rows(rows, order, "__rank")
    joined = ranked.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    place = F.col("__rank") - F.col("__first")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\x00"))), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return joined.select("doc_id", "source", "size", "source_size", "target", crossed.cast("int").alias("copies"))
