"""Work along each key's rows in order, without leaving a hot key to one task.

A window over a key needs all of its rows in one task.  Here a frequent key's
rows are first cut into ranges of their order (:func:`in_ranges`), and windows
run over key and range, so the key spreads over many tasks.  What earlier
ranges add up to is computed per range, a few rows in all, and carried into
the later ones (:func:`running`).  All other keys are one range and cost
nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.session import shuffle_partitions

#: Column that numbers a key's ranges: 0 where the key is not cut, else from 1.
RANGE = "__range"
#: Sampled rows between two borders.
_SAMPLED = 25
#: Ranges per shuffle partition that all rows together would fill.
_FINENESS = 4


@dataclass(frozen=True)
class Fold:
    """What runs along the rows: ``kind`` is sum or max, nulls are skipped."""

    kind: str
    col: Column

    def over(self, col: Column) -> Column:
        return {"sum": F.sum, "max": F.max}[self.kind](col)

    def joined(self, a: Column, b: Column) -> Column:
        if self.kind == "max":
            return F.greatest(a, b)
        return F.coalesce(a + b, a, b)


def same_keys(keys: list[str], other: list[str]) -> Column:
    """Whether two sides agree in their keys, nulls included."""
    match = F.lit(True)
    for a, b in zip(keys, other, strict=True):
        match = match & F.col(a).eqNullSafe(F.col(b))
    return match


def _borders_before(borders: Column, value: Column, most: int) -> Column:
    """How many of the sorted ``borders`` (at most ``most``) are at or below ``value``, by halving steps."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(1, most.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(borders, at + step - 1) <= value, at + step).otherwise(at))


def in_ranges(df: DataFrame, keys: list[str], order: list[str], partitions: int | None = None, seed: int = 17) -> DataFrame:
    """Place rows by key and RANGE, none of which holds much over a quarter of a partition's fair share.

    ``order`` names the columns that later windows order by.  Rows equal in
    them share a range, so let them tell rows apart where many could be
    equal.  Borders come from a sample whose size follows the number of
    partitions (by default the session's), not the data's; null keys count
    as a key.  ``df`` is read once more for the sample, so cut it before any
    costly step.
    """
    parts = partitions or shuffle_partitions(df.sparkSession)
    share = min(1.0, _SAMPLED * _FINENESS * parts / max(1, df.count()))
    names = [f"__of_{k}" for k in keys]
    sample = df.sample(withReplacement=False, fraction=share, seed=seed)
    value = F.struct(*order)
    drawn = sample.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)]).agg(F.sort_array(F.collect_list(value)).alias("drawn"))
    drawn = drawn.where(F.size("drawn") >= 2 * _SAMPLED)
    places = F.sequence(F.lit(_SAMPLED), F.size("drawn") - 1, F.lit(_SAMPLED))
    # A table of the borders of the frequent keys, as many as there are ranges; written down, so all uses see the same.
    borders = drawn.select(*names, F.transform(places, lambda i: F.get("drawn", i)).alias("__borders")).checkpoint()
    most = borders.agg(F.max(F.size("__borders"))).first()[0] or 0
    cut = df.join(F.broadcast(borders), same_keys(keys, names), "left")
    number = F.when(F.col("__borders").isNull(), 0).otherwise(1 + _borders_before(F.col("__borders"), value, most))
    # Placed here once, for all windows to come; adaptive execution leaves a chosen number of partitions alone.
    return cut.select(*df.columns, number.alias(RANGE)).repartition(parts, *keys, RANGE)


def first_of_repeats(ranged: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One of the rows that are equal in keys and ``order``; they stand side by side."""
    value = F.struct(*order)
    before = F.lag(value).over(Window.partitionBy(*keys, RANGE).orderBy(*order))
    return ranged.withColumn("__repeat", before.eqNullSafe(value)).where("NOT __repeat").drop("__repeat")


def running(ranged: DataFrame, keys: list[str], order: list[str], folds: dict[str, Fold], rows: str = "to here") -> DataFrame:
    """Add each fold over the key's rows: those "to here", those "before" this one, or "all" of them.

    ``ranged`` comes from :func:`in_ranges`.  The result keeps its
    partitioning, so further steps along the same order need no shuffle.
    """
    start, end = Window.unboundedPreceding, Window.unboundedFollowing
    until = {"to here": 0, "before": -1, "all": end}[rows]
    along = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(start, until)
    own = {f"__own_{name}": fold.over(fold.col).over(along) for name, fold in folds.items()}

    names = [f"__of_{k}" for k in keys]
    sums = ranged.where(F.col(RANGE) > 0).groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.col(RANGE).alias("__at"))
    sums = sums.agg(*[fold.over(fold.col).alias(f"__sum_{name}") for name, fold in folds.items()])
    earlier = Window.partitionBy(*names).orderBy("__at").rowsBetween(start, end if rows == "all" else -1)
    carried = sums.select(*names, "__at", *[fold.over(F.col(f"__sum_{name}")).over(earlier).alias(f"__carried_{name}") for name, fold in folds.items()])

    # One row per range of a key that is cut: as few as there are borders.
    joined = ranged.withColumns(own).join(F.broadcast(carried), same_keys([*keys, RANGE], [*names, "__at"]), "left")

    def result(name: str, fold: Fold) -> Column:
        mine, others = F.col(f"__own_{name}"), F.col(f"__carried_{name}")
        return F.when(F.col("__at").isNull(), mine).otherwise(others if rows == "all" else fold.joined(mine, others))

    return joined.select(*ranged.columns, *[result(name, fold).alias(name) for name, fold in folds.items()])
