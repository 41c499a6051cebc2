"""Jobs along each key's records in order of time or value.

The hottest key holds a tenth of all records.  None of these jobs leaves its
whole history to one task: they cut frequent keys into ranges, see
:mod:`evenkeel.operators.ranges`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.ranges import Fold, first_of_repeats, in_ranges, running
from evenkeel.session import input_tag, job_dir
from evenkeel.sources.sink import write_table
from evenkeel.sources.tables import read_table

_BY_TIME = ["event_time", "rec_id"]


def latest_before(left: DataFrame, right: DataFrame, keys: list[str], time: str, ident: str, best: list[str], strictly: bool = False) -> DataFrame:
    """Each distinct ``left`` row with the greatest ``right`` row of its keys up to its time.

    Both sides have ``keys`` and ``time``; ``ident`` tells left rows apart,
    equal ones being repeats.  ``best`` names right columns: the row greatest
    in them wins, and they are null where no right row is in time or a key
    is null.  With ``strictly``, right rows of the same moment are too late.
    The sides are merged into one order, so no pairs are built.
    """
    own = [c for c in left.columns if c not in (*keys, time, ident)]
    sides = []
    for df, is_left in ((left, True), (right, False)):
        turn = F.lit(int(is_left != strictly)).alias("__turn")
        held = F.struct(*own) if is_left else F.lit(None)
        found = F.lit(None) if is_left else F.struct(*best)
        sides.append(df.select(*keys, F.col(time), turn, (F.col(ident) if is_left else F.lit(None)).alias("__ident"), held.alias("__held"), found.alias("__found")))
    order = [time, "__turn", "__ident"]
    ranged = in_ranges(sides[0].unionByName(sides[1]), keys, order)
    looked = running(ranged, keys, order, {"__best": Fold("max", F.col("__found"))})
    looked = first_of_repeats(looked.where(F.col("__found").isNull()), keys, order)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    matched = [F.when(complete, F.col(f"__best.{c}")).alias(c) for c in best]
    return looked.select(*keys, time, F.col("__ident").alias(ident), *[F.col(f"__held.{c}").alias(c) for c in own], *matched)


def values_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its key's right_pairs version in force when it happened, stored as a table."""
    left = read_table(spark, folder, "left_pairs").select("rec_id", "key", "event_time", F.col("value").alias("left_value"))
    right = read_table(spark, folder, "right_pairs").select(
        "key", F.col("updated_at").alias("event_time"), F.col("version").alias("right_version"), F.col("value").alias("right_value")
    )
    found = latest_before(left, right, ["key"], "event_time", "rec_id", ["right_version", "right_value"])
    columns = ["rec_id", "key", "event_time", "left_value", "right_version", "right_value"]
    return write_table(found.select(*columns), job_dir(spark, input_tag(folder), "values_in_force"))


def refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund with the latest earlier payment of the same key and action, stored as a table."""
    records = read_table(spark, folder, "left_pairs").select("rec_id", "key", "value", "event_time", "amount_cents")
    refunds = records.where("amount_cents < 0").withColumnsRenamed({"rec_id": "refund_id", "amount_cents": "refund_cents"})
    payments = records.where("amount_cents > 0").withColumnsRenamed({"rec_id": "payment_id", "amount_cents": "payment_cents"})
    # The latest payment is the one greatest in time, then in id.
    payments = payments.withColumn("paid_at", F.col("event_time"))
    best = ["paid_at", "payment_id", "payment_cents"]
    found = latest_before(refunds, payments, ["key", "value"], "event_time", "refund_id", best, strictly=True)
    columns = ["refund_id", "key", "value", "refund_cents", "payment_id", "payment_cents"]
    return write_table(found.select(*columns), job_dir(spark, input_tag(folder), "refund_matches"))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Records and amount of its key up to every record, in order of time."""
    records = read_table(spark, folder, "left_pairs").select("rec_id", "key", "event_time", "amount_cents")
    once = first_of_repeats(in_ranges(records, ["key"], _BY_TIME), ["key"], _BY_TIME)
    folds = {"running_records": Fold("sum", F.lit(1)), "running_cents": Fold("sum", F.col("amount_cents"))}
    return running(once, ["key"], _BY_TIME, folds).select("rec_id", "key", "event_time", "running_records", "running_cents")


def sessions(records: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """One row per session: a key's records that follow each other within ``pause``.

    ``records`` has key, event_time, rec_id (equal for repeats) and
    amount_cents; those without a key are left out.
    """
    known = records.where("key IS NOT NULL").select("rec_id", "key", "event_time", "amount_cents")
    once = first_of_repeats(in_ranges(known, ["key"], _BY_TIME), ["key"], _BY_TIME)
    timed = running(once, ["key"], _BY_TIME, {"__before": Fold("max", F.col("event_time"))}, rows="before")
    late = F.col("event_time") > F.col("__before") + F.expr(f"INTERVAL {pause}")
    opened = F.when(F.col("__before").isNull() | late, F.col("event_time"))
    started = running(timed.withColumn("__opened", opened), ["key"], _BY_TIME, {"session_start": Fold("max", F.col("__opened"))})
    return started.groupBy("key", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("n_records"), F.sum("amount_cents").alias("total_cents")
    )


def key_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every key, ended by pauses of over 30 minutes, stored as a table."""
    return write_table(sessions(read_table(spark, folder, "left_pairs")), job_dir(spark, input_tag(folder), "key_sessions"))


def value_pieces(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """Every key's sorted values in numbered pieces of ``length`` values; the last may be shorter."""
    rows = read_table(spark, folder, "left_pairs").where("value IS NOT NULL").select("key", "value", "rec_id")
    order = ["value", "rec_id"]
    numbered = running(in_ranges(rows, ["key"], order), ["key"], order, {"__at": Fold("sum", F.lit(1))})
    piece = F.floor((F.col("__at") - 1) / length) + 1
    return numbered.groupBy("key", piece.alias("piece")).agg(F.sort_array(F.collect_list("value")).alias("vals"))


def medians(counts: DataFrame, key: str, value: str, n: str) -> DataFrame:
    """``key`` and the exact ``median`` of its values, from how often (``n``) each value occurs.

    The middle values are found where running counts pass the middle, so no
    key's values are gathered.  Null values do not count.
    """
    known = counts.where(F.col(value).isNotNull())
    ranged = in_ranges(known, [key], [value])
    placed = running(ranged, [key], [value], {"__to": Fold("sum", F.col(n))})
    placed = running(placed, [key], [value], {"__all": Fold("sum", F.col(n))}, rows="all")
    from_row = F.col("__to") - F.col(n)
    lower, upper = F.floor((F.col("__all") + 1) / 2), F.floor(F.col("__all") / 2) + 1
    middle = [F.max(F.when((from_row < at) & (at <= F.col("__to")), F.col(value))) for at in (lower, upper)]
    return placed.groupBy(key).agg(((middle[0].cast("double") + middle[1].cast("double")) / 2).alias("median"))


def key_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct actions, most frequent action and median amount of every key, all exact.

    Each figure comes from counts per key and distinct value, which add up
    over partial results where the figures themselves would not.
    """
    records = read_table(spark, folder, "left_pairs").select("rec_id", "key", "value", "amount_cents").dropDuplicates(["rec_id"]).checkpoint()
    by_value = records.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("value").isNotNull()
    profile = by_value.groupBy("key").agg(
        F.sum("n").alias("n_records"),
        F.count("value").alias("n_values"),
        # The greatest count, then the smallest value.
        F.min(F.when(named, F.struct((-F.col("n")).alias("back"), "value"))).alias("top"),
    )
    by_amount = records.groupBy("key", "amount_cents").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    middle = medians(by_amount, "key", "amount_cents", "n").withColumnRenamed("key", "__key")
    return profile.join(middle, F.col("key").eqNullSafe(F.col("__key")), "left").select(
        "key",
        "n_records",
        "n_values",
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.back"), F.lit(0)).alias("top_records"),
        F.col("median").alias("median_cents"),
    )
