"""Tables stored once in a form that saves later jobs their most costly step.

* A layout by key: tables written in the same buckets are joined without
  moving their rows again (:func:`store_by_key`, :func:`open_by_key`).
* Daily states: small sketches that add up to any span of days
  (:func:`distinct_by_day`, :func:`distinct_over_days`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.aggregate import combine_salted
from evenkeel.operators.bitmap import drop_rows_without_partner
from evenkeel.operators.join import sized_salted_join
from evenkeel.operators.ordering import rank_rows
from evenkeel.operators.profile import top_rows
from evenkeel.session import input_tag, job_dir, shuffle_partitions
from evenkeel.sources.sink import latest_snapshot, new_snapshot, write_table
from evenkeel.sources.tables import read_table


def _catalog_name(path: str) -> str:
    return f"layout_{input_tag(path)}"


def store_by_key(df: DataFrame, root: str, key: str, buckets: int) -> str:
    """Store ``df`` whole in ``buckets`` buckets by ``key``, replacing the table at ``root``; returns its folder.

    Rows are placed by key first, so each bucket is one file.  A key's rows,
    a hot key's included, share a bucket, as do null keys; later jobs read a
    bucket in one task.  A write that stops half-way is never read.
    """
    path = new_snapshot(root)
    placed = df.repartition(buckets, key)
    placed.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(_catalog_name(path))
    return path


def open_by_key(spark: SparkSession, root: str, key: str, buckets: int) -> DataFrame:
    """The newest complete table that :func:`store_by_key` has stored at ``root``, in this or an earlier session.

    Joins and groupings by ``key`` of tables with equal ``buckets`` read
    bucket beside bucket and shuffle nothing.
    """
    snapshot = latest_snapshot(spark, root)
    if snapshot is None:
        raise FileNotFoundError(f"no complete table under {root}")
    name = _catalog_name(snapshot[1])
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(snapshot[1]).schema)
        clustered = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS"
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clustered} LOCATION '{snapshot[1]}'")
    return spark.table(name)


def key_overview(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per key of either table, its distinct records, their amount, and its current version and value.

    Both sides are grouped by key before they are joined, so tables stored
    by key need no shuffle at all.
    """
    # Repeats are equal rows, so a record's first row stands for it.
    records = left.where("key IS NOT NULL").groupBy("key", "rec_id").agg(F.first("amount_cents").alias("amount_cents"))
    totals = records.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"), F.sum("amount_cents").alias("total_cents"))
    current = right.where("key IS NOT NULL").groupBy("key").agg(F.max(F.struct("version", "value")).alias("current"))
    return totals.join(current.hint("merge"), "key", "full").select(
        "key",
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        "total_cents",
        F.col("current.version").alias("right_version"),
        F.col("current.value").alias("right_value"),
    )


def overview_of_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """left_pairs and right_pairs stored by key, and the overview that a later job draws from them alone."""
    buckets = shuffle_partitions(spark)
    held = {}
    for name in ("left_pairs", "right_pairs"):
        root = job_dir(spark, input_tag(folder), f"{name}_by_key")
        store_by_key(read_table(spark, folder, name), root, "key", buckets)
        held[name] = open_by_key(spark, root, "key", buckets)
    return key_overview(held["left_pairs"], held["right_pairs"])


def sorted_files(df: DataFrame, root: str, key: str, files: int) -> DataFrame:
    """Store ``df`` sorted by ``key`` in ``files`` files of equal row counts, give or take one; returns it read back.

    ``file_no`` numbers a row's file from 0.  Files follow each other in key
    order, null keys first, so a frequent key runs over several neighbouring
    files and readers of a few keys open few of them.
    """
    order = [F.col(key).asc_nulls_first(), *[F.col(c).asc() for c in df.columns if c != key]]
    ranked = rank_rows(df, order, "__place")
    number = F.floor((F.col("__place") - 1) * files / F.lit(max(1, df.count()))).cast("int")
    placed = ranked.withColumn("file_no", number).drop("__place").repartitionById(files, "file_no")
    return write_table(placed.sortWithinPartitions(F.col(key).asc_nulls_first()), root)


def key_sorted_records(spark: SparkSession, folder: str, files: int = 12) -> DataFrame:
    """left_pairs stored sorted by key in twelve even files, with each row's file."""
    return sorted_files(read_table(spark, folder, "left_pairs"), job_dir(spark, input_tag(folder), "key_sorted"), "key", files)


def distinct_by_day(df: DataFrame, time_col: str, key: str, precision: int = 13) -> DataFrame:
    """``day``, ``n_rows`` and ``state``, a sketch of the day's distinct non-null keys.

    ``precision`` is the logarithm of the sketch's registers: at 13 the
    error is about 1.2%, and a state takes 8 KB at most, however many keys.
    """
    day = F.to_date(time_col).alias("day")
    return df.groupBy(day).agg(F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(key, precision).alias("state"))


def distinct_over_days(states: DataFrame, days: int = 7) -> DataFrame:
    """For every day of ``states``, rows and estimated distinct keys of the ``days`` days up to it."""
    spread = states.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__later"), "day", "n_rows", "state")
    reached = spread.select(F.date_add("day", F.col("__later")).alias("day"), "n_rows", "state").join(states.select("day"), "day", "left_semi")
    return reached.groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("state")).cast("double").alias("est_keys")
    )


def weekly_active_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated active keys of the week up to every day, from stored daily states alone."""
    states = distinct_by_day(read_table(spark, folder, "left_pairs"), "event_time", "key")
    return distinct_over_days(write_table(states, job_dir(spark, input_tag(folder), "daily_key_states")))


def records_of_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Records beside every change of their key's attribute; most records of unchanged keys never reach the join."""
    records = read_table(spark, folder, "left_pairs").select("key", "rec_id", F.col("value").alias("left_value"))
    changes = read_table(spark, folder, "right_pairs").where("version > 1").select("key", "version", F.col("value").alias("right_value"))
    likely = drop_rows_without_partner(records, changes, "key")
    joined = sized_salted_join(likely, changes, "key", salt_by=["rec_id"])
    return joined.select("key", "rec_id", "left_value", "version", "right_value")


def latest_records(spark: SparkSession, folder: str, most: int = 10, salts: int = 10) -> DataFrame:
    """The ten latest records of every key, from the ten latest of each salt."""
    records = read_table(spark, folder, "left_pairs").select("key", "rec_id", "event_time", "value", "amount_cents")
    order = [F.col("event_time").desc(), F.col("rec_id").desc()]
    top = combine_salted(
        records,
        ["key"],
        partial=lambda rows, keys: top_rows(rows, keys, order, most),
        merge=lambda rows, keys: top_rows(rows, keys, order, most, "pos"),
        salts=salts,
    )
    return top.select("key", "pos", "rec_id", "event_time", "value", "amount_cents")
