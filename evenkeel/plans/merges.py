"""Stored and incrementally maintained tables.

The merges take their input in calendar-day batches and keep their state as
snapshot tables (:mod:`evenkeel.sources.sink`).  With each commit they record
how many rows every day had.  A later run merges the days whose count has
changed, however old they are, so late rows are never missed and a run
without news writes nothing.  The record is written last and is the commit:
what a run that stopped half-way has left behind is not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators import aggregate as agg
from evenkeel.operators.join import sized_salted_join
from evenkeel.operators.records import dedup_records
from evenkeel.session import input_tag, job_dir
from evenkeel.sources.sink import complete_snapshots, write_snapshot, write_table
from evenkeel.sources.tables import read_table


class _DayLog:
    """The commits of a merge: per commit, the rows that each day had."""

    def __init__(self, spark: SparkSession, root: str, *tables: str) -> None:
        self.spark, self.root = spark, f"{root}/days"
        snapshots = complete_snapshots(spark, self.root)
        self.commits = {seq for seq, _ in snapshots}
        self.last = max(self.commits, default=None)
        self.rows = {r.day: r.n_rows for r in spark.read.parquet(snapshots[-1][1]).collect()} if snapshots else {}
        # Numbers that a stopped run has used are not used again.
        used = [seq for table in tables for seq, _ in complete_snapshots(spark, table)]
        self.next = 1 + max([0, *used, *self.commits])

    def changed(self, df: DataFrame, time_col: str, batch: int) -> list[dict]:
        """Days with new rows and their counts, in groups of ``batch``; a null day comes alone."""
        # One row per calendar day: small whatever the data size.
        counts = df.groupBy(F.to_date(time_col).alias("day")).count().collect()
        news = {r["day"]: r["count"] for r in counts if self.rows.get(r["day"]) != r["count"]}
        days = sorted(d for d in news if d is not None)
        groups = [days[i : i + batch] for i in range(0, len(days), batch)] + ([[None]] if None in news else [])
        return [{day: news[day] for day in group} for group in groups]

    def commit(self, days: dict) -> None:
        self.rows |= days
        log = self.spark.createDataFrame(list(self.rows.items()), "day date, n_rows bigint")
        write_snapshot(log.coalesce(1), self.root, seq=self.next)
        self.commits.add(self.next)
        self.last, self.next = self.next, self.next + 1


def _of_days(df: DataFrame, time_col: str, days: dict) -> DataFrame:
    """The rows of some days; the range around them reaches the scan as a filter."""
    if None in days:
        return df.filter(F.col(time_col).isNull())
    low, high = min(days), max(days) + dt.timedelta(days=1)
    within = (F.col(time_col) >= low.isoformat()) & (F.col(time_col) < high.isoformat())
    return df.filter(within & F.to_date(time_col).isin(list(days)))


def store_key_totals(records: DataFrame, out_root: str, key: str = "key") -> DataFrame:
    """Rows and amount total per key, stored whole; returns the stored table."""
    totals = agg.aggregate(records, [key], agg.totals_aggs())
    return write_table(totals, out_root)


def merge_key_totals(
    records: DataFrame,
    state_root: str,
    key: str = "key",
    id_col: str = "rec_id",
    amount: str = "amount_cents",
    time_col: str = "ingest_time",
    batches_per_commit: int = 10,
) -> DataFrame:
    """Keep per-key record counts and amount totals current, day by day.

    Each batch holds the records ingested on some calendar days.  A record id
    merged before is skipped, even when it arrives again days later; the
    ids merged so far are kept as one part per commit.  Totals of a batch are
    added to the stored totals by key (null keys as one key).
    """
    spark = records.sparkSession
    totals_root, seen_root = f"{state_root}/totals", f"{state_root}/seen"
    log = _DayLog(spark, state_root, totals_root, seen_root)
    records = records.select(id_col, key, amount, time_col)
    for days in log.changed(records, time_col, batches_per_commit):
        batch = dedup_records(_of_days(records, time_col, days).select(id_col, key, amount), id_col)
        seen_parts = [p for s, p in complete_snapshots(spark, seen_root) if s in log.commits]
        if seen_parts:
            batch = batch.join(spark.read.parquet(*seen_parts), id_col, "left_anti")
        batch = batch.checkpoint(eager=True)
        write_snapshot(batch.select(id_col), seen_root, seq=log.next)
        delta = batch.groupBy(key).agg(
            F.count(F.lit(1)).alias("n_records"), F.sum(amount).alias("total_cents")
        )
        if log.last is not None:
            delta = _add_totals(_committed(spark, totals_root, log), delta, key)
        write_snapshot(delta, totals_root, seq=log.next)
        log.commit(days)
    if log.last is None:
        return spark.createDataFrame([], f"{key} bigint, n_records bigint, total_cents bigint")
    return _committed(spark, totals_root, log)


def _committed(spark: SparkSession, root: str, log: _DayLog) -> DataFrame:
    return spark.read.parquet(dict(complete_snapshots(spark, root))[log.last])


def _add_totals(prev: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Add two per-key totals tables; keys match null-safely."""
    a, b = prev.alias("a"), delta.alias("b")
    both = a.join(b, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full")
    is_b = F.col(f"b.n_records").isNotNull()
    total = F.when(
        F.col("a.total_cents").isNull() & F.col("b.total_cents").isNull(), F.lit(None)
    ).otherwise(F.coalesce("a.total_cents", F.lit(0)) + F.coalesce("b.total_cents", F.lit(0)))
    return both.select(
        F.when(is_b, F.col(f"b.{key}")).otherwise(F.col(f"a.{key}")).alias(key),
        (F.coalesce("a.n_records", F.lit(0)) + F.coalesce("b.n_records", F.lit(0))).alias("n_records"),
        total.cast("bigint").alias("total_cents"),
    )


def merge_current_values(
    rows: DataFrame,
    state_root: str,
    key: str = "key",
    version: str = "version",
    cols: tuple[str, ...] = ("value", "updated_at"),
    time_col: str = "updated_at",
    batches_per_commit: int = 31,
) -> DataFrame:
    """Keep a current-state table: per key, the row of its highest version.

    Batches are calendar days of ``time_col``.  A row replaces the stored row
    of its key only with a higher version, so batch order does not matter
    and a day may be merged again.  Rows with a null key are set aside in
    ``<state_root>/null_keys``, again with each merge of their day.
    """
    spark = rows.sparkSession
    state, nulls_root = f"{state_root}/current", f"{state_root}/null_keys"
    log = _DayLog(spark, state_root, state, nulls_root)
    for days in log.changed(rows, time_col, batches_per_commit):
        batch = _of_days(rows, time_col, days)
        write_snapshot(batch.filter(F.col(key).isNull()), nulls_root, seq=log.next)
        best = agg.last_value_by_key(batch, key, version, list(cols))
        if log.last is not None:
            best = agg.last_value_by_key(_committed(spark, state, log).unionByName(best), key, version, list(cols))
        write_snapshot(best, state, seq=log.next)
        log.commit(days)
    if log.last is None:
        return agg.last_value_by_key(rows.limit(0), key, version, list(cols))
    return _committed(spark, state, log)


def refresh_stored_join(records: DataFrame, attributes: DataFrame, state_root: str, batches_per_commit: int = 183) -> DataFrame:
    """Keep a stored join of records and their keys' current attributes up to date, day by day.

    A day brings the ``records`` ingested on it (rec_id, key, value,
    ingest_time) and the ``attributes`` written on it (key, version, value,
    updated_at).  Stored records of a key change only when a higher version
    of its attribute arrives; new records look up the newest one of all days
    so far.  A record id is stored once, however often it is delivered.
    ``changed_on`` is the day that brought the record or its attribute,
    whichever is later.
    """
    spark = records.sparkSession
    joined_root, current_root = f"{state_root}/joined", f"{state_root}/current"
    log = _DayLog(spark, state_root, joined_root, current_root)
    moments = records.select(F.col("ingest_time").alias("at")).unionByName(attributes.select(F.col("updated_at").alias("at")))
    for days in log.changed(moments, "at", batches_per_commit):
        fresh = agg.last_value_by_key(_of_days(attributes, "updated_at", days), "key", "version", ["value", "updated_at"]).checkpoint()
        batch = dedup_records(_of_days(records, "ingest_time", days), "rec_id")
        batch = batch.select("rec_id", "key", F.col("value").alias("left_value"), F.to_date("ingest_time").alias("arrived"))
        current, stored = fresh, None
        if log.last is not None:
            current = agg.last_value_by_key(_committed(spark, current_root, log).unionByName(fresh), "key", "version", ["value", "updated_at"])
            stored = _committed(spark, joined_root, log)
            batch = batch.join(stored.select("rec_id"), "rec_id", "left_anti")
        current = spark.read.parquet(write_snapshot(current, current_root, seq=log.next))
        unknown = {"right_version": "bigint", "right_value": "string", "updated": "date"}
        looked = _with_newer(batch.withColumns({c: F.lit(None).cast(t) for c, t in unknown.items()}), current)
        if stored is not None:
            looked = looked.unionByName(_with_newer(stored, fresh))
        write_snapshot(looked, joined_root, seq=log.next)
        log.commit(days)
    held = "rec_id bigint, key bigint, left_value string, arrived date, right_version bigint, right_value string, updated date"
    out = _committed(spark, joined_root, log) if log.last is not None else spark.createDataFrame([], held)
    return out.withColumn("changed_on", F.greatest("arrived", "updated")).drop("arrived", "updated")


def _with_newer(rows: DataFrame, attributes: DataFrame) -> DataFrame:
    """``rows`` with their key's attribute from ``attributes`` where its version is higher than theirs."""
    newer = attributes.select("key", F.col("version").alias("__version"), F.col("value").alias("__value"), F.to_date("updated_at").alias("__updated"))
    both = sized_salted_join(rows, newer, "key", "left")
    takes = F.col("__version") > F.coalesce("right_version", F.col("__version") - 1)
    changes = {"right_value": "__value", "updated": "__updated", "right_version": "__version"}
    return both.select(*[F.when(takes, F.col(changes[c])).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in rows.columns])


# -- jobs over the project's tables -------------------------------------------


def _out(spark: SparkSession, folder: str, name: str) -> str:
    return job_dir(spark, input_tag(folder), name)


def precompute_key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key totals of left_pairs, stored for later jobs and read back."""
    return store_key_totals(read_table(spark, folder, "left_pairs"), _out(spark, folder, "key_totals"))


def write_result(spark: SparkSession, folder: str) -> DataFrame:
    """left_pairs written as a Parquet table, replacing earlier contents, and read back."""
    return write_table(read_table(spark, folder, "left_pairs"), _out(spark, folder, "written_result"))


def incremental_key_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key totals merged day by day of ingestion, each record counted once."""
    return merge_key_totals(read_table(spark, folder, "left_pairs"), _out(spark, folder, "incremental_totals"))


def current_values_merge(spark: SparkSession, folder: str) -> DataFrame:
    """right_pairs upserted day by day into a current-state table."""
    rows = read_table(spark, folder, "right_pairs")
    return merge_current_values(rows, _out(spark, folder, "current_values")).select(
        "key", "version", "value", "updated_at"
    )


def stored_join_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """left_pairs beside their keys' current right_pairs values, a stored join refreshed with each day's news."""
    records, attributes = (read_table(spark, folder, t) for t in ("left_pairs", "right_pairs"))
    return refresh_stored_join(records, attributes, _out(spark, folder, "stored_join"))
