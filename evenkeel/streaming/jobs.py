"""Streaming jobs over record streams and text file streams.

Record streams carry left_pairs rows (rec_id, key, value, amount_cents,
event_time, ingest_time) and arrive in ingest order; a record's repeats are
identical rows and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from evenkeel.functions.text import split_tokens
from evenkeel.functions.time import bucket_instant, instant_to_wall, millis_to_wall
from evenkeel.operators import join as J
from evenkeel.operators.aggregate import last_value_by_key
from evenkeel.sources.sink import latest_snapshot, read_parts, write_snapshot

# Records arriving later than this after their event are dropped as too late.
LATENESS = "2 hours"
# Watermark delay on the hour of the event: lateness plus one window.
WATERMARK_DELAY = "3 hours"


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _batch_sink(out_root: str):
    """foreachBatch sink writing each batch's rows as snapshot ``batch_id``.

    A batch run again after a restart finds its snapshot complete and writes
    nothing.  Complete-mode outputs read the newest snapshot; append-mode
    outputs read all of them.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, out_root, seq=batch_id)

    return sink


def read_current(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """The newest complete snapshot of a complete-mode output."""
    snap = latest_snapshot(spark, out_root)
    if snap is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snap[1])


# -- word counts --------------------------------------------------------------


WORD_COUNT_SCHEMA = "word string, n bigint"


def word_count_stream(lines: DataFrame, out_root: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Keep ``word``, ``n`` current over a stream of text lines (column ``value``).

    Each batch of files updates the counts: its own are added to those of
    the newest earlier snapshot and written as the snapshot numbered with
    the batch id.  The snapshots are the only state, so a batch takes as many
    tasks and files as its data needs, not one per partition of a state store.
    """
    words = lines.select(F.explode(split_tokens("value")).alias("word"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        earlier = latest_snapshot(batch.sparkSession, out_root, before=batch_id)
        if earlier is not None:
            held = batch.sparkSession.read.schema(WORD_COUNT_SCHEMA).parquet(earlier[1])
            counts = held.unionByName(counts).groupBy("word").agg(F.sum("n").alias("n"))
        write_snapshot(counts, out_root, seq=batch_id)

    q = _run(words.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    if wait:
        q.awaitTermination()
    return q


# -- deduplicated totals -----------------------------------------------------


def dedup_key_totals_stream(records: DataFrame, out_root: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Per-key distinct records and amount totals, current after every batch.

    The ids seen so far live in the checkpointed state, so a repeat is
    dropped however late it arrives; no record is dropped for lateness.
    Use a RocksDB state store for large id sets.
    """
    fresh = records.dropDuplicates(["rec_id"])
    totals = fresh.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("amount_cents").alias("total_cents")
    )
    q = _run(totals.writeStream.outputMode("complete").foreachBatch(_batch_sink(out_root)), checkpoint)
    if wait:
        q.awaitTermination()
    return q


KEY_TOTALS_SCHEMA = "key bigint, n_records bigint, total_cents bigint"


# -- hourly windows ----------------------------------------------------------

HOUR_MICROS = 3_600_000_000


def on_time(records: DataFrame) -> DataFrame:
    """Records that arrived at most ``LATENESS`` after their event."""
    return records.filter(F.col("ingest_time") <= F.col("event_time") + F.expr(f"INTERVAL {LATENESS}"))


def hourly_counts(records: DataFrame) -> DataFrame:
    """Batch form: window_start, key, n_records over on-time distinct records."""
    kept = on_time(records).dropDuplicates(["rec_id"])
    start = instant_to_wall(bucket_instant("event_time", HOUR_MICROS))
    return kept.groupBy(start.alias("window_start"), "key").agg(F.count(F.lit(1)).alias("n_records"))


def hourly_top_keys(counts: DataFrame) -> DataFrame:
    """Per window: the non-null key with most records (ties to the smaller
    key), its count and its share of all the window's records."""
    per_window = counts.groupBy("window_start").agg(
        F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n_records")).alias("neg"), "key"))).alias("top"),
        F.sum("n_records").alias("all_records"),
    )
    return per_window.filter(F.col("top").isNotNull()).select(
        "window_start",
        F.col("top.key").alias("key"),
        (-F.col("top.neg")).alias("n_records"),
        ((-F.col("top.neg")) / F.col("all_records")).cast("double").alias("share"),
    )


def _windowed(records: DataFrame) -> DataFrame:
    """Streaming counts per (hour, key) with the watermark on the hour.

    A kept record is at most ``LATENESS`` late and the stream comes in
    ingest order, so a record's hour is never more than ``LATENESS`` behind
    the latest hour seen.  Spark treats rows at or before the watermark as
    late, so the delay is ``LATENESS`` plus one window: no kept record is
    ever dropped, and an hour is closed only when no kept record can still
    fall into it.  Repeats share their event time, so the dedup state
    expires with the watermark too.
    """
    kept = (
        on_time(records)
        .withColumn("__hour", bucket_instant("event_time", HOUR_MICROS))
        .withWatermark("__hour", WATERMARK_DELAY)
        .dropDuplicates(["rec_id", "__hour"])
    )
    counts = kept.groupBy("__hour", "key").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.select(instant_to_wall("__hour").alias("window_start"), "key", "n_records")


def hourly_key_counts_stream(records: DataFrame, out_root: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Count on-time records per hourly event-time window and key.

    Each closed window is appended once, as part of the batch that closed it.
    """
    counts = _windowed(records)
    writer = counts.writeStream.outputMode("append").foreachBatch(_batch_sink(f"{out_root}/closed"))
    q = _run(writer, checkpoint)
    if wait:
        q.awaitTermination()
    return q


def hourly_top_key_stream(records: DataFrame, out_root: str, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Per closed hourly window, the hottest key and its share, as a skew alarm.

    All keys of a window close in the same batch, so each batch ranks the
    windows it closes.
    """
    counts = _windowed(records)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(hourly_top_keys(batch), f"{out_root}/closed", seq=batch_id)

    q = _run(counts.writeStream.outputMode("append").foreachBatch(sink), checkpoint)
    if wait:
        q.awaitTermination()
    return q


def close_open_windows(
    records: DataFrame, out_root: str, watermark_ms: int | None, rank: bool = False
) -> None:
    """At the end of the input, emit the windows the watermark has not closed.

    ``records`` is the whole input read as a batch; only records of windows
    starting after the watermark are read.  Written as one ``open``
    snapshot, replaced by the next call.
    """
    if watermark_ms is not None:
        cutoff = millis_to_wall(watermark_ms)
        records = records.filter(F.col("event_time") > cutoff)
    counts = hourly_counts(records)
    if watermark_ms is not None:
        counts = counts.filter(F.col("window_start") > millis_to_wall(watermark_ms))
    write_snapshot(hourly_top_keys(counts) if rank else counts, f"{out_root}/open")


def watermark_ms(query: StreamingQuery) -> int | None:
    """The query's last event-time watermark in epoch milliseconds, if any."""
    import datetime as dt

    for p in reversed(query.recentProgress or []):
        wm = (p.get("eventTime") or {}).get("watermark")
        if wm:
            t = dt.datetime.strptime(wm, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
            ms = int(t.timestamp() * 1000)
            return ms if ms > 0 else None
    return None


def windowed_result(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """Closed windows plus the open ones not closed since (keyed by window_start)."""
    closed = read_parts(spark, f"{out_root}/closed", schema)
    opened = read_current(spark, f"{out_root}/open", schema)
    still_open = opened.join(closed.select("window_start").distinct(), "window_start", "left_anti")
    return closed.unionByName(still_open.select(*closed.columns))


HOURLY_COUNTS_SCHEMA = "window_start timestamp_ntz, key bigint, n_records bigint"
HOURLY_TOP_SCHEMA = "window_start timestamp_ntz, key bigint, n_records bigint, share double"


# -- stream-static lookup ----------------------------------------------------


def lookup_join_stream(
    records: DataFrame, right: DataFrame, out_root: str, checkpoint: str, wait: bool = True
) -> StreamingQuery:
    """Enrich each streamed record with its key's current right value.

    The current right table (highest version per key) is sent whole to
    every task when its measured size allows, so skewed keys cost nothing
    extra; otherwise each batch is joined by a shuffle.  The enriched rows
    are appended per batch.
    """
    current = last_value_by_key(right, "key", "version", ["value"]).select(
        "key", F.col("version").alias("right_version"), F.col("value").alias("right_value")
    )
    if J.fits_broadcast(right.select("key", "version", "value")):
        current = F.broadcast(current)
    probe = records.select("key", "rec_id", F.col("value").alias("left_value"))
    enriched = probe.join(current, "key", "left").select(
        "key", "rec_id", "left_value", "right_version", "right_value"
    )
    q = _run(enriched.writeStream.outputMode("append").foreachBatch(_batch_sink(out_root)), checkpoint)
    if wait:
        q.awaitTermination()
    return q


LOOKUP_SCHEMA = "key bigint, rec_id bigint, left_value string, right_version bigint, right_value string"


# -- running a job over all the input there is -------------------------------


def run_word_count(lines: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Process every line that has arrived and return the current counts."""
    word_count_stream(lines, out_root, checkpoint)
    return read_current(lines.sparkSession, out_root, WORD_COUNT_SCHEMA)


def run_dedup_key_totals(records: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Process every record that has arrived and return the current totals."""
    dedup_key_totals_stream(records, out_root, checkpoint)
    return read_current(records.sparkSession, out_root, KEY_TOTALS_SCHEMA)


def run_hourly_key_counts(
    records: DataFrame, whole_input: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """Process every record that has arrived, then, the input being complete,
    close the windows still open; return all windows.  ``whole_input`` is the
    same input read as a batch."""
    q = hourly_key_counts_stream(records, out_root, checkpoint)
    close_open_windows(whole_input, out_root, watermark_ms(q))
    return windowed_result(records.sparkSession, out_root, HOURLY_COUNTS_SCHEMA)


def run_hourly_top_key(
    records: DataFrame, whole_input: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """As :func:`run_hourly_key_counts`, for the hottest key per window."""
    q = hourly_top_key_stream(records, out_root, checkpoint)
    close_open_windows(whole_input, out_root, watermark_ms(q), rank=True)
    return windowed_result(records.sparkSession, out_root, HOURLY_TOP_SCHEMA)


def run_lookup_join(records: DataFrame, right: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Enrich every record that has arrived; return all enriched rows so far."""
    lookup_join_stream(records, right, out_root, checkpoint)
    return read_parts(records.sparkSession, out_root, LOOKUP_SCHEMA)
