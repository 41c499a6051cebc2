"""Jobs over landed ``key,value`` lines (the ``kv_lines`` table).

Each line carries its feed ('left', skewed like left_pairs, or 'right',
even), file_name and line_no.  Bad lines are set aside in a quarantine table
with their file, line number, text and reason, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.kv import parse_long_key
from evenkeel.functions.placement import PINNED_PARTITIONS, pinned_pid
from evenkeel.operators import join as J
from evenkeel.operators.aggregate import last_value_by_key
from evenkeel.operators.partition import place_by_id
from evenkeel.session import input_tag, job_dir
from evenkeel.sources.kv import kv_scan, kv_scan_strict
from evenkeel.sources.sink import write_table
from evenkeel.sources.tables import read_table

_LINE_COLS = ["feed", "file_name", "line_no"]


def kv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The kv_lines table as stored."""
    return read_table(spark, folder, "kv_lines")


def _feed(lines: DataFrame, feed: str) -> DataFrame:
    return lines.filter(F.col("feed") == feed)


def quarantine(rejects: DataFrame, out_root: str) -> DataFrame:
    """Store rejected lines (file_name, line_no, line, reason) and return them."""
    return write_table(rejects, f"{out_root}/quarantine")


def _out(spark: SparkSession, folder: str, name: str) -> str:
    return job_dir(spark, input_tag(folder), name)


# -- scans -------------------------------------------------------------------


def typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines of both feeds with a BIGINT key; bad lines are quarantined."""
    records, rejects = kv_scan(kv_lines(spark, folder))
    quarantine(rejects.select(*_LINE_COLS, "line", "reason"), _out(spark, folder, "typed_scan"))
    return records.select(*_LINE_COLS, "key", "value")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail the typed reading, with the reason."""
    return kv_scan(kv_lines(spark, folder))[1].select(*_LINE_COLS, "line", "reason")


def strict_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of exactly two fields, the key kept as text; others are quarantined."""
    records, rejects = kv_scan_strict(kv_lines(spark, folder))
    quarantine(rejects.select(*_LINE_COLS, "line", "reason"), _out(spark, folder, "strict_scan"))
    return records.select(*_LINE_COLS, "key", "value")


# -- jobs on lines -----------------------------------------------------------


def pinned_group_values_job(lines: DataFrame, out_root: str) -> DataFrame:
    """Group the values of each key, held in its pinned partition of 12.

    Rows are placed by the pinned rule first; grouping by (pid, key) then
    reuses that placement, so the job has a single shuffle.  Writes the
    grouped table (key, pid, n, vals) and the quarantine.
    """
    records, rejects = kv_scan(lines)
    quarantine(rejects.select("file_name", "line_no", "line", "reason"), out_root)
    placed = place_by_id(records, pinned_pid("key"), PINNED_PARTITIONS, "pid")
    grouped = placed.groupBy("pid", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("value")).alias("vals")
    )
    return write_table(grouped.select("key", "pid", "n", "vals"), f"{out_root}/result")


def pinned_group_values_strict_job(lines: DataFrame, out_root: str) -> DataFrame:
    """Strict variant: text keys, exactly two fields per line.

    Keys that read as 64-bit integers are placed by the pinned rule; other
    keys are hashed over the 12 partitions.
    """
    records, rejects = kv_scan_strict(lines)
    quarantine(rejects.select("file_name", "line_no", "line", "reason"), out_root)
    as_long = parse_long_key(F.col("key"))
    pid = F.when(as_long.isNotNull(), pinned_pid(as_long)).otherwise(
        F.pmod(F.hash("key"), F.lit(PINNED_PARTITIONS))
    )
    placed = place_by_id(records, pid.cast("int"), PINNED_PARTITIONS, "pid")
    grouped = placed.groupBy("pid", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("value")).alias("vals")
    )
    return write_table(grouped.select("key", "n", "vals"), f"{out_root}/result")


def _both_feeds(lines: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    # Parsed once: the quarantine, the sample and both join branches read it.
    records, rejects = kv_scan(lines, store=f"{out_root}/parsed")
    quarantine(rejects.select(*_LINE_COLS, "line", "reason"), out_root)
    return _feed(records, "left"), _feed(records, "right")


def broadcast_lookup_job(lines: DataFrame, out_root: str) -> DataFrame:
    """Enrich every left-feed record with the right feed's latest value.

    The right feed's last line per key (greatest file_name, then line_no) is
    sent whole to every task after a size check, so the skewed left feed is
    not shuffled.
    """
    left, right = _both_feeds(lines, out_root)
    latest = last_value_by_key(right, "key", ["file_name", "line_no"], ["value"])
    small = latest.select("key", F.col("value").alias("right_value"))
    probe = left.select("file_name", "line_no", "key", F.col("value").alias("left_value"))
    out = J.broadcast_join(probe, small, "key", "left", size_of=right.select("key", "value"))
    out = out.select("file_name", "line_no", "key", "left_value", "right_value")
    return write_table(out, f"{out_root}/result")


def _join_sides(lines: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    left, right = _both_feeds(lines, out_root)
    return (
        left.select("key", "file_name", "line_no", F.col("value").alias("left_value")),
        right.select("key", F.col("value").alias("right_value")),
    )


def salted_join_job(lines: DataFrame, out_root: str, salts: int = 100) -> DataFrame:
    """Join the feeds with every left line salted and every right line copied per salt."""
    left, right = _join_sides(lines, out_root)
    out = J.salted_join(left, right, "key", "inner", salts, ["file_name", "line_no"])
    return write_table(out.select("key", "left_value", "right_value"), f"{out_root}/result")


def sampled_split_join_job(lines: DataFrame, out_root: str, salts: int = 100) -> DataFrame:
    """Join the feeds, salting only the left feed's sampled hottest key."""
    left, right = _join_sides(lines, out_root)
    out = J.split_skew_join(left, right, "key", "inner", k=1, salts=salts, salt_by=["file_name", "line_no"])
    return write_table(out.select("key", "left_value", "right_value"), f"{out_root}/result")


# -- the jobs on the kv_lines table ------------------------------------------


def pinned_group_values(spark: SparkSession, folder: str) -> DataFrame:
    return pinned_group_values_job(_feed(kv_lines(spark, folder), "left"), _out(spark, folder, "pinned_group_values"))


def pinned_group_values_strict(spark: SparkSession, folder: str) -> DataFrame:
    return pinned_group_values_strict_job(
        _feed(kv_lines(spark, folder), "left"), _out(spark, folder, "pinned_group_values_strict")
    )


def feed_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return broadcast_lookup_job(kv_lines(spark, folder), _out(spark, folder, "feed_lookup"))


def feed_salted_join(spark: SparkSession, folder: str) -> DataFrame:
    return salted_join_job(kv_lines(spark, folder), _out(spark, folder, "feed_salted_join"))


def feed_split_join(spark: SparkSession, folder: str) -> DataFrame:
    return sampled_split_join_job(kv_lines(spark, folder), _out(spark, folder, "feed_split_join"))
