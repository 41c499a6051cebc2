"""Streaming jobs over small made-up record files: lateness, repeats across
files, and restarts that neither lose nor double a record."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from evenkeel.streaming import jobs
from tests.compare import rows_of

SCHEMA = (
    "rec_id bigint, key bigint, value string, amount_cents bigint, "
    "event_time timestamp_ntz, ingest_time timestamp_ntz"
)


def _t(h: int, m: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h, minutes=m)


# Made-up records: (rec_id, key, value, amount, event, ingest), landed in three files
# in ingest order.  Record 3 is exactly two hours late (kept), record 4 later (dropped),
# record 1 is delivered again in the third file.
FILES = [
    [(1, 7, "a", 10, _t(0, 5), _t(0, 6)), (2, 7, "b", None, _t(0, 30), _t(0, 31)), (5, None, "n", 4, _t(1, 0), _t(1, 1))],
    [(3, 8, "c", 5, _t(1, 10), _t(3, 10)), (4, 8, "d", 6, _t(0, 50), _t(3, 11)), (6, 7, "e", 1, _t(3, 0), _t(3, 12))],
    [(1, 7, "a", 10, _t(0, 5), _t(0, 6)), (7, 9, "f", 2, _t(9, 0), _t(9, 1)), (8, 9, "g", 3, _t(9, 20), _t(9, 25))],
]


def _land(spark, folder: str, index: int) -> None:
    path = f"{folder}/part-{index:03d}"
    spark.createDataFrame(FILES[index], SCHEMA).coalesce(1).write.parquet(path)
    stamp = time.time() + index
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (stamp, stamp))


def _stream(spark, folder: str):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part-*/*.parquet")


def _all(spark, upto: int):
    return spark.createDataFrame([r for f in FILES[: upto + 1] for r in f], SCHEMA)


def test_hourly_counts_with_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    _land(spark, src, 0)
    _land(spark, src, 1)
    q = jobs.hourly_key_counts_stream(_stream(spark, src), out, ckpt)
    _land(spark, src, 2)
    q = jobs.hourly_key_counts_stream(_stream(spark, src), out, ckpt)
    jobs.close_open_windows(_all(spark, 2), out, jobs.watermark_ms(q))
    got = jobs.windowed_result(spark, out, jobs.HOURLY_COUNTS_SCHEMA)
    want = jobs.hourly_counts(_all(spark, 2))
    assert rows_of(got) == rows_of(want)
    kept = {r["key"] for r in want.collect()}
    assert 8 in kept and rows_of(want.filter("key = 8")) == [(_t(1), 8, 1)]


def test_dedup_totals_count_repeats_once_across_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    for i in range(3):
        _land(spark, src, i)
        jobs.dedup_key_totals_stream(_stream(spark, src), out, ckpt)
    got = jobs.read_current(spark, out, jobs.KEY_TOTALS_SCHEMA)
    want = _all(spark, 2).dropDuplicates(["rec_id"]).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("amount_cents").alias("total_cents")
    )
    assert rows_of(got) == rows_of(want)


def test_lookup_join_appends_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    right = spark.createDataFrame(
        [(7, 1, "old"), (7, 2, "new"), (9, 1, None)], "key bigint, version bigint, value string"
    )
    _land(spark, src, 0)
    jobs.lookup_join_stream(_stream(spark, src), right, out, ckpt)
    _land(spark, src, 1)
    _land(spark, src, 2)
    jobs.lookup_join_stream(_stream(spark, src), right, out, ckpt)
    got = jobs.read_parts(spark, out, jobs.LOOKUP_SCHEMA)
    assert got.count() == sum(len(f) for f in FILES)
    assert {r["right_value"] for r in got.filter("key = 7").collect()} == {"new"}
    assert all(r["right_version"] is None for r in got.filter("key IS NULL OR key = 8").collect())


def test_word_count_goes_on_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = f"{root}/src", f"{root}/out"
    os.mkdir(src)

    def count(checkpoint: str, *files: str) -> dict[str, int]:
        for text in files:
            with open(f"{src}/{len(os.listdir(src))}.txt", "w") as f:
                f.write(text)
            stamp = time.time() - 100 + len(os.listdir(src))
            os.utime(f"{src}/{len(os.listdir(src)) - 1}.txt", (stamp, stamp))
        lines = spark.readStream.format("text").option("maxFilesPerTrigger", 1).load(f"{src}/*.txt")
        return dict(map(tuple, jobs.run_word_count(lines, out, checkpoint).collect()))

    assert count(f"{root}/first", "a b a\n", "b  c\n") == {"a": 2, "b": 2, "": 1, "c": 1}
    want = {"a": 3, "b": 2, "": 2, "c": 1}
    assert count(f"{root}/first", "a\n\n") == want
    # Without its progress the stream runs every batch again: each finds its counts written.
    assert count(f"{root}/again") == want
    # The counts themselves are the state: no store with files per partition and batch.
    assert not os.path.exists(f"{root}/first/state")
