"""Jobs along each key's records equal the SQL stating their results, and split the hottest key."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from evenkeel.operators.ranges import RANGE, Fold, in_ranges, running
from evenkeel.plans import history
from evenkeel.plans.sql import sql_text
from evenkeel.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import duck

HOT = 9500000
CASES = [
    (history.values_in_force, "values_in_force"),
    (history.refund_matches, "refund_matches"),
    (history.running_totals, "running_totals"),
    (history.key_sessions, "key_sessions"),
    (history.value_pieces, "value_pieces"),
    (history.key_activity, "key_activity"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql_text(sql))


def test_the_hottest_key_is_cut_into_even_ranges_in_order(spark, sf001):
    ranged = in_ranges(read_table(spark, sf001, "left_pairs"), ["key"], ["event_time", "rec_id"])
    hot = ranged.where(F.col("key") == HOT).groupBy(RANGE).agg(F.count(F.lit(1)), F.min("event_time"), F.max("event_time")).orderBy(RANGE).collect()
    assert len(hot) >= 3 and [r[0] for r in hot] == list(range(1, len(hot) + 1))
    assert max(r[1] for r in hot) < 0.6 * sum(r[1] for r in hot)
    assert all(a[3] <= b[2] for a, b in zip(hot, hot[1:], strict=False))
    assert ranged.where(F.col("key") != HOT).where(F.col(RANGE) == 0).count() > 0


def test_no_task_of_the_running_totals_holds_the_hottest_key(spark, sf001):
    out = history.running_totals(spark, sf001).withColumn("task", F.spark_partition_id())
    hot = out.where(F.col("key") == HOT).groupBy("task").count().collect()
    assert len(hot) > 1


@pytest.mark.parametrize("rows", ["to here", "before", "all"])
def test_running_folds_carry_over_ranges(spark, rows):
    # One key holds everything, so it is cut; some values are null, as is the other key.
    values = [(k, i, None if i % 7 == 0 else (i * 37) % 101 - 50) for k in ("a", None) for i in range(900)]
    df = in_ranges(spark.createDataFrame(values, "k string, i int, v int"), ["k"], ["i"])
    assert df.agg(F.count_distinct(RANGE)).first()[0] > 3
    out = running(df, ["k"], ["i"], {"total": Fold("sum", F.col("v")), "top": Fold("max", F.col("v"))}, rows=rows)
    seen = {k: [v for kk, _, v in values if kk == k] for k in ("a", None)}
    for r in out.collect():
        part = seen[r.k][: {"to here": r.i + 1, "before": r.i, "all": 900}[rows]]
        part = [v for v in part if v is not None]
        assert (r.total, r.top) == ((sum(part), max(part)) if part else (None, None))


def test_sessions_end_after_the_pause_and_cross_ranges(spark):
    start = dt.datetime(2026, 1, 1, 23, 0)
    steps = [0, 30, 30, 31] + [1] * 3000 + [31]
    times, at = [], start
    for step in steps:
        at += dt.timedelta(minutes=step)
        times.append(at)
    rows = [(i, 1, t, 5) for i, t in enumerate(times)] + [(0, 1, times[0], 5), (9999, None, start, 1)]
    df = spark.createDataFrame(rows, "rec_id long, key long, event_time timestamp_ntz, amount_cents long")
    got = sorted(tuple(r) for r in history.sessions(df).collect())
    assert got == [(1, times[0], times[2], 3, 15), (1, times[3], times[-2], 3001, 15005), (1, times[-1], times[-1], 1, 5)]


def test_the_latest_earlier_row_wins(spark):
    left = spark.createDataFrame([(1, "a", 5), (2, "a", 1), (3, None, 9), (4, "b", 9), (1, "a", 5)], "id long, k string, t int")
    right = spark.createDataFrame([("a", 1, 7), ("a", 5, 8), ("a", 4, 9), ("a", 6, 99), (None, 1, 1)], "k string, t int, v int")
    found = {r.id: r.v for r in history.latest_before(left, right, ["k"], "t", "id", ["v"]).collect()}
    assert found == {1: 9, 2: 7, 3: None, 4: None}
    before = {r.id: r.v for r in history.latest_before(left, right, ["k"], "t", "id", ["v"], strictly=True).collect()}
    assert before == {1: 9, 2: None, 3: None, 4: None}
    assert history.latest_before(left.limit(0), right, ["k"], "t", "id", ["v"]).collect() == []


def test_medians_from_counts(spark):
    counts = spark.createDataFrame([("a", 1, 2), ("a", 4, 2), ("b", 3, 3), ("b", 9, 2), (None, -5, 1), ("c", None, 4)], "k string, v int, n long")
    assert {r.k: r.median for r in history.medians(counts, "k", "v", "n").collect()} == {"a": 2.5, "b": 3.0, None: -5.0}
