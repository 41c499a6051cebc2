"""Stored layouts and states, the bitmap before a join, and groupings by the caller's rules."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from evenkeel.operators.aggregate import combine_salted
from evenkeel.operators.bitmap import drop_rows_without_partner
from evenkeel.operators.profile import fair_salts
from evenkeel.plans import pairs, stored
from evenkeel.plans.sql import sql_text
from evenkeel.sources.tables import read_table
from tests.compare import assert_same, rows_of
from tests.conftest import duck

CASES = [
    (stored.overview_of_stored_tables, "key_overview"),
    (stored.records_of_changed_keys, "records_of_changed_keys"),
    (stored.latest_records, "latest_records"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql_text(sql))


def test_tables_stored_by_key_join_without_a_shuffle(spark, sf001):
    assert "Exchange" not in _plan(stored.overview_of_stored_tables(spark, sf001))


def test_a_stopped_write_of_a_layout_is_not_read_and_a_new_session_finds_the_last_one(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = read_table(spark, odd, "left_pairs")
    path = stored.store_by_key(table, root, "key", 4)
    assert rows_of(stored.open_by_key(spark, root, "key", 4)) == rows_of(table)
    half = stored.store_by_key(table.limit(5), root, "key", 4)
    os.remove(f"{half}/_SUCCESS")
    # Dropping the table's name leaves its files, as a new session finds them.
    spark.sql(f"DROP TABLE {stored._catalog_name(path)}")
    again = stored.open_by_key(spark, root, "key", 4)
    assert rows_of(again) == rows_of(table)
    assert "Exchange" not in _plan(again.groupBy("key").count())


def test_weekly_keys_come_close_and_from_the_states_alone(spark, sf001):
    got = stored.weekly_active_keys(spark, sf001)
    assert "left_pairs" not in _plan(got) and "daily_key_states" in str(got.inputFiles())
    exact = duck(sf001).sql("""
        WITH days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM left_pairs)
        SELECT day, count(*), count(DISTINCT key) FROM days JOIN left_pairs ON CAST(event_time AS DATE) BETWEEN day - 6 AND day GROUP BY day
    """).fetchall()
    found = {r.day: (r.n_rows, r.est_keys) for r in got.collect()}
    assert set(found) == {day for day, _, _ in exact}
    for day, n, keys in exact:
        assert found[day][0] == n and abs(found[day][1] - keys) <= 0.05 * keys


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_files_sorted_by_key_are_even_and_follow_each_other(spark, request, which):
    table = read_table(spark, request.getfixturevalue(which), "left_pairs")
    out = stored.key_sorted_records(spark, request.getfixturevalue(which))
    assert rows_of(out.drop("file_no")) == rows_of(table)
    files = out.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high"), F.count_if(F.col("key").isNull()).alias("nulls"),
    ).orderBy("file_no").collect()
    assert [f.file_no for f in files] == list(range(12)) and len(out.inputFiles()) == 12
    assert max(f.n for f in files) <= table.count() / 12 + 1
    assert all(a.high is None or (a.high <= b.low and not b.nulls) for a, b in zip(files, files[1:], strict=False))
    for path in out.inputFiles():
        keys = [r.key for r in spark.read.parquet(path).collect()]
        assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))


def test_the_bitmap_keeps_partners_and_drops_most_others(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 100 > 0, F.col("id")).alias("k"), F.col("id").alias("v"))
    other = spark.range(0, 20_000, 10).select(F.col("id").alias("k"))
    kept = drop_rows_without_partner(df, other, "k")
    partners = df.join(other, "k", "left_semi")
    assert partners.join(kept, ["k", "v"], "left_anti").isEmpty()
    assert partners.count() <= kept.count() < partners.count() + 0.1 * df.count()
    # With little room for the bitmap fewer rows go, but never a partner.
    tight = drop_rows_without_partner(df, other, "k", max_bytes=4096)
    assert partners.join(tight, ["k", "v"], "left_anti").isEmpty()
    assert drop_rows_without_partner(df, other.limit(0), "k").isEmpty()


def test_fewer_rows_reach_the_join(spark, sf001):
    left, right = (read_table(spark, sf001, t) for t in ("left_pairs", "right_pairs"))
    changed = right.where("version > 1")
    kept, without = drop_rows_without_partner(left, changed, "key"), left.join(changed, "key", "left_anti")
    assert kept.join(changed, "key", "left_anti").count() < 0.2 * without.count()


def test_rules_of_the_caller_for_any_number_of_salts(spark):
    df = spark.createDataFrame([(i % 3 if i % 5 else None, i) for i in range(300)], "k int, v int")

    def longest_two(rows, keys):
        held = F.sort_array(F.flatten(F.collect_list(F.array("v") if dict(rows.dtypes)["v"] == "int" else "v")), asc=False)
        return rows.groupBy(*keys).agg(F.slice(held, 1, 2).alias("v"))

    want = defaultdict(list)
    for k, v in sorted(df.collect(), key=lambda r: -r.v):
        want[k] = [*want[k], v][:2]
    for salts in (1, 7):
        assert {r.k: r.v for r in combine_salted(df, ["k"], longest_two, longest_two, salts).collect()} == want


def test_hot_keys_get_salts_with_few_partitions(spark, sf001):
    left = read_table(spark, sf001, "left_pairs")
    salts = {r.key: r.n for r in fair_salts(left, ["key"], 8, 500, "n").collect()}
    assert salts[9500000] >= 3 and max(salts.values()) <= 8
    for job in (pairs.broadcast_fallback_join, pairs.sized_salted_join):
        tasks = job(spark, sf001).where("key = 9500000").groupBy(F.spark_partition_id()).count()
        assert tasks.count() >= 3
