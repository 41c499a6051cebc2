"""Incremental merges with rows that arrive late, and profiles of keyless tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from evenkeel.operators.profile import skew_profile
from evenkeel.plans.merges import _of_days, _with_newer, merge_current_values, merge_key_totals, refresh_stored_join, stored_join_by_day
from evenkeel.plans.sql import sql_text
from evenkeel.session import job_dir
from evenkeel.sources.sink import list_dir, write_snapshot
from evenkeel.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import duck

RECORDS = "rec_id long, key long, amount_cents long, ingest_time timestamp_ntz"
VALUES = "key long, version long, value string, updated_at timestamp_ntz"


@pytest.fixture
def root(spark):
    return job_dir(spark, uuid.uuid4().hex)


def _table(spark, rows, schema):
    plain = schema.replace("timestamp_ntz", "string")
    time = schema.split(", ")[-1].split()[0]
    df = spark.createDataFrame(rows, plain)
    return df.withColumn(time, df[time].cast("timestamp_ntz"))


def test_key_totals_take_late_rows_once(spark, root):
    first = [(1, 7, 10, "2026-01-05 09:00:00"), (2, 7, 5, "2026-01-05 10:00:00")]
    merge_key_totals(_table(spark, first, RECORDS), root)
    later = [*first, (3, 7, 1, "2026-01-05 20:00:00"), (4, 8, 2, "2026-01-02 00:00:00"), (5, 8, 4, None), first[0]]
    for _ in range(2):
        got = merge_key_totals(_table(spark, later, RECORDS), root).collect()
        assert {tuple(r) for r in got} == {(7, 3, 16), (8, 2, 6)}


def test_current_values_take_older_days(spark, root):
    first = [(1, 1, "a", "2026-01-05 00:00:00")]
    merge_current_values(_table(spark, first, VALUES), root)
    later = [*first, (2, 1, "b", "2026-01-03 00:00:00"), (1, 2, "c", "2026-01-04 00:00:00")]
    got = merge_current_values(_table(spark, later, VALUES), root).select("key", "version", "value").collect()
    assert {tuple(r) for r in got} == {(1, 2, "c"), (2, 1, "b")}


def test_empty_tables_merge_to_empty_tables(spark, root):
    assert merge_key_totals(_table(spark, [], RECORDS), f"{root}/a").collect() == []
    assert merge_current_values(_table(spark, [], VALUES), f"{root}/b").collect() == []


def test_a_commit_reads_only_the_range_of_its_days(spark, root):
    _table(spark, [(1, 7, 10, "2026-01-05 09:00:00")], RECORDS).write.parquet(f"{root}/in")
    some = _of_days(spark.read.parquet(f"{root}/in"), "ingest_time", {dt.date(2026, 1, 5): 1})
    plan = some._jdf.queryExecution().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(ingest_time" in pushed and "LessThan(ingest_time" in pushed


@pytest.mark.parametrize("rows", [[], [(None,), (None,)]])
def test_skew_profile_without_keys(spark, rows):
    got = skew_profile(spark.createDataFrame(rows, "key long"), "key").first()
    assert (got.n_rows, got.n_null_key, got.n_keys, got.top_key) == (len(rows), len(rows), 0, None)


def test_stored_join_goes_on_after_a_stop_and_takes_late_changes(spark, odd):
    records, attributes = (read_table(spark, odd, t) for t in ("left_pairs", "right_pairs"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = F.lit("2026-02-10").cast("timestamp_ntz")
    first = refresh_stored_join(records.where(F.col("ingest_time") < early), attributes.where(F.col("updated_at") < early), root, 25)
    assert 0 < first.count() < records.select("rec_id").distinct().count()
    # A stop between the tables and the log leaves snapshots that must not count.
    write_snapshot(first.limit(3), f"{root}/joined", seq=99)
    assert_same(refresh_stored_join(records, attributes, root, 50), duck(odd), sql_text("stored_join"))
    before = len(list_dir(spark, f"{root}/joined"))
    assert_same(refresh_stored_join(records, attributes, root), duck(odd), sql_text("stored_join"))
    assert len(list_dir(spark, f"{root}/joined")) == before


def test_stored_join_over_the_tables(spark, sf001):
    assert_same(stored_join_by_day(spark, sf001), duck(sf001), sql_text("stored_join"))


def test_stored_join_sends_no_attributes_through_the_driver(spark):
    """The attributes grow with the data, so they meet the records by a shuffle, never by a broadcast."""
    held = "rec_id bigint, key bigint, right_version bigint, right_value string, updated date"
    rows = spark.createDataFrame([(1, 7, None, None, None), (2, None, None, None, None), (3, 8, 5, "kept", None)], held)
    attributes = spark.createDataFrame([(7, 1, "new", None), (8, 4, "old", None)], "key bigint, version bigint, value string, updated_at timestamp_ntz")
    joined = _with_newer(rows, attributes)
    assert sorted((r.rec_id, r.right_value) for r in joined.collect()) == [(1, "new"), (2, None), (3, "kept")]
    sent = [line for line in joined._jdf.queryExecution().optimizedPlan().toString().splitlines() if "strategy=broadcast" in line]
    assert all("__version" not in line for line in sent)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
