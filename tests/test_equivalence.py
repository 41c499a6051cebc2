"""Each remedy returns the rows of the plain operator, whatever the salts,
hot keys or input shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evenkeel.operators import aggregate as agg
from evenkeel.operators import join as J
from evenkeel.operators import profile as prof
from evenkeel.plans import pairs
from tests.compare import rows_of


@pytest.fixture(scope="module")
def sides(spark, odd):
    left = pairs.left_pairs(spark, odd).select("key", "rec_id", F.col("value").alias("left_value"))
    right = pairs.right_pairs(spark, odd).select("key", "version", F.col("value").alias("right_value"))
    return left, right


@pytest.mark.parametrize("salts", [1, 10, 100])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain(sides, salts, how):
    left, right = sides
    plain = left.join(right, "key", how)
    got = J.salted_join(left, right, "key", how, salts, ["rec_id"])
    assert rows_of(got.select(*plain.columns)) == rows_of(plain)


@pytest.mark.parametrize("hot", [[9500000], [9500000, 77], [123456789], [], None])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_split_join_equals_plain(sides, hot, how):
    left, right = sides
    plain = left.join(right, "key", how)
    got = J.split_skew_join(left, right, "key", how, hot=hot, salts=13, salt_by=["rec_id"])
    assert rows_of(got.select(*plain.columns)) == rows_of(plain)


@pytest.mark.parametrize("hot", [[9500000], [None], [123456789], []])
def test_split_aggregate_equals_plain(spark, odd, hot):
    lp = pairs.left_pairs(spark, odd)
    plain = agg.aggregate(lp, ["key"], agg.totals_aggs())
    got = agg.split_aggregate(lp, "key", agg.totals_aggs(), hot=hot, salt_by=["rec_id"])
    assert rows_of(got) == rows_of(plain)


def test_string_keys_and_a_taken_salt_name(spark):
    # Keys with underscores or empty must stay whole; 'salt' is already a column.
    df = spark.createDataFrame(
        [("a", 1, 5), ("a_b", 2, 6), ("", 3, 7), ("a", 4, None), (None, 5, 1)],
        "word string, salt int, amount bigint",
    )
    aggs = [agg.Agg("rows", None, "n"), agg.Agg("sum", "amount", "total")]
    plain = agg.aggregate(df, ["word"], aggs)
    for salts in (1, 3, 10):
        got = agg.salted_aggregate(df, ["word"], aggs, salts)
        assert rows_of(got) == rows_of(plain)
    assert len(rows_of(plain)) == 4


def test_empty_input_and_empty_sample(spark):
    left = spark.createDataFrame([], "key bigint, lv string")
    right = spark.createDataFrame([(1, "x")], "key bigint, rv string")
    assert J.split_skew_join(left, right, "key").count() == 0
    small = spark.createDataFrame([(1, "a"), (2, "b")], "key bigint, lv string")
    out = J.split_skew_join(small, right, "key", fraction=0.0)
    assert rows_of(out) == rows_of(small.join(right, "key"))


def test_ties_go_to_the_smaller_key(spark):
    df = spark.createDataFrame([(k,) for k in [5, 5, 3, 3, 9, None, None, None]], "key bigint")
    assert [(r["rank"], r["key"], r["n"]) for r in prof.top_keys(df, "key", 2).collect()] == [(1, 3, 2), (2, 5, 2)]
    ranked = {r["key"]: r["rank"] for r in prof.key_frequency(df, "key").collect()}
    assert ranked == {None: 1, 3: 2, 5: 3, 9: 4}


@pytest.mark.parametrize("rows_per_task", [1, 40, 10**9])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sized_salted_join_equals_plain(sides, rows_per_task, how):
    left, right = sides
    plain = left.join(right, "key", how)
    got = J.sized_salted_join(left, right, "key", how, rows_per_task, ["rec_id"], partitions=16)
    assert rows_of(got.select(*plain.columns)) == rows_of(plain)


def test_broadcast_join_falls_back_when_too_big(sides):
    left, right = sides
    plain = left.join(right, "key", "left")
    got = J.broadcast_join(left, right, "key", "left", max_rows=10)
    assert "SortMergeJoin" in got._jdf.queryExecution().executedPlan().toString()
    assert rows_of(got.select(*plain.columns)) == rows_of(plain)
