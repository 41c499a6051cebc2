"""Hot and null keys are spread over the tasks, and no size makes an operator give up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evenkeel.operators import aggregate as agg
from evenkeel.operators import join as J
from evenkeel.operators import partition as part
from evenkeel.plans import pairs
from tests.compare import rows_of


@pytest.fixture(scope="module")
def half_null(spark):
    key = F.when(F.col("id") % 2 == 0, F.col("id") % 5000)
    return spark.range(20_000).select(key.alias("key"), F.col("id").alias("rec_id"))


def largest_over_mean(df, partitions):
    sizes = [r["n"] for r in part.partition_sizes(df, partitions).collect()]
    return max(sizes) / (sum(sizes) / partitions)


def test_null_keys_are_spread(spark, half_null):
    right = spark.range(0, 5000, 4).select(F.col("id").alias("key"), F.lit("x").alias("v"))
    plain = rows_of(half_null.join(right, "key", "left"))
    sized = J.sized_salted_join(half_null, right, "key", "left", 1000, partitions=16)
    split = J.split_skew_join(half_null, right, "key", "left", hot=[2], salts=16)
    for joined in (sized, split):
        assert rows_of(joined) == plain
    assert largest_over_mean(sized, 16) < 2
    nulls = split.where("key IS NULL").groupBy(F.spark_partition_id()).count().collect()
    assert len(nulls) == 16 and max(r["count"] for r in nulls) < 2 * 10_000 / 16
    placed = part.adaptive_parallelism(half_null, "key", 1250)
    assert placed.rdd.getNumPartitions() == 16 and largest_over_mean(placed, 16) < 2
    assert rows_of(placed) == rows_of(half_null)


def test_sized_join_on_two_columns(spark):
    left = spark.createDataFrame([(1, "a", i) for i in range(50)] + [(1, None, 50), (2, "b", 51)], "k int, l string, n int")
    right = spark.createDataFrame([(1, "a", 7), (1, None, 8), (3, "b", 9)], "k int, l string, m int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = J.broadcast_join(left, right, ["k", "l"], how, max_rows=1, rows_per_task=5)
        assert rows_of(got) == rows_of(left.join(right, ["k", "l"], how))


def test_hot_right_key_is_not_hashed(spark, monkeypatch):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "key bigint, lv string")
    right = spark.range(2000).select(F.when(F.col("id") < 1500, 1).otherwise(F.col("id")).alias("key"), F.lit("x" * 20).alias("rv"))
    size = J.estimate_size(right)[1]
    monkeypatch.setattr(J, "HASH_SHARE_BYTES", size // 2)
    plan = J.salted_join(left, right, "key", salts=2, partitions=64)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "ShuffledHashJoin" not in plan


def test_partial_groups_keep_the_limit_with_equal_rows(spark):
    df = spark.range(3000).select(F.when(F.col("id") < 2000, 1).alias("key"), F.lit(7).alias("rec_id"), F.lit(1).alias("amount_cents"))
    df = df.unionByName(spark.createDataFrame([(5, 1, 1)], "key int, rec_id int, amount_cents int"))
    aggs = agg.totals_aggs()
    groups = agg.bounded_partials(df, "key", aggs, 100, ["rec_id"]).collect()
    assert max(r["__p___rows"] for r in groups) <= 100
    assert [r["__salt"] for r in groups if r["key"] == 5] == [0]
    got = agg.recursive_salt_aggregate(df, "key", aggs, 100, ["rec_id"])
    assert rows_of(got) == rows_of(agg.aggregate(df, ["key"], aggs))


def test_salts_follow_the_sampled_rows():
    assert J.hot_key_salts([(1, 1000), (2, 250), (3, 1)], 100) == {1: 100, 2: 25, 3: 1}
    assert J.hot_key_salts([], 100) == {}


def test_grouped_values_by_width_and_by_salt(spark, odd):
    want = rows_of(agg.group_values(pairs.left_pairs(spark, odd), "key", "value"))
    placed = pairs.group_values_by_width(spark, odd)
    assert rows_of(placed.drop("pid")) == want
    assert placed.where(F.spark_partition_id() != F.col("pid")).count() == 0
    salted = pairs.salted_group_values(spark, odd)
    assert rows_of(salted.select("key", "n_rows", "vals")) == want
    within = (F.col("largest_part") <= F.size("vals")) & (F.size("vals") <= F.col("n_parts") * F.col("largest_part"))
    assert salted.where(~within).count() == 0
