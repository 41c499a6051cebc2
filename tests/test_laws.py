"""Properties of the operators whose results are not fixed rows: salts,
samples, sketches, placements and plan shapes, plus hand-made edge cases."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from evenkeel.functions.placement import pinned_pid
from evenkeel.operators import aggregate as agg
from evenkeel.operators import join as J
from evenkeel.operators import partition as part
from evenkeel.operators import profile as prof
from evenkeel.operators.salt import add_salt
from evenkeel.plans import advice, merges, pairs
from evenkeel.sources.kv import kv_scan, kv_scan_strict
from evenkeel.sources.sink import read_snapshot, write_snapshot
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01() -> str:
    return str(data_root() / "sf0.1")


def test_add_salt_is_stable_and_even(spark, sf001):
    df = pairs.add_salt(spark, sf001)
    again = add_salt(pairs.left_pairs(spark, sf001).repartition(5).select("rec_id", "key"), 10, by=["rec_id"], name="salt")
    assert df.exceptAll(again).count() == 0 and again.exceptAll(df).count() == 0
    assert df.filter((F.col("salt") < 0) | (F.col("salt") > 9)).count() == 0
    hot = df.filter(F.col("key") == 9500000).dropDuplicates(["rec_id"])
    total = hot.count()
    shares = [r[1] / total for r in hot.groupBy("salt").count().collect()]
    assert len(shares) == 10 and all(0.05 <= s <= 0.15 for s in shares)


def test_sample_rows_within_bounds_and_repeatable(spark, sf01):
    n = pairs.left_pairs(spark, sf01).count()
    s1 = pairs.sample_rows(spark, sf01)
    got = s1.count()
    assert abs(got - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 5
    assert s1.exceptAll(pairs.left_pairs(spark, sf01)).count() == 0
    assert s1.exceptAll(pairs.sample_rows(spark, sf01)).count() == 0
    hot_in = pairs.left_pairs(spark, sf01).filter("key = 9500000").count() / n
    hot_s = s1.filter("key = 9500000").count() / got
    assert abs(hot_in - hot_s) <= 0.015


def test_hot_keys_estimates(spark, sf01):
    exact = {r["key"]: r["n"] for r in prof.key_counts(pairs.left_pairs(spark, sf01), "key").collect()}
    rows = pairs.hot_keys(spark, sf01).orderBy("rank").collect()
    assert rows[0]["key"] == 9500000
    assert abs(rows[0]["est_rows"] - exact[9500000]) <= 0.15 * exact[9500000]
    second = sorted((v for k, v in exact.items() if k is not None), reverse=True)[1]
    assert exact[rows[1]["key"]] >= 0.8 * second
    assert abs(rows[1]["est_rows"] - exact[rows[1]["key"]]) <= 0.3 * exact[rows[1]["key"]]


def test_sampled_key_counts_sum(spark, sf01):
    n = pairs.left_pairs(spark, sf01).count()
    total = pairs.sampled_key_counts(spark, sf01).agg(F.sum("n")).first()[0]
    assert abs(total - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 5


def test_approx_top_keys(spark, sf01):
    lp = pairs.left_pairs(spark, sf01)
    n = lp.count()
    exact = {r["key"]: r["n"] for r in prof.key_counts(lp.filter("key IS NOT NULL"), "key").collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = pairs.approx_top_keys(spark, sf01).collect()
    listed = {r["key"]: r["est_n"] for r in got}
    assert all(abs(v - exact[k]) <= 0.005 * n for k, v in listed.items())
    assert all(k in listed for k, v in exact.items() if v > tenth + 0.01 * n)
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_approx_distinct_keys(spark, sf01):
    lp = pairs.left_pairs(spark, sf01)
    exact = lp.filter("key IS NOT NULL").select("key").distinct().count()
    est = pairs.approx_distinct_keys(spark, sf01).first()["est_keys"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_key_count_quantiles(spark, sf01):
    counts = sorted(r["n"] for r in prof.key_counts(pairs.left_pairs(spark, sf01).filter("key IS NOT NULL"), "key").collect())
    k = len(counts)
    for r in pairs.approx_key_count_quantiles(spark, sf01).collect():
        if r["q"] == 1.0:
            assert r["rows_per_key"] == counts[-1]
            continue
        positions = [i for i, c in enumerate(counts) if c == r["rows_per_key"]]
        assert positions
        target = r["q"] * k
        assert any(abs(p - target) <= 0.01 * k + 1 for p in positions)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_balanced_key_placement_matches_greedy(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = prof.key_counts(pairs.left_pairs(spark, folder).filter("key IS NOT NULL"), "key").collect()
    order = sorted(((r["n"], r["key"]) for r in counts), key=lambda t: (-t[0], t[1]))
    loads = [0] * 12
    want = {}
    for n, k in order:
        p = min(range(12), key=lambda i: (loads[i], i))
        want[k] = (n, p)
        loads[p] += n
    got = pairs.balanced_key_placement(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r["n"], r["pid"]) == want[r["key"]]
        assert r["load"] == loads[r["pid"]]


def test_salted_join_spreads_hot_key(spark, sf001):
    left = pairs.left_pairs(spark, sf001).select("key", "rec_id")
    right = pairs.right_pairs(spark, sf001).select("key", "version")
    joined = J.salted_join(left, right, "key", "inner", 100, ["rec_id"])
    tasks = joined.filter("key = 9500000").groupBy(F.spark_partition_id().alias("t")).count().collect()
    total = sum(r[1] for r in tasks)
    assert len(tasks) >= 95
    assert max(r[1] for r in tasks) <= 0.03 * total


def test_salted_join_needs_no_extra_shuffle(spark, sf001):
    left = pairs.left_pairs(spark, sf001).select("key", "rec_id")
    right = pairs.right_pairs(spark, sf001).select("key", "version")
    plan = J.salted_join(left, right, "key", "inner", 100)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2


def test_broadcast_lookup_does_not_shuffle_probe(spark, sf001):
    plan = pairs.broadcast_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    probe = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in probe.split("BroadcastHashJoin")[-1]


def test_split_join_edge_cases(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, lv string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "z")], "key bigint, rv string")
    plain = left.join(right, "key")
    for hot in ([1], [2], [9], []):
        out = J.split_skew_join(left, right, "key", "inner", hot=hot, salts=7)
        assert out.exceptAll(plain).count() == 0 and plain.exceptAll(out).count() == 0
    plain_left = left.join(right, "key", "left")
    for how, want in (("left", plain_left), ("left_anti", left.join(right, "key", "left_anti"))):
        out = J.salted_join(left, right, "key", how, 5)
        assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0
    with pytest.raises(ValueError):
        J.salted_join(left, right, "key", "full", 5)


def test_tokens_and_kv_edge_cases(spark):
    from evenkeel.plans.text import tokens

    lines = spark.createDataFrame([("a  b  ",), ("",), ("  ",)], "line string")
    got = sorted((r["line_id"], r["pos"], r["token"]) for r in tokens(lines.withColumn("line_id", F.monotonically_increasing_id())).collect())
    assert [t for _, _, t in got] == ["a", "", "b", ""]
    kv = spark.createDataFrame(
        [(i, l) for i, l in enumerate(["1,a", "2,b,c", "3,", "k,v", "5,,z", "5,a,,", " 5,a", "+5,x", "5,a\r", "5,a,\r", ""])],
        "n int, line string",
    )
    good, bad = kv_scan(kv)
    g = {r["n"]: (r["key"], r["value"]) for r in good.collect()}
    assert g == {0: (1, "a"), 1: (2, "b"), 4: (5, ""), 5: (5, "a"), 7: (5, "x"), 8: (5, "a\r"), 9: (5, "a")}
    reasons = {r["n"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "missing_value", 3: "bad_key", 6: "bad_key", 10: "bad_key"}
    sgood, _ = kv_scan_strict(kv)
    assert sorted(r["n"] for r in sgood.collect()) == [0, 3, 5, 6, 7, 8]


def test_pinned_pid_rule(spark):
    keys = [-5, 3000000000, 9500084, 9500096, None, 9500000, 9500012, -(2**63), 2**63 - 1]
    df = spark.createDataFrame([(k,) for k in keys], "key bigint")
    want = [7, 0, 7, 8, 0, 0, 1, (-(2**63)) % 12, (2**63 - 1) % 12]
    assert [r[0] for r in df.select(pinned_pid("key")).collect()] == want


def test_pinned_grouping_keeps_placement(spark, sf001):
    placed = part.pin_partitions(pairs.left_pairs(spark, sf001), "key", 12)
    grouped = placed.groupBy("pid", "key").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    bad = grouped.filter(F.spark_partition_id() != F.col("pid")).count()
    assert bad == 0


def test_salted_aggregate_keeps_null_totals(spark):
    df = spark.createDataFrame(
        [(1, i, None) for i in range(20)] + [(2, i, i) for i in range(5)] + [(None, 99, 3)],
        "key bigint, rec_id bigint, amount_cents bigint",
    )
    want = agg.aggregate(df, ["key"], agg.totals_aggs())
    for salts in (1, 3, 10):
        got = agg.salted_aggregate(df, ["key"], agg.totals_aggs(), salts, ["rec_id"])
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_recursive_salts_refine_under_small_limit(spark, sf001):
    lp = pairs.left_pairs(spark, sf001)
    want = agg.aggregate(lp, ["key"], agg.totals_aggs())
    got = agg.recursive_salt_aggregate(lp, "key", agg.totals_aggs(), 150, ["rec_id"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_set_and_adaptive_parallelism(spark, sf001):
    lp = pairs.left_pairs(spark, sf001)
    out = part.set_parallelism(lp, 48, ["key"])
    assert out.rdd.getNumPartitions() == 48
    placed = out.withColumn("p", F.spark_partition_id())
    assert placed.groupBy("key").agg(F.countDistinct("p").alias("np")).filter("np > 1").count() == 0
    ad = part.adaptive_parallelism(lp, "key", 1000, ["rec_id"])
    assert ad.rdd.getNumPartitions() == math.ceil(lp.count() / 1000)
    spread = ad.filter("key = 9500000").select(F.spark_partition_id()).distinct().count()
    assert spread >= 2
    assert ad.exceptAll(lp).count() == 0 and lp.exceptAll(ad).count() == 0


def test_snapshot_writes_are_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    a = spark.range(5)
    write_snapshot(a, root, seq=1)
    write_snapshot(spark.range(7), root, seq=1)
    assert read_snapshot(spark, root).count() == 5
    write_snapshot(spark.range(3), root, seq=2)
    assert read_snapshot(spark, root).count() == 3


def test_incremental_merge_resumes(spark, sf001):
    lp = pairs.left_pairs(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    merges.merge_key_totals(lp.filter("ingest_time < '2026-02-01'"), root)
    once = merges.merge_key_totals(lp, root)
    twice = merges.merge_key_totals(lp, root)
    want = lp.dropDuplicates(["rec_id"]).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("amount_cents").alias("total_cents")
    )
    expected = rows_of(want)
    for got in (once, twice):
        assert rows_of(got.select(*want.columns)) == expected


def test_advisor_and_task_balance(spark, sf001):
    row = advice.skew_remedy_advisor(spark, sf001).first()
    assert row["remedy"] in {"broadcast", "adaptive", "split", "salted"}
    bal = advice.join_task_balance(spark, sf001).collect()
    salted = [r for r in bal if r["strategy"] == "salted"]
    hot_total = sum(r["hot_rows"] for r in salted)
    assert max(r["hot_rows"] for r in salted) <= 0.03 * hot_total
    shuffle = [r for r in bal if r["strategy"] == "shuffle"]
    assert sum(r["rows"] for r in shuffle) == sum(r["rows"] for r in salted)


def test_split_hot_cold_covers_input(spark, odd):
    lp = pairs.left_pairs(spark, odd)
    hot, cold = prof.split_hot_cold(lp, "key", [9500000, 77])
    assert hot.count() + cold.count() == lp.count()
    assert cold.filter("key IS NULL").count() == lp.filter("key IS NULL").count()
    assert Counter(r[0] for r in hot.select("key").collect()).keys() <= {9500000, 77}


def test_sort_by_count_order(spark, sf001):
    rows = pairs.sort_by_count(spark, sf001).collect()
    keys = [(-r["n"], r["key"] is None, r["key"] or 0) for r in rows]
    assert keys == sorted(keys)


def test_hash_sample_is_repeatable(spark, sf001):
    lp = pairs.left_pairs(spark, sf001)
    a = prof.hash_sample(lp, 0.1, ["rec_id"])
    b = prof.hash_sample(lp.repartition(7), 0.1, ["rec_id"])
    assert sorted(r[0] for r in a.select("rec_id").collect()) == sorted(r[0] for r in b.select("rec_id").collect())
    n, got = lp.count(), a.count()
    assert abs(got - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 50


def test_random_salt_mode_spreads_identical_rows(spark):
    df = spark.createDataFrame([(1, "same")] * 2000, "key bigint, v string")
    salted = add_salt(df, 10, mode="random", seed=3)
    counts = [r[1] for r in salted.groupBy("salt").count().collect()]
    assert len(counts) == 10 and min(counts) > 100


def test_split_join_sizes_salts_from_the_sample(spark, sf001):
    left = pairs.left_pairs(spark, sf001).select("key", "rec_id")
    right = pairs.right_pairs(spark, sf001).select("key", "version")
    plain = left.join(right, "key")
    out = J.split_skew_join(left, right, "key", salts=None, rows_per_task=50, salt_by=["rec_id"])
    hot = out.filter("key = 9500000").select(F.spark_partition_id().alias("t")).distinct().count()
    assert hot >= 20
    assert rows_of(out.select(*plain.columns)) == rows_of(plain)


def test_group_values_same_with_and_without_salts(spark, odd):
    lp = pairs.left_pairs(spark, odd)
    plain = agg.group_values(lp, "key", "value")
    salted = agg.group_values(lp, "key", "value", salts=7, salt_by=["rec_id"])
    assert rows_of(salted) == rows_of(plain)


def test_layout_balance_shows_salting_spreads(spark, sf001):
    rows = {(r["layout"], r["partitions"]): r for r in advice.key_layout_balance(spark, sf001).collect()}
    by_key = rows[("key", 12)]["max_rows"]
    salted = rows[("key+100 salts", 12)]["max_rows"]
    assert salted < by_key
    assert rows[("key", 120)]["max_rows"] >= pairs.left_pairs(spark, sf001).filter("key = 9500000").count()


def test_task_balance_strategies(spark, sf001):
    bal = advice.join_task_balance(spark, sf001).collect()
    totals = {}
    for r in bal:
        totals[r["strategy"]] = totals.get(r["strategy"], 0) + r["rows"]
    assert set(totals) == {"shuffle", "salted", "split", "sized"}
    assert len(set(totals.values())) == 1


def test_placed_join_strategy_follows_the_right_share(spark, sf001, monkeypatch):
    left = pairs.left_pairs(spark, sf001).select("key", "rec_id")
    right = pairs.right_pairs(spark, sf001).select("key", "version")
    small = J.salted_join(left, right, "key", "inner", 100)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in small
    monkeypatch.setattr(J, "HASH_SHARE_BYTES", 10)
    large = J.salted_join(left, right, "key", "inner", 100)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in large and large.count("Exchange") == 2
