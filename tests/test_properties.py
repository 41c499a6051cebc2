"""Remedies equal the plain operator on random small tables with null and
repeated keys, for random salt counts and hot-key lists."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.operators import aggregate as agg
from evenkeel.operators import join as J
from tests.compare import rows_of

KEYS = st.one_of(st.none(), st.integers(min_value=-3, max_value=4))
LEFT = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(-50, 50))), max_size=40)
RIGHT = st.lists(st.tuples(KEYS, st.sampled_from(["x", "y", "", None])), max_size=12)


def _frames(spark, left, right):
    lrows = [(i, k, v) for i, (k, v) in enumerate(left)]
    lhs = spark.createDataFrame(lrows, "rec_id bigint, key bigint, amount bigint")
    rhs = spark.createDataFrame(right, "key bigint, tag string")
    return lhs, rhs


@settings(max_examples=8, deadline=None)
@given(LEFT, RIGHT, st.integers(1, 7), st.lists(KEYS, max_size=3), st.sampled_from(["inner", "left", "left_anti"]))
def test_joins_equal_plain(spark, left, right, salts, hot, how):
    lhs, rhs = _frames(spark, left, right)
    want = rows_of(lhs.join(rhs, "key", how))
    cols = lhs.join(rhs, "key", how).columns
    salted = J.salted_join(lhs, rhs, "key", how, salts, ["rec_id"], partitions=4)
    split = J.split_skew_join(lhs, rhs, "key", how, hot=[h for h in hot if h is not None], salts=salts)
    sized = J.sized_salted_join(lhs, rhs, "key", how, rows_per_task=salts, salt_by=["rec_id"], partitions=4)
    for got in (salted, split, sized):
        assert rows_of(got.select(*cols)) == want


@settings(max_examples=8, deadline=None)
@given(LEFT, st.integers(1, 7), st.lists(KEYS, max_size=3))
def test_aggregates_equal_plain(spark, left, salts, hot):
    lhs, _ = _frames(spark, left, [])
    aggs = [
        agg.Agg("rows", None, "n"),
        agg.Agg("sum", "amount", "total"),
        agg.Agg("min", "amount", "lo"),
        agg.Agg("avg", "amount", "mean"),
    ]
    want = rows_of(agg.aggregate(lhs, ["key"], aggs))
    assert rows_of(agg.salted_aggregate(lhs, ["key"], aggs, salts, ["rec_id"])) == want
    assert rows_of(agg.split_aggregate(lhs, "key", aggs, hot=hot, salts=salts, salt_by=["rec_id"])) == want
    assert rows_of(agg.recursive_salt_aggregate(lhs, "key", aggs, max(1, salts), ["rec_id"])) == want
