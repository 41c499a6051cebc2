"""Query plans run without Python workers (the one pandas UDF, in balanced
placement, is the exception)."""

from __future__ import annotations

import pytest

from evenkeel.plans import advice, feeds, pairs, roster, text

PYTHON_NODES = ("EvalPython", "InPandas", "PythonUDF", "MapInArrow")

JOBS = [
    pairs.key_frequency, pairs.top_keys, pairs.hot_keys, pairs.skew_profile, pairs.sum_by_key,
    pairs.salted_aggregate, pairs.salted_multi_aggregate, pairs.split_aggregate,
    pairs.recursive_salt_aggregate, pairs.group_values, pairs.last_value_by_key,
    pairs.daily_key_totals, pairs.totals_by_right_value, pairs.shuffle_join, pairs.salted_join,
    pairs.salted_left_join, pairs.salted_anti_join, pairs.split_skew_join, pairs.sized_salted_join,
    pairs.broadcast_lookup, pairs.broadcast_multi_join, pairs.membership_filter,
    pairs.pinned_partitioning, pairs.adaptive_parallelism, pairs.approx_top_keys,
    pairs.approx_key_count_quantiles, pairs.left_pairs_quality_report, text.tokenize,
    text.salted_word_count, text.top_twenty_words, feeds.typed_records, feeds.strict_records,
    roster.people_latest, roster.student_names_lookup, roster.school_sizes, advice.join_task_balance,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_balanced_placement_uses_one_vectorised_udf(spark, sf001):
    plan = pairs.balanced_key_placement(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def _read_schemas(df) -> list[str]:
    import re

    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.mark.parametrize(
    "job,allowed",
    [
        (pairs.sum_by_key, {"key", "amount_cents"}),
        (pairs.shuffle_join, {"rec_id", "key", "value", "version"}),
        (pairs.salted_join, {"rec_id", "key", "value", "version"}),
        (pairs.top_keys, {"key"}),
        (pairs.join_fanout_by_key, {"key"}),
        (roster.people_latest, {"id_card", "name", "version", "updated_at"}),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_scans_read_only_needed_columns(spark, sf001, job, allowed):
    schemas = _read_schemas(job(spark, sf001))
    assert schemas
    for schema in schemas:
        cols = {part.split(":")[0] for part in schema.split(",")}
        assert cols <= allowed, cols


def test_null_key_filter_reaches_the_scan(spark, sf001):
    plan = pairs.shuffle_join(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(key)]") == 2
