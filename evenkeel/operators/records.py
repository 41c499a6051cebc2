"""Record hygiene before skew remedies: removing redeliveries and checking rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_records(df: DataFrame, id_col: str) -> DataFrame:
    """One row per record id; rows sharing an id must be identical copies.

    Shuffles by the id, which spreads evenly even when the records' keys are
    skewed.
    """
    return df.dropDuplicates([id_col])


def quality_report(
    df: DataFrame,
    id_col: str = "rec_id",
    key: str = "key",
    value: str = "value",
    amount: str = "amount_cents",
    event_time: str = "event_time",
    ingest_time: str = "ingest_time",
    late_after: str = "1 hour",
    long_value_chars: int = 1000,
) -> DataFrame:
    """Rows failing each check, one row per check (zero counts included).

    Checks: null_key, null_value, null_amount, negative_amount,
    repeated_delivery (rows minus distinct ids), late_over_1h (ingest more
    than ``late_after`` after the event) and long_value (more than
    ``long_value_chars`` code points).  One pass, plus the distinct count.
    """
    late = F.col(ingest_time) > F.col(event_time) + F.expr(f"INTERVAL {late_after}")
    counts = df.agg(
        F.count_if(F.col(key).isNull()).alias("null_key"),
        F.count_if(F.col(value).isNull()).alias("null_value"),
        F.count_if(F.col(amount).isNull()).alias("null_amount"),
        F.count_if(F.col(amount) < 0).alias("negative_amount"),
        (F.count(F.lit(1)) - F.count_distinct(id_col)).alias("repeated_delivery"),
        F.count_if(late).alias("late_over_1h"),
        F.count_if(F.char_length(value) > long_value_chars).alias("long_value"),
    )
    checks = [
        "null_key",
        "null_value",
        "null_amount",
        "negative_amount",
        "repeated_delivery",
        "late_over_1h",
        "long_value",
    ]
    stacked = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stacked}) AS (check, n_rows)")
