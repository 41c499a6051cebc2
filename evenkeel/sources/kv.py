"""Reading headerless ``key,value`` lines as typed records, with a quarantine.

The input is a DataFrame with a ``line`` column (for example from
:func:`evenkeel.sources.text.read_text_files`, or lines already landed in a
table); every other column is passed through.  Each reader returns the good
records and the rejected lines, which together cover every input line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.kv import kv_fields, kv_reject_reason, parse_long_key
from evenkeel.sources.sink import write_table

_FIELDS = "__kv_fields"


def _other_columns(df: DataFrame, line_col: str) -> list[str]:
    return [c for c in df.columns if c != line_col]


def kv_scan(
    lines: DataFrame, line_col: str = "line", store: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed reading: a BIGINT key from field 0 and the value from field 1.

    Further fields are ignored.  Returns ``(records, rejects)``: records keep
    the other input columns plus ``key`` and ``value``; rejects keep the other
    columns plus the verbatim line and a ``reason`` ('bad_key' or
    'missing_value').  With ``store`` the lines are parsed once and the result
    is kept as a Parquet table there, for jobs that read the records several
    times and need few of their columns each time.
    """
    keep = _other_columns(lines, line_col)
    parsed = lines.withColumn(_FIELDS, kv_fields(line_col)).withColumn(
        "reason", kv_reject_reason(F.col(_FIELDS))
    )
    good = F.col("reason").isNull()
    parsed = parsed.select(
        *keep,
        F.when(good, parse_long_key(F.get(F.col(_FIELDS), 0))).alias("key"),
        F.when(good, F.get(F.col(_FIELDS), 1)).alias("value"),
        F.when(~good, F.col(line_col)).alias(line_col),
        "reason",
    )
    if store:
        parsed = write_table(parsed, store)
    return parsed.filter(good).select(*keep, "key", "value"), parsed.filter(~good).select(*keep, line_col, "reason")


def kv_scan_strict(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Strict reading: exactly two fields, the key kept as verbatim text.

    Returns ``(records, rejects)``; rejects carry reason 'field_count'.
    """
    keep = _other_columns(lines, line_col)
    parsed = lines.withColumn(_FIELDS, kv_fields(line_col))
    good = F.size(_FIELDS) == 2
    records = parsed.filter(good).select(
        *keep, F.get(F.col(_FIELDS), 0).alias("key"), F.get(F.col(_FIELDS), 1).alias("value")
    )
    rejects = parsed.filter(~good).select(*keep, line_col, F.lit("field_count").alias("reason"))
    return records, rejects


def read_pairs(
    spark, paths: str | list[str], key_type: str = "long"
) -> tuple[DataFrame, DataFrame]:
    """Read headerless ``key,value`` files (plain, gzip or bzip2).

    ``key_type="long"`` applies the typed reading, ``"string"`` the strict
    one.  Returns ``(records, rejects)``, each with the source ``file_path``
    and ``line_no``.
    """
    from evenkeel.sources.text import read_text_files

    lines = read_text_files(spark, paths)
    if key_type == "long":
        return kv_scan(lines)
    if key_type == "string":
        return kv_scan_strict(lines)
    raise ValueError(f"key_type must be 'long' or 'string', not {key_type!r}")
