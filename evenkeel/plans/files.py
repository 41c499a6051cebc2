"""Rewriting landed text files as even, splittable ones.

A gzip file is read by one task however large it is, and files of very
different sizes make tasks of very different lengths.  :func:`make_splittable`
reads the lines once, deals them round-robin into files of about
``target_bytes`` each, and writes Parquet, which Spark splits freely.  Each
line keeps its source file path and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.session import partitions_for
from evenkeel.sources.sink import write_table
from evenkeel.sources.text import read_text_files

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def rewrite_even(
    lines: DataFrame, out_root: str, target_bytes: int = DEFAULT_TARGET_BYTES, size_of: DataFrame | None = None
) -> DataFrame:
    """Write ``lines`` as Parquet files of about ``target_bytes`` each.

    The file count comes from the total text size: one pass over the column
    ``line`` of ``size_of``, by default of ``lines``; pass a cheaper reading
    of the same lines where there is one.  Round-robin dealing makes every
    file hold the same number of lines, give or take one.  Returns the
    rewritten table read back.
    """
    size = (size_of or lines).agg(F.sum(F.octet_length("line") + F.lit(1))).first()[0] or 0
    files = partitions_for(size, target_bytes)
    return write_table(lines.repartition(files), out_root)


def make_splittable(
    spark: SparkSession,
    sources: str | list[str],
    out_root: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    schema: str | None = None,
) -> DataFrame:
    """Rewrite text files (plain, gzip, bzip2) as even Parquet files.

    Source files are only read.  Returns ``file_path``, ``line_no``,
    ``line`` and any partition columns of the source layout.
    """
    unnumbered = read_text_files(spark, sources, schema=schema, line_numbers=False)
    return rewrite_even(read_text_files(spark, sources, schema=schema), out_root, target_bytes, unnumbered)
