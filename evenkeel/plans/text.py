"""Word counts over text lines, plain and salted.

Tokens are split at every U+0020 space (see
:func:`evenkeel.functions.text.split_tokens`); case, punctuation and Unicode
form are kept, so 'The', 'the' and 'the,' are different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.functions.salt import hash_salt
from evenkeel.functions.text import split_tokens
from evenkeel.sources.sink import write_table
from evenkeel.sources.tables import read_table
from evenkeel.sources.text import read_text_files


def tokens(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    return lines.select(*keep, F.posexplode(split_tokens(line_col)).alias("pos", "token"))


def word_count(
    lines: DataFrame,
    line_col: str = "line",
    drop_empty: bool = False,
    salts: int | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """``word``, ``n``: occurrences of every token.

    With ``salts`` the count runs in two stages, per (word, salt) and then
    per word; the salt hashes ``salt_by`` (the token's source position by
    default), so a retried task salts every token the same way.
    """
    toks = tokens(lines, line_col)
    if drop_empty:
        toks = toks.filter(F.col("token") != "")
    toks = toks.withColumnRenamed("token", "word")
    if not salts:
        return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    salt_by = salt_by or [c for c in toks.columns if c != "word"]
    partial = (
        toks.withColumn("__salt", hash_salt(salts, *salt_by))
        .groupBy("word", "__salt")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return partial.groupBy("word").agg(F.sum("__n").cast("bigint").alias("n"))


def top_words(lines: DataFrame, k: int = 20, line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent non-empty words: ``rank``, ``word``, ``n``.

    Ties go to the word first in code-point order.  Planned as a per-task
    top-k merged once.
    """
    counts = word_count(lines, line_col, drop_empty=True)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def word_count_files(
    spark: SparkSession,
    sources: str | list[str],
    out_root: str,
    salts: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Count the words of text files (plain, gzip or bzip2) and store the counts.

    The counts replace the table at ``out_root`` whole; a rerun after a stop
    leaves one complete result.  Returns the stored table.
    """
    # Salts need only a stable position per token, not exact line numbers,
    # so the files are read once.
    lines = read_text_files(spark, sources, schema=schema, line_numbers=False)
    counts = word_count(
        lines.select("file_path", "position", "line"), salts=salts, salt_by=["file_path", "position", "pos"]
    )
    return write_table(counts, out_root)


# -- jobs over the text_lines table ------------------------------------------


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text_lines table as stored."""
    return read_table(spark, folder, "text_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its file, line and position."""
    out = tokens(text_lines(spark, folder), keep=["file_name", "line_no"])
    return out.select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def word_count_all(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token, the empty token included."""
    return word_count(text_lines(spark, folder))


def salted_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The same count in two stages over 10 salts."""
    return word_count(text_lines(spark, folder), salts=10, salt_by=["file_name", "line_no", "pos"])


def word_count_drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every non-empty token."""
    return word_count(text_lines(spark, folder), drop_empty=True)


def top_twenty_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent non-empty words."""
    return top_words(text_lines(spark, folder), 20)
