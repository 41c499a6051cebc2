"""Words, labelled samples and folds shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters.  Only A to Z are lower-cased.  Both are what ``bytes.split`` and
``bytes.lower`` do on UTF-8 text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def word_count(text: Column) -> Column:
    """Number of words of a text as long; 0 for null."""
    edges = text.rlike(f"^{SPACES}").cast("int") + text.rlike(f"{SPACES}\\z").cast("int")
    counted = F.size(F.split(text, SPACES)) - edges
    blank = text.isNull() | text.rlike("\\A[\\x20\\x09-\\x0D]*\\z")
    return F.when(blank, F.lit(0)).otherwise(counted).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a document belongs to: CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, per_class: int
) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of each class.

    Documents of fold ``held_out`` are left out.  The sample is drawn from
    the labels by a hash of the id, so it is the same on every run; rows
    with a null id or label are no labels.  At most ``2 * per_class`` ids
    are sent to the tasks that read the texts.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .where(fold(F.col("doc_id"), folds) != held_out)
        .distinct()
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    # Two limits bound the ids, whatever the size of the tables.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label")
