"""A training corpus from the ``documents`` of a folder, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, personal data is replaced, and
sources are mixed to target weights.  Every stage reads what the stage
before has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.near_duplicates import near_duplicates
from evenkeel.llm.passage_search import find_passages
from evenkeel.llm.queries import SAMPLE_PER_CLASS, surrogate_key
from evenkeel.llm.source_mix import mix_sources
from evenkeel.llm.surrogates import with_surrogates
from evenkeel.llm.text import labelled_sample, word_count
from evenkeel.llm.toxicity import toxicity_score, train_toxicity
from evenkeel.operators.join import broadcast_join
from evenkeel.operators.ordering import rank_rows
from evenkeel.session import job_dir
from evenkeel.sources.tables import read_table

#: Largest table of ids, in bytes, that is sent whole to every task.
SENT_BYTES = 64_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7; the classifier learns from ``labels``."""
    sample = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", 3, 1, SAMPLE_PER_CLASS)
    return docs.where(toxicity_score(F.col("text"), train_toxicity(sample)) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; texts without words all stay.

    Where ids repeat or are missing, rows are told apart by their place in
    the order of ids instead, so that different texts under one id stay.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return _first_of_groups(docs, "doc_id")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    order = [F.col("doc.doc_id").asc_nulls_last(), F.xxhash64("text"), F.col("text")]
    return _first_of_groups(rank_rows(whole, order, "row"), "row").select("doc.*")


def _first_of_groups(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` without those whose text is near that of a row with a smaller ``key``."""
    groups = near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"), width=5, similarity=0.8).checkpoint()
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return broadcast_join(docs, copies, key, "left_anti", max_bytes=SENT_BYTES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = find_passages(whole, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select("doc.*")


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data; lengths stay the same."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    replaced = with_surrogates(whole, surrogate_key(spark))
    return replaced.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as a mix of all sources by weights 5, 2, 1 takes it.

    Rows that share an id are taken together; rows without one are taken once.
    """
    sizes = docs.where("doc_id IS NOT NULL").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    sizes = sizes.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("words").alias("words"))
    copies = mix_sources(sizes, F.col("words"), [5, 2, 1]).select("doc_id", F.col("copies").alias("__copies"))
    taken = broadcast_join(docs, copies, "doc_id", "left", max_bytes=SENT_BYTES)
    times = F.array_repeat(F.lit(1), F.coalesce("__copies", F.lit(1)))
    return taken.withColumn("__copy", F.explode(times)).select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result to the session's shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
