"""The corpus operators applied to the tables of a folder.

Every function takes the session and a folder that holds ``documents``,
``benchmark``, ``labels`` and ``pages``, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.factor_quality import quality_score, train_quality
from evenkeel.llm.license_scan import scan_licenses
from evenkeel.llm.main_text import main_text
from evenkeel.llm.near_duplicates import near_duplicates
from evenkeel.llm.passage_search import find_passages, words_hit
from evenkeel.llm.path_templates import judge_urls
from evenkeel.llm.repeated_text import remove_repeats
from evenkeel.llm.rule_votes import judge_quality
from evenkeel.llm.source_mix import mix_sources
from evenkeel.llm.surrogates import with_surrogates
from evenkeel.llm.text import fold, labelled_sample, word_count
from evenkeel.llm.token_alignment import align_tokens
from evenkeel.llm.toxicity import toxicity_score, train_toxicity
from evenkeel.sources.tables import read_table

#: Labelled documents per class that a classifier is fitted on, at most.
SAMPLE_PER_CLASS = 3000
#: Sites and sections that are always or never taken.
ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]
#: Names of licenses that are reported wherever they stand, whatever signatures say.
LICENSE_NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind the surrogates: the session's ``spark.evenkeel.surrogateKey``.

    Without it the surrogates are consistent but anyone can compute them.
    """
    return spark.conf.get("spark.evenkeel.surrogateKey", "")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url of each page is taken, by rules first and then by its path's template."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), ALLOWED, BLOCKED)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by pairs of words; the first of a group stays."""
    grouped = near_duplicates(read_table(spark, folder, "documents"), width=2, similarity=0.8)
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(docs, surrogate_key(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def text_quality_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, its probability of being good, and whether it stays."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("kept"))


def text_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of the labels is held out of the fit."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = train_quality(labelled_sample(docs, labels, "quality", 5, 0, SAMPLE_PER_CLASS))
    return _scored(docs, quality_score(F.col("text"), model), fold(F.col("doc_id"), 5) == 0, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold of the labels is held out of the fit."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = train_toxicity(labelled_sample(docs, labels, "toxic", 3, 1, SAMPLE_PER_CLASS))
    return _scored(docs, toxicity_score(F.col("text"), model), fold(F.col("doc_id"), 3) == 1, 0.7)


def _scored(docs: DataFrame, score: Column, held_out: Column, cut: float) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2, 1 takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents"), word_count(F.col("text")), [5, 2, 1])
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs, benchmark = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    found = find_passages(docs.select("doc_id", "text"), benchmark).withColumn("n_hit", words_hit("hits"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document, with the places of four common names."""
    found = scan_licenses(read_table(spark, folder, "documents"), LICENSE_NAMES)
    names = F.transform("phrases", lambda p: p["label"])
    signed = F.transform("licenses", lambda s: s["label"])
    weights = F.concat(F.transform("licenses", lambda s: s["weight"]), F.transform("phrases", lambda _: F.lit(0.5)))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases")["start"].alias("first_word"),
        F.array_max("phrases")["start"].alias("last_word"),
        joined(names).alias("base_labels"),
        joined(F.concat(names, signed)).alias("labels"),
        F.coalesce(F.array_max(weights), F.lit(0.0)).alias("score"),
    )


def tokenizers_aligned(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document.

    ``tokenizers`` is the folder of their files, by default what the
    environment variable TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, folder, "documents")
    aligned = align_tokens(docs, f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
