"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
#: ``hits``, ``items``, ``n_words`` and ``n_entities`` are also names that operators give their results.
DOCS = "doc_id long, text string, source string, hits string, items long, n_words string, n_entities string"
RNG = np.random.default_rng(9)


def _prose(n: int) -> str:
    return " ".join(f"w{i}" for i in RNG.integers(0, 5000, n))


A, B, PASSAGE = _prose(150), _prose(150), _prose(14)
ROWS = [
    (1, A, "a"), (1, B, "a"), (3, B + " end", "b"), (4, A + " end", None), (5, _prose(40) + " " + PASSAGE, "b"),
    (6, None, "a"), (7, "", None), (None, _prose(60), "a"), (None, "write to ann@site.org", "b"), (8, _prose(20_000), "a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 0, 1) for i in range(9)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "h", 7, "n", "e") for r in rows], DOCS)


def _after(spark, folder, stage, rows=ROWS):
    docs = _docs(spark, rows)
    out = STAGES[stage](spark, docs, folder)
    assert out.columns == docs.columns
    got = out.collect()
    assert all((r.hits, r["items"], r.n_words, r.n_entities) == ("h", 7, "n", "e") for r in got)
    return [(r.doc_id, r.text, r.source) for r in got]


def _same(got, want):
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_of_each_group_stays_and_so_do_different_texts_of_one_id(spark, folder):
    _same(_after(spark, folder, "near duplicates"), [r for r in ROWS if r[0] not in (3, 4)])


def test_only_documents_with_benchmark_passages_go(spark, folder):
    _same(_after(spark, folder, "benchmark decontamination"), [r for r in ROWS if r[0] != 5])


def test_personal_data_alone_changes(spark, folder):
    got = _after(spark, folder, "personal data")
    left = [r for r in got if r not in ROWS]
    assert len(got) == len(ROWS) and len(left) == 1
    assert left[0][1].startswith("write to ") and len(left[0][1]) == len("write to ann@site.org")


def test_no_clean_document_is_toxic(spark, folder):
    _same(_after(spark, folder, "toxicity"), ROWS)


@pytest.mark.parametrize("stage", list(STAGES))
def test_empty_tables_stay_empty(spark, folder, stage):
    assert _after(spark, folder, stage, []) == []
