"""Token alignment against a version that encodes whole texts and compares all tokens."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from evenkeel.llm import token_alignment
from evenkeel.llm.token_alignment import TokenizerPair, align_tokens, coalesce, overlaps

FILES = [Path(os.environ["TOKENIZER_DIR"]) / name for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts with white space, scripts and special strings that tokenizers treat in their own ways.
ODD = [
    "", None, " ", "  ", "a", "\n", "\n\n x", "a\n b  c \n", "it's  we'll\t\tx", "naïve café ▁ x", "<|endoftext|> hi <s></s> <0x0A>",
    "日本語 テスト 🙂🙂", "x" * 5000, " lead", "trail ", "\x00 z", "é ́a", "\x1c a \x1f\nb", "a\r\n\r\n b", "\u0085 r", "a\n\nb\n \nc", " " * 3000 + "end",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(FILES[0].read_text(encoding="utf-8"), FILES[1].read_bytes())


def _spans(ids, sizes):
    ends = np.cumsum(sizes[ids]).tolist() if ids else []
    return [(e - int(sizes[i]), e, i) for e, i in zip(ends, ids, strict=True)]


def _expected(pair, texts):
    held, counts = [], Counter()
    for text in texts:
        a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if b"".join(pair.b_bytes[i] for i in b) != (" " + text).encode() if text else True:
            held.append(([], [], []))
            continue
        a, b = _spans(a, pair.a_size), _spans(b, pair.b_size)
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        counts.update(links)
        held.append((a, b, links))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for a, b, links in held:
        cuts, groups, start = sorted({e for _, e, _ in a} & {e for _, e, _ in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= cut) for side in (a, b)))
            start = cut
        yield (";".join(groups), len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


@pytest.mark.parametrize("block", [1, 300, 8_000_000])
def test_alignment_equals_comparing_all_tokens(spark, pair, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", block)
    rnd = random.Random(5)
    texts = ODD + ["".join(rnd.choice("ab c\n\t 'sé1!日 🙂.") for _ in range(rnd.randrange(60))) for _ in range(80)]
    texts += texts[:3]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3), *FILES)
    want = [(i, *row) for i, row in enumerate(_expected(pair, texts))]
    columns = ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    assert sorted(tuple(r) for r in got.select(*columns).collect()) == want


def test_empty_table_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert align_tokens(empty, *FILES).collect() == []
    twice = align_tokens(spark.createDataFrame([(None, "one word"), (None, None), ("a", "one word"), ("a", "one word")], "doc_id string, text string"), *FILES)
    assert sorted((r.doc_id or "", r.n_a) for r in twice.collect()) == [("", 0), ("", 2), ("a", 2), ("a", 2)]


def test_blocks_go_to_python_one_by_one(spark):
    aligned = align_tokens(spark.createDataFrame([(1, "one word")], "doc_id long, text string"), *FILES)
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow _" not in plan and "collect_list" not in plan


def test_groups_break_where_a_start_reaches_the_furthest_end():
    start, end = np.array([0, 2, 5, 0, 3, 5]), np.array([2, 5, 6, 3, 5, 6])
    assert coalesce(start, end, np.array([0, 0, 0, 1, 1, 1])).tolist() == [0, 0, 1, 0, 0, 1]
    assert [x.tolist() for x in overlaps(start[:3], end[:3], start[3:], end[3:])] == [[0, 1, 1, 2], [0, 0, 1, 2]]
