"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from evenkeel.llm.spelling_variants import frequent_words, letter_runs, one_letter_apart, spelling_variants


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _words() -> list[str]:
    rnd = random.Random(3)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randrange(3, 8))) for _ in range(250)}
    return sorted(words | {"aaaa", "aaaaa", "aaaaaa", "baaaa", "aaaab", "x" * 60, "x" * 61, "qqq", "日本語", "日本話"})


def test_neighbours_equal_comparing_all_pairs(spark):
    words = _words()
    got = one_letter_apart(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in words for b in words if _one_apart(a, b))


def test_forms_and_roots(spark):
    rnd = random.Random(4)
    counts = {w: 5 ** rnd.randrange(1, 6) + rnd.randrange(3) for w in _words()}
    form = {}
    for w, n in counts.items():
        near = [v for v in counts if _one_apart(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form[w] = (best if best and counts[best] >= 5 * n else None, len(near))

    def root(w: str) -> str:
        return root(form[w][0]) if form[w][0] else w

    want = sorted((w, form[w][0], root(w), n, form[w][1], counts.get(form[w][0])) for w, n in counts.items())
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(tuple(r) for r in got) == want
    assert any(w != r and form[w][0] != r for w, _, r, *_ in want)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([("Café-CAFÉ it's ÀB÷ a1b",), (None,), ("",)], "text string")
    runs = [r[0] for r in docs.select(letter_runs(docs.text)).collect()]
    assert runs == [["café", "cafÉ", "it", "s", "Àb÷", "a", "b"], None, []]


def test_no_words_and_rare_words(spark):
    words = spark.createDataFrame([("abc",)] * 3 + [("ab",)] * 9 + [(None,)] * 9 + [("abd",)], "word string")
    assert [tuple(r) for r in frequent_words(words, 3, 2).collect()] == [("abc", 3)]
    assert spelling_variants(frequent_words(words, 3, 99)).collect() == []
