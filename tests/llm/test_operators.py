"""Corpus operators against plain Python on small tables made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.llm.components import connected_components
from evenkeel.llm.factor_quality import features, quality_score, train_quality, _raw
from evenkeel.llm.main_text import main_text, page_text
from evenkeel.llm.near_duplicates import near_duplicates
from evenkeel.llm.passage_search import find_passages, words_hit
from evenkeel.llm.path_templates import judge_urls, path_templates
from evenkeel.llm.repeated_text import remove_repeats
from evenkeel.llm.rule_votes import judge_quality, posterior
from evenkeel.llm.source_mix import mix_sources
from evenkeel.llm.surrogates import Surrogates, shared_surrogates, with_surrogates
from evenkeel.llm.text import word_count
from evenkeel.llm.toxicity import toxicity_score, train_toxicity

DOCS = "doc_id long, text string, source string"
RNG = np.random.default_rng(5)
WORDS = [f"w{i}" for i in range(400)]


def _prose(n: int) -> list[str]:
    return [str(w) for w in RNG.choice(WORDS, n)]


def _odd_rows() -> list[tuple]:
    """Null and empty texts, a long one, equal rows, a repeated id, null ids, texts that share words."""
    base = _prose(120)
    near = [*base[:60], "new", *base[61:]]
    half = [*base[:60], *_prose(60)]
    long = " ".join(_prose(30_000))
    return [
        (1, " ".join(base), "a"), (2, " ".join(near), "a"), (3, " ".join(base), "b"), (4, " ".join(half), None),
        (5, None, "a"), (6, "", "b"), (7, " \t\n", "b"), (8, "one", "c"), (9, "ONE", "c"), (10, long, "a"),
        (11, "a b\na b\nc", None), (11, "a b\na b\nc", None), (None, "no id here", "a"), (None, None, None),
    ]


ODD = _odd_rows()


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "One"), (2, None), (None, "one"), (3, "!!"), (4, "a b a b c")], "item_id long, text string")


def _operators(benchmark):
    return {
        "near": lambda d: near_duplicates(d),
        "votes": lambda d: judge_quality(d),
        "mix": lambda d: mix_sources(d, word_count(F.col("text")), [5, 2, 1]),
        "passages": lambda d: find_passages(d, benchmark),
        "repeats": lambda d: remove_repeats(d),
        "surrogates": lambda d: with_surrogates(d, "key"),
        "pages": lambda d: d.select("doc_id", main_text(F.col("text")).alias("text")),
        "urls": lambda d: judge_urls(d.withColumnRenamed("text", "url"), ["org/"], ["com/"]),
        "toxicity": lambda d: d.select("doc_id", toxicity_score(F.col("text"), train_toxicity(d.withColumn("label", F.lit(0)))).alias("s")),
        "quality": lambda d: d.select("doc_id", quality_score(F.col("text"), train_quality(d.withColumn("label", F.lit(0)))).alias("s")),
    }


@pytest.mark.parametrize("name", list(_operators(None)))
def test_every_row_has_a_result_on_odd_and_empty_tables(spark, odd_docs, benchmark, name):
    run = _operators(benchmark)[name]
    clashing = odd_docs.filter("doc_id IS NOT NULL OR text IS NOT NULL")
    for column in ("score", "n_words", "items", "kept", "host", "size", "n_entities"):
        clashing = clashing.withColumn(column, F.lit("x"))
    assert run(clashing).count() == len(ODD) - 1
    assert run(spark.createDataFrame([], DOCS)).collect() == []


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    texts = {i: t for i, t, _ in ODD if i is not None}
    sets = {}
    for i, text in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        k = min(2, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = near_duplicates(odd_docs.where("doc_id IS NOT NULL"), width=2).collect()
    assert {(r.doc_id, r.component_id, r.n_shingles) for r in got} == {(i, root[i], len(sets[i])) for i in texts}


def test_near_duplicates_find_chains_of_many_variants(spark):
    base = _prose(150)
    rows = []
    for i in range(60):
        # Each text differs from the one before in one more word, so only neighbours are similar.
        base = [*base[: 2 * i], f"v{i}", *base[2 * i + 1 :]]
        rows.append((i, " ".join(base), "a"))
    got = near_duplicates(spark.createDataFrame(rows, DOCS), width=2)
    assert [r.component_id for r in got.select("component_id").distinct().collect()] == [0]


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


@pytest.mark.parametrize("batches", [1, 5])
def test_repeats_equal_brute_force(spark, batches):
    passage = " ".join(_prose(40))
    texts = [f"{' '.join(_prose(30))} {passage[k:]} {' '.join(_prose(10))}é" for k in range(0, 60, 7)]
    texts += ["ab" * 120, texts[0], "x" * 99, "", "tail " + passage[:100]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\x01" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expected[i] = (kept, len(data), sum(gone), len(re.findall(b"\x01+", gone)))
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = remove_repeats(docs, batches=batches).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == expected


def test_passages_equal_brute_force(spark, odd_docs):
    base = ODD[0][1].split()
    items = [(1, " ".join(base[10:35]).upper()), (2, " ".join(base[20:32])), (3, "one"), (4, "b A"), (5, "nowhere to be seen")]
    found = find_passages(odd_docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=60)
    got = {r.doc_id: (r.n, list(r["items"])) for r in found.withColumn("n", words_hit()).collect()}
    expected = {}
    for i, text, _ in ODD:
        words, hit, held = re.findall("[a-z0-9]+", (text or "").lower()), set(), set()
        for item, passage in items:
            own = passage.lower().split()
            n = min(10, len(own))
            for k in range(len(own) - n + 1):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == own[k : k + n]:
                        hit.update(range(at, at + n))
                        held.add(str(item))
        expected[i] = (len(hit), sorted(held))
    assert got == expected


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * int(n)), s) for i, (n, s) in enumerate(zip(RNG.integers(0, 40, 900), ["a"] * 600 + ["b"] * 200 + [None] * 100, strict=True))]
    docs = spark.createDataFrame(rows, DOCS)
    first, second = (mix_sources(docs, word_count(F.col("text")), [5, 2, 1]).orderBy("doc_id").collect() for _ in range(2))
    assert first == second
    taken, target, size = defaultdict(int), {}, {}
    for r in first:
        taken[r.source] += r["size"] * r.copies
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, words in taken.items():
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(words - target[source]) <= 80


def test_quality_measures_and_votes(spark):
    good = [(i, ". ".join(" ".join(_prose(12)) for _ in range(8)), "a") for i in range(80)]
    bad = [(100 + i, " ".join(w + "%%%" for w in _prose(60)), "a") for i in range(10)] + [(200, "x y z u v " * 30, "a")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(good + bad, DOCS)).collect()}
    assert all(got[i].kept == (i < 100) for i in got)
    assert (got[200].n_words, got[200].n_repeat_words, got[100].n_symbols) == (150, 150, 180)


def test_a_weak_vote_alone_condemns_no_text(spark):
    good = [(i, ". ".join(" ".join(_prose(12)) for _ in range(8)), "a") for i in range(80)]
    bad = [(100 + i, " ".join(w + "%%%" for w in _prose(60)), "a") for i in range(10)]
    short = [(200 + i, "Only a few plain words here.", "a") for i in range(3)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(good + bad + short, DOCS)).collect()}
    assert sum(v == -1 for v in got[200].votes) == 1 and got[200].kept
    assert sum(v == -1 for v in got[100].votes) == 3 and not got[100].kept


def test_posterior_equals_the_rule_of_bayes(spark):
    share, against, votes = [0.7, 0.2, 0.1], [[0.1, 0.2, 0.3], [0.9, 0.3, 0.2], [0.2, 0.6, 0.5]], [-1, 0, 1]
    each = [s * a[0] * (1 - a[2]) for s, a in zip(share, against, strict=True)]
    row = spark.createDataFrame([(votes, share, against)], "v array<int>, s array<double>, a array<array<double>>")
    got = row.select(posterior(F.col("v"), F.col("s"), F.col("a"))).first()[0]
    assert got == pytest.approx([x / sum(each) for x in each])


def test_classifiers_learn_what_they_are_shown(spark):
    # "vileword" and "foulname" are made up for the test.
    plain = [(i, " ".join(_prose(60)), 0) for i in range(800)]
    toxic = [(1000 + i, " ".join([*_prose(50), "vileword", "foulname", *_prose(5), "vileword"]), 1) for i in range(400)]
    model = train_toxicity(spark.createDataFrame(plain[::2] + toxic[::2], "doc_id long, text string, label int"))
    rest = spark.createDataFrame(plain[1::2] + toxic[1::2], "doc_id long, text string, label int")
    scored = rest.select("label", (toxicity_score(F.col("text"), model) >= 0.7).cast("int").alias("said")).collect()
    assert np.mean([r.label == r.said for r in scored]) > 0.95
    machine = train_quality(spark.createDataFrame(plain[::2] + toxic[::2], "doc_id long, text string, label int"), epochs=15)
    scored = rest.select("label", (quality_score(F.col("text"), machine) >= 0.3).cast("int").alias("said")).collect()
    assert np.mean([r.label == r.said for r in scored]) > 0.9


def test_few_labelled_texts_teach_toxic_words(spark):
    # Made-up words stand for insults; each is in ten of the toxic texts learnt from.
    rng, insults = np.random.default_rng(11), ["vileword", "foulname", "slurterm", "meanness"]

    def texts(n: int, first: int) -> list[tuple]:
        plain = [(first + i, " ".join(rng.choice(WORDS, 60)), 0) for i in range(4 * n)]
        return plain + [(first + 4 * n + i, " ".join([*rng.choice(WORDS, 60), insults[i % 4], "w1"]), 1) for i in range(n)]

    schema = "doc_id long, text string, label int"
    model = train_toxicity(spark.createDataFrame(texts(40, 0), schema))
    scored = spark.createDataFrame(texts(40, 1000), schema).select("label", (toxicity_score(F.col("text"), model) >= 0.7).alias("said")).collect()
    assert np.mean([r.said for r in scored if r.label]) > 0.9
    assert np.mean([r.said for r in scored if not r.label]) < 0.05


def test_near_copies_of_a_toxic_text_teach_none_of_its_plain_words(spark):
    # The texts are made up: 30 copies of one toxic text, each with a new ending, among others with an insult.
    rng = np.random.default_rng(12)
    copied = " ".join(f"ownword{chr(97 + i)}" for i in range(20))
    toxic = [f"{copied} vileword end{i}" for i in range(30)] + [" ".join([*rng.choice(WORDS, 30), "vileword"]) for _ in range(30)]
    rows = [(t, 1) for t in toxic] + [(" ".join(rng.choice(WORDS, 30)), 0) for _ in range(200)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert b"vileword" in model.toxic and b"ownword" not in model.toxic


def test_url_labels_reach_unlabelled_branches_of_other_hosts(spark):
    seen = [("a", ["spam", "*"], True)] * 40 + [("a", ["news", "*"], False)] * 40
    seen += [("b", ["spam", "*"], None), ("b", ["news", "*"], None), ("c", ["old", "*"], True), ("c", ["new", "*"], None)] * 40
    judged = path_templates(spark.createDataFrame(seen, "host string, shape array<string>, blocked boolean")).collect()
    purity = {(r.host, r.template): r.purity for r in judged}
    assert purity["b", "/spam/*"] > 0.8 and purity["b", "/news/*"] < 0.2
    # One blocked branch does not condemn the rest of its host.
    assert purity["c", "/old/*"] > 0.8 > purity["c", "/new/*"]


def test_factor_machine_equals_the_sum_over_pairs(spark):
    sample = spark.createDataFrame([(i, " ".join(_prose(9)), i % 2) for i in range(20)], "doc_id long, text string, label int")
    model = train_quality(sample, word_bins=64, epochs=1)
    index, value = features(b"w1 w2 w3 w3", 64)
    pairs = sum(
        model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i, j in combinations(range(len(index)), 2)
    )
    assert _raw(model, index, value)[0] == pytest.approx(model.bias + model.linear[index] @ value + pairs)


def test_surrogates_keep_kind_format_and_identity(spark):
    # All persons, numbers and credentials are made up for the test.
    text = "Mrs. Anna Lind, anna.lind@mail.test.org, +49 (030) 555-1234, 4111 1111 1111 1111, 10.20.30.40, password: hunter2x. Anna"
    new, entities = Surrogates("k").replaced(text)
    assert len(new) == len(text) and new == Surrogates("k").replaced(text)[0] != Surrogates("other").replaced(text)[0]
    assert not any(part in new for part in ("Anna", "anna.lind", "555-1234", "4111 1111 1111 1111", "hunter2x"))
    assert new.split()[1] == new.split()[-1] and new.startswith("Mrs. ")
    digits = [int(c) for kind, _, s in entities if kind == "card" for c in s if c.isdigit()]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    assert len({Surrogates("k").idnumber(f"{n:04d}") for n in range(10_000)}) == 10_000
    rows = [(i, f"mail{i}@host{i % 7}.org 10.0.{i % 256}.{i // 256}", None) for i in range(2000)]
    assert shared_surrogates(spark.createDataFrame(rows, DOCS), "k").collect() == []


def test_no_surrogate_equals_its_original_and_none_meet():
    for key in map(str, range(60)):
        made = Surrogates(key)
        names = [a + b + "a" for a in "BDKLMN" for b in "aeiou"]
        assert all(made.name(n) != n for n in names) and len({made.name(n) for n in names}) == len(names)
        assert all(made.email(f"{c}@example.com") != f"{c}@example.com" for c in "abcde1")


def test_every_kind_of_entity_ends_where_it_ends():
    # All numbers, keys and names are made up for the test.
    made = Surrogates("k")

    def kinds(text: str) -> list[tuple[str, str]]:
        return [(kind, original) for kind, original, _ in made.replaced(text)[1]]

    card = "4111 1111 1111 1111"
    assert kinds(f"{card} 12/27") == [("card", card)]
    assert made.replaced(f"{card} 12/27")[0][:19] == made.replaced(card)[0]
    assert kinds("4537855499667849 239.98.141.179") == [("card", "4537855499667849"), ("ip", "239.98.141.179")]
    account = "DE89 3704 0044 0532 0130 00"
    assert kinds(f"to {account}.") == [("account", account)]
    assert kinds(made.replaced(account)[0]) == [("account", made.replaced(account)[0])]
    assert kinds("AB12 4111 1111 1111 1111") == [("card", card)]
    assert kinds("at 12:34:56 from 2001:db8::8a2e:370:7334") == [("ipv6", "2001:db8::8a2e:370:7334")]
    assert kinds("AKIA" + "Q7" * 8 + " sk_live_" + "a1B2" * 5) == [("apikey", "AKIA" + "Q7" * 8), ("apikey", "sk_live_" + "a1B2" * 5)]
    assert kinds("Hello, my name is Nora Tamm.") == [("name", "Nora"), ("name", "Tamm")]


def test_main_text_leaves_out_furniture():
    article = "<article><h1>Title</h1><p>One &amp; two<br>three <b>four<p>Five.</article>"
    page = f'<body><nav><a href=x>menu</a></nav><div class="ad">buy<p>now</div><aside>side</aside>{article}<section id="comments"><p>me too</section><footer>end</footer>'
    assert page_text(page) == "Title One & two three four Five."
    assert page_text('<div class="ad">unclosed ' + article) == "Title One & two three four Five."
    plain = "<div><p>" + "</p><p>".join("A long sentence, with more to say, and more." for _ in range(5)) + "</p></div><ul><li><a>x</a></li></ul>"
    assert page_text(plain).count("sentence") == 5 and "x" not in page_text(plain)
    assert page_text("") == page_text("<script>var a = '<p>no</p>';</script>") == ""


def test_main_text_keeps_linked_blocks_of_an_article():
    page = "<article><h2><a href=x>Linked title</a></h2><p>Some text.</p><ul><li><a href=y>A source</a></li></ul><div class=share>tell all</div></article>"
    assert page_text(page) == "Linked title Some text. A source"


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', "form", 'main class="has-sidebar"', 'article><div class="share-enabled"'])
def test_main_text_reads_wrappers_named_like_furniture(wrapper):
    text = "<p>" + "</p><p>".join("A long sentence, with more to say, and more." for _ in range(5)) + "</p>"
    page = f'<body><{wrapper}>{text}<div class="sidebar"><p>Buy this, and that, now.</p></div></{wrapper.split()[0].split(">")[0]}><div class="comments">{text * 3}</div>'
    assert page_text(page) == " ".join(["A long sentence, with more to say, and more."] * 5)


def test_path_ratios_find_an_article_that_no_tag_marks():
    prose = " ".join(["A long sentence, with more to say, and more."] * 5)
    parts = f"<h1>Title</h1><p>{prose}</p><p>Short.</p><h2 id='share'>Share</h2><p>{prose} <a>Source</a></p>"
    around = "<div><ul><li><a>Home</a></li><li><a>News</a></li></ul></div>{}<div class='fine'>All rights reserved</div>"
    want = f"Title {prose} Short. Share {prose} Source"
    for tag in ("article", "div", "section"):
        assert page_text(around.format(f"<{tag}>{parts}</{tag}>")) == want


def test_main_text_reads_names_by_most_of_their_words():
    kept = '<p class="notice-board-history">First.</p><p id="search-for-truth">Second.</p>'
    left_out = '<div class="share-buttons">x</div><p>Third <span class="ad">x</span>here.</p><div class="ad">x x x x x x x x x</div>'
    assert page_text(f"<article>{kept}{left_out}</article>") == "First. Second. Third here."


def test_urls_follow_the_longest_rule_then_their_template(spark):
    urls = ["https://A.Example.org/en/12?q", "http://example.org/es/", "x.com/de/1", None, "http://b.com", "ftp://notorg/x"]
    rows = [(i, u) for i, u in enumerate(urls)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), ["org/"], ["example.org/en/1"]).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert (got[1].rule, got[1].verdict) == ("org/", "allow")
    assert [(got[i].host, got[i].path, got[i].rule) for i in (2, 3, 4, 5)] == [("", "", None), ("", "", None), ("b.com", "", None), ("notorg", "/x", None)]
    seen = [("h", ["spam", "*"], True)] * 40 + [("h", ["news", "*"], False)] * 40 + [("h", ["spam", "*"], None)] * 5
    purity = {r.template: r.purity for r in path_templates(spark.createDataFrame(seen, "host string, shape array<string>, blocked boolean")).collect()}
    assert purity["/spam/*"] > 0.8 and purity["/news/*"] < 0.2
