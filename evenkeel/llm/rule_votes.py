"""Quality rules combined by weak supervision.

Each rule calls a text good (1) or bad (-1) or abstains (0).  Expectation
maximisation over all texts' votes estimates how accurate each rule is on good
texts and on each kind of bad ones; a text is then kept by its posterior
probability of being good, not because every rule passes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.text import SPACES

SYMBOLS = "#*$%&|<>"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count_in(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Number of words inside ``width``-word windows that occur twice or more in ``words``."""

    def windows(held: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(held) - width)
        return F.transform(at, lambda i: F.xxhash64(*(held[i + k] for k in range(width))))

    def covered(ranked: Column) -> Column:
        last = F.size(ranked) - 1
        twice = F.filter(
            ranked,
            lambda w, i: ((i > 0) & (ranked[F.greatest(i - 1, F.lit(0))]["hash"] == w["hash"]))
            | ((i < last) & (ranked[F.least(i + 1, last)]["hash"] == w["hash"])),
        )
        places = F.array_sort(F.transform(twice, lambda w: w["at"]))
        start = F.struct(F.lit(-width).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(
            places,
            start,
            lambda done, at: F.struct(at.alias("at"), (done["n"] + F.least(F.lit(width), at - done["at"])).alias("n")),
            lambda done: done["n"],
        )

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, _let(ranked, covered)).otherwise(F.lit(0))

    counted = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda held: _let(windows(held), count))
    return F.when(F.size(words) >= width, counted).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; all 0 for null.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_upper`` (A to Z), ``n_lines`` and ``n_dup_lines`` (lines that hold a
    word, and those equal to an earlier one), ``n_repeat_words`` (words in
    repeated windows of five).
    """
    held = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(held, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    words = F.filter(F.split(held, SPACES), lambda w: w != "")
    by_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("repeated")))
    by_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return _let(
        F.struct(by_words.alias("words"), by_lines.alias("lines")),
        lambda m: F.struct(
            m["words"]["n"].cast("long").alias("n_words"),
            (F.length(held) - _count_in(held, " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
            _count_in(held, SYMBOLS).cast("long").alias("n_symbols"),
            _count_in(held, UPPER_CASE).cast("long").alias("n_upper"),
            m["lines"]["n"].cast("long").alias("n_lines"),
            m["lines"]["dup"].cast("long").alias("n_dup_lines"),
            m["words"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 where ``good``, -1 where ``bad``, else 0; also 0 where ``value`` is null."""
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


#: The rules that know each kind of bad text, by their place in ``quality_votes``.  A rule that
#: stands in no kind has nobody to bear it out, so its vote alone condemns no text.
BAD_KINDS = {"symbols": (0, 6, 7), "repetition": (1, 2, 3, 8)}


def quality_votes() -> list[Column]:
    """The rules' votes on the columns of ``text_measures``."""

    def ratio(a: str, b: str) -> Column:
        return F.try_divide(F.col(a), F.col(b))

    symbols, shouting = ratio("n_symbols", "n_words"), ratio("n_upper", "word_chars")
    copies, repeats = ratio("n_dup_lines", "n_lines"), ratio("n_repeat_words", "n_words")
    length, density = ratio("word_chars", "n_words"), ratio("n_symbols", "word_chars")
    return [
        _vote(symbols, symbols <= 0.02, symbols > 0.1),
        _vote(shouting, shouting < 0.15, shouting > 0.3),
        _vote(copies, copies == 0, copies > 0.4),
        _vote(repeats, repeats <= 0.05, repeats > 0.2),
        _vote(length, length.between(3, 9), ~length.between(2, 14)),
        _vote(F.col("n_words"), F.col("n_words") >= 50, F.col("n_words") < 10),
        _vote(density, density <= 0.005, density > 0.02),
        _vote(symbols, F.col("n_symbols") <= 2, F.col("n_symbols") >= 6),
        _vote(repeats, repeats <= 0.25, repeats > 0.5),
    ]


def _total(values: Column, part: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda done, v: done + part(v))


def posterior(votes: Column, share: Column, against: Column) -> Column:
    """Probabilities that a text is good, and that it is bad of each kind, given the rules' votes."""

    def likelihood(part: Column, rates: Column) -> Column:
        chances = F.zip_with(votes, rates, lambda v, r: F.when(v == -1, F.log(r)).when(v == 1, F.log(1 - r)).otherwise(0.0))
        return F.exp(F.log(part) + _total(chances, lambda c: c))

    return _let(F.zip_with(share, against, likelihood), lambda each: F.transform(each, lambda x: x / _total(each, lambda y: y)))


def rule_accuracies(votes: DataFrame, n_rules: int, kinds: list[tuple[int, ...]], rounds: int = 30) -> DataFrame:
    """One row: ``share`` of good texts and of each kind of bad ones, and the rules' votes on them.

    ``against`` holds, for good texts and for each kind of bad ones, how often
    each rule that votes does so against the text: its error on good texts, its
    accuracy on bad ones.  All of them are estimated freely; ``kinds`` names
    the rules that are expected to know a kind, which only sets the start.
    ``votes`` has an array column of that name.  Texts are first counted by
    their votes, of which there are at most 3 to the power of ``n_rules``;
    expectation maximisation runs over these counts inside one expression.
    """
    patterns = votes.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    counted = patterns.agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
    classes = F.sequence(F.lit(0), F.lit(len(kinds)))
    rules = F.sequence(F.lit(0), F.lit(n_rules - 1))

    def improved(state: Column) -> Column:
        held = F.transform(
            F.col("patterns"),
            lambda p: F.struct(
                p["votes"].alias("votes"),
                F.transform(posterior(p["votes"], state["share"], state["against"]), lambda x: x * p["n"]).alias("n"),
            ),
        )

        def against(texts: Column, c: Column, k: Column) -> Column:
            no = _total(texts, lambda t: F.when(t["votes"][k] == -1, t["n"][c]).otherwise(0.0))
            voted = _total(texts, lambda t: F.when(t["votes"][k] != 0, t["n"][c]).otherwise(0.0))
            return F.least(F.greatest((no + 0.1) / (voted + 0.2), F.lit(0.001)), F.lit(0.999))

        def estimate(texts: Column) -> Column:
            whole = _total(F.col("patterns"), lambda p: p["n"])
            return F.struct(
                F.transform(classes, lambda c: (_total(texts, lambda t: t["n"][c]) + 1) / (whole + len(kinds) + 1)).alias("share"),
                F.transform(classes, lambda c: F.transform(rules, lambda k: against(texts, c, k))).alias("against"),
            )

        return _let(held, estimate)

    first = [[0.02] * n_rules, *([0.6 if k in kind else 0.05 for k in range(n_rules)] for kind in kinds)]
    start = F.struct(
        F.array(F.lit(0.8), *(F.lit(0.2 / len(kinds)) for _ in kinds)).alias("share"),
        F.array(*(F.array(*map(F.lit, rates)) for rates in first)).alias("against"),
    )
    fitted = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, lambda state, _: improved(state))
    return counted.select(fitted.alias("__fit")).select("__fit.*")


def judge_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """``doc_id``, the measures of ``text_measures``, ``votes``, ``p_good`` and ``kept`` per row.

    A text is kept if it has a word and ``p_good`` is ``keep_from`` or more.
    Rules abstain on what an empty or null text lacks.  The measures are
    written to the shared folder once, since the accuracies need all of them
    before the first text can be judged.
    """
    measured = docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    votes = quality_votes()
    voted = measured.withColumn("votes", F.array(*votes)).checkpoint()
    # The fit is one row.
    fitted = F.broadcast(rule_accuracies(voted, len(votes), list(BAD_KINDS.values())))
    judged = voted.join(fitted).withColumn("p_good", posterior(F.col("votes"), F.col("share"), F.col("against"))[0])
    return judged.withColumn("kept", (F.col("n_words") > 0) & (F.col("p_good") >= keep_from)).drop("share", "against")
