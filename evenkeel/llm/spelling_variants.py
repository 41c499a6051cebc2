"""Words that differ by one letter, and the usual form of each.

All words form a trie, kept as a table of edges.  States (word, position,
node, edits) move down it one letter at a time by joins with the edges; a
state that has spent its one edit and ends on a word has found a neighbour.

Of two words that differ by one letter, either the first or the last half is
the same.  So states start at the middle of a word, in the trie of all words
and in that of all reversed words: the crowded nodes near the root, where
every word would branch into every letter, are never expanded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters of a text, A to Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))


def _letter(word: Column, position: Column) -> Column:
    """The letter after the first ``position`` ones; empty at the end."""
    return F.substring(word, position + 1, F.lit(1))


def trie_edges(words: DataFrame) -> DataFrame:
    """``node``, ``letter`` and ``is_word`` of every edge of the trie of ``words`` (``way``, ``word``).

    A node is named by the letters that lead to it.  ``is_word`` tells
    whether the edge ends a word.
    """
    steps = words.select("way", "word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("i"))
    edges = steps.select(
        "way",
        F.substring("word", F.lit(1), F.col("i")).alias("node"),
        _letter(F.col("word"), F.col("i")).alias("letter"),
        (F.col("i") == F.length("word") - 1).alias("ends"),
    )
    return edges.groupBy("way", "node", "letter").agg(F.max("ends").alias("is_word"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Every state moved along the edges that it may take.

    A letter may be replaced by a greater one only, and is never added:
    the other word of such a pair finds it from its side.
    """
    own = _letter(F.col("word"), F.col("position"))
    moved = states.join(edges, ["way", "node"]).where((F.col("letter") == own) | ((F.col("edits") == 0) & (F.col("letter") > own) & (own != "")))
    return moved.select(
        "way",
        "word",
        (F.col("position") + 1).alias("position"),
        F.concat("node", "letter").alias("node"),
        (F.col("edits") + (F.col("letter") != own).cast("int")).alias("edits"),
        "is_word",
    )


def one_letter_apart(words: DataFrame) -> DataFrame:
    """``word`` and ``near``: all pairs of ``words`` (distinct) that differ by one letter added, removed or replaced."""
    ways = words.select(F.lit(0).alias("way"), "word").unionByName(words.select(F.lit(1).alias("way"), F.reverse("word").alias("word")))
    edges = trie_edges(ways).checkpoint()
    half = F.floor(F.length("word") / 2).cast("int")
    start = [half.alias("position"), F.substring("word", F.lit(1), half).alias("node"), F.lit(0).alias("edits")]
    states, found = ways.select("way", "word", *start), []
    while True:
        # A letter may also be left out; of equal ones in a row, only the last.
        own, after = _letter(F.col("word"), F.col("position")), _letter(F.col("word"), F.col("position") + 1)
        shorter = states.where((F.col("edits") == 0) & (after != "") & (own != after))
        shorter = shorter.withColumns({"position": F.col("position") + 1, "edits": F.lit(1)})
        moved = _step(states.unionByName(shorter), edges).checkpoint()
        if moved.isEmpty():
            break
        left = F.length("word") - F.col("position")
        # At the end of a word an edit has been spent; one letter before it, that letter may be left out.
        found.append(moved.where(F.col("is_word") & (left + F.col("edits") == 1)).select("way", "word", F.col("node").alias("near")))
        states = moved.where(left > 0).drop("is_word")
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    forward = [F.when(F.col("way") == 0, F.col(c)).otherwise(F.reverse(c)).alias(c) for c in ("word", "near")]
    pairs = reduce(DataFrame.unionByName, found).select(*forward)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def frequent_words(words: DataFrame, letters: int, times: int) -> DataFrame:
    """``word`` and ``n`` of the words of at least so many letters that occur at least so many times."""
    counts = words.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= times).checkpoint()


def spelling_variants(counts: DataFrame, factor: int = 5) -> DataFrame:
    """The usual form of every word of ``counts`` (``word``, ``n``; distinct words of three letters or more).

    A word's ``form`` is its most frequent neighbour, the smallest of
    several, if that is at least ``factor`` times as frequent as the word.
    ``root`` is where following forms ends, the word itself if it has none;
    ``n_near`` counts neighbours and ``form_n`` is the form's frequency.
    """
    near = one_letter_apart(counts.select("word"))
    known = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near.join(known, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("back"), "near")).alias("best")
    )
    usual = -F.col("best.back") >= factor * F.col("n")
    formed = counts.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.back")).alias("form_n"),
    ).checkpoint()
    # Frequencies grow along forms, so there are no circles, and every pass doubles the way covered.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
