"""Licenses that texts name or quote, by ordered signatures.

A signature is tried only at words that it can begin with.  What signatures
find are spans of words.  A span inside another is dropped; where two cross,
the one whose signature comes first stays.  All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.license_signatures import signatures

#: What separates words: ASCII characters other than letters and digits.
_BREAKS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that a signature can span.
LONGEST = 24
_SPAN = "struct<start:int,end:int,rank:int,label:string,weight:double>"


def plain_words(text: Column) -> Column:
    """The words of a text, A to Z lower-cased; none for null."""
    # The pattern takes upper-case letters for breaks, so they are folded first.
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAKS)
    return F.filter(words, lambda w: w != "")


def _rules() -> dict[str, list[Column]]:
    """The signatures by their first word."""
    held: dict[str, list[Column]] = {}
    for rank, (label, weight, word, pattern) in enumerate(signatures()):
        values = {"rank": rank, "label": label, "weight": weight, "pattern": f"^({pattern}) "}
        held.setdefault(word, []).append(F.struct(*[F.lit(v).alias(k) for k, v in values.items()]))
    return held


def telling_places(words: Column, phrases: dict[str, str]) -> Column:
    """Positions, from 0, of words that a phrase or a signature can begin with."""
    first = sorted({phrase.split()[0] for phrase in phrases} | set(_rules()))
    found = F.transform(words, lambda w, i: F.when(w.isin(first), i))
    return F.filter(found, lambda i: i.isNotNull())


def phrase_spans(words: Column, places: Column, phrases: dict[str, str]) -> Column:
    """``start`` and ``label`` of every place where a phrase's words stand one after another."""

    def spans(phrase: str, label: str) -> Column:
        at = F.filter(places, lambda i: F.array_join(F.slice(words, i + 1, len(phrase.split())), " ") == phrase)
        return F.transform(at, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    return F.concat(*[spans(phrase, label) for phrase, label in phrases.items()])


def signature_spans(words: Column, places: Column) -> Column:
    """All spans of words that signatures fit, overlapping ones included."""
    by_word = _rules()
    rules = F.create_map(*[c for word, held in by_word.items() for c in (F.lit(word), F.array(*held))])

    def at(i: Column) -> Column:
        text = F.concat(F.array_join(F.slice(words, i + 1, LONGEST), " "), F.lit(" "))
        held = F.coalesce(F.try_element_at(rules, F.get(words, i)), F.array())
        fitting = F.filter(held, lambda r: F.rlike(text, r["pattern"]))

        def span(r: Column) -> Column:
            # What fits ends with a space.
            n = F.size(F.split(F.regexp_substr(text, r["pattern"]), " ")) - 1
            return F.struct(i.alias("start"), (i + n).alias("end"), *[r[c].alias(c) for c in ("rank", "label", "weight")])

        return F.transform(fitting, span)

    return F.flatten(F.transform(places, at))


def without_overlaps(spans: Column) -> Column:
    """Spans in order, none inside another; of two that cross, the one of the lower rank."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["rank"].alias("rank"), s.alias("span"))))

    def add(kept: Column, item: Column) -> Column:
        span, last = item["span"], F.get(kept, F.size(kept) - 1)
        inside, crosses = span["end"] <= last["end"], span["start"] < last["end"]
        replaced = F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(span))
        return (
            F.when(inside | (crosses & (span["rank"] > last["rank"])), kept)
            .when(crosses, replaced)
            .otherwise(F.concat(kept, F.array(span)))
        )

    return F.aggregate(ordered, F.array().cast(f"array<{_SPAN}>"), add)


def scan_licenses(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``licenses`` of every row of ``docs``.

    ``phrases`` lists every place of the given phrases with its label;
    ``licenses`` the spans of words that signatures fit, with their labels
    and weights.  Null and empty texts have no words and no spans; repeated
    rows, rows without an id and other columns change nothing.
    """
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    words = words.withColumn("places", telling_places(F.col("words"), phrases))
    return words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        phrase_spans(F.col("words"), F.col("places"), phrases).alias("phrases"),
        without_overlaps(signature_spans(F.col("words"), F.col("places"))).alias("licenses"),
    )
