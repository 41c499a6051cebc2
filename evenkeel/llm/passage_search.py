"""Benchmark passages found in documents by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words.  A table over blocks of
words tells how far the search may skip; only where a block ends a pattern
are the patterns of that suffix compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.text import utf8

#: ASCII letters and digits and everything beyond ASCII make words; A to Z are lower-cased.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
#: Stands between documents; no word equals it.
_BREAK = b" "
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words searched at once.
_CHUNK = 200_000

FOUND = "n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def search_words(text: bytes) -> list[bytes]:
    """The words that are compared."""
    return text.translate(_WORDS).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


def _blocks(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring words, at the place of the last of them."""
    out = hashes.copy()
    for back in range(1, width):
        out[back:] = out[back:] * _MIX + hashes[:-back]
    return out ^ (out >> np.uint64(29))


class _Patterns:
    """Shift table and suffix buckets of patterns that all have ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[str]]) -> None:
        self.length, self.width = length, min(3, length)
        self.words = list(patterns)
        self.items = list(patterns.values())
        bits = max(12, min(24, (len(patterns) * length * 8).bit_length()))
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, length - self.width + 1, np.int64)
        flat = _hashes([w for p in self.words for w in p]).reshape(-1, length)
        ends = np.empty(len(patterns), np.uint64)
        for at in range(self.width - 1, length):
            part = flat[:, at - self.width + 1 : at + 1]
            block = part[:, -1].copy()
            for back in range(1, self.width):
                block = block * _MIX + part[:, -1 - back]
            block ^= block >> np.uint64(29)
            np.minimum.at(self.shift, block & self.mask, length - 1 - at)
            ends = block
        self.order = np.argsort(ends, kind="stable")
        self.ends = ends[self.order]

    def find(self, words: list[bytes], hashes: np.ndarray) -> list[tuple[int, int]]:
        """(place of the first word, pattern) of every occurrence."""
        n, span = len(words), 8 * self.length
        blocks = _blocks(hashes, self.width)
        # One cursor per stretch of text; each moves by the shift of the block that it stands on.
        at = np.arange(self.length - 1, n, span)
        stop = np.minimum(at + span, n)
        hits = []
        while len(at):
            step = self.shift[blocks[at] & self.mask]
            hits.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.concatenate(hits) if hits else np.empty(0, np.int64)
        low = np.searchsorted(self.ends, blocks[last], "left")
        high = np.searchsorted(self.ends, blocks[last], "right")
        found = []
        for end, a, b in zip(last.tolist(), low.tolist(), high.tolist(), strict=True):
            first = end - self.length + 1
            for k in self.order[a:b].tolist() if b > a else ():
                if self.words[k] == tuple(words[first : end + 1]):
                    found.append((first, k))
        return found


def _tables(items: list[tuple[str, bytes]], window: int) -> list[_Patterns]:
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(dict)
    for item, text in items:
        words = search_words(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1) if length else ():
            by_length[length].setdefault(tuple(words[i : i + length]), []).append(item)
    return [_Patterns(n, held) for n, held in sorted(by_length.items())]


def _search(texts: list[list[bytes]], tables: list[_Patterns]) -> list[dict]:
    """Merged hit spans and items of each text."""
    starts, words = [], []
    for text in texts:
        starts.append(len(words))
        words += text
        words.append(_BREAK)
    hashes = _hashes(words)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    for table in tables:
        found = table.find(words, hashes)
        where = np.searchsorted(starts, [f for f, _ in found], "right") - 1
        for (first, k), doc in zip(found, where.tolist(), strict=True):
            spans[doc].append((first - starts[doc], first - starts[doc] + table.length - 1))
            items[doc].update(table.items[k])
    out = []
    for text, own, held in zip(texts, spans, items, strict=True):
        merged: list[list[int]] = []
        for first, last in sorted(own):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], last)
            else:
                merged.append([first, last])
        out.append({"n_words": len(text), "spans": [{"first": a, "last": b} for a, b in merged], "items": sorted(held)})
    return out


def _searcher(rows: Broadcast, window: int) -> Callable[[Column], Column]:
    """A function that finds the broadcast items in a column of texts."""

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = _tables(rows.value, window)
        for texts in batches:
            out, waiting, n = [], [], 0
            for text in utf8(texts):
                waiting.append(search_words(text))
                n += len(waiting[-1])
                if n >= _CHUNK:
                    out += _search(waiting, tables)
                    waiting, n = [], 0
            out += _search(waiting, tables) if waiting else []
            yield pa.array(out, pa.struct([
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                ("items", pa.list_(pa.string())),
            ]))

    return search


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32_000_000
) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to each row of ``docs``.

    A pattern is ``window`` consecutive words of a benchmark item, or the
    whole of an item that has fewer.  ``hits`` are the word positions
    (first, last; from 0) covered by occurrences, merged per block of items;
    ``items`` are the ids, as text, of the items found.  A null or empty text
    has no words and no hits; benchmark rows without id or words find
    nothing.  Columns of ``docs`` with these names are replaced.

    The benchmark is searched in blocks of about ``block_bytes`` of text,
    the most that a task holds at once for each; no row is shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    found = []
    for block in range(n_blocks):
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).distinct()
        # At most a block of the benchmark goes through the driver to the tasks.
        rows = spark.sparkContext.broadcast([(r.item_id, r.text.encode()) for r in held.toLocalIterator()])

        found.append(_searcher(rows, window)(F.col("text")))
    result = docs.withColumn("__found", F.array(*found))
    return result.withColumns({
        "n_words": F.col("__found")[0]["n_words"],
        "hits": F.array_sort(F.flatten(F.col("__found.spans"))),
        "items": F.array_sort(F.array_distinct(F.flatten(F.col("__found.items")))),
    }).drop("__found")


def words_hit(hits: str = "hits") -> Column:
    """Number of word positions inside the spans of ``hits``, each counted once."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("n"))

    def add(done, span):
        new = span["last"] - F.greatest(span["first"] - 1, done["last"])
        return F.struct(F.greatest(done["last"], span["last"]).alias("last"), (done["n"] + F.greatest(new, F.lit(0))).alias("n"))

    return F.aggregate(F.col(hits), start, add, lambda done: done["n"])
