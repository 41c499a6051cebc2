"""Long repeated byte strings removed with a logarithmic family of suffix indexes.

Texts arrive in batches.  The suffixes of a batch are sorted, scanned against
the indexes of earlier batches for long matches, and become an index
themselves; two indexes of the same number of batches merge into one, so
there are never more than the logarithm of the number of batches.

Not every suffix is indexed.  Of the places where a string of the match
length could hold a short key string, the one with the smallest hash is its
anchor; equal strings have equal anchors wherever they stand, so suffixes
that begin at anchors find every match.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.llm.text import utf8
from evenkeel.operators.join import broadcast_join
from evenkeel.session import job_dir

#: Bytes of the key string at an anchor.
KEY_BYTES = 20
#: A place is a first start times this, plus how many more starts follow it.
_RUN = 1 << 12
#: Starts handled at once, which bounds the memory that a long text takes.
_PIECE = 1 << 20
#: Texts handled at once, so that few are held as Python objects beside their Arrow batch.
_ROWS = 64
#: Largest table of places, in bytes, that is sent whole to every task.
_SENT_BYTES = 64_000_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

FIRST, SHARED, REPEATED = 0, 1, 2


class _Hashes:
    """Hashes of any substring of some bytes in constant time."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(self._powers) < len(data):
            n = 2 * len(data)
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(_Hashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of the bytes from each ``start`` up to its ``end``."""
        out = (self.sums[end] - self.sums[start]) * self._inverse[start]
        out ^= out >> np.uint64(32)
        out *= _MIX
        out ^= out >> np.uint64(29)
        return out


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of the text that together hold every string of ``length`` bytes once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, _PIECE):
        yield at, data[at : at + _PIECE + length - 1]


def anchored_suffixes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``key``, ``region`` and ``place`` of each anchor of a text.

    The strings of ``length`` bytes with one anchor start side by side;
    ``place`` says where, and ``region`` is a hash of all that they cover.
    """
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for at, data in _pieces(text, length):
        hashes, n = _Hashes(data), len(data)
        keys = hashes.of(slice(0, n - KEY_BYTES + 1), slice(KEY_BYTES, n + 1))
        # The hash comes first and the place second, so the leftmost of equal keys is taken.
        least = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
        width, have = length - KEY_BYTES + 1, 1
        while have < width:
            step = min(have, width - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        region = hashes.of(first, last + length) + (anchor[first] - first).astype(np.uint64) * _MIX
        found.append((keys[anchor[first]], region, (first + at) * _RUN + last - first))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _rows(docs: DataFrame, schema: str, make: Callable[..., tuple[np.ndarray | list[bytes], ...]]) -> DataFrame:
    """For each row of ``docs`` its ``doc_id`` beside the columns that ``make`` returns for it.

    A column is an array of whole numbers or a list of bytes.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                ids, texts, *rest = batch.slice(start, _ROWS).columns
                made = [make(*row) for row in zip(utf8(texts), *(c.to_pylist() for c in rest), strict=True)]
                take = np.repeat(np.arange(len(made)), [len(part[0]) for part in made])
                columns = [
                    pa.array([x for one in part for x in one], pa.binary()) if isinstance(part[0], list)
                    else pa.array(np.concatenate(part).astype(np.int64))
                    for part in zip(*made, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(take)), *columns], ["doc_id", *names])

    return docs.mapInArrow(rows, f"doc_id {kind}, {schema}")


class SuffixIndexes:
    """A growing collection of texts in which long repeated strings are found.

    Indexes are Parquet tables in the session's shared folder.  Batches must
    come in order of ``doc_id``: of equal strings the one with the smallest
    id, and in one text the leftmost, is the first.
    """

    def __init__(self, spark: SparkSession, length: int = 100) -> None:
        if not KEY_BYTES < length < _RUN:
            raise ValueError(f"length must lie between {KEY_BYTES} and {_RUN}")
        self.spark, self.length = spark, length
        self.folder = job_dir(spark, f"suffixes-{uuid.uuid4().hex}")
        self.levels: list[tuple[int, str]] = []
        self.seen: DataFrame | None = None
        self.written = 0

    def _write(self, table: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        table.write.parquet(path)
        return path

    def _read(self, path: str) -> DataFrame:
        held = self.spark.read.parquet(path)
        return held.where((F.col("state") != REPEATED) & F.col("fresh")).select("key", "region", "doc_id", "place")

    def _merge_levels(self) -> None:
        """Merge the newest two indexes while they hold equally many batches."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (n, one), (_, two) = self.levels.pop(), self.levels.pop()
            both = self._read(one).unionByName(self._read(two)).repartition("key").sortWithinPartitions("key", "region")
            merged = self._write(both.withColumns({"state": F.lit(FIRST), "fresh": F.lit(True)}))
            self.levels.append((2 * n, merged))
            for path in (one, two):
                # Both were written by this object.
                held = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                held.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(held, True)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch; return ``doc_id`` and ``place`` of its strings that occurred before."""
        self._merge_levels()
        length = self.length
        docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
        fresh = _rows(docs, "key long, region long, place long", lambda t: anchored_suffixes(t, length))
        entries = fresh.withColumn("fresh", F.lit(True))
        for _, path in self.levels:
            entries = entries.unionByName(self._read(path).withColumn("fresh", F.lit(False)))
        # One shuffle by key serves both windows; sorting merges the batch with the indexes.
        same_key, same_region = Window.partitionBy("key"), Window.partitionBy("key", "region")
        here = F.struct("doc_id", "place")
        state = F.when(here > F.min(here).over(same_region), REPEATED).when(
            (F.min("region").over(same_key) != F.max("region").over(same_key)) & F.max("fresh").over(same_key), SHARED
        )
        marked = entries.withColumn("state", state.otherwise(FIRST)).where(F.col("fresh") | (F.col("state") == SHARED))
        path = self._write(marked)
        self.levels.append((1, path))
        self.seen = docs if self.seen is None else self.seen.unionByName(docs)
        held = self.spark.read.parquet(path)
        whole = held.where(F.col("fresh") & (F.col("state") == REPEATED)).select("doc_id", "place")
        found = whole.unionByName(self._repeated_parts(held.where(F.col("state") == SHARED)))
        # Written now, since later batches merge and delete the indexes that it reads.
        return self.spark.read.parquet(self._write(found))

    def _repeated_parts(self, shared: DataFrame) -> DataFrame:
        """Repeated strings at anchors whose key, but not whole region, occurs elsewhere.

        What the strings of an anchor cover travels once, to the task that
        has all anchors with its key; there it becomes one row per string.
        """
        length = self.length

        def covered(text: bytes, anchors: list[dict], fresh: bool) -> tuple[np.ndarray | list[bytes], ...]:
            places = [divmod(a["place"], _RUN) for a in anchors]
            numbers = np.array([(a["key"], a["place"], fresh) for a in anchors], np.int64).reshape(-1, 3)
            return *numbers.T, [text[first : first + more + length] for first, more in places]

        wanted = shared.groupBy("doc_id", "fresh").agg(F.collect_set(F.struct("key", "place")).alias("anchors"))
        texts = broadcast_join(self.seen, wanted.checkpoint(), "doc_id", max_bytes=_SENT_BYTES)
        texts = texts.select("doc_id", "text", "anchors", "fresh")
        regions = _rows(texts, "key long, place long, fresh long, region binary", covered).repartition("key")
        starts = F.sequence(F.lit(0), F.octet_length("region") - length)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.substring("region", i + 1, F.lit(length))))
        strings = regions.select("key", "doc_id", "place", "fresh", F.posexplode(hashes).alias("at", "hash"))
        start = (F.floor(F.col("place") / _RUN) + F.col("at")) * _RUN
        strings = strings.select("key", "hash", "doc_id", "fresh", start.alias("place"))
        here = F.struct("doc_id", "place")
        first = F.min(here).over(Window.partitionBy("key", "hash"))
        return strings.withColumn("__first", first).where((here > F.col("__first")) & (F.col("fresh") == 1)).select("doc_id", "place")


def merged_spans(places: list[int], length: int) -> list[int]:
    """First bytes and ends, in turn, of the runs that the strings at ``places`` cover."""
    spans: list[int] = []
    for place in sorted(places):
        first, more = divmod(place, _RUN)
        if spans and first <= spans[-1]:
            spans[-1] = max(spans[-1], first + more + length)
        else:
            spans += [first, first + more + length]
    return spans


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans, its size in bytes and the number of its spans."""
    kept, sizes, runs = [], [], []
    for text, held in zip(utf8(texts), spans.to_pylist(), strict=True):
        edges = [0, *(held or []), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        sizes.append(len(text))
        runs.append(len(edges) // 2 - 1)
    columns = [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(runs, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["kept", "n", "spans"])


def remove_repeats(docs: DataFrame, length: int = 100, batches: int = 2) -> DataFrame:
    """Add ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` to each row of ``docs``.

    Every byte inside a string of ``length`` bytes that also starts earlier
    is removed; ``kept`` is what is left, as bytes, since a cut may fall
    inside a character.  Earlier means a smaller ``doc_id`` or the same text
    further left; rows that repeat an id are not earlier than one another.
    Null texts are empty; rows with a null id keep all their bytes.  The
    texts are indexed in ``batches`` of about equally many ids.
    """
    spark = docs.sparkSession
    steps = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", steps, 1000)).first()[0] or [])) if steps else []
    index = SuffixIndexes(spark, length)
    removed = None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = docs
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        found = index.add(batch)
        removed = found if removed is None else removed.unionByName(found)

    @F.arrow_udf("array<long>")
    def merged(places: pa.Array) -> pa.Array:
        return pa.array([merged_spans(p, length) for p in places.to_pylist()], pa.list_(pa.int64()))

    # Spans are few where places are many, such as in a copy of a whole text.
    places = removed.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    spans = places.select("doc_id", merged("places").alias("__spans")).checkpoint()

    @F.arrow_udf("kept binary, n long, spans long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, held in batches:
            for start in range(0, len(texts), _ROWS):
                yield without_spans(texts.slice(start, _ROWS), held.slice(start, _ROWS))

    joined = broadcast_join(docs, spans, "doc_id", "left", max_bytes=_SENT_BYTES)
    out = joined.withColumn("__cut", cut("text", "__spans")).withColumns({
        "kept": F.col("__cut.kept"),
        "n_bytes": F.col("__cut.n"),
        "n_removed": F.col("__cut.n") - F.octet_length("__cut.kept"),
        "n_spans": F.col("__cut.spans"),
    })
    return out.drop("__cut", "__spans")
