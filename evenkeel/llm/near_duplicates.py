"""Near-duplicate texts by SetSketch registers.

A sketch keeps, for each of many hash functions, the smallest hash of a
text's shingles on an exponential scale.  Sketches of parts merge by taking
maxima, and similar sets agree in many registers.  Texts that agree in a
whole band of registers are candidates; the registers of two texts together
give a likelihood of their similarity; what may pass is compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.components import connected_components
from evenkeel.llm.text import utf8
from evenkeel.operators.join import membership_filter

BANDS, BAND_WIDTH = 56, 8
REGISTERS = BANDS * BAND_WIDTH
#: Base of the register scale, and the largest register.
BASE, TOP = 1.08, 254
#: Texts compared with one another at once.
BLOCK = 400
_RNG = np.random.default_rng(20)
_FLIPS = _RNG.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_TURNS = _RNG.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles, A to Z lower-cased.

    A shorter text is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    held = np.empty(len(words), object)
    held[:] = words
    hashes = pd.util.hash_array(held, categorize=False)
    width = min(width, len(words))
    out = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        out = (out ^ (out >> np.uint64(31))) * _MIX + hashes[k : len(hashes) - width + 1 + k]
    out ^= out >> np.uint64(32)
    return np.unique(out * _MIX)


def registers(shingle_hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set: one byte per hash function, larger for smaller hashes."""
    x = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(x), 512):
        mixed = x[None, start : start + 512] ^ _FLIPS[:, None]
        mixed *= _TURNS[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    # The smallest of uniform hashes, as an exponential variable, truncated to the scale.
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint8)


def _agree(share: np.ndarray) -> np.ndarray:
    """Probability that a register is larger by a difference in ``share`` of the union."""
    return -np.log(1 - np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)


def may_be_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether two sketches (rows of ``a`` and ``b``) leave ``similarity`` or more possible.

    Registers that are larger in one set, larger in the other, or equal are
    counted; given the sets' sizes these counts have a likelihood for every
    similarity.  A pair is given up only where ``similarity`` and all above
    it are e^16 times less likely than the best estimate.
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    u = (n_a / (n_a + n_b))[:, None]
    more, less = _agree(u - (1 - u) * grid), _agree((1 - u) - u * grid)
    tiny = 1e-9
    likely = above * np.log(more + tiny) + below * np.log(less + tiny)
    likely = likely + (REGISTERS - above - below) * np.log(np.maximum(1 - more - less, tiny))
    high = likely[:, grid[0] >= similarity - 0.005].max(axis=1)
    return high >= likely.max(axis=1) - 16


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets) and ``sketch``."""

    @F.arrow_udf("n long, same binary, sketch binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, same, held = [], [], []
            for text in utf8(texts):
                found = shingles(text, width)
                n.append(len(found))
                if not len(found):
                    same.append(None)
                    held.append(None)
                    continue
                same.append(len(found).to_bytes(8) + _sum_of(found))
                held.append(registers(found).tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(held, pa.binary())], ["n", "same", "sketch"]
            )

    made = docs.select("doc_id", sketch(F.col("text")).alias("s"))
    return made.select("doc_id", F.col("s.n").alias("n_shingles"), "s.same", "s.sketch")


def _sum_of(found: np.ndarray) -> bytes:
    """Two 64-bit sums that tell sets apart."""
    return int(found.sum()).to_bytes(8) + int((found * (found >> np.uint64(17) | np.uint64(1))).sum()).to_bytes(8)


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def possible(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(-1, REGISTERS) for s in (a, b))
        sizes = [n.to_numpy(zero_copy_only=False).astype(float) for n in (n_a, n_b)]
        parts = [slice(i, i + 2000) for i in range(0, len(x), 2000)]
        return pa.array(np.concatenate([may_be_similar(x[p], y[p], sizes[0][p], sizes[1][p], similarity) for p in parts]))

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out, last, own = [], None, None
        for x, y in zip(utf8(a), utf8(b), strict=True):
            if x is not last and x != last:
                last, own = x, shingles(x, width)
            other = shingles(y, width)
            common = len(np.intersect1d(own, other, assume_unique=True))
            out.append(100 * common >= round(100 * similarity) * (len(own) + len(other) - common))
        return pa.array(out, pa.bool_())

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    def whole(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    close = F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-6
    left = pairs.join(side("a"), "a").join(side("b"), "b").where(close)
    left = left.where(possible("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")
    # The last join brings the texts that share ``a`` together.
    compared = left.join(whole("b"), "b").join(whole("a"), "a").where(similar("text_a", "text_b"))
    return compared.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are linked if their sets of ``width``-word shingles share at least
    ``similarity`` of their union; a component is all that links connect,
    named by its smallest id.  Texts without words, null included, are
    linked with nothing.  Texts under one id count as linked; a row without
    id has its text's component, or none.

    Texts with equal sets are one from the start.  In every band the others
    are first compared with the band's smallest id, each with the one it
    shares most bands with; after that only texts of different components
    are compared.  Large groups of copies thus cost one comparison per copy,
    and still no link between components goes untested.
    """
    sketches = sketch_texts(docs, width).checkpoint()
    known = sketches.where("same IS NOT NULL AND doc_id IS NOT NULL")
    equal = known.groupBy("same").agg(F.min("doc_id").alias("first"))
    first = known.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    first = first.groupBy("doc_id").agg(F.min(F.struct("same", "n_shingles", "sketch")).alias("s")).select("doc_id", "s.*")
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.substring("sketch", i * BAND_WIDTH + 1, F.lit(BAND_WIDTH))),
    )
    members = first.select("doc_id", F.explode(band).alias("band"))
    shared = members.groupBy("band").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = members.join(shared.select("band", "least"), "band").checkpoint()
    candidates = members.select("doc_id").distinct().checkpoint()
    first = first.join(candidates, "doc_id", "left_semi").checkpoint()
    texts = membership_filter(docs.select("doc_id", "text"), candidates, "doc_id").checkpoint()

    stars = members.where("doc_id <> least").groupBy("least", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    best = stars.groupBy("doc_id").agg(F.max_by("least", F.struct("n", -F.col("least"))).alias("a"))
    links = _confirmed(best.select("a", F.col("doc_id").alias("b")), first, texts, width, similarity).checkpoint()
    stars = _unlinked_stars(members, connected_components(links))
    links = links.unionByName(_confirmed(stars, first, texts, width, similarity)).checkpoint()
    families = _families(members, connected_components(links)).checkpoint()
    links = links.unionByName(_family_links(families, first, texts, width, similarity)).checkpoint()
    roots = connected_components(links).withColumnsRenamed({"node": "first", "root": "component"})
    classes = equal.join(roots, "first", "left").select("same", F.coalesce("component", "first").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles", "same").join(classes, "same", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _rooted(members: DataFrame, roots: DataFrame, name: str, root: str) -> DataFrame:
    held = roots.select(F.col("node").alias(name), F.col("root").alias(root))
    return members.join(held, name, "left").withColumn(root, F.coalesce(root, name))


def _unlinked_stars(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of a text and the smallest id of one of its bands, if in two components."""
    pairs = members.where("doc_id <> least").select("doc_id", "least").distinct()
    pairs = _rooted(_rooted(pairs, roots, "doc_id", "x"), roots, "least", "y").where("x <> y")
    return pairs.select(F.col("least").alias("a"), F.col("doc_id").alias("b"))


def _families(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``family``, ``doc_id``, ``root`` and ``outside`` of texts that share a band but no component.

    A family is all texts that share bands with one component; those outside
    of it must be compared with all of its texts.
    """
    rooted = _rooted(_rooted(members, roots, "doc_id", "root"), roots, "least", "family")
    rows = rooted.select("family", "doc_id", "root", (F.col("root") != F.col("family")).alias("outside")).distinct()
    return rows.join(rows.where("outside").select("family").distinct(), "family")


def _in_blocks(rows: DataFrame, schema: str, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """``compare`` over every block of outside texts beside every block of all texts of a family.

    A block holds about BLOCK texts, however large its family is; ``first``
    tells the two sides apart.
    """
    sizes = rows.groupBy("family").agg(
        F.ceil(F.count_if("outside") / BLOCK).alias("__m"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("__n")
    )
    sized = rows.join(sizes, "family")
    place = F.xxhash64("doc_id")
    sides = []
    for first, own, other in ((True, "__m", "__n"), (False, "__n", "__m")):
        held = sized.where("outside") if first else sized
        blocks = [F.pmod(place, own).alias("__own"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("__other")]
        held = held.select(*rows.columns, F.lit(first).alias("first"), *blocks)
        sides.append(held.withColumnsRenamed({"__own": "i", "__other": "j"} if first else {"__own": "j", "__other": "i"}))
    return sides[0].unionByName(sides[1]).groupBy("family", "i", "j").applyInArrow(compare, schema)


def _sides(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    first = table["first"]
    return table.filter(first), table.filter(pc.invert(first))


def _apart(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Which pairs of rows lie in two components."""
    return a["root"].to_numpy()[:, None] != b["root"].to_numpy()[None, :]


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``a`` shares with each of ``b``."""
    out = np.zeros((len(a), len(b)), np.float32)
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    held = []
    for sets in (a, b):
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(both, values), max(0, len(both) - 1))
        known = both[at] == values if len(both) else np.zeros(len(values), bool)
        order = np.argsort(at[known], kind="stable")
        held.append((at[known][order], owner[known][order], len(sets)))
    for start in range(0, len(both), 4096):
        parts = []
        for at, owner, n in held:
            low, high = np.searchsorted(at, [start, start + 4096])
            part = np.zeros((n, 4096), np.float32)
            part[owner[low:high], at[low:high] - start] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out


def _family_links(families: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links between components of one family, enough of them to connect what is similar.

    Sketches first tell which texts may have a partner at all; only these
    are compared in full.  No pairs leave a block but links that connect.
    """
    sure = REGISTERS * similarity - 5 * (REGISTERS * similarity * (1 - similarity)) ** 0.5
    ids = families.schema["doc_id"].dataType.simpleString()

    def promising(table: pa.Table) -> pa.Table:
        a, b = _sides(table)
        x, y = (np.frombuffer(b"".join(t["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS) for t in (a, b))
        near = np.array([(row == y).sum(axis=1) >= sure for row in x]).reshape(len(x), len(y)) & _apart(a, b)
        both = pa.concat_tables([a.filter(pa.array(near.any(axis=1))), b.filter(pa.array(near.any(axis=0)))])
        return both.select(["family", "doc_id", "root", "outside"])

    def linked(table: pa.Table) -> pa.Table:
        a, b = _sides(table)
        sets = [[shingles(x, width) for x in utf8(t["text"].combine_chunks())] for t in (a, b)]
        links: list[tuple] = []
        if a.num_rows and b.num_rows:
            common = _common(*sets)
            total = np.array([len(x) for x in sets[0]])[:, None] + np.array([len(x) for x in sets[1]])[None, :] - common
            near = (100 * common >= round(100 * similarity) * total) & _apart(a, b)
            names = [t["doc_id"].to_pylist() for t in (a, b)]
            parent = {r: r for t in (a, b) for r in t["root"].to_pylist()}
            roots = [t["root"].to_pylist() for t in (a, b)]
            for i, j in zip(*(k.tolist() for k in near.nonzero()), strict=True):
                p, q = roots[0][i], roots[1][j]
                while parent[p] != p:
                    parent[p] = p = parent[parent[p]]
                while parent[q] != q:
                    parent[q] = q = parent[parent[q]]
                if p != q:
                    parent[p] = q
                    links.append((names[0][i], names[1][j]))
        kind = table.schema.field("doc_id").type
        return pa.table({"a": pa.array([p for p, _ in links], kind), "b": pa.array([q for _, q in links], kind)})

    held = families.join(sketches.select("doc_id", "sketch"), "doc_id")
    near = _in_blocks(held, f"family {ids}, doc_id {ids}, root {ids}, outside boolean", promising).distinct().checkpoint()
    return _in_blocks(near.join(texts, "doc_id"), f"a {ids}, b {ids}", linked)
