"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Tokens of either that overlap belong
together: sorted by start, a new group begins where a start reaches the
furthest end so far.  Every overlapping pair of tokens is a link, and how
often two ids are linked in the whole corpus tells how far to trust it.

Texts are cut into words first, at spaces and line breaks where no token of
either tokenizer can lie across; each distinct word of a block of texts is
encoded and aligned once.  A block is one row of a stored table, so the
counts of all pairs of ids come back to a block by a join, not a broadcast.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from evenkeel.session import job_dir

#: Text, in characters, that one block holds before the next begins; a text is never divided.
BLOCK_CHARS = 2_000_000
#: Distinct words of a block that are aligned at once.
WORDS_AT_ONCE = 20_000
#: Aligned texts that are handed back at once.
ROWS_AT_ONCE = 200
#: A word: a space or line break after another character, and what follows up to the next such.
_WORD = re.compile(r"[ \n](?:[^ \n]+|(?<=\s)[ \n])*")
_SPACE = "▁"
#: Characters that are encoded at once by ranks, at most.
LONG_TEXT = 4000
#: How byte-level vocabularies divide a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerPair:
    """A byte-level BPE (``a``, tokenizers JSON) and a SentencePiece model (``b``).

    Made from the files' contents, so that tasks need no copy of the files.
    """

    def __init__(self, a: str, b: bytes) -> None:
        self._json = a
        self.fast_a, self.a_bytes = _fast_encoding(a)
        self.b = SentencePieceProcessor(model_proto=b)
        self.b_bytes = []
        for i in range(self.b.vocab_size()):
            piece = self.b.id_to_piece(i)
            self.b_bytes.append(bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode())
        self.a_size, self.b_size = (np.array([len(t) for t in held]) for held in (self.a_bytes, self.b_bytes))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        #: Whether no piece goes on across the start of a word.
        self.by_word = not any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in pieces)

    @cached_property
    def a(self) -> Tokenizer:
        """The first tokenizer by its own library: slower and larger, but sound on words of any length."""
        held = Tokenizer.from_str(self._json)
        held.encode_special_tokens = True
        return held

    def words(self, text: str) -> list[str]:
        """The parts of a space and ``text`` that can be encoded apart."""
        return _WORD.findall(" " + text) if self.by_word else [" " + text]

    def _ids(self, text: str) -> tuple[list[int], list[int]] | None:
        """The ids of ``text``, which begins a word, by either tokenizer; None where their bytes are not the text's."""
        if len(text) > LONG_TEXT:
            a = self.a.encode(text, add_special_tokens=False).ids
        else:
            a = self.fast_a.encode_ordinary(text)
        if self.by_word:
            # The model puts a space before what it encodes.  A line break keeps it, and itself, apart from the word.
            b = self.b.encode("\n" + text)[2:]
        else:
            b = self.b.encode(text[1:])
        raw = text.encode()
        same = b"".join([self.a_bytes[t] for t in a]) == raw == b"".join([self.b_bytes[t] for t in b])
        return (a, b) if same else None

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer, the ids of all words and how many each word has: none where bytes would change."""
        ids: tuple[list[int], list[int]] = ([], [])
        size = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        at = 0
        while at < len(words):
            # Words that end in white space, as the last of a text may, would run on into the next.
            end = at + 1
            while end < len(words) and len(words[end - 1]) + len(words[end]) < 100 and end - at < 40 and not words[end - 1][-1].isspace():
                end += 1
            found = self._ids("".join(words[at:end]))
            if found is None and end > at + 1:
                end = at + 1
                found = self._ids(words[at])
            if found is None:
                size[at] = 0
            else:
                ids[0].extend(found[0])
                ids[1].extend(found[1])
            at = end
        out = []
        for held, sizes in zip(ids, (self.a_size, self.b_size), strict=True):
            flat = np.array(held, np.int64)
            # Every word ends where a token ends.
            before = np.searchsorted(np.cumsum(sizes[flat]), np.cumsum(size), "right")
            out.append((flat, np.diff(before, prepend=0)))
        return out


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for themselves."""
    own = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def _fast_encoding(tokenizer: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The same byte-level BPE by ranks, and the bytes of its ids.

    It is several times as fast, but fails on very long runs of white space.
    """
    model, letters = json.loads(tokenizer), _byte_letters()
    vocabulary = model["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    merged = [vocabulary["".join(m)] for m in pairs]
    if model["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("the first tokenizer must be a byte-level BPE whose ids follow its merges")
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    held = [b""] * (1 + max(vocabulary.values()))
    for token, i in ranks.items():
        held[i] = token
    return tiktoken.Encoding("by ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), held


def coalesce(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> np.ndarray:
    """The group, from 0, of every token; ``side`` tells the tokenizers apart."""
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(start), np.int64)
    group[order[1:]] = np.cumsum(start[order][1:] >= reach[:-1])
    return group


def overlaps(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of all pairs that share a byte; both lie in order without gaps."""
    first = np.searchsorted(b_end, a_start, "right")
    n = np.searchsorted(b_start, a_end, "left") - first
    of_a = np.repeat(np.arange(len(n)), n)
    return of_a, np.arange(len(of_a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)


def align_words(pair: TokenizerPair, words: list[str]) -> dict[str, np.ndarray | list]:
    """Per word: sizes ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the text of its ``groups``; of all: ``links``.

    The groups of a word read ``a1,a2|b1;a3|b2,b3;``.  ``links`` are codes
    of id pairs, word after word.
    """
    ids, counts = zip(*pair.encode(words), strict=True)
    ends = [np.cumsum(size[i]) for size, i in zip((pair.a_size, pair.b_size), ids, strict=True)]
    starts = [e - size[i] for e, size, i in zip(ends, (pair.a_size, pair.b_size), ids, strict=True)]
    owner = [np.repeat(np.arange(len(words)), n) for n in counts]
    side = np.repeat([0, 1], [len(i) for i in ids])
    start = np.concatenate(starts)
    group = coalesce(start, np.concatenate(ends), side)
    order = np.lexsort((start, side, group))
    changes = np.append(np.diff(group[order] * 2 + side[order]) != 0, True)[: len(order)]
    mark = np.where(changes, np.where(side[order] == 0, 1, 2), 0).tolist()
    parts = [f"{i}{',|;'[m]}" for i, m in zip(np.concatenate(ids)[order].tolist(), mark, strict=True)]
    at = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
    of_a, of_b = overlaps(starts[0], ends[0], starts[1], ends[1])
    n_groups = np.bincount(np.concatenate(owner)[order][changes & (side[order] == 1)], minlength=len(words))
    return {
        "n_a": counts[0],
        "n_b": counts[1],
        "n_groups": n_groups,
        "n_links": np.bincount(owner[0][of_a], minlength=len(words)),
        "groups": ["".join(parts[i:j]) for i, j in zip(at, at[1:], strict=False)],
        "links": ids[0][of_a] * len(pair.b_size) + ids[1][of_b],
    }


def _aligned(pair: TokenizerPair, words: list[str]) -> dict[str, np.ndarray | list]:
    """:func:`align_words` a part at a time, which bounds the memory it takes."""
    parts = [align_words(pair, words[i : i + WORDS_AT_ONCE]) for i in range(0, max(1, len(words)), WORDS_AT_ONCE)]
    out: dict[str, np.ndarray | list] = {c: np.concatenate([p[c] for p in parts]) for c in parts[0] if c != "groups"}
    return out | {"groups": list(chain.from_iterable(p["groups"] for p in parts))}


def _lists(values: np.ndarray, counts: np.ndarray | list) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def _one(values: pa.Array) -> pa.Array:
    """A column of one row that holds all of ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block(pair: TokenizerPair, ids: list[pa.Array], texts: list[str]) -> pa.RecordBatch:
    """One row: the texts as numbers of words, the distinct words, and the pairs of ids linked in them."""
    number: dict[str, int] = {}
    held = [[number.setdefault(w, len(number)) for w in pair.words(t)] if t else [] for t in texts]
    found = _aligned(pair, list(number))
    n_words = np.fromiter(map(len, held), np.int64, len(held))
    words = np.fromiter(chain.from_iterable(held), np.int32, n_words.sum())
    # A text with a word that the tokenizers do not give back has no tokens.
    lost = np.bincount(np.repeat(np.arange(len(held)), n_words)[found["n_a"][words] == 0], minlength=len(held)) > 0
    words, n_words = words[~np.repeat(lost, n_words)], np.where(lost, 0, n_words)
    times = np.bincount(words, minlength=len(number))
    pairs, link = np.unique(found["links"], return_inverse=True)
    seen = np.bincount(link, np.repeat(times, found["n_links"]), minlength=len(pairs)).astype(np.int64)
    columns = {
        "ids": _one(pa.concat_arrays(ids)),
        "words": _one(_lists(_small(words), n_words)),
        **{c: _one(pa.array(_small(found[c]))) for c in ("n_a", "n_b", "n_groups", "n_links")},
        "groups": _one(pa.array(found["groups"], pa.string())),
        "links": _one(pa.array(_small(link))),
    }
    block = {"block": pa.array([uuid.uuid4().int >> 65]), "pairs": _one(pa.array(pairs)), "seen": _one(pa.array(seen))}
    return pa.RecordBatch.from_pydict(block | {"packed": pa.array([_packed(pa.RecordBatch.from_pydict(columns))], pa.binary())})


def _small(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _packed(batch: pa.RecordBatch) -> bytes:
    """A batch as one compressed value: Spark would unpack all blocks of a file at once from plain columns."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _blocks(make: Callable[[], TokenizerPair]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, ids, texts, size = make(), [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                ids.append(batch.column(0).slice(i, 1))
                size += len(texts[-1])
                if size >= BLOCK_CHARS:
                    yield _block(pair, ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield _block(pair, ids, texts)

    return pack


def _texts_of_block(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """One block with the corpus-wide counts ``n`` and ``best`` of its pairs back to one row per text."""
    held = pa.ipc.open_stream(blocks.column("packed")[0].as_buffer()).read_next_batch()
    row = {c: held.column(c)[0].values for c in held.schema.names}
    n, link = row["n_links"].to_numpy(), row["links"].to_numpy()
    # Links are numbers of the block's pairs in their order.
    order = np.argsort(totals.column("pairs").to_numpy())
    # Sums over each word's links, then over each text's words.
    at = np.repeat(np.arange(len(n)), n)
    per_word = {c: row[c].to_numpy() for c in ("n_a", "n_b", "n_groups", "n_links")}
    for name, column in (("n_best", "best"), ("count_sum", "n")):
        per_word[name] = _sums(totals.column(column).to_numpy()[order][link], at, len(n))
    words = row["words"].flatten().to_numpy()
    edges = row["words"].offsets.to_numpy() - row["words"].offsets[0].as_py()
    sums = {c: np.diff(np.concatenate([[0], np.cumsum(v[words], dtype=np.int64)])[edges]) for c, v in per_word.items()}
    groups = row["groups"].to_pylist()
    texts = ["".join([groups[w] for w in words[s:e].tolist()])[:-1] for s, e in zip(edges, edges[1:], strict=False)]
    found = pa.RecordBatch.from_pydict({"doc_id": row["ids"], "groups": pa.array(texts, pa.string()), **sums})
    return pa.Table.from_batches([found.slice(i, ROWS_AT_ONCE) for i in range(0, len(texts), ROWS_AT_ONCE)])


def _sums(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of whole numbers by place."""
    out = np.zeros(n, np.int64)
    np.add.at(out, at, values)
    return out


def align_tokens(docs: DataFrame, a_file: str | Path, b_file: str | Path) -> DataFrame:
    """How two tokenizers' tokens of each text of ``docs`` (``doc_id``, ``text``) correspond.

    ``a_file`` is a byte-level BPE in the JSON of the tokenizers library,
    ``b_file`` a SentencePiece model; both encode a space and the text,
    special tokens' strings included as plain text.  Returns for every row:

    * ``groups``, such as ``a1,a2|b1;a3|b2,b3``: ids of either tokenizer
      between places where tokens of both end;
    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups, and pairs
      of tokens that share a byte;
    * ``count_sum``: how often the ids of each link are linked in all texts,
      added up; ``n_best``: links whose first id is the one most often
      linked with the second, ties included.

    Null and empty texts, and texts that a tokenizer does not give back
    byte by byte, have no tokens.  Rows may repeat or lack an id; other
    columns are ignored.
    """
    a, b = Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = "block long, pairs array<long>, seen array<long>, packed binary"
    spark = docs.sparkSession
    stored = job_dir(spark, f"token-blocks-{uuid.uuid4().hex}")
    packed = docs.select("doc_id", "text").mapInArrow(_blocks(lambda: TokenizerPair(a, b)), schema)
    packed.write.parquet(stored)
    blocks = spark.read.schema(schema).parquet(stored)

    held = blocks.select("block", F.explode(F.arrays_zip("pairs", "seen")).alias("p")).select("block", "p.*")
    counts = held.groupBy("pairs").agg(F.sum("seen").alias("n"))
    n_b = TokenizerPair(a, b).b.vocab_size()
    counts = counts.withColumn("b", F.col("pairs") % n_b).checkpoint()
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    totals = counts.join(most, "b").select("pairs", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    # A block holds a pair once, so no pair is more frequent here than there are blocks.
    back = held.select(F.col("block").alias("of"), "pairs").join(totals, "pairs")
    result = f"doc_id {kind}, groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    # Blocks go to Python one by one: many at once would fill the memory of a task.
    return blocks.select("block", "packed").groupBy("block").cogroup(back.groupBy("of")).applyInArrow(_texts_of_block, result)
