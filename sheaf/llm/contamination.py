"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

Every benchmark item is cut into windows of ``window`` consecutive words (an item of
fewer words is one window).  A document holds a window only if it holds every
shingle of it, so one shingle is a sufficient join prefix.

1. The documents are counted over for the benchmark's shingles, and each window
   is filed under the one that is rarest in them.
2. Documents are joined with the windows on that shingle.
3. A match gives the place where the window would begin.  Places before the
   document's first word, or too close to its end, are left out.
4. The words themselves are compared over the whole window, so hashes never decide.

The benchmark travels to the documents in blocks of bounded size; no document is
shuffled, and a passage that every document shares costs no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.pieces import span_hashes, text_column as strings, windows as runs_of_rows
from sheaf.llm.storage import stored

WINDOW, SHINGLE = 10, 3
BLOCK_BYTES = 1 << 24
SLOT_BITS = 20
# Digits, letters A to Z in lower case, and all bytes of non-ASCII characters; anything else parts words.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))
FOUND = "doc_id long, text string, n_words long, spans array<struct<first: long, words: long>>, items array<string>"


class Words:
    """The words of some texts, laid end to end with one space between."""

    def __init__(self, texts: list[bytes]):
        split = [t.translate(WORD_BYTES).split() for t in texts]
        self.counts = np.fromiter(map(len, split), np.int64, len(split))
        self.edges = np.append(0, np.cumsum(self.counts))
        self.bytes = b" ".join([b" ".join(s) for s in split if s])
        self.data = np.frombuffer(self.bytes, np.uint8)
        spaces = np.flatnonzero(self.data == 32)
        self.starts = np.append(0, spaces + 1) if len(self.data) else np.zeros(0, np.int64)
        self.ends = np.append(spaces, len(self.data)) if len(self.data) else np.zeros(0, np.int64)

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on, also across texts."""
        last = len(self.starts) - size + 1
        return span_hashes(self.data, self.starts[:last], self.ends[size - 1:]) if last > 0 else np.zeros(0, np.uint64)

    def passage(self, first: int, words: int) -> bytes:
        return self.bytes[self.starts[first]:self.ends[first + words - 1]]


class Passages:
    """The distinct windows of some benchmark items, and the shingles in them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = Words([(text or "").encode() for _, text in items])
        self.names = [name for name, _ in items]
        known: dict[bytes, int] = {}
        self.items: list[set[int]] = []
        places = []
        for item, (first, count) in enumerate(zip(words.edges[:-1].tolist(), words.counts.tolist())):
            length = min(window, count)
            for at in range(first, first + count - length + 1) if count else ():
                passage = words.passage(at, length)
                if passage not in known:
                    known[passage] = len(known)
                    self.items.append(set())
                    places.append((at, length))
                self.items[known[passage]].add(item)
        self.texts = list(known)
        self.at, self.lengths = np.array(places, np.int64).reshape(-1, 2).T
        self.sizes = np.minimum(self.lengths, SHINGLE)
        hashes = {k: words.shingles(k) for k in np.unique(self.sizes).tolist()}
        # Row by row, the shingles of each window: (window, place in it, hash).
        steps = self.lengths - self.sizes + 1
        self.owner = np.repeat(np.arange(len(steps)), steps)
        self.offset = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
        self.hashes = np.zeros(len(self.owner), np.uint64)
        for k, of_size in hashes.items():
            rows = self.sizes[self.owner] == k
            self.hashes[rows] = of_size[(self.at[self.owner] + self.offset)[rows]]
        self.keys = {k: np.unique(self.hashes[self.sizes[self.owner] == k]) for k in hashes}

    def prefixes(self, uses: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each shingle size, sorted hashes with their window and place in it: the rarest shingle of each window."""
        rarity = np.zeros(len(self.owner), np.int64)
        for k, keys in self.keys.items():
            rows = self.sizes[self.owner] == k
            rarity[rows] = uses[k][np.searchsorted(keys, self.hashes[rows])]
        order = np.lexsort((self.offset, rarity, self.owner))
        rarest = order[np.append(True, self.owner[order][1:] != self.owner[order][:-1])] if len(order) else order
        out = {}
        for k in self.keys:
            rows = rarest[self.sizes[self.owner[rarest]] == k]
            rows = rows[np.argsort(self.hashes[rows], kind="stable")]
            out[k] = self.hashes[rows], self.owner[rows], self.offset[rows]
        return out


class Lookup:
    """Finds which of many hashes are among a sorted few; a table of leading bits turns most away at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[keys >> np.uint64(64 - SLOT_BITS)] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that match, with the first key and the end of the keys equal to each."""
        at = np.flatnonzero(self.slots[hashes >> np.uint64(64 - SLOT_BITS)])
        first, end = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
        held = end > first
        return at[held], first[held], end[held]


def _texts(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    texts = strings(column)
    for first, last in runs_of_rows(texts):
        yield first, last, Words(texts.slice(first, last - first).cast(pa.large_binary()).to_pylist())


def shingle_uses(docs: DataFrame, passages: Passages, text: str) -> dict[int, np.ndarray]:
    """How often each shingle of the passages occurs in all documents."""
    keys = passages.keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {k: Lookup(v) for k, v in keys.items()}
        uses = {k: np.zeros(len(v), np.int64) for k, v in keys.items()}
        for batch in batches:
            for _, _, words in _texts(batch.column(0)):
                for k, lookup in lookups.items():
                    uses[k] += np.bincount(lookup.matches(words.shingles(k))[1], minlength=len(uses[k]))
        for k, counts in uses.items():
            rows = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), k, np.int32)), pa.array(rows), pa.array(counts[rows])],
                                             ["size", "key", "uses"])

    found = docs.select(F.col(text)).mapInArrow(run, "size int, key long, uses long").groupBy("size", "key").agg(
        F.sum("uses").alias("uses")).toPandas()
    out = {k: np.zeros(len(v), np.int64) for k, v in keys.items()}
    for k, rows in found.groupby("size"):
        out[k][rows["key"]] = rows["uses"]
    return out


def occurrences(words: Words, passages: Passages, prefixes: dict) -> tuple[np.ndarray, np.ndarray]:
    """(first word, passage) of every place where a passage stands in a text."""
    begins, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, (lookup, owner, offset) in prefixes.items():
        at, first, end = lookup.matches(words.shingles(k))
        counts = end - first
        rows = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        at, which = np.repeat(at, counts), owner[rows]
        begin, text = at - offset[rows], np.searchsorted(words.edges, at, "right") - 1
        fits = (begin >= words.edges[text]) & (begin + passages.lengths[which] <= words.edges[text + 1])
        begins.append(begin[fits])
        found.append(which[fits])
    begin, which = np.concatenate(begins), np.concatenate(found)
    same = [words.passage(b, n) == passages.texts[w]
            for b, n, w in zip(begin.tolist(), passages.lengths[which].tolist(), which.tolist())]
    same = np.array(same, bool)
    return begin[same], which[same]


def _search(rows: DataFrame, passages: Passages, prefixes: dict) -> DataFrame:
    """Add the spans and items of one block of the benchmark to what earlier blocks gave each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {k: (Lookup(keys), owner, offset) for k, (keys, owner, offset) in prefixes.items()}
        for batch in batches:
            for first, last, words in _texts(batch.column(1)):
                part = batch.slice(first, last - first)
                begin, which = occurrences(words, passages, lookups)
                earlier, items = part.column(3).to_pylist(), [set(i or ()) for i in part.column(4).to_pylist()]
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + passages.lengths[which], -1)
                for row, spans in enumerate(earlier):
                    for span in spans or ():
                        depth[words.edges[row] + span["first"]] += 1
                        depth[words.edges[row] + span["first"] + span["words"]] -= 1
                text = np.searchsorted(words.edges, begin, "right") - 1
                for row, passage in np.unique(np.stack([text, which]), axis=1).T.tolist():
                    items[row].update(passages.names[i] for i in passages.items[passage])
                spans = _spans(np.cumsum(depth[:-1]) > 0, words.edges)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(words.counts), pa.array(spans, SPANS),
                     pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                    ["doc_id", "text", "n_words", "spans", "items"])

    return rows.mapInArrow(run, FOUND)


def _spans(hit: np.ndarray, edges: np.ndarray) -> list[list[dict]]:
    """Runs of hit words, text by text."""
    out: list[list[dict]] = [[] for _ in edges[1:]]
    before = np.append(False, hit[:-1])
    before[edges[:-1][edges[:-1] < len(hit)]] = False
    first = np.flatnonzero(hit & ~before)
    after = np.append(hit[1:], False)
    after[edges[1:][edges[1:] > 0] - 1] = False
    last = np.flatnonzero(hit & ~after)
    for text, a, b in zip((np.searchsorted(edges, first, "right") - 1).tolist(), first.tolist(), last.tolist()):
        out[text].append({"first": a - int(edges[text]), "words": b - a + 1})
    return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat benchmark items: ``doc_id``, ``n_words``, ``spans`` and ``items`` of every row.

    ``spans`` are runs of words (``first`` from 0, ``words``) that lie in an occurrence of ``window``
    consecutive words of an item; ``items`` has the ids of these items as text, in binary order.
    A benchmark above ``block_bytes`` is searched for block by block.  Null texts and texts without
    words have no spans, items without words occur nowhere, an item without an id is named by an
    empty text, repeated rows are searched each, and other columns are ignored.
    """
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                             F.col("text").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + F.octet_length("item") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.lit(None).cast("long").alias("n_words"),
                       F.lit(None).cast("array<struct<first: long, words: long>>").alias("spans"),
                       F.lit(None).cast("array<string>").alias("items"))
    for k in range(blocks):
        passages = Passages([(r["item"], r["text"]) for r in items.where(block == k).collect()], window)
        rows = _search(rows if k == 0 else stored(rows, "searched"), passages,
                       passages.prefixes(shingle_uses(docs, passages, text_column)))
    return rows.drop("text")
