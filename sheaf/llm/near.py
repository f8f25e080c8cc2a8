"""Near-duplicate documents by an inverted join over signature coordinates.

1. Every text becomes its set of word shingles and a MinHash signature.  Texts
   with the same set form a class, and one text stands for each class.
2. Each class is posted under its coordinate-value pairs.  Two sets that share
   80 % of their shingles agree in at least ``MATCHES`` of ``COORDINATES``
   coordinates, but for a chance of about one in a million.  So a class may leave
   out its ``MATCHES - 1`` most frequent values and still meets every partner
   under one of the others: values that a third of all documents share are never
   joined on.
3. Lists with the same members are merged, since they hold the same pairs.  Long
   lists are cut into blocks, and the blocks are compared two by two.
4. Within a list, full shingle sets are compared by counting common shingles, and
   a spanning set of the confirmed links is kept.  Components follow from those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.components import connected_components
from sheaf.llm.pieces import text_column as strings
from sheaf.llm.pieces import windows
from sheaf.llm.shingles import distinct, shingles, signatures
from sheaf.llm.storage import stored

COORDINATES, MATCHES = 32, 14
BLOCK = 512
COLUMNS = 4096
SLOTS = 1 << 20


def set_hash(hashes: np.ndarray) -> int:
    """64-bit hash of a set of shingle hashes."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(33)
    return int(np.int64(np.add.reduce(mixed * mixed + mixed, dtype=np.uint64).astype(np.int64)))


def describe(docs: DataFrame, words: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``content`` (hash of the shingle set) and ``signature`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column(2))
            for first, last in windows(texts):
                hashes, counts = shingles(texts.slice(first, last - first), words)
                sets = distinct(hashes, counts)
                marks = np.zeros((len(sets), COORDINATES), np.uint32)
                if len(hashes):
                    marks[counts > 0] = signatures(hashes, counts, COORDINATES)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                    pa.FixedSizeListArray.from_arrays(pa.array(marks.ravel().astype(np.int64)), COORDINATES).cast(
                        pa.list_(pa.int64()))], ["doc_id", "text_key", "n_shingles", "content", "signature"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, content long, signature array<long>")


def candidate_lists(classes: DataFrame) -> DataFrame:
    """Posting lists in which every pair of similar classes meets: ``text_key``, ``content``, ``list``, ``size``."""
    postings = classes.select("text_key", "content", F.posexplode("signature").alias("at", "value")).select(
        "text_key", "content", F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("value")).alias("value"))
    postings = stored(postings, "postings")
    shared = postings.groupBy("value").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    ranked = postings.join(shared, "value").groupBy("text_key", "content").agg(
        F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("values"))
    # Values that no other class has come first in the order, so only the most frequent are left out.
    rare = ranked.where(F.size("values") >= MATCHES).select("text_key", "content", F.explode(
        F.slice("values", F.lit(1), F.size("values") - (MATCHES - 1))).alias("posting"))
    rare = stored(rare.select("text_key", "content", F.col("posting.value").alias("value")), "rare-postings")
    lists = rare.groupBy("value").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.shiftright(F.xxhash64("content"), 24)).alias("one"),
        F.sum(F.shiftright(F.xxhash64("content", F.lit(1)), 24)).alias("two")).where("size > 1")
    lists = lists.groupBy("size", "one", "two").agg(F.min("value").alias("value")).select("value", "size")
    return rare.join(lists, "value").select("text_key", "content", F.col("value").alias("list"), "size")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set on the left shares with each on the right."""
    flat = np.concatenate([*left, *right])
    _, columns, uses = np.unique(flat, return_inverse=True, return_counts=True)
    frequent = np.cumsum(uses > 1) - 1
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    rows, columns = rows[uses[columns] > 1], frequent[columns[uses[columns] > 1]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        a, b = np.searchsorted(columns, [first, first + COLUMNS])
        held = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        total += held[:len(left)] @ held[len(left):].T
    return total


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that span the confirmed pairs: all pairs of one block, or those between two blocks."""
    within = len(np.unique(side)) < 2
    left = np.arange(len(ids)) if within else np.flatnonzero(side == side.min())
    right = left if within else np.flatnonzero(side != side.min())
    common = common_shingles([sets[k] for k in left], [sets[k] for k in right])
    sizes = np.array([len(s) for s in sets], np.float64)
    alike = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
    parent = np.arange(len(ids))
    while True:
        new = parent.copy()
        reach = np.where(alike, parent[right][None, :], len(ids)).min(axis=1)
        np.minimum.at(new, left, reach)
        back = np.where(alike, new[left][:, None], len(ids)).min(axis=0)
        np.minimum.at(new, right, back)
        new = new[new]
        if (new == parent).all():
            break
        parent = new
    return [(int(ids[k]), int(ids[p])) for k, p in enumerate(parent) if ids[k] != ids[p]]


def links_in_lists(docs: DataFrame, lists: DataFrame, words: int, percent: int, text_column: str) -> DataFrame:
    """Confirmed links (``a``, ``b``) among the classes of each list, from the full text that stands for each."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("content"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(
        F.col("list").alias("list"), F.least(own, k).alias("i"), F.greatest(own, k).alias("j"), own.alias("own")))
    wanted = lists.withColumn("meets", F.explode(meets)).groupBy("text_key", "content").agg(
        F.collect_list("meets").alias("meets"))
    texts = docs.select(F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")).where("text is not null")
    wanted = stored(wanted, "members")
    # Most texts are in no list.  A broadcast of at most SLOTS hash values keeps them out of the shuffle.
    slot = F.pmod(F.col("text_key"), F.lit(SLOTS))
    used = F.broadcast(wanted.select(slot.alias("slot")).distinct())
    texts = texts.withColumn("slot", slot).join(used, "slot", "left_semi")
    # Copies shrink to one text per task before they travel.
    texts = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    members = wanted.join(texts, "text_key").select("content", "meets", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = strings(batch.column(2))
            for first, last in windows(texts):
                part = batch.slice(first, last - first)
                found = distinct(*shingles(texts.slice(first, last - first), words))
                rows = [(content, meets, own.tobytes()) for content, meets, own in zip(
                    part.column(0).to_pylist(), part.column(1).to_pylist(), found)]
                out = [(m["list"], m["i"], m["j"], m["own"], content, data) for content, meets, data in rows for m in meets]
                for at in range(0, len(out), 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out[at:at + 1000]), SET_TYPES)], SET_COLUMNS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = confirmed_links(group["content"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]],
                                group["own"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return members.mapInArrow(sets, "list long, i int, j int, own int, content long, shingles binary").groupBy(
        "list", "i", "j").applyInPandas(compare, "a long, b long")


SET_COLUMNS = ["list", "i", "j", "own", "content", "shingles"]
SET_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two texts are linked when they share at least ``percent`` % of all their
    distinct ``words``-word shingles; a text of fewer words is one shingle.
    ``component_id`` is the smallest id reachable over links, and that document
    is kept.  Null texts, and texts without words, have no shingles and no links.
    Rows that repeat an id are grouped each by its own text.  Rows without an id
    are grouped like others, but are never the one that a group keeps unless all
    of its rows lack an id; then ``component_id`` is null.
    """
    described = stored(describe(docs, words, id_column, text_column), "signatures")
    classes = stored(described.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("signature").alias("signature")), "classes")
    components = connected_components(links_in_lists(docs, candidate_lists(classes), words, percent, text_column))
    linked = stored(components.withColumnRenamed("id", "content").join(classes.select("content", "doc_id"), "content"), "linked")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_class = classes.select("content", "doc_id").join(
        linked.join(smallest, "component").select("content", "component_id"), "content", "left").select(
        "content", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = described.select("doc_id", "n_shingles", "content").join(stored(of_class, "class-components"), "content", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
