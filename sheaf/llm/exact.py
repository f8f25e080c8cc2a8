"""Exact duplicate removal against a history of known texts.

A text's digest is the SHA-256 of its text with runs of white space as one
space.  The history keeps each distinct digest once, in shards by the digest's
first bits.  A shard is a minimal perfect hash: bit arrays map its n digests to
the slots 0..n-1 without gaps, and each slot holds the full digest, the id of
the document that stays, and how many documents had the text.  A lookup compares
the full digest, so a new text never passes for an old one.
"""

from __future__ import annotations

import math


import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.storage import stored

SHARD_DIGESTS = 1 << 16
LOOKUPS = 1 << 17
NO_ID = np.iinfo(np.int64).min
BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text) -> F.Column:
    """SHA-256 (bytes) of the text with white space normalised; null is the empty text."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), 256))


class PerfectHash:
    """Minimal perfect hash over distinct 32-byte digests given as rows of four uint64.

    Each level has a bit for every place that exactly one of the remaining
    digests falls on; the others go on to the next level.  The slot is the
    number of set bits before a digest's own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) - bits for bits in levels]
        sizes = [int(bits.sum()) for bits in levels]
        self.before = np.cumsum([0, *sizes])

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        levels, left = [], digests
        while len(left):
            size = 2 * len(left) + 1
            places = cls._places(left, len(levels), size)
            once = np.bincount(places, minlength=size) == 1
            levels.append(once)
            left = left[~once[places]]
        return cls(levels)

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        rng = np.random.default_rng(level)
        h = (digests * rng.integers(1, 1 << 63, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        h ^= h >> np.uint64(31)
        h *= np.uint64(0x9E3779B97F4A7C15)
        return ((h >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; any slot, or -1, for digests that are not in the set."""
        out, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, bits in enumerate(self.levels):
            places = self._places(digests[left], level, len(bits))
            here = bits[places]
            out[left[here]] = self.before[level] + self.ranks[level][places[here]]
            left = left[~here]
        return out


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64).reshape(-1, 4)


def _shard(digest, shards: int):
    return F.shiftright(F.conv(F.hex(F.substring(digest, 1, 4)), 16, 10).cast("long") * shards, 32)


def build_history(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The history of ``docs``: a row per shard with its hash levels and slots.

    Of equal texts the smallest id stays (a null id only if there is no other).
    An empty table gives an empty history.
    """
    return index_digests(docs.select(F.col(id_column).cast("long").alias("doc_id"),
                                     text_digest(F.col(text_column)).alias("digest")))


def index_digests(rows: DataFrame) -> DataFrame:
    distinct = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("seen")),
                      "distinct-digests")
    shards = max(1, math.ceil(distinct.count() / SHARD_DIGESTS))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        words = _words(pdf["digest"])
        table = PerfectHash.build(words)
        order = np.argsort(table.slots(words))
        return pd.DataFrame({
            "shard": [pdf["shard"].iloc[0]], "shards": [shards],
            "levels": [[np.packbits(bits).tobytes() for bits in table.levels]],
            "sizes": [[len(bits) for bits in table.levels]],
            "digests": [words[order].astype(">u8").tobytes()],
            "keep_ids": [pdf["keep_id"].astype("Int64").fillna(NO_ID).to_numpy("int64")[order].tobytes()],
            "seen": [pdf["seen"].to_numpy("int64")[order].tobytes()]})

    return stored(distinct.withColumn("shard", _shard(F.col("digest"), shards)).groupBy("shard").applyInPandas(
        build, "shard long, shards int, levels array<binary>, sizes array<int>, digests binary, "
               "keep_ids binary, seen binary"), "history")


def look_up(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` (doc_id, digest) with ``keep_id`` and ``seen`` of the history, null for new texts.

    Lookups travel in blocks of bounded size to their shard, so a text that a
    third of all rows share is spread over many blocks.
    """
    head = history.select("shards").limit(1).collect()
    if not head:
        return rows.select("doc_id", "digest", F.lit(None).cast("long").alias("keep_id"),
                           F.lit(None).cast("long").alias("seen"))
    shards = head[0][0]

    def probe(key, lookups: pd.DataFrame, slots: pd.DataFrame) -> pd.DataFrame:
        out = lookups[["doc_id", "digest"]].astype({"doc_id": "Int64"})
        out["keep_id"] = pd.array([None] * len(out), "Int64")
        out["seen"] = pd.array([None] * len(out), "Int64")
        if len(out) and len(slots):
            row = slots.iloc[0]
            table = PerfectHash([np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                                 for bits, size in zip(row["levels"], row["sizes"])])
            held = np.frombuffer(row["digests"], ">u8").astype(np.uint64).reshape(-1, 4)
            words = _words(out["digest"])
            slot = table.slots(words)
            known = (slot >= 0) & (held[slot] == words).all(axis=1)
            at = slot[known]
            out.loc[known, "keep_id"] = np.frombuffer(row["keep_ids"], np.int64)[at]
            out.loc[known, "seen"] = np.frombuffer(row["seen"], np.int64)[at]
            out["keep_id"] = out["keep_id"].mask(out["keep_id"] == NO_ID)
        return out

    placed = rows.withColumn("shard", _shard(F.col("digest"), shards))
    sizes = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / F.lit(LOOKUPS)).alias("blocks"))
    wide = history.join(sizes, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = placed.join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    return dealt.groupBy("shard", "block").cogroup(wide.drop("blocks").groupBy("shard", "block")).applyInPandas(
        probe, "doc_id long, digest binary, keep_id long, seen long")


def deduplicate(docs: DataFrame, history: DataFrame | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Decide for every row whether it stays: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    With a ``history`` of earlier documents, texts that it holds go, whatever
    their id, and new texts are grouped among themselves.  Without one, the
    documents make their own history and the smallest id of equal texts stays.
    Null texts equal empty ones; repeated ids are told apart by nothing, so
    repeated rows stay or go together.
    """
    rows = stored(docs.select(F.col(id_column).cast("long").alias("doc_id"),
                              text_digest(F.col(text_column)).alias("digest")), "digests")
    own = history is None
    found = stored(look_up(rows, index_digests(rows) if own else history), "lookups")
    if own:
        return found.select("doc_id", "digest", "keep_id", F.col("seen").alias("group_size"),
                            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    old = found.where("seen is not null").select(
        "doc_id", "digest", "keep_id", F.col("seen").alias("group_size"), F.lit(False).alias("kept"))
    new = found.where("seen is null").select("doc_id", "digest")
    groups = new.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return old.unionByName(new.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))
