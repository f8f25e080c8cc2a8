"""Nearest vectors by inner product with navigable small-world graphs.

Equal vectors count as one, which answers with the smallest of its ids: copies
would fill each other's neighbour lists and crowd out all else.  Distinct vectors
are dealt into shards.  Each shard builds a layered graph: every vector is in the
lowest layer, and each higher layer holds a sixteenth of the one below.
A layer is a flat array of neighbour positions.  A search enters at the top,
walks to the best vector of each layer, and explores the lowest one with a beam.
Whole blocks of queries walk at once, so a step is a few matrix operations.

Inner products do not obey the triangle inequality that such graphs rely on.
Vectors get one more component that brings them all to the same length; for a
query with a zero there, the nearest vector is then the one with the largest
inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.storage import stored

NEIGHBOURS = 24
LAYER_SHARE = 16
BEAM = 200
BUILD_BEAM = 64
SHARD_VECTORS = 10_000
QUERY_BLOCK = 512


class SmallWorldGraph:
    """A layered neighbour graph over the rows of ``vectors`` (float32)."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorldGraph:
        """Add vectors in growing batches: each finds its neighbours in the graph so far and in its batch."""
        lengths = (vectors.astype(np.float64) ** 2).sum(axis=1)
        lift = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))
        level = np.column_stack([vectors, lift]).astype(np.float32)
        count = len(level)
        order = np.random.default_rng(count).permutation(count)
        layers, size = [], count
        while True:
            members = order[:size]
            width = 2 * NEIGHBOURS if size == count else NEIGHBOURS
            layers.append((members, _layer(level[members], width)))
            if size <= 4 * NEIGHBOURS:
                break
            size = max(1, size // LAYER_SHARE)
        return cls(level, layers)

    def search(self, queries: np.ndarray, count: int, beam: int = BEAM) -> np.ndarray:
        """Positions of about the ``count`` best vectors for each query; -1 where there are fewer."""
        lifted = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int64)
        for members, near in reversed(self.layers[1:]):
            found = beam_search(self.vectors[members], near, lifted, entry, 8)
            # A layer's members come first in the order of the layer below.
            entry = found[:, :4]
        members, near = self.layers[0]
        found = beam_search(self.vectors[members], near, lifted, entry, max(beam, count))[:, :count]
        return np.where(found >= 0, members[found], -1)


def _layer(vectors: np.ndarray, width: int) -> np.ndarray:
    """Neighbour positions (-1: none) of each vector, built batch by batch."""
    count = len(vectors)
    near = np.full((count, width), -1, np.int32)
    done = 0
    while done < count:
        batch = np.arange(done, min(count, max(1024, 2 * done), done + 4096))
        options = _nearest_within(vectors, batch, 2 * width)
        if done:
            entries = np.zeros((len(batch), 1), np.int64)
            older = beam_search(vectors, near, vectors[batch], entries, BUILD_BEAM)
            options = np.concatenate([options, older], axis=1)
        near[batch] = _spread_out(vectors, batch, options, width // 2)
        _link_back(vectors, near, batch)
        done = int(batch[-1]) + 1
    return near


def _nearest_within(vectors: np.ndarray, batch: np.ndarray, count: int) -> np.ndarray:
    """The nearest of the same batch for each vector of the batch."""
    out = np.full((len(batch), count), -1, np.int64)
    keep = min(count, len(batch) - 1)
    if keep < 1:
        return out
    own = vectors[batch]
    for first in range(0, len(batch), 1024):
        scores = own[first:first + 1024] @ own.T
        scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
        out[first:first + 1024, :keep] = batch[np.argpartition(-scores, keep - 1, axis=1)[:, :keep]]
    return out


def _spread_out(vectors: np.ndarray, rows: np.ndarray, options: np.ndarray, keep: int) -> np.ndarray:
    """Choose neighbours in different directions: one that is nearer to a chosen neighbour than to
    the vector itself is only taken when places are left."""
    out = np.full((len(rows), 2 * keep), -1, np.int32)
    for first in range(0, len(rows), 512):
        part, own = options[first:first + 512], rows[first:first + 512]
        part = np.where(part == own[:, None], -1, part)
        part = np.sort(part, axis=1)
        part[:, 1:][part[:, 1:] == part[:, :-1]] = -1
        scores = np.einsum("rcd,rd->rc", vectors[part], vectors[own])
        scores[part < 0] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, :4 * keep]
        part, scores = np.take_along_axis(part, order, 1), np.take_along_axis(scores, order, 1)
        between = vectors[part] @ vectors[part].transpose(0, 2, 1)
        chosen = np.zeros(part.shape, bool)
        for k in range(part.shape[1]):
            covered = ((between[:, k] > scores[:, k, None]) & chosen).any(axis=1)
            chosen[:, k] = ~covered & (part[:, k] >= 0) & (chosen.sum(axis=1) < keep)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :keep]
        out[first:first + 512, :rank.shape[1]] = np.take_along_axis(part, rank, 1)
    return out


def _link_back(vectors: np.ndarray, near: np.ndarray, batch: np.ndarray) -> None:
    """Give each chosen neighbour a link back; a full list keeps its best spread."""
    source = np.repeat(batch, near.shape[1])
    target = near[batch].ravel().astype(np.int64)
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    rows, starts, counts = np.unique(target, return_index=True, return_counts=True)
    most = min(int(counts.max(initial=0)), 4 * near.shape[1])
    options = np.full((len(rows), most), -1, np.int64)
    place = np.arange(len(target)) - np.repeat(starts, counts)
    fits = place < most
    options[np.repeat(np.arange(len(rows)), counts)[fits], place[fits]] = source[fits]
    options = np.concatenate([near[rows], options], axis=1)
    width = near.shape[1]
    few = (options >= 0).sum(axis=1) <= width
    near[rows[few]] = -np.sort(-options[few], axis=1)[:, :width]
    near[rows[~few]] = _spread_out(vectors, rows[~few], options[~few], width)[:, :width]


def beam_search(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best positions found for each query, best first, -1 where fewer are reached."""
    out = np.full((len(queries), beam), -1, np.int64)
    for first in range(0, len(queries), QUERY_BLOCK):
        part = slice(first, first + QUERY_BLOCK)
        out[part] = _beam(vectors, near, queries[part], entry[part], beam)
    return out


def _beam(vectors, near, queries, entry, beam) -> np.ndarray:
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True
    best = np.full((count, beam), -1, np.int64)
    scores = np.full((count, beam), -np.inf, np.float32)
    opened = np.ones((count, beam), bool)
    width = min(entry.shape[1], beam)
    best[:, :width] = entry[:, :width]
    scores[:, :width] = np.einsum("rcd,rd->rc", vectors[entry[:, :width]], queries)
    scores[:, :width][entry[:, :width] < 0] = -np.inf
    opened[:, :width] = entry[:, :width] < 0
    seen[rows, entry] = True
    live = np.arange(count)
    steps = 4 if beam >= 32 else 1
    while len(live):
        waiting = np.where(opened[live], -np.inf, scores[live])
        pick = np.argpartition(-waiting, steps - 1, axis=1)[:, :steps] if steps > 1 else waiting.argmax(axis=1)[:, None]
        useful = np.take_along_axis(waiting, pick, 1) > -np.inf
        going = useful.any(axis=1)
        live, pick, useful = live[going], pick[going], useful[going]
        if not len(live):
            break
        at = live[:, None]
        opened[at, pick] = True
        new = near[best[at, pick]]
        new[~useful] = -1
        new = np.sort(new.reshape(len(live), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new = np.where(seen[at, new], -1, new)
        seen[at, new] = True
        value = np.einsum("rcd,rd->rc", vectors[new], queries[live])
        value[new < 0] = -np.inf
        merged = np.concatenate([scores[live], value], axis=1)
        order = np.argpartition(-merged, beam - 1, axis=1)[:, :beam]
        scores[live] = np.take_along_axis(merged, order, 1)
        best[live] = np.take_along_axis(np.concatenate([best[live], new], axis=1), order, 1)
        opened[live] = np.take_along_axis(np.concatenate([opened[live], new < 0], axis=1), order, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.where(np.take_along_axis(scores, order, 1) > -np.inf, np.take_along_axis(best, order, 1), -1)


def usable(vector: F.Column) -> F.Column:
    """True for vectors without null or non-finite components and with one that is not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def distinct_vectors(rows: DataFrame, most: int) -> DataFrame:
    """Each distinct ``vector`` of ``rows`` (id, vector) with its ``hash`` and the ``most`` smallest of its ids."""
    order = Window.partitionBy("hash", "vector").orderBy("id")
    first = rows.distinct().withColumn("hash", F.xxhash64("vector")).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= most)
    return stored(first.groupBy("hash", "vector").agg(F.collect_list("id").alias("ids")), "distinct-vectors")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors.

    The score is the inner product in double precision; ties go to the smaller
    id, and a query never finds its own id.  Null or zero vectors, and those
    with null or non-finite components, neither ask nor answer; neither do
    rows without an id.  Vectors of another length than a query's are no match
    for it.  Repeated ids answer once, with their best vector.
    """
    row_id, vector = F.col(id_column).cast("long"), F.col(vector_column)
    rows = distinct_vectors(vectors.select(row_id.alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector"))), count + 1)
    asked = stored(queries.select(row_id.alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector"))), "queries")
    spread = rows.sparkSession.sparkContext.defaultParallelism
    total = rows.count()
    shards = max(1, min(spread, total // 1000), math.ceil(total / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked.count() / (16 * QUERY_BLOCK)))
    shard = F.pmod(F.col("hash"), F.lit(shards)).cast("int")

    def graph(group: pd.DataFrame) -> Iterator[tuple[pd.Series, np.ndarray, SmallWorldGraph]]:
        lengths = group["vector"].map(len).to_numpy()
        for length in np.unique(lengths):
            part = group[lengths == length]
            held = np.stack(part["vector"].to_numpy()).astype(np.float64)
            yield part["ids"], held, SmallWorldGraph.build(held.astype(np.float32))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{
            "shard": group["shard"].iloc[0], "width": held.shape[1], "ids": np.concatenate(ids.to_list()).astype("<i8").tobytes(),
            "uses": ids.map(len).to_numpy().astype("<i8").tobytes(),
            "vectors": held.astype("<f8").tobytes(), "lifted": made.vectors.astype("<f4").tobytes(),
            "members": [m.astype("<i8").tobytes() for m, _ in made.layers],
            "near": [n.astype("<i4").tobytes() for _, n in made.layers]} for ids, held, made in graph(group)])

    graphs = stored(rows.withColumn("shard", shard).groupBy("shard").applyInPandas(
        build, "shard int, width int, ids binary, uses binary, vectors binary, lifted binary, members array<binary>, "
               "near array<binary>"), "graphs")

    def search(key, questions: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
        out = [_answers(questions, row, count) for _, row in shards.iterrows()]
        out = [part for part in out if len(part)]
        return pd.concat(out) if out else pd.DataFrame(columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = asked.withColumn("block", block).withColumn("shard", every_shard)
    wide = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = dealt.groupBy("shard", "block").cogroup(wide.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def _answers(questions: pd.DataFrame, row: pd.Series, count: int) -> pd.DataFrame:
    """One shard's best vectors for each query, scored in double precision."""
    fits = questions[questions["vector"].map(len).to_numpy() == row["width"]] if len(questions) else questions
    if not len(fits):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, uses = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["uses"], "<i8")
    held = np.frombuffer(row["vectors"], "<f8").reshape(len(uses), -1)
    layers = [(np.frombuffer(m, "<i8"), np.frombuffer(n, "<i4").reshape(len(m) // 8, -1))
              for m, n in zip(row["members"], row["near"])]
    made = SmallWorldGraph(np.frombuffer(row["lifted"], "<f4").reshape(len(uses), -1), layers)
    asked = np.stack(fits["vector"].to_numpy()).astype(np.float64)
    # One more than asked for, as the query itself is among the vectors; more again for ties.
    found = made.search(asked.astype(np.float32), min(len(uses), count + 8))
    scores = np.einsum("rcd,rd->rc", held[found], asked).ravel()
    query = np.repeat(fits["id"].to_numpy(), found.shape[1])
    # Every vector found answers with each of its ids.
    found = found.ravel()
    times = np.where(found >= 0, uses[found], 0)
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    answer = ids[np.repeat((np.cumsum(uses) - uses)[found], times) + place]
    query, scores = np.repeat(query, times), np.repeat(scores, times)
    good = answer != query
    return pd.DataFrame({"query_id": query[good], "vec_id": answer[good], "score": scores[good]})
