"""Balanced shards that keep equal texts together.

Documents with the same text are linked.  Every document starts in a shard
given by its id; then label propagation runs for a few rounds: each group of
linked documents names the shard that most of its members are in, less a
penalty for how full that shard is, and its other members move there, as far as
the shard's quota has room.  At the end shards over their quota hand rows,
unlinked ones first, to those under it, so row counts differ by one at most.

All of it is DataFrame work on slim rows.  A group that holds a third of all
rows is one row per shard after partial aggregation, and fills several shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.storage import stored

BUCKET_ROWS = 50_000
LAW = "rows"


def shard_documents(docs: DataFrame, shards: int = 24, rounds: int = 4, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Place every row: ``doc_id``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``law``, ``shard``,
    ``slot`` (gapless from 0 in its shard) and ``linked`` (another row has its text).

    Null texts have no bytes and no links; null and repeated ids are placed
    like any others; an empty table gives no rows.
    """
    text, row_id = F.col(text_column), F.col(id_column).cast("long")
    nodes = stored(docs.select(
        row_id.alias("doc_id"),
        (F.octet_length(F.coalesce(text, F.lit(""))) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text)).alias("group"),
        F.pmod(F.xxhash64(row_id, text), F.lit(shards)).cast("int").alias("shard")), "nodes")
    groups = stored(nodes.where("group is not null").groupBy("group").agg(F.count(F.lit(1)).alias("members"))
                    .where("members > 1"), "groups")
    placed = nodes.join(groups.withColumn("linked", F.lit(True)), "group", "left").withColumn(
        "linked", F.coalesce("linked", F.lit(False)))
    placed = stored(placed, "linked-nodes")
    total = placed.count()
    for number in range(rounds):
        placed = stored(_propagated(placed, shards, math.ceil(total / shards), number), f"round-{number}")
    return _evened(placed, shards, total).select(
        "doc_id", "size", "text_crc32", F.lit(LAW).alias("law"), "shard", F.col("slot").cast("long"), "linked")


def _propagated(placed: DataFrame, shards: int, quota: int, number: int) -> DataFrame:
    """One round: linked rows move towards their group's shard while it has room."""
    held = placed.where("linked").groupBy("group", "members", "shard").agg(F.count(F.lit(1)).alias("here"))
    held = stored(held, "labels")
    loads = {row["shard"]: row["load"] for row in held.groupBy("shard").agg(F.sum("here").alias("load")).collect()}
    load = _by_shard([loads.get(s, 0) for s in range(shards)], F.col("shard"))
    worth = F.col("here") / F.col("members") - F.lit(0.5) * load / F.lit(max(quota, 1))
    tie = F.pmod(F.xxhash64("group", "shard", F.lit(number)), F.lit(1 << 20))
    wishes = stored(held.groupBy("group", "members").agg(
        F.max_by("shard", F.struct(worth, tie)).alias("wish"), F.max_by("here", F.struct(worth, tie)).alias("there")), "wishes")
    asked = {row["wish"]: row["asked"] for row in
             wishes.groupBy("wish").agg(F.sum(F.col("members") - F.col("there")).alias("asked")).collect()}
    share = _by_shard([min(1.0, max(0, quota - loads.get(s, 0)) / max(asked.get(s, 0), 1)) for s in range(shards)],
                      F.col("wish"))
    draw = F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(number)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return placed.join(wishes.select("group", "wish"), "group", "left").withColumn(
        "shard", F.when(F.col("linked") & (draw < share), F.col("wish")).otherwise(F.col("shard"))).drop("wish")


def _by_shard(values: list, shard: Column) -> Column:
    """The value that belongs to the row's shard; there is one per shard."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), shard + 1)


def _evened(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Exact quotas: rows beyond a shard's quota fill the free slots of the others."""
    ranked = stored(slots(placed, "shard", total // shards), "ranked")
    counts = {row["shard"]: row["count"] for row in ranked.groupBy("shard").count().collect()}
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    stays = F.col("slot") < _by_shard(quotas, F.col("shard"))
    over = slots(ranked.where(~stays).drop("slot").withColumn("all", F.lit(0)), "all",
                 sum(max(0, counts.get(s, 0) - quotas[s]) for s in range(shards))).drop("all")
    shard, slot, before = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        free = quotas[s] - counts.get(s, 0)
        if free > 0:
            here = F.col("slot").between(before, before + free - 1)
            shard = F.when(here, F.lit(s)).otherwise(shard)
            slot = F.when(here, F.col("slot") - before + counts.get(s, 0)).otherwise(slot)
            before += free
    return ranked.where(stays).unionByName(over.withColumns({"shard": shard, "slot": slot}))


def slots(rows: DataFrame, key: str, rows_per_key: int) -> DataFrame:
    """Number the rows of each key from 0 without a gap, linked rows first.

    Each key is cut into buckets of bounded size; a row's slot is its rank in
    the bucket plus the size of the buckets before.
    """
    buckets = 4 + rows_per_key // BUCKET_ROWS
    bucket = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)) + F.when(F.col("linked"), 0).otherwise(buckets)
    rows = rows.withColumn("bucket", bucket)
    sizes = rows.groupBy(key, "bucket").agg(F.count(F.lit(1)).alias("held"))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy(key, "bucket").orderBy("doc_id", "text_crc32")
    return rows.withColumn("rank", F.row_number().over(own) - 1).join(offsets, [key, "bucket"]).withColumn(
        "slot", F.col("rank") + F.col("before")).drop("bucket", "rank", "before")
