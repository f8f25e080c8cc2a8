"""Complaint status messages from the broker: documents, current status, transitions.

Redelivered copies are dropped in one hash aggregate keyed by message
(never skewed); per-complaint results then aggregate with
map-side combining, so a complaint with very many messages does not gather
in one task.  Transitions pair each message with the one before it; a very
large complaint is spread over range partitions (``operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.sources.messages import (decode_utf8, json_object, usable_status_messages,
                                    with_documents)
from sheaf.operators.sequences import consecutive_pairs, largest_group
from sheaf.sources.documents import string_field
from sheaf.functions.dates import parse_iso_instant, utc_date
from sheaf.sources.tables import read_raw_complaints, read_table


def broker_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker messages table."""
    return read_table(spark, tables_dir, "broker_messages")


def json_to_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's value as a nested status record (null when not a JSON object)."""
    return with_documents(broker_messages(spark, tables_dir), ["topic", "partition", "offset"])


def parse_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change time of every message, as text and as a UTC timestamp."""
    keep = ["topic", "partition", "offset"]
    texts = json_to_document(spark, tables_dir).select(*keep, F.col("doc.changed_at").alias("changed_at_text"))
    return texts.select(*keep, "changed_at_text",
                        parse_iso_instant(F.col("changed_at_text")).alias("changed_at"))


def latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status per complaint, with its product and company.

    The last message is the largest (changed_at, partition, offset, topic);
    product and company come from the complaint's raw rows, the smallest by
    product then company with nulls last when they disagree.  Both sides are
    reduced to one row per complaint before they are joined.
    """
    msgs = usable_status_messages(broker_messages(spark, tables_dir))
    last = msgs.groupBy("complaint_id").agg(
        F.max(F.struct("changed_at", "partition", "offset", "topic", "status")).alias("last"),
        F.count(F.lit(1)).alias("messages"))
    raw = read_raw_complaints(spark, tables_dir)
    attrs = raw.groupBy("complaint_id").agg(F.min(F.struct(
        F.col("product").isNull().alias("pn"), F.col("product").alias("product"),
        F.col("company").isNull().alias("cn"), F.col("company").alias("company"))).alias("a"))
    return (last.join(attrs, "complaint_id", "left")
            .select("complaint_id", F.col("last.status").alias("status"),
                    F.col("last.changed_at").alias("changed_at"), "messages",
                    F.col("a.product").alias("product"), F.col("a.company").alias("company")))


MESSAGE_ORDER = ["changed_at", "partition", "offset", "topic"]


def message_pairs(raw: DataFrame, value: str | Column) -> DataFrame:
    """``previous`` and ``current`` value for each consecutive pair of a complaint's usable messages."""
    # The broker key carries the complaint id, so the largest complaint is
    # sized from the raw keys without parsing any message.
    msgs = usable_status_messages(raw).withColumn("__value", F.col(value) if isinstance(value, str) else value)
    return consecutive_pairs(msgs, "complaint_id", MESSAGE_ORDER, "__value", largest=largest_group(raw, "key"))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(from_status, to_status) for each consecutive pair of a complaint's messages."""
    pairs = message_pairs(broker_messages(spark, tables_dir), "status")
    return pairs.select(F.col("previous").alias("from_status"), F.col("current").alias("to_status"))


def flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transitions between statuses, both directions per unordered pair, with outflows."""
    counts = (status_transitions(spark, tables_dir)
              .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n")))
    ends = counts.select("from_status", "n", F.least("from_status", "to_status").alias("a"),
                         F.greatest("from_status", "to_status").alias("b"))
    pairs = ends.groupBy("a", "b").agg(
        F.sum(F.when(F.col("from_status") == F.col("a"), F.col("n")).otherwise(0)).alias("a_to_b"),
        F.sum(F.when(F.col("from_status") == F.col("b"), F.col("n")).otherwise(0)).alias("b_to_a"))
    out = counts.groupBy("from_status").agg(F.sum("n").alias("out"))
    a_out = out.select(F.col("from_status").alias("a"), F.col("out").alias("a_out"))
    b_out = out.select(F.col("from_status").alias("b"), F.col("out").alias("b_out"))
    return (pairs.join(a_out, "a", "left").join(b_out, "b", "left")
            .select("a", "b", "a_to_b", "b_to_a",
                    F.coalesce("a_out", F.lit(0)).cast("long").alias("a_out"),
                    F.coalesce("b_out", F.lit(0)).cast("long").alias("b_out")))


def status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how long each complaint stayed in each status.

    A stay lasts from a message to the complaint's next one; the status that the
    last message gave is still open and does not count.
    """
    stay = F.struct("complaint_id", "status", F.unix_seconds("changed_at").alias("at"))
    stays = message_pairs(broker_messages(spark, tables_dir), stay)
    return stays.groupBy(F.col("previous.complaint_id").alias("complaint_id"), F.col("previous.status").alias("status")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum(F.col("current.at") - F.col("previous.at")).alias("seconds"))


def status_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints that entered and left each status per UTC day, and how many then have it.

    A complaint's last message of a day decides its status from that day on, so it has
    at most one row per day, and a status taken and given up within a day does not
    show.  The running sums only meet rows that are already counted per day and status.
    """
    msgs = usable_status_messages(broker_messages(spark, tables_dir))
    daily = msgs.groupBy("complaint_id", utc_date(F.col("changed_at")).alias("day")).agg(
        F.max_by("status", F.struct(*MESSAGE_ORDER)).alias("status"))
    before = F.lag("status").over(Window.partitionBy("complaint_id").orderBy("day"))
    moves = daily.select("day", "status", before.alias("before")).where(~F.col("status").eqNullSafe(F.col("before")))
    events = moves.select("day", F.inline(F.array(
        F.struct("status", F.lit(1).alias("entered"), F.lit(0).alias("departed")),
        F.struct(F.col("before").alias("status"), F.lit(0).alias("entered"), F.lit(1).alias("departed")))))
    counted = events.where(F.col("status").isNotNull()).groupBy("day", "status").agg(
        F.sum("entered").alias("entered"), F.sum("departed").alias("departed"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select("day", "status", "entered", "departed",
                          F.sum(F.col("entered") - F.col("departed")).over(so_far).alias("waiting"))
