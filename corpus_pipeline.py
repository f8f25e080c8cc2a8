"""Prepare a training corpus: keep lettered texts, drop copies and near copies, pack the rest.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of tables; all but the last return the
columns of ``documents``.  ``run`` applies them, with every stage's result written
to the shared store and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import exact, language, near, packing
from sheaf.llm.jobs import WORD_BPE, WORD_BPE_END, tokenizer
from sheaf.llm.storage import stored, text_batches
from sheaf.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of its own for every row, stored so that each read finds the same keys."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered")


def _one_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """One row of each group: the one with the smallest id, or without an id if no row of the group has one.

    ``groups`` names the group of each row key, which it calls ``doc_id``.  Of
    rows with the same id, the first stays.
    """
    members = groups.select(F.col("doc_id").alias("row_key"), F.col(group).alias("group")).join(
        docs.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    members = stored(members, "members")
    stay = members.groupBy("group").agg(first.alias("first")).select("first.row_key")
    dropped = stored(members.select("row_key").join(stay, "row_key", "left_anti"), "dropped")
    return docs.join(dropped, "row_key", "left_anti").drop("row_key")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in an identifiable language: those without a single letter go.

    Without labels to learn from, no language can be named, but the same documents stay.
    """
    text_batches(spark)
    model = language.fit(docs.where(~language.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(model, F.col("text"))["lang"]
    return docs.where(found != language.UNDETERMINED)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text but for white space, the one with the smallest id."""
    docs = _numbered(docs)
    return _one_of_each(docs, exact.deduplicate(docs, id_column="row_key"), "keep_id")


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group that shares 80 % of its five-word shingles, the document with the smallest id."""
    text_batches(spark)
    docs = _numbered(docs)
    return _one_of_each(docs, near.near_duplicates(docs, id_column="row_key"), "component_id")


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, laid out in sequences of 2048."""
    text_batches(spark)
    return packing.pack(docs, tokenizer(WORD_BPE), WORD_BPE_END)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_copies),
    ("near-duplicate removal", remove_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
