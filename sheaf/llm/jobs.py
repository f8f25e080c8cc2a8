"""The operators as named jobs over a folder of tables, with their production settings.

Each job takes the session and the folder that holds ``documents``, ``pages`` and
``embeddings``, works on every row, and returns a row per document, page or match.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm import (captures, chunks, contamination, divergence, exact, frames, language, near, packing, scoring, sharding,
                       token_files, vectors)
from sheaf.llm.storage import text_batches
from sheaf.sources.tables import read_table

BYTE_BPE, BYTE_BPE_END = "byte_bpe_50k.json", 2
WORD_BPE, WORD_BPE_END = "word_bpe_49k.json", 1


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of long texts, which go to Python workers in small batches."""
    text_batches(spark)
    return read_table(spark, tables_dir, name)


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, index them, and read every capture back through the index."""
    found = captures.write_archives(texts(spark, tables_dir, "pages"))
    index = captures.write_index(found)
    wanted = found.select(F.col("key").alias("first"), F.col("key").alias("last")).distinct()
    return captures.read_captures(captures.look_up(index, wanted)).drop("payload")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with the same text stays, for every document."""
    found = exact.deduplicate(texts(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and survivor for every document, by 4-word shingles and a similarity of 80 %."""
    return near.near_duplicates(texts(spark, tables_dir, "documents"), words=4, percent=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vecs = read_table(spark, tables_dir, "embeddings")
    return vectors.nearest(vecs, vecs.where(F.col("vec_id") % 20 == 0), count=20)


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to seekable files, and report what the files hold for each document."""
    files = token_files.write_tokens(texts(spark, tables_dir, "documents"), tokenizer(BYTE_BPE), BYTE_BPE_END)
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    return chunks.encoding_digests(texts(spark, tables_dir, "documents"), tokenizer(BYTE_BPE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; documents held out of training are marked."""
    docs = texts(spark, tables_dir, "documents")
    model = language.fit(docs.where(~language.held_out()))
    return docs.select("doc_id", language.held_out().alias("held_out"),
                       language.language_of(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.pack(texts(spark, tables_dir, "documents"), tokenizer(WORD_BPE), WORD_BPE_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24 shards with row counts at most one apart, equal texts together where they fit."""
    placed = sharding.shard_documents(texts(spark, tables_dir, "documents"), shards=24)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document, learnt from nine tenths of them."""
    docs = texts(spark, tables_dir, "documents")
    held_out = language.held_out(parts=10)
    found = scoring.score(docs, ~held_out, tokenizer(BYTE_BPE))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return divergence.source_divergence(texts(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat 10-word passages of the benchmark, and of which items."""
    found = contamination.benchmark_passages(texts(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of each document's fill-in-the-middle text, and of the text restored from it."""
    return frames.arrangement_digests(frames.store_frames(texts(spark, tables_dir, "documents")))
