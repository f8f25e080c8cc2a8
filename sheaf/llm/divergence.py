"""How the wording of sources differs within each language.

Copies of a text shrink to one row per language with the number of copies in each
source, so that every distinct text is split into terms once and counted by its
weights.  From then on only counts travel: terms in enough documents of a
language are kept, and sources are compared term by term.

Most terms are missing from most sources.  Two sources are therefore compared as
if both lacked every term, which takes one step, and then corrected for the terms that
one of them has (a step per distinct count) and for those that both have.

All shares are integers: ``1 + floor(SCALE * (count + 1) / (all counts + terms))``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.storage import stored

SCALE = 1_000_000_000
# Letters A to Z in lower case, and all bytes of non-ASCII characters; anything else parts terms.
TERM_BYTES = bytes(b if 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
HELD_TERMS = 400_000
PAIRS_AT_ONCE = 1 << 20
COUNTS = "lang string, source string, term string, count long, docs long"


def distinct_texts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """``lang``, ``text`` and ``copies`` (source, n) of each distinct text of a language."""
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n")).groupBy("lang", "digest").agg(
        F.collect_list(F.struct("source", "n")).alias("copies"))
    return rows.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])


def term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each term in each source, and the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, docs) in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(uses), pa.string()), pa.array([source] * len(uses), pa.string()),
                     pa.array(list(uses), pa.binary()).cast(pa.string()), pa.array(list(uses.values()), pa.int64()),
                     pa.array([docs[t] for t in uses], pa.int64())], ["lang", "source", "term", "count", "docs"])
            counts.clear()

        for batch in batches:
            columns = batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2).to_pylist()
            for lang, text, copies in zip(*columns):
                terms = Counter(text.translate(TERM_BYTES).split())
                for copy in copies:
                    uses, docs = counts.setdefault((lang, copy["source"]), (Counter(), Counter()))
                    n = copy["n"]
                    uses.update(terms if n == 1 else {t: c * n for t, c in terms.items()})
                    docs.update(terms.keys() if n == 1 else dict.fromkeys(terms, n))
            if sum(len(uses) for uses, _ in counts.values()) > HELD_TERMS:
                yield from emptied()
        yield from emptied()

    found = texts.select("lang", "text", "copies").mapInArrow(run, COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The integer share of a term that occurs ``count`` times among ``total``."""
    parts = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", parts, (total + terms).cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def both_present(entries: DataFrame) -> DataFrame:
    """Per pair of sources, the correction for the terms that both have.

    ``entries`` has a row per language and term with ``held``: the source's number, its
    share ``p`` and its share ``none`` for a term it lacks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat = lists.flatten()
            number, p, none = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            sizes = np.diff(lists.offsets.to_numpy())
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            firsts = ends - sizes
            done = np.cumsum(sizes.astype(np.int64) ** 2)
            a = 0
            while a < len(sizes):
                b = max(a + 1, int(np.searchsorted(done, (done[a - 1] if a else 0) + PAIRS_AT_ONCE, "right")))
                # Every source of a term beside every other source of it.
                own = np.arange(firsts[a], ends[b - 1])
                partners = np.repeat(sizes[a:b], sizes[a:b])
                left = np.repeat(own, partners)
                right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(
                    np.repeat(firsts[a:b], sizes[a:b]), partners)
                gain = (_distance(p[left], p[right]) - _distance(p[left], none[right])
                        - _distance(none[left], p[right]) + _distance(none[left], none[right]))
                lang = np.repeat(np.repeat(langs[a:b], sizes[a:b]), partners)
                keys = np.stack([lang, number[left], number[right]])[:, left != right]
                order = np.lexsort(keys[::-1])
                keys, gain = keys[:, order], gain[left != right][order]
                if len(gain):
                    new = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, keys[:, new]), pa.array(np.add.reduceat(gain, new))],
                                                     ["lang_no", "number", "other", "part"])
                a = b

    return entries.mapInArrow(run, "lang_no long, number long, other long, part long")


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, text_column: str = "text",
                      lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    A language keeps the terms that at least ``least_docs`` of its documents hold.  Part ``pair`` has
    every other source of the language with its distance, largest first; part ``term`` has up to ``top``
    kept terms that the source uses more than its language does.  The distance of a share p from a share q is
    ``floor((p - q)**2 / q)``, summed over all kept terms for sources.

    Null texts, languages and sources are empty texts; sources without a kept term take part, and a
    language without any has distances of 0.  Ties are in the binary order of the item.  Other columns are ignored.
    """
    groups = docs.groupBy(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                            for c, n in ((lang_column, "lang"), (source_column, "source"))]).agg(F.count(F.lit(1)).alias("docs"))
    counts = stored(term_counts(distinct_texts(docs, text_column, lang_column, source_column)), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= least_docs).drop("docs")
    kept = stored(kept, "kept-terms")
    langs = groups.groupBy("lang").agg(F.sum("docs")).select("lang").join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("lang_total")), "lang", "left").na.fill(0)
    used = stored(counts.drop("docs").join(kept, ["lang", "term"]), "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    by_size = Window.partitionBy("lang").orderBy("source")
    sources = groups.select("lang", "source").join(totals, ["lang", "source"], "left").na.fill(0).join(langs, "lang").select(
        "*", F.row_number().over(by_size).cast("long").alias("number"), F.xxhash64("lang").alias("lang_no"),
        F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1).alias("none"))
    sources = stored(sources, "sources")
    entries = stored(used.join(sources, ["lang", "source"]).select(
        "lang", "lang_no", "source", "number", "term", "count", "none",
        share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q")), "shares")
    window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    shown = ["lang", "source", "part", "item", "value", F.row_number().over(window).alias("rank")]
    terms = entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          distance(F.col("p"), F.col("q")).alias("value"))
    return _pairs(sources, entries).select(shown).unionByName(terms.select(shown).where(F.col("rank") <= top))


def _pairs(sources: DataFrame, entries: DataFrame) -> DataFrame:
    """The distance of every source from every other of its language."""
    one = sources.select("lang", "lang_no", "source", "number", "none", "terms")
    two = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("none").alias("other_none"))
    pairs = one.join(two, "lang").where("number <> other")
    absent = distance(F.col("none"), F.col("other_none"))
    # Terms of equal count have equal shares, so they are corrected together.
    shares = entries.groupBy("lang", "number", "p").agg(F.count(F.lit(1)).alias("n"))
    here = pairs.join(shares, ["lang", "number"]).select(
        "lang_no", "number", "other", (F.col("n") * (distance(F.col("p"), F.col("other_none")) - absent)).alias("part"))
    there = pairs.join(shares.withColumnRenamed("number", "other"), ["lang", "other"]).select(
        "lang_no", "number", "other", (F.col("n") * (distance(F.col("none"), F.col("p")) - absent)).alias("part"))
    held = entries.groupBy("lang_no", "term").agg(F.collect_list(F.struct("number", "p", "none")).alias("held")).where(
        F.size("held") > 1).select("lang_no", "held")
    parts = here.unionByName(there).unionByName(both_present(held)).groupBy("lang_no", "number", "other").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("part"))
    return pairs.join(parts, ["lang_no", "number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.col("terms") * absent + F.coalesce("part", F.lit(0))).cast("long").alias("value"))
