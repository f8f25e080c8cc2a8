"""Score texts with a language model learnt from the corpus.

Words are runs of characters other than space and the controls 9 to 13, with A-Z
in lower case.  The model mixes two views of each word: how often it occurs in
all training documents, and what causal self-attention over the subword ids
before it makes of its own ids.  Both learn from every training document.  The
attention weights start from a short training on a sample; from there each
partition goes on through all its texts, and the mean of the results is the model.

Texts are encoded once.  Their stored ids serve for counting, learning and scoring:
the bytes that ids stand for also give the hash of each word.

Frequent words travel with the tasks: at most ``FREQUENT`` words can occur more
often than once in ``FREQUENT`` words of the corpus.  The rare ones are joined to
their counts, and none of those is frequent enough to make a hot key.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.attention import RUN, Adam, AttentionModel, Vocabulary, runs, segments
from sheaf.llm.chunks import codec
from sheaf.llm.pieces import PieceEncoder, encoder, joined_hashes, part_sums, text_column, windows
from sheaf.llm.storage import stored

FREQUENT = 1_000_000
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2000, 20_000
LEARN_SEGMENTS, LEARN_RATE = 512, 0.001
MERGED = 64
PENDING = 1 << 22
EXTRA = 0.1
ATTENTION_SHARE = 0.7
WORD, SUBWORD = 0, 1


def normalised(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z, one space before each word and no other white space."""
    words = (t.encode().lower().split() for t in texts.to_pylist())
    return pa.array([b" ".join([b"", *text]) for text in words], pa.large_binary()).cast(pa.large_string())


def word_ids(texts: pa.Array, known: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the normalised texts and first position of each, plus the end; every word begins with an id of its own."""
    ids, starts = known.encode(normalised(texts))
    whole = _ids_of_many_words(known)
    at = np.flatnonzero(np.isin(ids, list(whole))) if whole else []
    if len(at):
        parts = [whole[k] for k in ids[at].tolist()]
        more = np.zeros(len(ids) + 1, np.int64)
        more[at + 1] = [len(p) - 1 for p in parts]
        firsts = np.arange(len(ids) + 1) + np.cumsum(more)
        split = np.repeat(ids, np.diff(firsts))
        for first, part in zip(firsts[at].tolist(), parts):
            split[first:first + len(part)] = part
        return split, firsts[starts]
    return ids, starts


@functools.lru_cache(maxsize=2)
def _ids_of_many_words(known: PieceEncoder) -> dict[int, list[int]]:
    """Ids that spell a space behind other characters, as no-break spaces between blanks do, and ids for each of their words."""
    vocabulary = known.tokenizer.get_vocab()
    return {k: [vocabulary[part] for word in re.findall("Ġ?[^Ġ]+", token) for part in ([word] if word in vocabulary else word)]
            for token, k in vocabulary.items() if "Ġ" in token[1:] and token.strip("Ġ")}


def encoded(docs: DataFrame, tokenizer_path: str, text: Column) -> DataFrame:
    """All columns but the text, and ``ids``: those of the normalised text, end to end in ``id_type``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_path)
        for batch in batches:
            texts = text_column(batch.column(0))
            for first, last in windows(texts):
                ids, starts = word_ids(texts.slice(first, last - first), known)
                data = ids.astype(id_type(known))
                ends = pa.py_buffer((starts * data.itemsize).astype(np.int64))
                column = pa.Array.from_buffers(pa.large_binary(), last - first, [None, ends, pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [column.cast(pa.binary()), *(c.slice(first, last - first) for c in batch.columns[1:])],
                    ["ids", *batch.schema.names[1:]])

    kept = docs.select(text.alias("text"), *(name for name in docs.columns if name != "text"))
    return kept.mapInArrow(run, "ids binary" + "".join(f", {f.name} {f.dataType.simpleString()}" for f in kept.schema[1:]))


def id_type(known: PieceEncoder) -> np.dtype:
    return np.dtype("<u2" if known.tokenizer.get_vocab_size() < 1 << 16 else "<u4")


def id_windows(column: pa.Array, known: PieceEncoder) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, last row + 1, ids and first position of each text, plus the end, for a bounded number of ids at a time.

    The column holds texts or their ids as ``encoded`` stores them.
    """
    if not pa.types.is_binary(column.type):
        texts = text_column(column)
        for first, last in windows(texts):
            yield first, last, *word_ids(texts.slice(first, last - first), known)
        return
    kind = id_type(known)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    data = np.frombuffer(column.buffers()[2] or b"", kind)
    for first, last in windows(column):
        starts = offsets[first:last + 1].astype(np.int64)
        yield first, last, data[starts[0]:starts[-1]], starts - starts[0]


def _words(ids: np.ndarray, known: PieceEncoder, tokenizer_path: str) -> np.ndarray:
    """Signed 64-bit hash of each word, from the ids of normalised texts."""
    return joined_hashes(ids, np.flatnonzero(begins_with_space(known)[ids]), *_spelt(tokenizer_path)).view(np.int64)


@functools.lru_cache(maxsize=2)
def _spelt(tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sum for hashing and number of bytes of each id."""
    return part_sums(codec(tokenizer_path).bytes)


def corpus_counts(training: DataFrame, tokenizer_path: str) -> DataFrame:
    """``kind`` (word or subword), ``key`` (word hash or id) and ``uses`` over all texts, from their ``ids``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_path)
        subwords = np.zeros(known.tokenizer.get_vocab_size() + 1, np.int64)
        keys, uses, held = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            key, at = np.unique(np.concatenate(keys), return_inverse=True)
            return key, np.bincount(at, np.concatenate(uses)).astype(np.int64)

        for batch in batches:
            for _, _, ids, _ in id_windows(batch.column(0), known):
                subwords += np.bincount(ids, minlength=len(subwords))
                key, n = np.unique(_words(ids, known, tokenizer_path), return_counts=True)
                keys.append(key)
                uses.append(n)
                held += len(key)
                if held > PENDING:
                    key, n = merged()
                    if len(key) > PENDING // 2:
                        yield _counted(WORD, key, n)
                        key, n = key[:0], n[:0]
                    keys, uses, held = [key], [n], len(key)
        if keys:
            yield _counted(WORD, *merged())
            used = np.flatnonzero(subwords)
            yield _counted(SUBWORD, used, subwords[used])

    counted = training.select("ids").mapInArrow(count, "kind int, key long, uses long")
    return stored(counted.groupBy("kind", "key").agg(F.sum("uses").alias("uses")), "corpus-counts")


def _counted(kind: int, keys: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.astype(np.int64)),
                                       pa.array(uses)], ["kind", "key", "uses"])


def fit(training: DataFrame, ids: DataFrame, texts: int, counts: DataFrame, tokenizer_path: str,
        text: Column) -> tuple[AttentionModel, Vocabulary]:
    """Train the attention model on all texts, given also as ``ids``.

    Partitions can only be averaged when they set out from the same, roughly
    trained weights.  These come from the first ``SAMPLE_CHARACTERS`` characters
    of about ``SAMPLE_TEXTS`` texts.
    """
    known, pieces = encoder(tokenizer_path), codec(tokenizer_path).bytes
    subwords = counts.where(F.col("kind") == SUBWORD).select("key", "uses").toPandas()
    uses = np.zeros(len(pieces), np.float64)
    uses[subwords["key"]] = subwords["uses"]
    end = known.tokenizer.get_vocab_size() - 1
    uses[end] += texts
    begins = np.array([(b[:1] == b" ") * 32 + ((b.strip()[:1] or b"\0")[0] & 31) for b in pieces])
    vocabulary = Vocabulary.of(uses, begins, end)
    begun = training.select(F.substring(text, 1, SAMPLE_CHARACTERS).alias("text"))
    sample = begun.sample(min(1.0, SAMPLE_TEXTS / max(texts, 1)), seed=3).collect()
    sampled, starts = word_ids(text_column([row["text"] for row in sample]), known)
    inputs, targets = segments(sampled, starts, vocabulary) if len(starts) > 1 else ([], [])
    start = AttentionModel().train(inputs, targets, vocabulary)
    return learn_everywhere(start, ids.select("ids"), vocabulary, tokenizer_path), vocabulary


def learn_everywhere(start: AttentionModel, texts: DataFrame, vocabulary: Vocabulary, tokenizer_path: str) -> AttentionModel:
    """The mean, by segments seen, of what each partition makes of ``start`` in one pass over all its texts or their ids."""
    shared = texts.sparkSession.sparkContext.broadcast((start, vocabulary))
    names = list(start.weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, vocabulary = shared.value
        model, known, rng, seen = AttentionModel(), encoder(tokenizer_path), np.random.default_rng(11), 0
        model.weights = {name: x.copy() for name, x in begun.weights.items()}
        adam = Adam(model)
        for batch in batches:
            for _, _, ids, starts in id_windows(batch.column(0), known):
                inputs, targets = runs(*segments(ids, starts, vocabulary))
                order = rng.permutation(len(inputs))
                for rows in np.array_split(order, -(-len(order) * RUN // LEARN_SEGMENTS)):
                    adam.step(inputs[rows], targets[rows], vocabulary, LEARN_RATE * min(1.0, (adam.steps + 1) / 100))
                seen += len(inputs)
        if seen:
            flat = np.concatenate([model.weights[name].ravel() for name in names]).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([seen]),
                                              pa.array([flat.tobytes()], pa.binary())], ["part", "seen", "weights"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(data) for data in group["weights"])
        return pd.DataFrame({"seen": [group["seen"].sum()], "weights": [total.tobytes()]})

    # Sums are made in groups of MERGED partitions, so the driver receives few of them.
    learnt = texts.mapInArrow(learn, "part long, seen long, weights binary")
    sums = learnt.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(add, "seen long, weights binary").collect()
    if not sums:
        return start
    flat = sum(np.frombuffer(row["weights"]) for row in sums) / sum(row["seen"] for row in sums)
    ends = np.cumsum([start.weights[name].size for name in names])
    start.weights = {name: part.reshape(start.weights[name].shape).astype(np.float32)
                     for name, part in zip(names, np.split(flat, ends[:-1]))}
    return start


SCORED = "row long, doc_id long, tokens long, known long, base double, score double, word long, attention double"


def score(docs: DataFrame, trains: Column, tokenizer_path: str, id_column: str = "doc_id",
          text_column_name: str = "text") -> DataFrame:
    """Score every row, learning from the rows where ``trains`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (log10 probability
    from smoothed word counts alone) and ``score`` (of the model).  Null texts are
    empty: only their end counts.  Repeated rows are scored each.  With nothing
    to learn from, all tokens are unknown.
    """
    text = F.coalesce(F.col(text_column_name), F.lit(""))
    rows = docs.select(text.alias("text"), F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(trains, F.lit(False)).alias("trains"))
    ids = stored(encoded(rows, tokenizer_path, F.col("text")), "corpus-ids")
    training = ids.where("trains")
    counts = corpus_counts(training, tokenizer_path)
    texts = training.count()
    words = counts.where(F.col("kind") == WORD)
    total = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, vocabulary_size = total[0] + texts, total[1] + (texts > 0)
    mass = tokens + EXTRA * (vocabulary_size + 1)
    frequent = words.where(F.col("uses") > tokens // FREQUENT).select("key", "uses").toPandas().sort_values("key")
    model, vocabulary = fit(docs.where(trains), training, texts, counts, tokenizer_path, text)
    session = docs.sparkSession.sparkContext
    shared = session.broadcast((frequent["key"].to_numpy(np.int64), frequent["uses"].to_numpy(np.float64), model, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, uses, model, vocabulary = shared.value
        known, row = encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last, ids, starts in id_windows(batch.column(0), known):
                found, rare = _scored(ids, starts, _words(ids, known, tokenizer_path), keys, uses, model, vocabulary, known, texts, mass)
                rows = np.arange(row, row + last - first)
                row += last - first
                yield _rows(rows, {"doc_id": batch.column(1).slice(first, last - first)} | found)
                if len(rare[0]):
                    yield _rows(rows[rare[0]], {"word": rare[1], "attention": rare[2]})

    scored = stored(ids.select("ids", "doc_id").mapInArrow(run, SCORED), "scored")
    uses = F.coalesce("uses", F.lit(0))
    rare = scored.where("word is not null").select("row", "word", "attention").join(
        words.select(F.col("key").alias("word"), "uses"), "word", "left").groupBy("row").agg(
        F.sum((uses > 0).cast("long")).alias("more_known"),
        F.sum(F.log10((uses + EXTRA) / F.lit(mass))).alias("more_base"),
        F.sum(mixed(uses, F.col("attention"), mass)).alias("more_score"))
    whole = scored.where("word is null").join(rare, "row", "left")
    nothing = F.lit(0)
    return whole.select(
        "doc_id", F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", nothing)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", nothing)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", nothing)).alias("score"))


def mixed(uses: Column, attention: Column, mass: float) -> Column:
    """log10 of the mixed probability of a word; a word that training lacks has attention only."""
    counted = F.when(uses > 0, (1 - ATTENTION_SHARE) * (uses + EXTRA) / F.lit(mass)).otherwise(0.0)
    by_attention = F.log10(F.lit(ATTENTION_SHARE)) + attention
    return F.when(uses > 0, F.log10(counted + F.pow(F.lit(10.0), by_attention))).otherwise(by_attention)


def _scored(ids: np.ndarray, starts: np.ndarray, words: np.ndarray, keys, uses, model: AttentionModel, vocabulary: Vocabulary, known, ends: int, mass: float):
    """Sums per text over its frequent words and its end; text, hash and attention of each rare word."""
    each = model.each(ids, starts, vocabulary)
    # A word's ids run from one that begins with a space to the next; the end is a word of its own.
    flat = np.insert(ids.astype(np.int64), starts[1:], vocabulary.end)
    last = starts[1:] + np.arange(len(starts) - 1)
    begins = begins_with_space(known)[flat]
    begins[last] = True
    counts = np.diff(np.append(0, np.cumsum(begins)[last])) - 1
    attention = np.add.reduceat(each, np.flatnonzero(begins))
    text_of = np.repeat(np.arange(len(counts)), counts + 1)
    is_end = np.zeros(len(text_of), bool)
    is_end[np.cumsum(counts + 1) - 1] = True
    at = np.minimum(np.searchsorted(keys, words), max(0, len(keys) - 1))
    n = np.full(len(text_of), float(ends))
    n[~is_end] = np.where(keys[at] == words, uses[at], 0) if len(keys) else 0
    here = (n > 0) | is_end
    seen = n > 0
    base = np.log10((n + EXTRA) / mass)
    by_attention = np.log10(ATTENTION_SHARE) + attention
    both = np.where(seen, np.log10((1 - ATTENTION_SHARE) * (n + EXTRA) / mass + 10.0 ** by_attention), by_attention)

    def sums(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, np.where(here, values, 0), len(counts))

    found = {"tokens": counts + 1, "known": sums(seen).astype(np.int64), "base": sums(base), "score": sums(both)}
    return found, (text_of[~here], words[~here[~is_end]], attention[~here])


@functools.lru_cache(maxsize=2)
def begins_with_space(known: PieceEncoder) -> np.ndarray:
    """True for the ids whose text begins with a space."""
    marks = np.zeros(known.tokenizer.get_vocab_size() + 1, bool)
    marks[[k for token, k in known.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
    return marks


def _rows(rows: np.ndarray, columns: dict) -> pa.RecordBatch:
    """A batch of ``SCORED`` rows; columns that are not given are null."""
    fields = [field.split() for field in SCORED.split(", ")]
    kinds = {"long": pa.int64(), "double": pa.float64()}
    columns = {"row": rows} | columns
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name]) if isinstance(columns.get(name), np.ndarray) else columns.get(name, pa.nulls(len(rows), kinds[kind]))
         for name, kind in fields], [name for name, _ in fields])
