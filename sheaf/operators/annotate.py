"""Rule and lexicon based sentence annotation.

A replaceable lexicon (word, pos, lemma, entity, polarity) drives part of
speech, lemmas, entity tags and sentiment; fixed fallback rules cover words
it lacks.  These are baselines with the output shape of a trained annotator,
not trained models; ``sheaf.operators.models`` trains a tagger and annotates with it.

The lexicon is collapsed to one entry per lower-case word and, when it has a
checked bounded size, shipped to every task as a small table: each sentence is
annotated inside its own row, so batch and stream annotation need no shuffle
and no state.  A lexicon above the bound is joined to the words of the
sentences instead.  Either way the tokens of a batch of sentences are tagged
together: each distinct token once, then all sentences by array operations.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import text as X

# Lexicons up to this many distinct words travel to the tasks whole (some 15 MB).
LEXICON_MAP_LIMIT = 250_000

# Tokens that negate the polarity of the token after them.
NEGATIONS = ("not", "never", "no")
NUMBER = re.compile(X.NUMBER_PATTERN)

# The annotation of a sentence, by field.
FIELD_TYPES = {
    "words": "array<string>",
    "POS": "array<struct<word:string,pos:string>>",
    "NER": "array<struct<word:string,ner:string>>",
    "LEMMA": "array<struct<word:string,lemma:string>>",
    "score": "int",
}
ENTRY_FIELDS = ("word", "pos", "lemmas", "entity", "polarity")


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One row per lower-case word: its tags, lemmas, smallest entity other than O
    (or null) and largest polarity."""
    lex = lexicon.select(F.lower("word").alias("word"), "pos", "lemma", "entity", "polarity")
    return lex.groupBy("word").agg(
        F.array_sort(F.collect_set("pos")).alias("pos"),
        F.array_sort(F.collect_set("lemma")).alias("lemmas"),
        F.min(F.when(F.col("entity") != "O", F.col("entity"))).alias("entity"),
        F.max("polarity").cast("int").alias("polarity"),
    )


@dataclass
class Lexicon:
    """A lexicon as a table in memory (when small) or as a table to join."""
    entries: DataFrame
    as_map: pa.Table | None

    @classmethod
    def from_table(cls, lexicon: DataFrame, limit: int = LEXICON_MAP_LIMIT) -> "Lexicon":
        return cls.from_entries(lexicon_entries(lexicon), limit)

    @classmethod
    def from_entries(cls, entries: DataFrame, limit: int = LEXICON_MAP_LIMIT) -> "Lexicon":
        """A lexicon of ``entries``, one per lower-case word."""
        rows = entries.select(*ENTRY_FIELDS).limit(limit + 1).toArrow()
        return cls(entries, rows if rows.num_rows <= limit else None)


def _fallback_pos(token: str, number: bool) -> str:
    if number:
        return "CD"
    if unicodedata.category(token[0]) == "Lu":
        return "NNP"
    return "NN" if any(c.isalpha() or c.isdecimal() for c in token) else "SYM"


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct numbers in ascending order, by sorting: ``np.unique`` hashes each one first."""
    ordered = np.sort(numbers)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)]]


def _lists(rows: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """``values`` as one list per row; ``rows`` has the row of each value, ascending."""
    ends = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=count))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _pairs(words: pa.Array, name: str, values: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([words, values], ["word", name])


def tag_tokens(tokens: pa.Array, lexicon: pa.Table, fields: tuple) -> pa.Array:
    """The annotation of sentences given as lists of tokens, as one struct of ``fields`` each.

    words: distinct tokens; POS, LEMMA, NER: sorted distinct (word, tag)
    pairs; score: summed, negation-aware polarity.
    """
    count = len(tokens)
    rows = np.repeat(np.arange(count), pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))
    coded = tokens.flatten().dictionary_encode()
    # Distinct tokens in binary order, so that the order of their numbers is that of the tokens.
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    ids = place[coded.indices.to_numpy()]
    words = coded.dictionary.take(pa.array(order))
    spelt = words.to_numpy(zero_copy_only=False).tolist()
    lower = [w.lower() for w in spelt]
    entry = pc.index_in(pa.array(lower, pa.string()), value_set=lexicon["word"].combine_chunks())
    known = np.flatnonzero(entry.is_valid())
    number = np.array([NUMBER.match(w) is not None for w in spelt], bool)
    previous = np.concatenate(([-1], ids[:-1]))[:len(ids)]
    previous[np.concatenate(([True], rows[1:] != rows[:-1]))[:len(ids)]] = -1
    # One number per (sentence, distinct token), in the order of both.
    size = max(1, len(spelt))
    of_row, of_word = np.divmod(_distinct(rows * size + ids), size)

    def looked_up(field: str) -> list:
        """The lexicon's ``field`` of each distinct token, null for a token it lacks."""
        values = [None] * len(spelt)
        for i, value in zip(known, lexicon[field].take(entry.drop_null()).to_pylist()):
            values[i] = value
        return values

    def tagged(name: str, tags: list) -> pa.Array:
        """The pairs of each distinct token with each of its tags."""
        sizes = np.array([len(t) for t in tags], np.int64)
        starts = np.cumsum(sizes) - sizes
        each = sizes[of_word]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        values = pa.array([t for found in tags for t in found], pa.string())
        return _lists(np.repeat(of_row, each), count, _pairs(
            words.take(pa.array(np.repeat(of_word, each))), name,
            values.take(pa.array(np.repeat(starts[of_word], each) + within))))

    def entities() -> pa.Array:
        """A number directly after ``$`` is money, so a number may have two tags."""
        after_sign = np.array([w == "$" for w in spelt] + [False], bool)[previous]
        row, tag = np.divmod(_distinct((rows * size + ids) * 2 + (number[ids] & ~after_sign)), size * 2)
        names = [n for e, is_number in zip(looked_up("entity"), number)
                 for n in ("MONEY" if is_number else e or "O", "NUMBER")]
        return _lists(row, count, _pairs(words.take(pa.array(tag // 2)), "ner", pa.array(names, pa.string()).take(pa.array(tag))))

    def score() -> pa.Array:
        polarity = np.array([p or 0 for p in looked_up("polarity")], np.int64)
        sign = np.where(np.array([w in NEGATIONS for w in lower] + [False], bool)[previous], -1, 1)
        return pa.array(np.bincount(rows, polarity[ids] * sign, count).astype(np.int32))

    build = {
        "words": lambda: _lists(of_row, count, words.take(pa.array(of_word))),
        "POS": lambda: tagged("pos", [found if found is not None else [_fallback_pos(w, n)]
                                      for found, w, n in zip(looked_up("pos"), spelt, number)]),
        "LEMMA": lambda: tagged("lemma", [found if found is not None else [w] for found, w in zip(looked_up("lemmas"), lower)]),
        "NER": entities,
        "score": score,
    }
    return pa.StructArray.from_arrays([build[f]() for f in fields], list(fields), mask=tokens.is_null())


def sentiment_class(score: Column) -> Column:
    """0 very negative (score <= -2) ... 4 very positive (score >= 2)."""
    return (F.when(score <= -2, 0).when(score == -1, 1).when(score == 0, 2)
            .when(score == 1, 3).otherwise(4)).cast("int")


def _with_fields(df: DataFrame, keys: list[str], sentence: str, tags: Column, fields) -> DataFrame:
    """``keys``, the sentence and ``fields``, taken from the struct ``tags``."""
    found = df.select(*keys, sentence, tags.alias("__tags"))
    return found.select(*keys, sentence, *[
        (sentiment_class(F.col("__tags.score")) if f == "sentiment" else F.col(f"__tags.{f}")).alias(f) for f in fields])


def annotate(df: DataFrame, keys: list[str], sentence: str, lexicon: Lexicon,
             fields=("words", "POS", "NER", "LEMMA", "sentiment")) -> DataFrame:
    """Annotate a table of sentences; keeps ``keys`` and ``sentence``."""
    if lexicon.as_map is None:
        return annotate_by_join(df, keys, sentence, lexicon, fields)
    entries, made = lexicon.as_map, _made_fields(fields)

    @F.arrow_udf(_struct_type(made))
    def tags(tokens: pa.Array) -> pa.Array:
        return tag_tokens(tokens, entries, made)

    return _with_fields(df, keys, sentence, tags(X.tokens(F.col(sentence))), fields)


def _made_fields(fields) -> tuple:
    """The fields to make for ``fields``: a sentiment is told from the score."""
    return tuple(dict.fromkeys("score" if f == "sentiment" else f for f in fields))


def _struct_type(fields: tuple) -> str:
    return "struct<" + ",".join(f"{f}:{FIELD_TYPES[f]}" for f in fields) + ">"


def annotate_by_join(df: DataFrame, keys: list[str], sentence: str, lexicon: Lexicon,
                     fields=("words", "POS", "NER", "LEMMA", "sentiment")) -> DataFrame:
    """Annotation for lexicons too large to travel whole.

    ``keys`` plus the sentence must identify a row.  Distinct lower-case
    words of each sentence are joined to the lexicon entries and regrouped per
    sentence (at most one entry per distinct word of the sentence); a batch of
    sentences is then annotated like in the other form, by the entries of its words.
    """
    ident = [*keys, sentence]
    words = (df.select(*ident, F.explode(F.array_distinct(
        F.transform(X.tokens(F.col(sentence)), F.lower))).alias("word")))
    known = words.join(lexicon.entries, "word", "inner")
    per_sentence = known.groupBy(*ident).agg(F.collect_list(F.struct(*ENTRY_FIELDS)).alias("__lex"))
    joined = df.select(*ident).join(per_sentence, ident, "left")
    made = _made_fields(fields)

    @F.arrow_udf(_struct_type(made))
    def tags(tokens: pa.Array, found: pa.Array) -> pa.Array:
        entries = pa.Table.from_struct_array(found.flatten())
        return tag_tokens(tokens, entries, made)

    return _with_fields(joined, keys, sentence, tags(X.tokens(F.col(sentence)), F.col("__lex")), fields)
