"""A word tagger trained on labelled words, and sentence annotation with it.

``WordTagger`` learns part of speech, lemma, entity and polarity from how the
words of a lexicon are written, so it also tags words that the lexicon lacks.
The caller chooses the features and the labelled words.  Training is one
aggregate per label over all labelled words; tagging runs once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import text as X
from sheaf.operators.annotate import Lexicon, annotate
from sheaf.sources.files import stored


def endings(word: Column) -> Column:
    """The word itself and its last one to four letters."""
    return F.concat(F.array(F.concat(F.lit("word "), word)),
                    F.array(*[F.concat(F.lit(f"{n} "), F.right(word, F.lit(n))) for n in range(1, 5)]))


def ending_change(word: Column, lemma: Column) -> Column:
    """How a word becomes its lemma: how many letters go from its end, and which follow."""
    places = F.sequence(F.lit(0), F.least(F.length(word), F.length(lemma)))
    kept = F.array_max(F.filter(places, lambda n: F.left(word, n) == F.left(lemma, n)))
    return F.concat_ws(" ", F.length(word) - kept, F.substring(lemma, kept + 1, F.length(lemma)))


def changed_ending(word: Column, change: Column) -> Column:
    """Apply an ``ending_change``; a word too short for it stays as it is."""
    dropped = F.substring_index(change, " ", 1).cast("int")
    added = F.substring(change, F.instr(change, " ") + 1, F.length(change))
    return F.when(dropped < F.length(word), F.concat(F.left(word, F.length(word) - dropped), added)).otherwise(word)


class WordTagger:
    """Naive Bayes over hashed word features, one model per label.

    ``features`` maps a lower-case word to an array of texts.  Without labelled
    words nothing is learnt, and the annotator's fixed rules apply.
    """

    LABELS = ("pos", "change", "entity", "polarity")

    def __init__(self, features: Callable[[Column], Column] = endings, buckets: int = 1 << 12, smoothing: float = 0.01):
        self.features = features
        self.hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="__parts", outputCol="__features")
        self.smoothing = smoothing
        self.models: dict[str, tuple] = {}

    def _with_features(self, words: DataFrame) -> DataFrame:
        return self.hashing.transform(words.withColumn("__parts", self.features(F.col("word"))))

    def fit(self, labelled: DataFrame) -> WordTagger:
        """Learn from rows of (word, pos, lemma, entity, polarity); a null label is no example."""
        word = F.lower("word")
        known = labelled.where(F.length("word") > 0).select(
            word.alias("word"), "pos", ending_change(word, F.lower("lemma")).alias("change"),
            F.coalesce("entity", F.lit("O")).alias("entity"),
            F.coalesce("polarity", F.lit(0)).cast("int").cast("string").alias("polarity"))
        examples = self._with_features(known)
        self.models = {}
        for label in self.LABELS:
            rows = examples.where(F.col(label).isNotNull()).select(label, "__features")
            if rows.isEmpty():
                continue
            index = StringIndexer(inputCol=label, outputCol="__label").fit(rows)
            model = NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol=f"__{label}",
                               rawPredictionCol="", probabilityCol="", smoothing=self.smoothing)
            self.models[label] = (index.labels, model.fit(index.transform(rows)))
        return self

    def entries(self, words: DataFrame) -> DataFrame:
        """Lexicon entries for every row of ``word``."""
        tagged = self._with_features(words)
        found = {}
        for label in self.LABELS:
            found[label] = F.lit(None).cast("string")
            if label in self.models:
                labels, model = self.models[label]
                tagged = model.transform(tagged)
                found[label] = F.get(F.array(*map(F.lit, labels)), F.col(f"__{label}").cast("int"))
        lemma = F.coalesce(changed_ending(F.col("word"), found["change"]), F.col("word"))
        return tagged.select(
            "word", F.array(F.coalesce(found["pos"], F.lit("NN"))).alias("pos"), F.array(lemma).alias("lemmas"),
            F.nullif(found["entity"], F.lit("O")).alias("entity"), found["polarity"].cast("int").alias("polarity"))


def annotate_with_tagger(sentences: DataFrame, keys: list[str], sentence: str, tagger: WordTagger) -> DataFrame:
    """Annotate sentences by a trained tagger; numbers and symbols follow fixed rules.

    ``keys`` and the sentence identify a row.  Tags are stored once per distinct word
    and then looked up like a lexicon.
    """
    words = sentences.select(F.explode(F.transform(X.tokens(F.col(sentence)), F.lower)).alias("word"))
    spelt = words.where(F.col("word").rlike(r"\p{L}")).distinct()
    entries = tagger.entries(spelt) if tagger.models else spelt.where("false").select(
        "word", F.array("word").alias("pos"), F.array("word").alias("lemmas"),
        F.col("word").alias("entity"), F.lit(0).alias("polarity"))
    return annotate(sentences, keys, sentence, Lexicon.from_entries(stored(entries, "word-tags")))
