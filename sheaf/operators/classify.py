"""A text classifier trained across the cluster.

Texts become sets of hashed lower-case tokens.  A chi-squared test keeps the tokens whose
presence depends on the label beyond chance, and a multinomial logistic regression
weighs those.  Training makes one pass to test and a few passes over the stored, selected
features; only counts and sums of gradients reach the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions import text as X
from sheaf.sources.files import stored


class TextClassifier:
    """Learns labels from (text, label) rows and proposes one for each group of texts.

    ``buckets`` bounds the tokens told apart, and ``error`` is the chance that any token is
    kept although it says nothing.  Where no token tells labels apart, every proposal is the
    most frequent label; without labelled rows proposals are null.
    """

    def __init__(self, buckets: int = 1 << 16, error: float = 0.05, regularisation: float = 1e-4, rounds: int = 20):
        self.hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="__tokens", outputCol="__all")
        self.selector = UnivariateFeatureSelector(
            featuresCol="__all", outputCol="__features", labelCol="__label", selectionMode="fwe").setFeatureType(
            "categorical").setLabelType("categorical").setSelectionThreshold(error)
        self.regression = LogisticRegression(
            featuresCol="__features", labelCol="__label", probabilityCol="__probability", rawPredictionCol="", predictionCol="",
            family="multinomial", regParam=regularisation, maxIter=rounds, standardization=False)
        self.labels: list[str] = []
        self.selected = self.model = None

    def _tokens(self, texts: DataFrame) -> DataFrame:
        tokens = F.array_distinct(F.transform(X.tokens(X.strip_markup(F.col("text"))), F.lower))
        return self.hashing.transform(texts.withColumn("__tokens", tokens)).drop("__tokens", "text")

    def _label(self, number: Column) -> Column:
        return F.get(F.array(*map(F.lit, self.labels)), number.cast("int"))

    def fit(self, rows: DataFrame) -> TextClassifier:
        """Learn from rows of (text, label); rows without either are no examples."""
        rows = rows.where(F.col("label").isNotNull() & F.col("text").isNotNull()).select("text", "label")
        examples = stored(self._tokens(rows), "examples")
        # The most frequent label comes first.
        uses = examples.groupBy("label").agg(F.count(F.lit(1)).alias("uses")).orderBy(F.desc("uses"), "label")
        self.labels = [r["label"] for r in uses.collect()]
        self.selected = self.model = None
        if len(self.labels) > 1:
            number = F.array_position(F.array(*map(F.lit, self.labels)), F.col("label")) - 1
            examples = examples.withColumn("__label", number.cast("double"))
            self.selected = self.selector.fit(examples)
            if self.selected.selectedFeatures:
                chosen = self.selected.transform(examples).select("__label", "__features")
                self.model = self.regression.fit(stored(chosen, "selected-examples"))
        return self

    def propose(self, rows: DataFrame, key: str) -> DataFrame:
        """``key`` and the ``label`` that its texts fit best; keys with the same one text get the same label."""
        if self.model is None:
            return rows.select(key).distinct().withColumn("label", F.lit(self.labels[0] if self.labels else None).cast("string"))
        scored = self.model.transform(self.selected.transform(self._tokens(rows))).groupBy(key).agg(
            vector_to_array(Summarizer.mean(F.col("__probability"))).alias("scores"))
        return scored.select(key, self._label(F.array_position("scores", F.array_max("scores")) - 1).alias("label"))
