"""Sort texts into topics without labels.

Texts become weighted bags of hashed lower-case words of unit length: a word counts less the
more texts have it.  Their main directions of variation are found first, since single words
say little about short texts; k-means then groups the texts along these.  Only matrices whose
size depends on ``buckets`` and ``directions`` reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, PCA, HashingTF, Normalizer, PCAModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions import text as X
from sheaf.sources.files import stored


def words(texts: DataFrame) -> DataFrame:
    """``texts`` with the distinct lower-case words of ``text`` in ``words``."""
    found = F.regexp_extract_all(F.lower(X.strip_markup(F.col("text"))), F.lit(X.WORD_TOKEN), 0)
    return texts.withColumn("words", F.array_distinct(found))


def main_directions(vectors: DataFrame, column: str, count: int, output: str) -> PCAModel:
    """The ``count`` directions along which the sparse vectors of ``column`` vary most.

    ``PCA`` centres every vector and so multiplies all its places, empty ones too.  Here only filled
    places are multiplied, and the sums are centred.  ``PCA`` then gets a few vectors that vary
    along the same directions.
    """
    # The added place holds 1, so its products are the sums of the others and the number of vectors.
    with_one = VectorAssembler(inputCols=[column, "__one"], outputCol="__row").transform(
        vectors.select(column, F.lit(1.0).alias("__one"))).select("__row")
    products = RowMatrix(MLUtils.convertVectorColumnsFromML(with_one, "__row")).computeGramianMatrix().toArray()
    products = products / products[-1, -1]
    mean = products[-1, :-1]
    variances, directions = np.linalg.eigh(products[:-1, :-1] - np.outer(mean, mean))
    main = (directions * np.sqrt(np.maximum(variances, 0)))[:, -count:].T
    alike = vectors.sparkSession.createDataFrame([(Vectors.dense(v),) for v in np.concatenate([main, -main])], [column])
    return PCA(k=count, inputCol=column, outputCol=output).fit(alike)


class TopicModel:
    """At most ``topics`` topics, numbered from 1, learnt from the wording of texts alone."""

    def __init__(self, topics: int = 20, buckets: int = 1 << 10, directions: int = 20, seed: int = 7):
        self.hashing = HashingTF(numFeatures=buckets, inputCol="words", outputCol="__counts")
        self.weighting = Pipeline(stages=[
            IDF(inputCol="__counts", outputCol="__weighted"),
            Normalizer(inputCol="__weighted", outputCol="__unit")])
        self.count = directions
        self.means = KMeans(k=topics, seed=seed, maxIter=30, featuresCol="__directions", predictionCol="__topic")
        self.directions: PipelineModel | None = None
        self.centres = None

    def fit_assign(self, texts: DataFrame, key: str) -> DataFrame:
        """Learn from all rows of ``key``, ``words``; return each key's ``topic`` and number of ``texts``.

        A key with several texts gets the topic of most of them.  With fewer than two
        texts there is nothing to tell apart, and all get topic 1.
        """
        if len(texts.head(2)) < 2:
            return texts.select(key, F.lit(1).alias("topic"), F.lit(1).cast("long").alias("texts"))
        counted = stored(self.hashing.transform(texts).select(key, "__counts"), "text-counts")
        weighting = self.weighting.fit(counted)
        main = main_directions(weighting.transform(counted), "__unit", self.count, "__directions")
        self.directions = PipelineModel([self.hashing, weighting, main])
        placed = stored(main.transform(weighting.transform(counted)).select(key, "__directions"), "text-directions")
        self.centres = self.means.fit(placed)
        of_text = self.centres.transform(placed).groupBy(key, "__topic").agg(F.count(F.lit(1)).alias("texts"))
        # The topic of most texts; ties go to the smaller number.
        best = F.min(F.struct((-F.col("texts")).alias("texts"), "__topic"))["__topic"]
        return of_text.groupBy(key).agg((best + 1).cast("int").alias("topic"), F.sum("texts").alias("texts"))
