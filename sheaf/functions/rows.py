"""Row helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true, evaluated after ``df``'s columns.

    A plain ``where`` on computed columns is pushed below the projection that
    computes them, and the optimizer then copies the expressions (a JSON
    parse, say) into the filter, evaluating them twice or more.  Emitting
    each row zero or one times from a generator keeps the test above the
    projection, so each expression runs once per row.
    """
    cols = df.columns
    flagged = df.select("*", F.coalesce(condition, F.lit(False)).alias("__keep"))
    once = F.when(F.col("__keep"), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    return flagged.select(*[F.col(f"`{c}`") for c in cols], F.explode(once).alias("__once")).drop("__once")
