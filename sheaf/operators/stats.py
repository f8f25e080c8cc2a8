"""Distribution statistics over a numeric column, overall or per group.

* Summary statistics use built-in aggregates, combined map-side.
* Exact quantiles rank values inside range partitions of (group, value):
  a large group is spread over many tasks instead of being gathered into
  one, and no per-group value map is kept in memory.
* Approximate quantiles use Spark's mergeable quantile sketch.
* Whole-column scalars (minimum, maximum, cut points) are computed by one
  aggregate and fed back as literals; they are a handful of numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheaf.sources.files import stored

DEFAULT_PROBS = (0.25, 0.5, 0.75)

# Groups up to this many values use the in-memory exact percentile aggregate.
IN_MEMORY_QUANTILE_LIMIT = 1_000_000


def finite(value: Column) -> Column:
    """The value with NaN and infinities turned into null."""
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), None).otherwise(value)


def summary(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """n, min, max, sum, mean, sample variance and deviation per group.

    Nulls and NaN are skipped; sum is 0 and the rest null when a group has no
    values; variance and deviation are null below two values.
    """
    v = finite(F.col(value))
    return df.groupBy(*group).agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("sum"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
        F.stddev_samp(v).alias("deviation"),
    )


def rank_within_groups(df: DataFrame, group: list[str], value: str,
                       partitions: int | None = None) -> DataFrame:
    """Rows with a 1-based ``__rank`` of ``value`` within its group and the group size ``__n``.

    Rows are range-partitioned by (group, value) and sorted inside each
    partition, so a large group spreads over many tasks.  They are stored, since
    another pass could draw other partition bounds.  A row's position
    inside its partition comes from ``monotonically_increasing_id`` (no second
    shuffle); the counts of earlier partitions for the same group (a table of
    at most partitions x groups rows) shift it to the rank in the group.
    """
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    order = [F.col(g).asc_nulls_last() for g in group] + [F.col(value).asc()]
    ranged = stored(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                    .withColumn("__part", F.spark_partition_id())
                    .withColumn("__idx", F.monotonically_increasing_id()), "ranked-rows")
    sizes = ranged.groupBy("__part", *group).agg(F.count(F.lit(1)).alias("__size"),
                                                 F.min("__idx").alias("__first"))
    before = Window.partitionBy(*group).orderBy("__part")
    offsets = sizes.select(
        F.col("__part").alias("__opart"), *[F.col(g).alias(f"__o_{g}") for g in group],
        "__first",
        (F.sum("__size").over(before) - F.col("__size")).alias("__offset"),
        F.sum("__size").over(Window.partitionBy(*group)).alias("__n"))
    cond = [F.col("__part") == F.col("__opart")] + [
        F.col(g).eqNullSafe(F.col(f"__o_{g}")) for g in group]
    joined = ranged.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__offset") + F.col("__idx") - F.col("__first") + 1).alias("__rank"),
        F.col("__n"))


def exact_quantiles(df: DataFrame, group: list[str], value: str,
                    probs=DEFAULT_PROBS, names=("q1", "median", "q3"),
                    in_memory_limit: int = IN_MEMORY_QUANTILE_LIMIT,
                    largest: int | None = None) -> DataFrame:
    """Exact quantiles per group, interpolated at position (n-1)p of the sorted values.

    Groups without values get no row.  The largest group's size is checked
    first: up to ``in_memory_limit`` values per group, Spark's exact
    ``percentile`` aggregate (a mergeable value-count map per group) is used;
    above it, values are ranked over range partitions so that no group has
    to fit in one task's memory.  ``largest`` may give an upper bound on the
    largest group (for example the source table's row count, read from file
    metadata) to skip the check.
    """
    values = df.select(*group, finite(F.col(value)).alias(value)).where(F.col(value).isNotNull())
    if largest is None or largest > in_memory_limit:
        largest = values.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    if largest <= in_memory_limit:
        grouped = values.groupBy(*group).agg(
            F.count(F.lit(1)).alias("n"), F.percentile(F.col(value), list(probs)).alias("__q"))
        return grouped.select(*group, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
    return ranked_quantiles(values, group, value, probs, names)


def ranked_quantiles(values: DataFrame, group: list[str], value: str,
                     probs=DEFAULT_PROBS, names=("q1", "median", "q3")) -> DataFrame:
    """Exact quantiles from ranks over range partitions; only the (at most two per
    probability) rows at the needed ranks survive the rank step."""
    ranked = rank_within_groups(values, group, value)
    pos = [(F.col("__n") - 1) * F.lit(p) for p in probs]
    lo_rank = [F.floor(h) + 1 for h in pos]
    hi_rank = [F.least(F.floor(h) + 2, F.col("__n")) for h in pos]
    needed = None
    for lo, hi in zip(lo_rank, hi_rank):
        cond = (F.col("__rank") == lo) | (F.col("__rank") == hi)
        needed = cond if needed is None else (needed | cond)
    picked = ranked.where(needed).select(
        *group, value, "__rank", "__n",
        *[lo.alias(f"__lo{i}") for i, lo in enumerate(lo_rank)],
        *[hi.alias(f"__hi{i}") for i, hi in enumerate(hi_rank)],
        *[(h - F.floor(h)).alias(f"__frac{i}") for i, h in enumerate(pos)])
    aggs = [F.first("__n").alias("n")]
    for i, _ in enumerate(probs):
        aggs.append(F.max(F.when(F.col("__rank") == F.col(f"__lo{i}"), F.col(value))).alias(f"__a{i}"))
        aggs.append(F.max(F.when(F.col("__rank") == F.col(f"__hi{i}"), F.col(value))).alias(f"__b{i}"))
        aggs.append(F.first(f"__frac{i}").alias(f"__f{i}"))
    grouped = picked.groupBy(*group).agg(*aggs)
    return grouped.select(
        *group, "n",
        *[(F.col(f"__a{i}") + F.col(f"__f{i}") * (F.col(f"__b{i}") - F.col(f"__a{i}"))).alias(nm)
          for i, nm in enumerate(names)])


def approx_quantiles(df: DataFrame, group: list[str], value: str, probs=DEFAULT_PROBS,
                     names=("q1", "median", "q3"), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch; each is an observed value
    whose rank is within about n/accuracy of the exact one.  n is exact."""
    v = finite(F.col(value))
    qs = F.percentile_approx(v, list(probs), accuracy)
    grouped = (df.groupBy(*group).agg(F.count(v).alias("n"), qs.alias("__q"))
               .where(F.col("n") > 0))
    return grouped.select(*group, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def box_summary(df: DataFrame, group: list[str], value: str,
                in_memory_limit: int = IN_MEMORY_QUANTILE_LIMIT,
                largest: int | None = None) -> DataFrame:
    """Quartiles, whiskers (outermost observed values within 1.5 IQR) and outlier count.

    The per-group quartiles (one row per group) are joined back to the values;
    the join strategy is left to adaptive execution, which broadcasts the
    quartile table only when its measured size is small.
    """
    quart = exact_quantiles(df, group, value, in_memory_limit=in_memory_limit,
                            largest=largest).select(
        *[F.col(g).alias(f"__q_{g}") for g in group], "q1", "median", "q3")
    values = df.select(*group, finite(F.col(value)).alias("__v")).where(F.col("__v").isNotNull())
    cond = [F.col(g).eqNullSafe(F.col(f"__q_{g}")) for g in group]
    joined = values.join(quart, cond, "inner").select(*group, "__v", "q1", "median", "q3")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    # Values below the low whisker are exactly those below the low fence (and
    # likewise above), so one aggregate gives whiskers and outliers.
    return joined.groupBy(*group).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("__v") >= lo_fence, F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= hi_fence, F.col("__v"))).alias("whisker_high"),
        F.count_if((F.col("__v") < lo_fence) | (F.col("__v") > hi_fence)).alias("outliers"),
    )


def column_extent(df: DataFrame, value: str) -> tuple[int, float | None, float | None]:
    """(count, minimum, maximum) of a column's finite values; one small aggregate."""
    v = finite(F.col(value))
    row = df.agg(F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    return int(row["n"]), row["lo"], row["hi"]


def global_quantiles(df: DataFrame, value: str, probs=DEFAULT_PROBS,
                     largest: int | None = None) -> list[float]:
    """Exact quantiles of a whole column, interpolated at (n-1)p."""
    keyed = df.select(F.lit(0).alias("__all"), F.col(value))
    row = exact_quantiles(keyed, ["__all"], value, probs,
                          names=tuple(f"q{i}" for i in range(len(probs))),
                          largest=largest).first()
    if row is None:
        return []
    return [row[f"q{i}"] for i in range(len(probs))]


def histogram(df: DataFrame, value: str, bins: int | None = None,
              span: tuple[float, float] | None = None, edges: list[float] | None = None) -> DataFrame:
    """Equal-width histogram; default ceil(log2(n) + 1) bins; last bin closed; empty bins kept.

    Bin i covers [lo + i*width, lo + (i+1)*width); the maximum goes to the last
    bin.  When all values are equal they fall in bin 0.  ``span`` sets lo and hi
    instead of the extremes, and ``edges`` gives the rising bin edges themselves.
    Values outside count in no bin, though ``frequency`` is the share of all values.
    """
    spark = df.sparkSession
    n, lo, hi = column_extent(df, value)
    schema = T.StructType([T.StructField("bin", T.IntegerType()),
                           T.StructField("lower", T.DoubleType()),
                           T.StructField("upper", T.DoubleType()),
                           T.StructField("count", T.LongType()),
                           T.StructField("frequency", T.DoubleType())])
    if n == 0:
        return spark.createDataFrame([], schema)
    v = finite(F.col(value))
    if edges is not None:
        return _edge_histogram(df, v, sorted(edges), n)
    k = bins or int(math.ceil(math.log2(n) + 1))
    lo, hi = span or (lo, hi)
    width = (hi - lo) / k
    lit_lo, lit_w = F.lit(float(lo)), F.lit(float(width))
    if width > 0:
        guess = F.floor((v - lit_lo) / lit_w).cast("int")
        guess = F.when(v < lit_lo + guess * lit_w, guess - 1).otherwise(guess)
        guess = F.when(v >= lit_lo + (guess + 1) * lit_w, guess + 1).otherwise(guess)
        idx = F.least(F.greatest(guess, F.lit(0)), F.lit(k - 1))
    else:
        idx = F.lit(0)
    # Other values go to a bin of their own, which the join leaves out.  A filter, or a bin that may be
    # null, would be tested below the columns of df and compute them twice.
    idx = F.when(v.isNotNull() if span is None else v.between(float(lo), float(hi)), idx).otherwise(-1)
    counts = (df.groupBy(idx.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    edges = spark.range(k).select(
        F.col("id").cast("int").alias("bin"),
        (lit_lo + F.col("id") * lit_w).alias("lower"),
        (lit_lo + (F.col("id") + 1) * lit_w).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    (F.coalesce("count", F.lit(0)) / F.lit(float(n))).alias("frequency")))


def _edge_histogram(df: DataFrame, value: Column, edges: list[float], n: int) -> DataFrame:
    """Counts between explicit edges, all in one aggregate."""
    last = len(edges) - 2
    pairs = list(zip(edges, edges[1:]))
    inside = [(value >= lo) & ((value <= hi) if i == last else (value < hi)) for i, (lo, hi) in enumerate(pairs)]
    counts = df.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(inside)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"),
                 F.col(f"c{i}").alias("count"), (F.col(f"c{i}") / F.lit(float(n))).alias("frequency"))
        for i, (lo, hi) in enumerate(pairs)])))


def quantile_buckets(df: DataFrame, value: str, probs=DEFAULT_PROBS,
                     largest: int | None = None) -> Column:
    """Bucket = number of cut points (quantiles of the column) at or below the value."""
    cuts = global_quantiles(df, value, probs, largest=largest)
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col(value) >= F.lit(float(c)), 1).otherwise(0)
    return bucket.cast("int")


def value_buckets(df: DataFrame, value: str, count: int = 10) -> Column:
    """Equal-width bucket between the column's minimum and maximum, clamped to 0..count-1."""
    _, lo, hi = column_extent(df, value)
    if lo is None or hi == lo:
        return F.lit(0)
    raw = F.floor(F.lit(float(count)) * (F.col(value) - F.lit(float(lo))) / F.lit(float(hi - lo)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(count - 1)).cast("int")


def rescale(df: DataFrame, value: str, clamp: bool = False, to: tuple[float, float] = (0.0, 1.0)) -> Column:
    """Min-max rescale to the range ``to``, which may fall; a constant column maps to its start."""
    _, lo, hi = column_extent(df, value)
    start, end = map(float, to)
    if lo is None or hi == lo:
        return F.lit(start)
    scaled = (F.col(value) - F.lit(float(lo))) / F.lit(float(hi - lo))
    if clamp:
        scaled = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))
    return scaled if (start, end) == (0.0, 1.0) else F.lit(start) + scaled * F.lit(end - start)


def threshold_buckets(value: Column, cuts: list[float]) -> Column:
    """Bucket by explicit cut points: the number of cuts at or below the value,
    so a value on a cut goes up.  Null stays null."""
    out = F.lit(0)
    for c in sorted(cuts):
        out = out + F.when(value >= F.lit(float(c)), 1).otherwise(0)
    return F.when(value.isNotNull(), out.cast("int"))
