"""Figures that stay current while complaints and text lines arrive, and summaries that answer any selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.functions import text as X
from sheaf.functions.dates import parse_us_date, utc_date
from sheaf.operators.annotate import Lexicon, annotate
from sheaf.operators.complaints import monthly_complaints, received_month
from sheaf.operators.facets import entries_per_dimension
from sheaf.operators.selection import Selection
from sheaf.plans.dashboard import DASHBOARD_SELECTION, DIMENSIONS, count_cube, key_text
from sheaf.plans.text import TEXT_SENTENCES_CTE, load_lexicon
from sheaf.session import fresh_path
from sheaf.sources.files import stored
from sheaf.sources.tables import read_raw_complaints, read_table, semi_join_on_lookup, spread
from sheaf.streaming.jobs import TEXT_TRIGGER_SECONDS, table_stream, text_stream
from sheaf.streaming.sinks import run_available
from sheaf.streaming.totals import RunningTotals


# -- daily sentiment of arriving text lines -------------------------------------------------

def daily_sentiment(lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Lines with a sentence, distinct sentences per line, negative ones and summed sentiment per UTC day sent."""
    sentences = lines.select("line_id", utc_date(F.col("sent_at")).alias("day"), F.posexplode(F.array_distinct(
        X.sentences(X.strip_markup(F.col("value"))))).alias("position", "sentence"))
    records = annotate(sentences, ["line_id", "day", "position"], "sentence", lexicon, fields=("sentiment",))
    return records.groupBy("day").agg(
        F.count_if(F.col("position") == 0).alias("lines"), F.count(F.lit(1)).alias("sentences"),
        F.count_if(F.col("sentiment") <= 1).alias("negative"), F.sum("sentiment").alias("sentiment"))


def follow_sentiment(lines: DataFrame, lexicon: Lexicon, path: str, checkpoint: str) -> RunningTotals:
    """Add every line that is available to the daily figures in ``path``, then stop."""
    totals = RunningTotals(path, ["day"], lambda batch: daily_sentiment(spread(batch), lexicon))
    run_available(lines, totals, checkpoint, TEXT_TRIGGER_SECONDS)
    return totals


def stream_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sentiment trend after streaming in all text lines."""
    base = fresh_path(spark, "sentiment-trend")
    totals = follow_sentiment(text_stream(spark, tables_dir), load_lexicon(spark, tables_dir), f"{base}/totals", f"{base}/checkpoint")
    return totals.read(spark).select("day", "lines", "sentences", "negative",
                                     (F.col("sentiment") / F.col("sentences")).alias("mean_sentiment"))


# -- the dashboard's counts ---------------------------------------------------------------------

def follow_cube(complaints: DataFrame, watchlist: DataFrame, path: str, checkpoint: str) -> RunningTotals:
    """Add every raw complaint that is available to the dashboard's counts in ``path``, then stop."""
    totals = RunningTotals(path, list(DIMENSIONS), lambda batch: count_cube(
        monthly_complaints(semi_join_on_lookup(batch, "company", watchlist, "company"))))
    run_available(complaints, totals, checkpoint)
    return totals


def live_dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's counts per month, company, product, issue and year after streaming in all complaints."""
    base = fresh_path(spark, "live-cube")
    stream = table_stream(spark, tables_dir, "complaints_raw", schemas.RAW_COMPLAINT)
    return follow_cube(stream, read_table(spark, tables_dir, "watchlist"), f"{base}/totals", f"{base}/checkpoint").read(spark)


# -- distinct complaints and delays from stored sketches -----------------------------------------

# Theta sketches are exact up to 2**14 distinct values and off by about 0.8 % beyond.
DISTINCT_BITS = 14
# With this size the position of a quantile is off by about 0.4 % of the rows.
QUANTILE_SIZE = 800


def summary_cube(raw: DataFrame) -> DataFrame:
    """Sketches of the complaint ids and of the days until forwarding, per cell of the dashboard's dimensions.

    Cells of later imports can simply be added: sketches of one cell merge like those of several.
    """
    rows = raw.select("complaint_id", "company", "product", "issue", parse_us_date(F.col("date_received")).alias("received"),
                      parse_us_date(F.col("date_sent_to_company")).alias("sent"))
    rows = rows.select("*", F.year("received").alias("year"), F.month("received").alias("month_number"))
    return rows.groupBy(F.make_date("year", "month_number", F.lit(1)).alias("month"), "company", "product", "issue", "year").agg(
        F.theta_sketch_agg("complaint_id", DISTINCT_BITS).alias("ids"),
        F.count(F.date_diff("sent", "received")).alias("delays_known"),
        F.kll_sketch_agg_bigint(F.date_diff("sent", "received").cast("long"), QUANTILE_SIZE).alias("delays"))


def estimates(cube: DataFrame, selection: Selection) -> DataFrame:
    """Distinct complaints, median and 90 % quantile of the delays for every key of every dimension.

    Each dimension ignores its own filter, and every key keeps its row, as in the exact facets.
    """
    entries = entries_per_dimension(cube, {d: F.col(d) for d in DIMENSIONS}, selection, key_text(), ["ids", "delays", "delays_known"])
    passes = F.col("passes")
    merged = entries.groupBy("dimension", "key").agg(
        F.theta_union_agg(F.when(passes, F.col("ids")), DISTINCT_BITS).alias("ids"),
        F.kll_merge_agg_bigint(F.when(passes & (F.col("delays_known") > 0), F.col("delays")), QUANTILE_SIZE).alias("delays"),
        F.sum(F.when(passes, F.col("delays_known"))).alias("known"))

    def quantile(p: float):
        return F.when(F.col("known") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(p))).cast("int")

    return merged.select("dimension", "key", F.coalesce(F.theta_sketch_estimate("ids"), F.lit(0)).cast("long").alias("complaints"),
                         quantile(0.5).alias("median_days"), quantile(0.9).alias("p90_days"))


def dashboard_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates under the dashboard's standing selection, from stored summaries alone."""
    raw = semi_join_on_lookup(read_raw_complaints(spark, tables_dir), "company", read_table(spark, tables_dir, "watchlist"), "company")
    return estimates(stored(summary_cube(raw), "summary-cube"), DASHBOARD_SELECTION)


# -- SQL statement of the result (DuckDB) ---------------------------------------------------

STREAM_SENTIMENT_TREND_SQL = f"""
WITH {TEXT_SENTENCES_CTE}
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(DISTINCT r.line_id) AS lines, count(*) AS sentences,
       count(*) FILTER (WHERE sentiment <= 1) AS negative, avg(sentiment) AS mean_sentiment
FROM records r JOIN complaint_text USING (line_id) GROUP BY 1"""
