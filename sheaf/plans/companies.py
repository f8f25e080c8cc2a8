"""Complaints compared across imports, companies, months and circumstances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.functions.dates import parse_us_date
from sheaf.operators.complaints import received_month
from sheaf.operators.nesting import nest
from sheaf.plans.etl import MONTHLY_ROWS_CTE, complaint_rows
from sheaf.session import fresh_path
from sheaf.sources import files
from sheaf.sources.tables import read_raw_complaints

SURROUNDING_SPACE = " \t\r\n"


def import_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields in which the imported rows of one complaint do not all hold the same value.

    ``values`` has the different texts in binary order; ``has_null`` tells whether a row has none.
    """
    return conflicting_values(read_raw_complaints(spark, tables_dir), "complaint_id",
                              [f for f in schemas.RAW_COMPLAINT_FIELDS if f != "complaint_id"])


def conflicting_values(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``key``, ``field``, ``values`` and ``has_null`` where rows of one key differ in a field.

    A key with a single row cannot conflict, so only rows of repeated keys are taken apart
    into one entry per field.  Rows without a key are left out.
    """
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select(key)
    entries = rows.join(repeated, key, "left_semi").select(key, F.posexplode(F.array(*[F.col(f) for f in fields])).alias("at", "value"))
    held = entries.groupBy(key, "at").agg(F.collect_set("value").alias("values"), F.max(F.col("value").isNull()).alias("has_null"))
    return held.where(F.size("values") + F.col("has_null").cast("int") > 1).select(
        key, F.get(F.array(*map(F.lit, fields)), F.col("at")).alias("field"), F.sort_array("values").alias("values"), "has_null")


def company_key(company: Column) -> Column:
    """What the spellings of one company have in common: no surrounding white space, lower case."""
    return F.lower(F.btrim(company, F.lit(SURROUNDING_SPACE)))


def company_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints, late responses, disputes and median days until forwarding of every company.

    Rows first shrink to one per company and complaint, so repeated rows change
    nothing and the medians are taken over small whole numbers.  A company goes by
    the spelling that most of its complaints use.
    """
    delay = F.date_diff(parse_us_date(F.col("date_sent_to_company")), parse_us_date(F.col("date_received")))
    cases = read_raw_complaints(spark, tables_dir).groupBy(company_key(F.col("company")).alias("key"), "complaint_id").agg(
        F.collect_set("company").alias("spellings"),
        F.max(F.coalesce(F.col("timely_response") == "No", F.lit(False))).cast("int").alias("late"),
        F.max(F.coalesce(F.col("consumer_disputed") == "Yes", F.lit(False))).cast("int").alias("disputed"),
        F.min(delay).alias("days"))
    scores = cases.groupBy("key").agg(
        F.count(F.lit(1)).alias("complaints"), F.avg("late").alias("late_share"), F.avg("disputed").alias("disputed_share"),
        F.median("days").alias("median_days"))
    names = cases.select("key", F.explode_outer("spellings").alias("company")).groupBy("key", "company").agg(
        F.count(F.lit(1)).alias("uses")).groupBy("key").agg(F.min(F.struct(-F.col("uses"), "company"))["company"].alias("company"))
    same = scores["key"].eqNullSafe(names["key"])
    return scores.join(names, same).select("company", "complaints", "late_share", "disputed_share", "median_days")


def case_files(rows: DataFrame) -> DataFrame:
    """Monthly rows as one file per company and month, nested by product and issue in order of receipt."""
    dated = rows.withColumn("received_month", received_month())
    nested = nest(dated, ["company", "received_month"], [("product", "products"), ("issue", "issues")],
                  ["complaint_id", "received_date", "state"], ["received_date", "complaint_id", "state"])
    held = F.aggregate("products", F.lit(0), lambda n, product: n + F.aggregate(
        product["issues"], F.lit(0), lambda m, issue: m + F.size(issue["entries"])))
    return nested.select("company", F.col("received_month").alias("month"), held.cast("long").alias("complaints"), "products")


def company_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every company's monthly files as JSON, one object each, and read them back."""
    target = fresh_path(spark, "case-files")
    found = case_files(complaint_rows(spark, tables_dir))
    files.write_json_lines(found, target)
    return files.read_json_lines(spark, target, found.schema)


def complaint_surges(spark: SparkSession, tables_dir: str, months: int = 12, least: int = 12) -> DataFrame:
    """Rate each month of a company's complaints about a product against the ``months`` before.

    A month surges when it exceeds the mean of these months by more than three times that mean's square
    root and they had ``least`` complaints in all.  With their sum s, complaints c and n months this is
    ``(n*c - s)**2 > 9*n*s``, which needs no rounding.
    """
    rows = complaint_rows(spark, tables_dir).where("received_date is not null")
    counts = rows.groupBy("company", "product", received_month().alias("month"), (F.col("year") * 12 + F.col("month")).alias("at")).agg(
        F.count_distinct("complaint_id").alias("complaints"))
    series = Window.partitionBy("company", "product")
    before = F.coalesce(F.sum("complaints").over(series.orderBy("at").rangeBetween(-months, -1)), F.lit(0))
    rated = counts.select("*", before.alias("before"), F.min("at").over(series).alias("first")).where(F.col("at") >= F.col("first") + months)
    above = (F.col("complaints") * months - F.col("before")).cast("decimal(19,0)")
    return rated.select("company", "product", "month", "complaints", (F.col("before") / months).alias("expected"),
                        ((F.col("before") >= least) & (above > 0) & (above * above > F.col("before") * (9 * months))).alias("surge"))


CIRCUMSTANCES = ("company", "company_response_to_consumer", "issue", "product", "state", "submitted_via")


def dispute_drivers(spark: SparkSession, tables_dir: str, least_percent: int = 1) -> DataFrame:
    """Combinations of circumstances under which complaints are disputed more often than under any part of them.

    Cases are counted once per combination of all circumstances.  Values that are too rare by
    themselves are in no frequent combination, so they are dropped before all subsets of
    the circumstances are counted; what is left has at most ``100 / least_percent`` rows per subset.
    """
    cases = read_raw_complaints(spark, tables_dir).select("complaint_id", "consumer_disputed", *CIRCUMSTANCES).distinct()
    counts = files.stored(cases.groupBy(*CIRCUMSTANCES).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("consumer_disputed") == "Yes").alias("d")), "circumstances")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    values = counts.select("n", F.posexplode(F.array(*CIRCUMSTANCES)).alias("at", "value")).groupBy("at", "value").agg(
        F.sum("n").alias("n")).where((F.col("n") * 100 >= total * least_percent) & F.col("value").isNotNull()).collect()
    common = {name: [r["value"] for r in values if r["at"] == k] for k, name in enumerate(CIRCUMSTANCES)}
    held = counts.select("n", "d", *[F.when(F.col(f).isin(common[f]), F.col(f)).alias(f) for f in CIRCUMSTANCES])
    given = F.filter(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in CIRCUMSTANCES]),
                     lambda c: c["value"].isNotNull())
    # In a row of the cube a null is a circumstance left out, unless the cube counts that one.
    patterns = held.cube(*CIRCUMSTANCES).agg(F.sum("n").alias("cases"), F.sum("d").alias("disputed"), F.grouping_id().alias("left_out")).select(
        given.alias("conditions"), "cases", "disputed", "left_out").where(
        (F.size("conditions") + F.bit_count("left_out") == len(CIRCUMSTANCES)) & (F.col("cases") * 100 >= total * least_percent))
    patterns = files.stored(patterns.drop("left_out"), "patterns")
    parts = F.transform(F.sequence(F.lit(0), F.call_function("shiftleft", F.lit(1), F.size("conditions")) - 2), lambda mask: F.filter(
        "conditions", lambda _, k: F.getbit(mask, k) == 1))
    smaller = patterns.select(F.col("conditions").alias("part"), F.col("cases").alias("part_cases"), F.col("disputed").alias("part_disputed"))
    exceeds = F.col("disputed").cast("decimal(19,0)") * F.col("part_cases") > F.col("part_disputed").cast("decimal(19,0)") * F.col("cases")
    usual = F.max(F.when(F.size("part") == 0, F.col("part_disputed") / F.col("part_cases")))
    found = patterns.where(F.size("conditions") > 0).withColumn("part", F.explode(parts)).join(smaller, "part").groupBy(
        "conditions", "cases", "disputed").agg(F.bool_and(exceeds).alias("leads"), usual.alias("usual")).where("leads")
    share = F.col("disputed") / F.col("cases")
    return found.select("conditions", "cases", "disputed", share.alias("share"), (share / F.col("usual")).alias("lift"))


# -- SQL statements of the results (DuckDB) ---------------------------------------------------

IMPORT_CONFLICTS_SQL = """
WITH entries AS (
  SELECT complaint_id, field, value
  FROM complaints_raw UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (complaint_id))))
)
SELECT complaint_id, field, list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS values,
       bool_or(value IS NULL) AS has_null
FROM entries GROUP BY 1, 2
HAVING count(DISTINCT value) + max(CAST(value IS NULL AS INTEGER)) > 1"""


def us_date_sql(text: str) -> str:
    """A US date text as a date; null where it is none."""
    year = f"CAST(regexp_extract({text}, '([0-9]+)$', 1) AS INTEGER)"
    return rf"""CASE WHEN regexp_matches({text}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})$')
      THEN CAST(try_strptime(printf('%04d-', CASE WHEN length(split_part({text}, '/', 3)) = 4 THEN {year}
        WHEN {year} >= 69 THEN 1900 + {year} ELSE 2000 + {year} END)
        || split_part({text}, '/', 1) || '-' || split_part({text}, '/', 2), '%Y-%m-%d') AS DATE) END"""


COMPANY_SCORECARD_SQL = f"""
WITH delays AS (
  SELECT *, lower(trim(company, ' ' || chr(9) || chr(10) || chr(13))) AS key,
         {us_date_sql('date_sent_to_company')} - {us_date_sql('date_received')} AS delay
  FROM complaints_raw
),
cases AS (
  SELECT key, complaint_id, coalesce(bool_or(timely_response = 'No'), false) AS late,
         coalesce(bool_or(consumer_disputed = 'Yes'), false) AS disputed, min(delay) AS days
  FROM delays GROUP BY 1, 2
),
names AS (
  SELECT key, company, row_number() OVER (PARTITION BY key ORDER BY count(DISTINCT complaint_id) DESC, company) AS place
  FROM delays GROUP BY 1, 2
)
SELECT n.company, count(*) AS complaints, avg(CAST(late AS INTEGER)) AS late_share,
       avg(CAST(disputed AS INTEGER)) AS disputed_share, CAST(median(days) AS DOUBLE) AS median_days
FROM cases c JOIN names n ON c.key IS NOT DISTINCT FROM n.key AND n.place = 1 GROUP BY n.key, n.company"""

COMPLAINT_SURGES_SQL = f"""
WITH {MONTHLY_ROWS_CTE},
counts AS (SELECT company, product, CAST(date_trunc('month', received_date) AS DATE) AS month, count(DISTINCT complaint_id) AS c
           FROM monthly WHERE received_date IS NOT NULL GROUP BY 1, 2, 3),
rated AS (
  SELECT *, min(month) OVER (PARTITION BY company, product) AS first,
         coalesce(sum(c) OVER (PARTITION BY company, product ORDER BY month
                               RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING), 0) AS s
  FROM counts
)
SELECT company, product, month, c AS complaints, s / 12 AS expected,
       s >= 12 AND 12 * c > s AND (12 * c - s) * (12 * c - s) > 108 * s AS surge
FROM rated WHERE month >= first + INTERVAL 12 MONTH"""
