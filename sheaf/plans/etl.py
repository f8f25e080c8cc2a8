"""Complaint ETL and the dashboard's working-set export.

``run_complaint_etl`` is the stored job: read raw complaints under the
declared schema, derive the dated monthly-complaint rows, and write them once
to an explicit target partitioned by year (so year filters prune files).  The
named queries below bind it to a tables folder and return the stored rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.operators.complaints import complaint_detail, conform, monthly_complaints, record_key
from sheaf.operators.ranking import number_rows
from sheaf.session import fresh_path, table_path
from sheaf.sources import files
from sheaf.sources.tables import read_raw_complaints, read_table, semi_join_on_lookup

log = logging.getLogger("sheaf")


def complaint_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly-complaint rows derived from raw complaints (not stored)."""
    return monthly_complaints(read_raw_complaints(spark, tables_dir))


def watchlist_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly-complaint rows of the watchlist companies (exact name match)."""
    watchlist = read_table(spark, tables_dir, "watchlist")
    raw = semi_join_on_lookup(read_raw_complaints(spark, tables_dir), "company",
                              watchlist, "company")
    return monthly_complaints(raw)


def run_complaint_etl(spark: SparkSession, source: str, target: str,
                      fmt: str = "parquet") -> int | None:
    """Load raw complaints from ``source`` (Parquet) and store monthly rows at ``target``.

    Writes only when the target does not exist; a second run leaves it
    unchanged and returns None.  Returns the written row count otherwise.
    """
    raw = spark.read.schema(schemas.RAW_COMPLAINT).parquet(source)
    # Range-partitioning by (year, id) gives each task mostly one year, so the
    # year-partitioned target gets few, well-filled files instead of one file
    # per year from every scan task; a large year spans many tasks.
    rows = monthly_complaints(raw).repartitionByRange("year", "complaint_id")
    return files.write_once(rows, target, fmt=fmt, partition_by=["year"], source=source)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    """Stored monthly rows bound by name to the declared schema."""
    return conform(spark.read.schema(schemas.MONTHLY_COMPLAINT).parquet(path),
                   schemas.MONTHLY_COMPLAINT)


def complaint_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ETL into a fresh target under the shared folder and return the stored rows.

    The written row count is reported through the ``sheaf`` logger.
    """
    target = fresh_path(spark, "monthly_complaints")
    written = run_complaint_etl(spark, table_path(tables_dir, "complaints_raw"), target)
    log.info("complaint_etl wrote %s rows to %s", written, target)
    return read_monthly(spark, target)


def dashboard_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the watchlist companies' monthly rows as JSON lines and read them back."""
    target = fresh_path(spark, "dashboard_rows")
    files.write_json_lines(watchlist_rows(spark, tables_dir), target)
    return files.read_json_lines(spark, target, schemas.MONTHLY_COMPLAINT)


def delimited_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export monthly rows as comma- and tab-separated text; return the CSV read back."""
    rows = complaint_rows(spark, tables_dir)
    base = fresh_path(spark, "delimited_export")
    files.write_delimited(rows, f"{base}/csv", sep=",")
    files.write_delimited(rows, f"{base}/tsv", sep="\t")
    return files.read_delimited_by_name(spark, f"{base}/csv", schemas.MONTHLY_COMPLAINT, sep=",")


def monthly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly-complaint reshape of every raw complaint, without storing it."""
    return complaint_rows(spark, tables_dir)


def dated_complaints_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated-complaint projection written in Spark SQL over a named view.

    The parsed rows are registered under a view name unique to this call and
    the projection to (complaint_id, received_date, issue, product, state,
    company, year, month, day) is a SQL statement; Catalyst plans it exactly
    like the DataFrame form.
    """
    import uuid
    view = f"monthly_complaints_{uuid.uuid4().hex}"
    complaint_rows(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT complaint_id, received_date, issue, product, state, company, year, month, day "
        f"FROM {view}")


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw complaint rows, repeats included."""
    return read_raw_complaints(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


def raw_sample(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw complaints by complaint id (as text), five fields."""
    raw = read_raw_complaints(spark, tables_dir)
    top = (raw.select("complaint_id", *schemas.RAW_SAMPLE_FIELDS)
           .orderBy(F.col("complaint_id").asc_nulls_last(),
                    *[F.col(c).asc_nulls_last() for c in schemas.RAW_SAMPLE_FIELDS])
           .limit(n))
    return number_rows(top, [F.col("complaint_id").asc_nulls_last(),
                             *[F.col(c).asc_nulls_last() for c in schemas.RAW_SAMPLE_FIELDS]],
                       ["position", "complaint_id", *schemas.RAW_SAMPLE_FIELDS])


def record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly row's composite key complaint_id:yyyy-MM-dd (null when either part is null)."""
    return record_key(complaint_rows(spark, tables_dir))


def complaint_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monthly row's day, product, issue, company and state nested into one record."""
    return complaint_detail(complaint_rows(spark, tables_dir))


# -- SQL statements of the results (DuckDB) ---------------------------------------------------
# Independent statements of what the ETL queries return, over tables registered
# as views under their own names.  Tests compare the Spark jobs against them.

MONTHLY_ROWS_CTE = r"""
parsed AS (
  SELECT *,
         regexp_matches(date_received, '^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$') AS us_form,
         TRY_CAST(regexp_extract(date_received, '^(\d+)', 1) AS INTEGER) AS mm,
         TRY_CAST(regexp_extract(date_received, '^\d+/(\d+)', 1) AS INTEGER) AS dd,
         regexp_extract(date_received, '(\d+)$', 1) AS yy_text
  FROM complaints_raw
),
dated AS (
  SELECT *,
         CASE WHEN us_form THEN CAST(try_strptime(printf('%04d-%02d-%02d',
              CASE WHEN length(yy_text) = 2
                   THEN CAST(yy_text AS INTEGER) + CASE WHEN CAST(yy_text AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                   ELSE CAST(yy_text AS INTEGER) END, mm, dd), '%Y-%m-%d') AS DATE) END AS d
  FROM parsed
),
monthly AS (
  SELECT complaint_id,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, CAST(d AS TIMESTAMP) AS received_date,
         product, issue, company, state
  FROM dated
)"""

COMPLAINT_ETL_SQL = f"""
WITH {MONTHLY_ROWS_CTE}
SELECT * FROM monthly"""

DASHBOARD_LOAD_SQL = f"""
WITH {MONTHLY_ROWS_CTE}
SELECT * FROM monthly WHERE company IN (SELECT company FROM watchlist WHERE company IS NOT NULL)"""

DELIMITED_EXPORT_SQL = COMPLAINT_ETL_SQL

RAW_SAMPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY complaint_id, company, product, sub_product, issue, state)
            AS INTEGER) AS position,
       complaint_id, company, product, sub_product, issue, state
FROM complaints_raw
ORDER BY complaint_id, company, product, sub_product, issue, state
LIMIT 20"""

RECORD_KEY_SQL = f"""
WITH {MONTHLY_ROWS_CTE}
SELECT complaint_id, received_date,
       complaint_id || ':' || strftime(received_date, '%Y-%m-%d') AS record_key
FROM monthly"""

COMPLAINT_STRUCT_SQL = f"""
WITH {MONTHLY_ROWS_CTE}
SELECT complaint_id,
       {{'day': day, 'product': product, 'issue': issue, 'company': company, 'state': state}} AS detail
FROM monthly"""


# -- ingest and append jobs ---------------------------------------------------------------

def load_complaints_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Raw complaints from delimited text with a header, bound by header name.

    Declared fields missing from the header are null; every present field is
    kept exactly (leading zeros, padding, embedded line breaks).
    """
    return files.read_delimited_by_name(spark, path, schemas.RAW_COMPLAINT, sep=sep)


def append_batch(batch: DataFrame, stored: str) -> None:
    """Append a batch of monthly rows to the stored rows, keeping duplicates."""
    files.append(batch.select(*schemas.MONTHLY_COMPLAINT_FIELDS), stored)


def count_per_month(rows: DataFrame) -> DataFrame:
    """Rows per month (first day of the received date's month); null is its own group."""
    from sheaf.functions.dates import utc_date
    month = F.trunc(utc_date(F.col("received_date")), "month")
    return rows.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("complaints"))


def append_and_regroup(spark: SparkSession, batch: DataFrame, stored: str) -> DataFrame:
    """Append the batch to the stored rows, then count the stored rows per month."""
    append_batch(batch, stored)
    return count_per_month(read_monthly(spark, stored))

MONTHLY_ROWS_SQL = COMPLAINT_ETL_SQL

DATED_COMPLAINTS_SQL = f"""
WITH {MONTHLY_ROWS_CTE}
SELECT complaint_id, received_date, issue, product, state, company, year, month, day FROM monthly"""

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM complaints_raw"
