"""Schemaless project documents: scan, linked facets and donation statistics.

Every query starts from ``schemaless_scan``: one typed row per project
document with seven fields taken by name, absent or mistyped fields null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.functions.rows import keep_where
from sheaf.operators import stats
from sheaf.operators.facets import CrossFilter
from sheaf.operators.selection import Selection
from sheaf.sources.documents import scan_documents
from sheaf.sources.tables import read_table

PROJECT_FIELDS = ["school_state", "resource_type", "poverty_level", "date_posted",
                  "total_donations", "funding_status", "grade_level"]

FACET_DIMENSIONS = ("resource_type", "poverty_level", "grade_level", "funding_status")

FACET_SELECTION = (Selection()
                   .filter_any("poverty_level", "high poverty", "highest poverty")
                   .filter_exact("grade_level", "Grades 3-5"))

DONATION_SELECTION = (Selection()
                      .filter_exact("poverty_level", "highest poverty")
                      .filter_exact("funding_status", "completed"))


def schemaless_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven fields of every project document; absent, null or mistyped fields are null."""
    docs = read_table(spark, tables_dir, "projects")
    return scan_documents(docs, "project_id", "doc",
                          text_fields=schemas.PROJECT_TEXT_FIELDS,
                          number_fields=["total_donations"], order=PROJECT_FIELDS)


def _values(spark, tables_dir) -> DataFrame:
    return keep_where(schemaless_scan(spark, tables_dir), F.col("total_donations").isNotNull())


def project_facet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facet counts and donation sums, each facet ignoring its own filter."""
    rows = schemaless_scan(spark, tables_dir)
    cf = CrossFilter(rows, {d: F.col(d) for d in FACET_DIMENSIONS})
    return (cf.facets(FACET_SELECTION, list(FACET_DIMENSIONS), value=F.col("total_donations"))
            .withColumnRenamed("total", "donations"))


def donations_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations per school state over selected projects; every state kept, zero when none."""
    rows = schemaless_scan(spark, tables_dir)
    cf = CrossFilter(rows, {"school_state": F.col("school_state"),
                            "poverty_level": F.col("poverty_level"),
                            "funding_status": F.col("funding_status")})

    def reducer(_passes):
        chosen = cf.selected(DONATION_SELECTION)
        return {"projects": F.count_if(chosen),
                "donations": F.coalesce(F.sum(F.when(chosen, F.col("total_donations"))),
                                        F.lit(0.0))}

    return cf.group_reduce("school_state", DONATION_SELECTION, reducer)


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations per resource type under the facet selection; every type kept, 0 when none.

    The group ignores a filter on its own dimension (resource type has none
    here), so this is the per-key sum a linked chart shows.
    """
    rows = schemaless_scan(spark, tables_dir)
    cf = CrossFilter(rows, {d: F.col(d) for d in FACET_DIMENSIONS})
    return cf.group("resource_type", FACET_SELECTION, value=F.col("total_donations"),
                    name="donations")


def total_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects and donations under every filter of the facet selection; one row."""
    rows = schemaless_scan(spark, tables_dir)
    cf = CrossFilter(rows, {d: F.col(d) for d in FACET_DIMENSIONS})
    passes = cf.selected(FACET_SELECTION)
    return cf.base.agg(F.count_if(passes).alias("projects"),
                       F.coalesce(F.sum(F.when(passes, F.col("total_donations"))),
                                  F.lit(0.0)).alias("donations"))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, sum, mean, sample variance and deviation of donations per resource type."""
    return stats.summary(schemaless_scan(spark, tables_dir), ["resource_type"], "total_donations")


def _project_count(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the projects table; a bound on any group, read from file metadata."""
    return read_table(spark, tables_dir, "projects").count()


def quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and median of donations per resource type, interpolated at (n-1)p."""
    return stats.exact_quantiles(_values(spark, tables_dir), ["resource_type"], "total_donations",
                                 largest=_project_count(spark, tables_dir))


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles and median of donations per poverty level (exact n)."""
    return stats.approx_quantiles(_values(spark, tables_dir), ["poverty_level"], "total_donations")


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of donations per poverty level."""
    return stats.box_summary(_values(spark, tables_dir), ["poverty_level"], "total_donations",
                             largest=_project_count(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of donations with the default bin count; empty bins kept."""
    return stats.histogram(_values(spark, tables_dir), "total_donations")


def quantile_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's donation placed by the overall quartile cuts (a value on a cut goes up)."""
    values = _values(spark, tables_dir)
    return values.select("project_id", "total_donations",
                         stats.quantile_buckets(values, "total_donations",
                                                largest=_project_count(spark, tables_dir))
                         .alias("bucket"))


def value_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's donation in one of ten equal-width buckets between the overall extremes."""
    values = _values(spark, tables_dir)
    return values.select("project_id", "total_donations",
                         stats.value_buckets(values, "total_donations", 10).alias("bucket"))


def rescale_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's donation min-max rescaled to [0, 1]."""
    values = _values(spark, tables_dir)
    return values.select("project_id", "total_donations",
                         stats.rescale(values, "total_donations").alias("scaled"))


# -- SQL statements of the results (DuckDB) ---------------------------------------------------
# Project documents parsed with DuckDB's JSON functions; json_type tells a
# string from a number, so mistyped fields become null.

def _text(field: str) -> str:
    return (f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string(doc, '$.{field}') END AS {field}")


PROJECT_ROWS_CTE = f"""
scan AS (
  SELECT project_id,
         {_text('school_state')}, {_text('resource_type')}, {_text('poverty_level')},
         {_text('date_posted')},
         CASE WHEN json_type(doc, '$.total_donations') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(doc, '$.total_donations') AS DOUBLE)
              WHEN json_type(doc, '$.total_donations') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(doc, '$.total_donations'), '^-?[0-9]+(\\.[0-9]+)?$')
              THEN CAST(json_extract_string(doc, '$.total_donations') AS DOUBLE) END AS total_donations,
         {_text('funding_status')}, {_text('grade_level')}
  FROM projects
),
vals AS (SELECT * FROM scan WHERE total_donations IS NOT NULL)"""

SCHEMALESS_SCAN_SQL = f"WITH {PROJECT_ROWS_CTE} SELECT * FROM scan"

PROJECT_FACET_COUNTS_SQL = f"""
WITH {PROJECT_ROWS_CTE},
s AS (SELECT *, coalesce(poverty_level IN ('high poverty', 'highest poverty'), false) AS pv,
             coalesce(grade_level = 'Grades 3-5', false) AS gr FROM scan)
SELECT 'resource_type' AS dimension, resource_type AS key, count(*) FILTER (WHERE pv AND gr) AS count,
       coalesce(sum(total_donations) FILTER (WHERE pv AND gr), 0.0) AS donations FROM s GROUP BY 2
UNION ALL SELECT 'poverty_level', poverty_level, count(*) FILTER (WHERE gr),
       coalesce(sum(total_donations) FILTER (WHERE gr), 0.0) FROM s GROUP BY 2
UNION ALL SELECT 'grade_level', grade_level, count(*) FILTER (WHERE pv),
       coalesce(sum(total_donations) FILTER (WHERE pv), 0.0) FROM s GROUP BY 2
UNION ALL SELECT 'funding_status', funding_status, count(*) FILTER (WHERE pv AND gr),
       coalesce(sum(total_donations) FILTER (WHERE pv AND gr), 0.0) FROM s GROUP BY 2"""

DONATIONS_BY_STATE_SQL = f"""
WITH {PROJECT_ROWS_CTE},
s AS (SELECT *, coalesce(poverty_level = 'highest poverty' AND funding_status = 'completed', false) AS ok
      FROM scan)
SELECT school_state, count(*) FILTER (WHERE ok) AS projects,
       coalesce(sum(total_donations) FILTER (WHERE ok), 0.0) AS donations
FROM s GROUP BY school_state"""

SUMMARY_STATS_SQL = f"""
WITH {PROJECT_ROWS_CTE}
SELECT resource_type, count(total_donations) AS n, min(total_donations) AS min,
       max(total_donations) AS max, coalesce(sum(total_donations), 0.0) AS sum,
       avg(total_donations) AS mean, var_samp(total_donations) AS variance,
       stddev_samp(total_donations) AS deviation
FROM scan GROUP BY resource_type"""

QUANTILES_SQL = f"""
WITH {PROJECT_ROWS_CTE}
SELECT resource_type, count(*) AS n,
       quantile_cont(total_donations, 0.25) AS q1, quantile_cont(total_donations, 0.5) AS median,
       quantile_cont(total_donations, 0.75) AS q3
FROM vals GROUP BY resource_type"""

BOX_SUMMARY_SQL = f"""
WITH {PROJECT_ROWS_CTE},
q AS (SELECT poverty_level, quantile_cont(total_donations, 0.25) AS q1,
             quantile_cont(total_donations, 0.5) AS median, quantile_cont(total_donations, 0.75) AS q3
      FROM vals GROUP BY poverty_level)
SELECT q.poverty_level, q1, median, q3,
       min(total_donations) FILTER (WHERE total_donations >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(total_donations) FILTER (WHERE total_donations <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE total_donations < q1 - 1.5 * (q3 - q1)
                           OR total_donations > q3 + 1.5 * (q3 - q1)) AS outliers
FROM vals JOIN q ON vals.poverty_level IS NOT DISTINCT FROM q.poverty_level
GROUP BY q.poverty_level, q1, median, q3"""

HISTOGRAM_SQL = f"""
WITH {PROJECT_ROWS_CTE},
st AS (SELECT count(*) AS n, min(total_donations) AS lo, max(total_donations) AS hi,
              CAST(ceil(log2(count(*)) + 1) AS INTEGER) AS k FROM vals),
w AS (SELECT n, lo, hi, k, (hi - lo) / k AS width FROM st WHERE n > 0),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + b * width AS lower, lo + (b + 1) * width AS upper
         FROM w, range(0, k) t(b)),
placed AS (
  SELECT CASE WHEN width = 0 THEN 0
              ELSE least(k - 1, greatest(0, CAST(floor((total_donations - lo) / width) AS INTEGER))) END AS bin
  FROM vals, w)
SELECT bins.bin, lower, upper, count(placed.bin) AS count,
       count(placed.bin) / (SELECT n FROM w) AS frequency
FROM bins LEFT JOIN placed ON bins.bin = placed.bin
GROUP BY bins.bin, lower, upper"""

QUANTILE_BUCKETS_SQL = f"""
WITH {PROJECT_ROWS_CTE},
c AS (SELECT quantile_cont(total_donations, 0.25) AS c1, quantile_cont(total_donations, 0.5) AS c2,
             quantile_cont(total_donations, 0.75) AS c3 FROM vals)
SELECT project_id, total_donations,
       CAST((total_donations >= c1)::INT + (total_donations >= c2)::INT + (total_donations >= c3)::INT
            AS INTEGER) AS bucket
FROM vals, c"""

VALUE_BUCKETS_SQL = f"""
WITH {PROJECT_ROWS_CTE},
e AS (SELECT min(total_donations) AS lo, max(total_donations) AS hi FROM vals)
SELECT project_id, total_donations,
       CAST(CASE WHEN hi = lo THEN 0
                 ELSE least(9, greatest(0, floor(10 * (total_donations - lo) / (hi - lo)))) END AS INTEGER)
         AS bucket
FROM vals, e"""

RESCALE_COLUMN_SQL = f"""
WITH {PROJECT_ROWS_CTE},
e AS (SELECT min(total_donations) AS lo, max(total_donations) AS hi FROM vals)
SELECT project_id, total_donations,
       CASE WHEN hi = lo THEN 0.0 ELSE (total_donations - lo) / (hi - lo) END AS scaled
FROM vals, e"""

GROUP_SUM_SQL = f"""
WITH {PROJECT_ROWS_CTE}
SELECT resource_type,
       coalesce(sum(total_donations) FILTER (WHERE coalesce(poverty_level IN ('high poverty', 'highest poverty'), false)
                                             AND coalesce(grade_level = 'Grades 3-5', false)), 0.0) AS donations
FROM scan GROUP BY resource_type"""

TOTAL_SELECTED_SQL = f"""
WITH {PROJECT_ROWS_CTE},
s AS (SELECT *, coalesce(poverty_level IN ('high poverty', 'highest poverty'), false)
                AND coalesce(grade_level = 'Grades 3-5', false) AS ok FROM scan)
SELECT count(*) FILTER (WHERE ok) AS projects,
       coalesce(sum(total_donations) FILTER (WHERE ok), 0.0) AS donations FROM s"""
