"""The complaint dashboard: linked facets, row lists, rankings and series.

Base rows are the monthly-complaint rows of the watchlist companies (exact
name match, pushed into the Parquet scan as an ``IN`` list).  Dimensions are
month (first day of the received month), company, product, issue and year.
The dashboard's standing selection is product Mortgage or Debt collection and
year 2015.

Every query reads the tables it names and returns a DataFrame; nothing is
collected on the driver except the bounded watchlist filter list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.functions.dates import quarter_start
from sheaf.operators import ranking
from sheaf.operators.complaints import received_month
from sheaf.operators.facets import CrossFilter, Reducer
from sheaf.operators.selection import ANY, Cell, Range, Rectangle, Selection, fold_clicks
from sheaf.plans.etl import MONTHLY_ROWS_CTE, complaint_rows, watchlist_rows
from sheaf.session import fresh_path
from sheaf.sources.tables import read_table

DIMENSIONS = ("month", "company", "product", "issue", "year")

DASHBOARD_SELECTION = (Selection()
                       .filter_any("product", "Mortgage", "Debt collection")
                       .filter_exact("year", 2015))

ROW_COLUMNS = schemas.MONTHLY_COMPLAINT_FIELDS


def dashboard(spark: SparkSession, tables_dir: str) -> CrossFilter:
    """The watchlist base rows with the five dashboard dimensions."""
    base = watchlist_rows(spark, tables_dir)
    return CrossFilter(base, {
        "month": received_month(),
        "company": F.col("company"),
        "product": F.col("product"),
        "issue": F.col("issue"),
        "year": F.col("year"),
    })


def _rows(cf: CrossFilter, predicate: Column) -> DataFrame:
    return cf.base.where(predicate).select(*ROW_COLUMNS)


def key_text() -> dict:
    """How keys of the dimensions are written where all share one text column."""
    return {"month": lambda c: F.date_format(c, "yyyy-MM-dd"),
            "year": lambda c: c.cast("string")}


# -- facets and groups ------------------------------------------------------

def facet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every facet under the dashboard selection, each ignoring its own filter; one scan."""
    cf = dashboard(spark, tables_dir)
    return cf.facets(DASHBOARD_SELECTION, list(DIMENSIONS), key_text=key_text())


def _group(spark, tables_dir, dim: str, name: str, key=None, key_name=None) -> DataFrame:
    cf = dashboard(spark, tables_dir)
    return cf.group(dim, DASHBOARD_SELECTION, key=key, name=name, key_name=key_name)


def count_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per month of the base rows under the selection (month has no filter of its own);
    every base month kept, zero when nothing passes."""
    return _group(spark, tables_dir, "month", "complaints")


def count_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per watchlist company under the selection, ignoring any company filter."""
    return _group(spark, tables_dir, "company", "complaints")


def count_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per product under the selection, ignoring the product filter itself."""
    return _group(spark, tables_dir, "product", "complaints")


def count_by_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints per issue under the selection."""
    return _group(spark, tables_dir, "issue", "complaints")


def count_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month dimension grouped by calendar quarter."""
    return _group(spark, tables_dir, "month", "complaints", key=quarter_start, key_name="quarter")


def year_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years for the year menu; years with nothing selected are hidden."""
    return (_group(spark, tables_dir, "year", "complaints")
            .where(F.col("complaints") > 0))


def selected_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many base complaints the selection keeps, out of all base complaints."""
    return dashboard(spark, tables_dir).selected_of_total(DASHBOARD_SELECTION)


def date_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month of the base rows, no filter applied, for the time axis."""
    cf = dashboard(spark, tables_dir)
    month = cf.key("month")
    return cf.base.agg(F.min(month).alias("first_month"), F.max(month).alias("last_month"))


def total_excluding_own(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each filtered dimension, the total under every filter but that dimension's own."""
    cf = dashboard(spark, tables_dir)
    dims = DASHBOARD_SELECTION.dimensions()
    return (cf.total_excluding(DASHBOARD_SELECTION, dims)
            .select("dimension", F.col("total").alias("complaints")))


def group_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct keys of each dimension among the base rows (null counts as a key).

    A dimension without rows has 0.
    """
    counts = dashboard(spark, tables_dir).cardinality(list(DIMENSIONS))
    names = spark.createDataFrame([(d,) for d in DIMENSIONS], "dimension string")
    return names.join(counts, "dimension", "left").select(
        "dimension", F.coalesce("keys", F.lit(0)).cast("long").alias("keys"))


# -- pre-aggregated cube --------------------------------------------------------

def cube_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows counted per (month, company, product, issue, year): every dashboard
    dimension is a key, so any selection's facets follow from these counts."""
    return count_cube(watchlist_rows(spark, tables_dir))


def count_cube(rows: DataFrame) -> DataFrame:
    """Monthly rows counted per combination of the dashboard dimensions."""
    return (rows.groupBy(received_month().alias("month"), "company", "product", "issue", "year")
            .agg(F.count(F.lit(1)).alias("complaints")))


def dashboard_from_cube(cube: DataFrame) -> CrossFilter:
    """A cross-filter over the stored cube; counts sum the ``complaints`` weights.

    Repeated dashboard refreshes then read the cube (one row per key
    combination) instead of scanning the raw complaints again.
    """
    return CrossFilter(cube, {d: F.col(d) for d in DIMENSIONS}, weight="complaints")


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dashboard's pre-aggregated cube under the shared folder and read it back."""
    target = fresh_path(spark, "dashboard_cube")
    cube_rows(spark, tables_dir).write.parquet(target)
    return spark.read.parquet(target)


# -- row queries -------------------------------------------------------------

def selected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows passing every filter of the selection."""
    cf = dashboard(spark, tables_dir)
    return _rows(cf, cf.selected(DASHBOARD_SELECTION))


def remove_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rows that do not pass the selection: the new base after removing it."""
    cf = dashboard(spark, tables_dir)
    return _rows(cf, ~cf.selected(DASHBOARD_SELECTION))


def month_brush_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date brush [2014-03-01, 2014-09-01) tested on the month key."""
    cf = dashboard(spark, tables_dir)
    sel = Selection().filter_range("month", _date("2014-03-01"), _date("2014-09-01"))
    return _rows(cf, cf.selected(sel))


def multi_select_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month 2012-05-01 OR months in [2013-01-01, 2013-04-01)."""
    cf = dashboard(spark, tables_dir)
    sel = Selection().filter_any("month", _date("2012-05-01"),
                                 Range(_date("2013-01-01"), _date("2013-04-01")))
    return _rows(cf, cf.selected(sel))


def toggle_filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept after a fixed sequence of dashboard clicks.

    Companies are named by their watchlist position; the two names are looked
    up from the (bounded) watchlist.
    """
    cf = dashboard(spark, tables_dir)
    watchlist = read_table(spark, tables_dir, "watchlist")
    by_position = {r["position"]: r["company"] for r in
                   watchlist.where(F.col("position").isin(1, 2)).select("position", "company")
                   .limit(2).collect()}
    clicks = [
        ("toggle", "company", by_position.get(1)),
        ("toggle", "company", by_position.get(2)),
        ("toggle", "company", by_position.get(1)),
        ("toggle", "product", "Mortgage"),
        ("replace", "product", "Credit card"),
        ("clear", "product", None),
        ("toggle", "year", 2013),
    ]
    sel = fold_clicks(clicks)
    return _rows(cf, cf.selected(sel))


def cell_filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen cells of the product-by-issue grid; an axis click picks a whole row."""
    base = watchlist_rows(spark, tables_dir)
    grid = CrossFilter(base, {"cell": (F.col("product"), F.col("issue"))})
    sel = Selection().filter_any("cell", Cell("Mortgage", "Late fee"),
                                 Cell("Credit card", "Billing disputes"),
                                 Cell("Student loan", ANY))
    return grid.base.where(grid.selected(sel)).select(*ROW_COLUMNS)


def rectangle_filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inside a half-open rectangle over month and day of month."""
    base = watchlist_rows(spark, tables_dir)
    grid = CrossFilter(base, {"month_day": (received_month(), F.col("day"))})
    sel = Selection().filter_any("month_day", Rectangle(("2013-01-01", 10), ("2012-07-01", 20),
                                                        cast=("date", "int")))
    return grid.base.where(grid.selected(sel)).select(*ROW_COLUMNS)


def _date(text: str) -> Column:
    return F.lit(text).cast("date")


# -- rankings -----------------------------------------------------------------

def _row_order(latest_first: bool) -> list[Column]:
    date = F.col("received_date")
    first = date.desc_nulls_last() if latest_first else date.asc_nulls_last()
    return [first, F.col("complaint_id").asc(), F.col("company").asc(),
            F.col("product").asc(), F.col("issue").asc()]
_ROW_RANK_COLUMNS = ["complaint_id", "received_date", "company", "product", "issue"]


def top_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k latest selected complaints."""
    cf = dashboard(spark, tables_dir)
    return ranking.top_k(cf.rows(DASHBOARD_SELECTION), _row_order(True), k, _ROW_RANK_COLUMNS)


def bottom_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k earliest selected complaints."""
    cf = dashboard(spark, tables_dir)
    return ranking.top_k(cf.rows(DASHBOARD_SELECTION), _row_order(False), k, _ROW_RANK_COLUMNS)


def ordered_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company groups ordered by count, largest first."""
    groups = count_by_company(spark, tables_dir)
    return ranking.ordered_groups(groups, [F.col("complaints").desc(), F.col("company").asc()],
                                  ["company", "complaints"])


def top_groups(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k largest product groups under the selection."""
    groups = count_by_product(spark, tables_dir)
    return ranking.top_k(groups, [F.col("complaints").desc(), F.col("product").asc_nulls_last()],
                         k, ["product", "complaints"])


def grouped_table(spark: SparkSession, tables_dir: str, size: int = 10,
                  descending: bool = False) -> DataFrame:
    """The detail table: limit first by (company, product, id, date), then section by company.

    ``descending`` takes and sorts the rows from the other end; nulls stay last.
    """
    cf = dashboard(spark, tables_dir)

    def order(*names: str) -> list[Column]:
        return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in names]

    limit_order = order("company", "product", "complaint_id", "received_date", "issue")
    chosen = cf.rows(DASHBOARD_SELECTION).orderBy(*limit_order).limit(size)
    final_order = order("company", "received_date", "complaint_id", "product", "issue")
    out = ranking.number_rows(chosen, final_order,
                              ["position", "company", "product", "issue", "received_date",
                               "complaint_id"])
    return out.withColumnRenamed("company", "section")


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and running share of each company's selected complaints, in company order.

    Both windows run over one row per watchlist company.
    """
    groups = count_by_company(spark, tables_dir)
    total = F.sum("complaints").over(Window.partitionBy())
    running = F.sum("complaints").over(
        Window.orderBy("company").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return groups.select(
        "company", "complaints",
        F.try_divide(F.col("complaints"), total).alias("share"),
        F.try_divide(running, total).alias("cumulative_share"),
    )


# -- series -------------------------------------------------------------------

def _company_months(spark, tables_dir) -> DataFrame:
    month = received_month()
    return (watchlist_rows(spark, tables_dir).where(month.isNotNull())
            .groupBy("company", month.alias("month")).agg(F.count(F.lit(1)).alias("complaints")))


def multi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monthly series per company, months numbered within their series."""
    w = Window.partitionBy("company").orderBy("month")
    return (_company_months(spark, tables_dir)
            .select("company", "month", F.row_number().over(w).cast("int").alias("position"),
                    "complaints"))


def adjacent_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive (previous month, month) count pairs per company."""
    w = Window.partitionBy("company").orderBy("month")
    series = _company_months(spark, tables_dir).select(
        "company", "month", "complaints",
        F.lag("month").over(w).alias("previous_month"),
        F.lag("complaints").over(w).alias("previous_complaints"))
    return series.where(F.col("previous_month").isNotNull())


def calendar_spine(spark: SparkSession, tables_dir: str, step: int = 1) -> DataFrame:
    """Monthly counts per company with every month of its span, gaps as zero.

    ``step`` counts periods of so many months instead, the first of a year from
    January; it must divide 12.
    """
    if step < 1 or 12 % step:
        raise ValueError("step must divide 12")
    counts = _company_months(spark, tables_dir)
    if step > 1:
        month = F.col("month")
        start = F.add_months(month, -((F.month(month) - 1) % step))
        counts = counts.groupBy("company", start.alias("month")).agg(F.sum("complaints").alias("complaints"))
    spans = counts.groupBy("company").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = spans.select("company", F.explode(
        F.sequence("lo", "hi", F.make_ym_interval(F.lit(0), F.lit(step)))).alias("month"))
    return (spine.join(counts, ["company", "month"], "left")
            .select("company", "month", F.coalesce("complaints", F.lit(0)).alias("complaints")))


def _product_layers(spark, tables_dir) -> DataFrame:
    month = received_month()
    return (watchlist_rows(spark, tables_dir).where(month.isNotNull())
            .groupBy(month.alias("month"), "product").agg(F.count(F.lit(1)).alias("y")))


def stacked_series(spark: SparkSession, tables_dir: str, reverse: bool = False) -> DataFrame:
    """Product layers per month; y0 is the sum of earlier layers.

    Layers lie in product order, null last, or with ``reverse`` the other way round.
    """
    order = F.col("product").desc_nulls_first() if reverse else F.col("product").asc_nulls_last()
    w = (Window.partitionBy("month").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return (_product_layers(spark, tables_dir)
            .select("month", "product", "y",
                    F.coalesce(F.sum("y").over(w), F.lit(0)).alias("y0")))


def stacked_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layers expanded so that each month's layers sum to one."""
    layers = _product_layers(spark, tables_dir)
    month = Window.partitionBy("month")
    earlier = (Window.partitionBy("month").orderBy(F.col("product").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    with_share = layers.withColumn("share", F.col("y") / F.sum("y").over(month))
    return with_share.select("month", "product", "share",
                             F.coalesce(F.sum("share").over(earlier), F.lit(0.0)).alias("share0"))


# -- custom aggregates ---------------------------------------------------------

def latest_ids(count: int) -> Reducer:
    """The ids of the ``count`` latest complaints, latest first; larger ids first on a tie."""
    def latest(rows: list) -> list:
        return sorted(rows, reverse=True)[:count]

    def update(state: list, received, complaint_id) -> list:
        return state if received is None or complaint_id is None else latest([*state, (received, complaint_id)])

    return Reducer(start=list, update=update, merge=lambda state, other: latest(state + other),
                   finish=lambda state: ([complaint_id for _, complaint_id in state],),
                   columns="latest_complaint_ids array<string>")


def custom_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller-defined aggregates per company under the dashboard selection.

    Built-in aggregates give the selected complaints, distinct products and
    states among them, first and last received date, the latest complaint id,
    and the share of selected rows; a reducer with its own state gives the ids
    of the three latest complaints.  Both are combined before the shuffle.
    """
    cf = dashboard(spark, tables_dir)

    def reducer(passes: Column) -> dict:
        def chosen(c: Column) -> Column:
            return F.when(passes, c)

        return {
            "complaints": F.count_if(passes),
            "products": F.count_distinct(chosen(F.col("product"))),
            "states": F.count_distinct(chosen(F.col("state"))),
            "first_received": F.min(chosen(F.col("received_date"))),
            "last_received": F.max(chosen(F.col("received_date"))),
            "latest_complaint_id": F.max_by(chosen(F.col("complaint_id")),
                                            chosen(F.struct("received_date", "complaint_id"))),
            "selected_share": F.try_divide(F.count_if(passes), F.count(F.lit(1))),
        }

    built_in = cf.group_reduce("company", DASHBOARD_SELECTION, reducer)
    latest = cf.group_fold("company", DASHBOARD_SELECTION, ["received_date", "complaint_id"], latest_ids(3))
    return built_in.join(latest, "company", "left")


def response_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each company response type within each watchlist company's rows."""
    from sheaf.sources.tables import read_raw_complaints, semi_join_on_lookup
    watchlist = read_table(spark, tables_dir, "watchlist")
    raw = semi_join_on_lookup(read_raw_complaints(spark, tables_dir), "company",
                              watchlist, "company")
    counts = (raw.groupBy("company", F.col("company_response_to_consumer").alias("response"))
              .agg(F.count(F.lit(1)).alias("complaints")))
    return counts.select("company", "response", "complaints",
                         (F.col("complaints") / F.sum("complaints")
                          .over(Window.partitionBy("company"))).alias("share"))


# -- all-company queries over the monthly rows --------------------------------------

def filter_exact(spark: SparkSession, tables_dir: str, issue: str = "Late fee") -> DataFrame:
    """Monthly rows (all companies) of one exact issue value; null never matches."""
    rows = complaint_rows(spark, tables_dir)
    return rows.where(F.col("issue") == F.lit(issue)).select(*ROW_COLUMNS)


def remainder(digits: Column, divisor: int) -> Column:
    """The remainder of a number of any length, given as text; meaningless for other text."""
    each = F.filter(F.split(digits, ""), lambda d: d != "")
    return F.aggregate(each, F.lit(0).cast("long"),
                       lambda rest, d: (rest * 10 + F.coalesce(d.try_cast("long"), F.lit(0))) % divisor)


def filter_predicate(spark: SparkSession, tables_dir: str, divisor: int = 7) -> DataFrame:
    """Rows whose all-digit complaint id is divisible by ``divisor``.

    The remainder is folded digit by digit, so the id may have any length.
    """
    rows = complaint_rows(spark, tables_dir)
    sel = Selection().filter_function(
        "complaint_id",
        lambda k: k.rlike(r"^[0-9]+\z") & (remainder(k, divisor) == 0))
    cf = CrossFilter(rows, {"complaint_id": F.col("complaint_id")})
    return cf.base.where(cf.selected(sel)).select(*ROW_COLUMNS)


def top_n_others(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Rows per company for the n largest companies plus one 'Others' row when the rest is above
    zero."""
    groups = (complaint_rows(spark, tables_dir).groupBy("company")
              .agg(F.count(F.lit(1)).alias("complaints")))
    return ranking.top_n_others(groups, "company", "complaints", n)


def others_drilldown(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Rows whose company is outside the n largest (null compared as a value)."""
    rows = complaint_rows(spark, tables_dir)
    groups = rows.groupBy("company").agg(F.count(F.lit(1)).alias("complaints"))
    top = groups.orderBy(F.col("complaints").desc(), F.col("company").asc_nulls_last()).limit(n)
    return ranking.others(rows, top, "company").select(*ROW_COLUMNS)


def state_region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaints for every map area; areas without complaints get 0.

    Complaints are counted per state first (map-side combined), so the join
    meets one row per state value.
    """
    counts = (complaint_rows(spark, tables_dir).groupBy("state")
              .agg(F.count(F.lit(1)).alias("complaints")))
    regions = read_table(spark, tables_dir, "map_regions")
    return (regions.join(counts, "state", "left")
            .select("state", "state_name", "region",
                    F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints")))


def hierarchy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals at the root, per region and per (region, state), with depth.

    States without a map area are left out; inner nodes total their leaves.
    The root is always there, with 0 when no state has a map area.
    """
    counts = (complaint_rows(spark, tables_dir).groupBy("state")
              .agg(F.count(F.lit(1)).alias("complaints")))
    regions = read_table(spark, tables_dir, "map_regions").select("state", "region")
    joined = counts.join(regions, "state", "inner")
    rolled = joined.rollup("region", "state").agg(
        F.sum("complaints").alias("complaints"), F.grouping_id().alias("gid"))
    depth = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    nodes = rolled.select(depth.cast("int").alias("depth"), "region", "state",
                          F.col("complaints").cast("long").alias("complaints"))
    none = F.lit(None).cast("string")
    root = joined.agg(F.coalesce(F.sum("complaints"), F.lit(0)).alias("complaints")).select(
        F.lit(0).alias("depth"), none.alias("region"), none.alias("state"), "complaints")
    return nodes.where("depth > 0").unionByName(root)


def crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every observed (product, submission channel) pair of raw complaints."""
    from sheaf.sources.tables import read_raw_complaints
    return (read_raw_complaints(spark, tables_dir).groupBy("product", "submitted_via")
            .agg(F.count(F.lit(1)).alias("complaints")))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct issue values of raw complaints with their row counts."""
    from sheaf.sources.tables import read_raw_complaints
    return (read_raw_complaints(spark, tables_dir).groupBy("issue")
            .agg(F.count(F.lit(1)).alias("n")))


def nest_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts at the (product, issue) leaves only; no subtotals."""
    return (complaint_rows(spark, tables_dir).groupBy("product", "issue")
            .agg(F.count(F.lit(1)).alias("complaints")))


# -- SQL statements of the results (DuckDB) ---------------------------------------------------
# What each dashboard query returns, stated independently over the tables
# registered as views under their own names.  p_ok and y_ok are the two
# filters of the standing selection; a null never passes.

BASE_CTE = MONTHLY_ROWS_CTE + """,
base AS (
  SELECT *, make_date(year, month, 1) AS m,
         coalesce(product IN ('Mortgage', 'Debt collection'), false) AS p_ok,
         coalesce(year = 2015, false) AS y_ok
  FROM monthly WHERE company IN (SELECT company FROM watchlist WHERE company IS NOT NULL)
)"""

ALL_ROWS_CTE = MONTHLY_ROWS_CTE

_ROWS = "complaint_id, year, month, day, received_date, product, issue, company, state"

FACET_COUNTS_SQL = f"""
WITH {BASE_CTE}
SELECT 'month' AS dimension, strftime(m, '%Y-%m-%d') AS key, count(*) FILTER (WHERE p_ok AND y_ok) AS count FROM base GROUP BY m
UNION ALL SELECT 'company', company, count(*) FILTER (WHERE p_ok AND y_ok) FROM base GROUP BY company
UNION ALL SELECT 'product', product, count(*) FILTER (WHERE y_ok) FROM base GROUP BY product
UNION ALL SELECT 'issue', issue, count(*) FILTER (WHERE p_ok AND y_ok) FROM base GROUP BY issue
UNION ALL SELECT 'year', CAST(year AS VARCHAR), count(*) FILTER (WHERE p_ok) FROM base GROUP BY year"""

COUNT_BY_MONTH_SQL = f"""
WITH {BASE_CTE}
SELECT m AS month, count(*) FILTER (WHERE p_ok AND y_ok) AS complaints FROM base GROUP BY m"""

COUNT_BY_COMPANY_SQL = f"""
WITH {BASE_CTE}
SELECT company, count(*) FILTER (WHERE p_ok AND y_ok) AS complaints FROM base GROUP BY company"""

COUNT_BY_PRODUCT_SQL = f"""
WITH {BASE_CTE}
SELECT product, count(*) FILTER (WHERE y_ok) AS complaints FROM base GROUP BY product"""

COUNT_BY_ISSUE_SQL = f"""
WITH {BASE_CTE}
SELECT issue, count(*) FILTER (WHERE p_ok AND y_ok) AS complaints FROM base GROUP BY issue"""

YEAR_OPTIONS_SQL = f"""
WITH {BASE_CTE}
SELECT year, count(*) FILTER (WHERE p_ok) AS complaints FROM base GROUP BY year
HAVING count(*) FILTER (WHERE p_ok) > 0"""

SELECTED_OF_TOTAL_SQL = f"""
WITH {BASE_CTE}
SELECT count(*) FILTER (WHERE p_ok AND y_ok) AS selected, count(*) AS total FROM base"""

DATE_EXTENT_SQL = f"""
WITH {BASE_CTE}
SELECT min(m) AS first_month, max(m) AS last_month FROM base"""

COUNT_BY_QUARTER_SQL = f"""
WITH {BASE_CTE}
SELECT CAST(date_trunc('quarter', m) AS DATE) AS quarter,
       count(*) FILTER (WHERE p_ok AND y_ok) AS complaints
FROM base GROUP BY 1"""

TOTAL_EXCLUDING_OWN_SQL = f"""
WITH {BASE_CTE}
SELECT 'product' AS dimension, count(*) FILTER (WHERE y_ok) AS complaints FROM base
UNION ALL SELECT 'year', count(*) FILTER (WHERE p_ok) FROM base"""

GROUP_CARDINALITY_SQL = f"""
WITH {BASE_CTE}
SELECT 'month' AS dimension, CAST(count(DISTINCT m) + max(CASE WHEN m IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS keys FROM base
UNION ALL SELECT 'company', CAST(count(DISTINCT company) + max(CASE WHEN company IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM base
UNION ALL SELECT 'product', CAST(count(DISTINCT product) + max(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM base
UNION ALL SELECT 'issue', CAST(count(DISTINCT issue) + max(CASE WHEN issue IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM base
UNION ALL SELECT 'year', CAST(count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM base"""

SELECTED_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT {_ROWS} FROM base WHERE p_ok AND y_ok"""

REMOVE_SELECTED_SQL = f"""
WITH {BASE_CTE}
SELECT {_ROWS} FROM base WHERE NOT (p_ok AND y_ok)"""

MONTH_BRUSH_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT {_ROWS} FROM base WHERE m >= DATE '2014-03-01' AND m < DATE '2014-09-01'"""

MULTI_SELECT_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT {_ROWS} FROM base
WHERE m = DATE '2012-05-01' OR (m >= DATE '2013-01-01' AND m < DATE '2013-04-01')"""

TOGGLE_FILTER_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT {_ROWS} FROM base
WHERE company = (SELECT company FROM watchlist WHERE position = 2) AND year = 2013"""

CELL_FILTER_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT {_ROWS} FROM base
WHERE (product = 'Mortgage' AND issue = 'Late fee')
   OR (product = 'Credit card' AND issue = 'Billing disputes')
   OR product = 'Student loan'"""

RECTANGLE_FILTER_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT {_ROWS} FROM base
WHERE m >= DATE '2012-07-01' AND m < DATE '2013-01-01' AND day >= 10 AND day < 20"""

TOP_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT CAST(row_number() OVER (ORDER BY received_date DESC NULLS LAST, complaint_id, company, product, issue) AS INTEGER) AS position,
       complaint_id, received_date, company, product, issue
FROM base WHERE p_ok AND y_ok
ORDER BY received_date DESC NULLS LAST, complaint_id, company, product, issue LIMIT 10"""

BOTTOM_ROWS_SQL = f"""
WITH {BASE_CTE}
SELECT CAST(row_number() OVER (ORDER BY received_date ASC NULLS LAST, complaint_id, company, product, issue) AS INTEGER) AS position,
       complaint_id, received_date, company, product, issue
FROM base WHERE p_ok AND y_ok
ORDER BY received_date ASC NULLS LAST, complaint_id, company, product, issue LIMIT 10"""

ORDERED_GROUPS_SQL = f"""
WITH {BASE_CTE},
g AS (SELECT company, count(*) FILTER (WHERE p_ok AND y_ok) AS complaints FROM base GROUP BY company)
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, company) AS INTEGER) AS position,
       company, complaints FROM g"""

TOP_GROUPS_SQL = f"""
WITH {BASE_CTE},
g AS (SELECT product, count(*) FILTER (WHERE y_ok) AS complaints FROM base GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY complaints DESC, product NULLS LAST) AS INTEGER) AS position,
       product, complaints FROM g
ORDER BY complaints DESC, product NULLS LAST LIMIT 5"""

GROUPED_TABLE_SQL = f"""
WITH {BASE_CTE},
chosen AS (
  SELECT * FROM base WHERE p_ok AND y_ok
  ORDER BY company NULLS LAST, product NULLS LAST, complaint_id, received_date, issue LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY company NULLS LAST, received_date NULLS LAST, complaint_id, product, issue) AS INTEGER) AS position,
       company AS section, product, issue, received_date, complaint_id
FROM chosen"""

SHARE_OF_TOTAL_SQL = f"""
WITH {BASE_CTE},
g AS (SELECT company, count(*) FILTER (WHERE p_ok AND y_ok) AS complaints FROM base GROUP BY company),
t AS (SELECT sum(complaints) AS total FROM g)
SELECT company, complaints,
       CASE WHEN total = 0 THEN NULL ELSE complaints / total END AS share,
       CASE WHEN total = 0 THEN NULL ELSE
         sum(complaints) OVER (ORDER BY company ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total END
         AS cumulative_share
FROM g, t"""

_COMPANY_MONTHS = """
cm AS (SELECT company, m AS month, count(*) AS complaints FROM base WHERE m IS NOT NULL GROUP BY company, m)"""

MULTI_SERIES_SQL = f"""
WITH {BASE_CTE},{_COMPANY_MONTHS}
SELECT company, month, CAST(row_number() OVER (PARTITION BY company ORDER BY month) AS INTEGER) AS position,
       complaints FROM cm"""

ADJACENT_PAIRS_SQL = f"""
WITH {BASE_CTE},{_COMPANY_MONTHS},
s AS (SELECT company, month, complaints,
             lag(month) OVER (PARTITION BY company ORDER BY month) AS previous_month,
             lag(complaints) OVER (PARTITION BY company ORDER BY month) AS previous_complaints FROM cm)
SELECT * FROM s WHERE previous_month IS NOT NULL"""

CALENDAR_SPINE_SQL = f"""
WITH {BASE_CTE},{_COMPANY_MONTHS},
spans AS (SELECT company, min(month) AS lo, max(month) AS hi FROM cm GROUP BY company),
spine AS (SELECT company, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT spine.company, spine.month, coalesce(cm.complaints, 0) AS complaints
FROM spine LEFT JOIN cm ON spine.company = cm.company AND spine.month = cm.month"""

_LAYERS = """
layers AS (SELECT m AS month, product, count(*) AS y FROM base WHERE m IS NOT NULL GROUP BY m, product)"""

STACKED_SERIES_SQL = f"""
WITH {BASE_CTE},{_LAYERS}
SELECT month, product, y,
       CAST(coalesce(sum(y) OVER (PARTITION BY month ORDER BY product NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS y0
FROM layers"""

STACKED_SHARES_SQL = f"""
WITH {BASE_CTE},{_LAYERS},
sh AS (SELECT month, product, y / sum(y) OVER (PARTITION BY month) AS share FROM layers)
SELECT month, product, share,
       coalesce(sum(share) OVER (PARTITION BY month ORDER BY product NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS share0
FROM sh"""

RESPONSE_SHARES_SQL = """
WITH r AS (SELECT company, company_response_to_consumer AS response, count(*) AS complaints
           FROM complaints_raw WHERE company IN (SELECT company FROM watchlist WHERE company IS NOT NULL)
           GROUP BY company, company_response_to_consumer)
SELECT company, response, complaints, complaints / sum(complaints) OVER (PARTITION BY company) AS share
FROM r"""

FILTER_EXACT_SQL = f"""
WITH {ALL_ROWS_CTE}
SELECT {_ROWS} FROM monthly WHERE issue = 'Late fee'"""

FILTER_PREDICATE_SQL = f"""
WITH {ALL_ROWS_CTE}
SELECT {_ROWS} FROM monthly
WHERE regexp_matches(complaint_id, '^[0-9]+$') AND CAST(complaint_id AS HUGEINT) % 7 = 0"""

TOP_N_OTHERS_SQL = f"""
WITH {ALL_ROWS_CTE},
g AS (SELECT company, count(*) AS complaints FROM monthly GROUP BY company),
r AS (SELECT *, row_number() OVER (ORDER BY complaints DESC, company NULLS LAST) AS rk FROM g)
SELECT company, complaints FROM r WHERE rk <= 10
UNION ALL
SELECT 'Others', CAST(sum(complaints) AS BIGINT) FROM r WHERE rk > 10 HAVING sum(complaints) > 0"""

OTHERS_DRILLDOWN_SQL = f"""
WITH {ALL_ROWS_CTE},
g AS (SELECT company, count(*) AS complaints FROM monthly GROUP BY company),
top AS (SELECT company FROM g ORDER BY complaints DESC, company NULLS LAST LIMIT 10)
SELECT {_ROWS} FROM monthly
WHERE NOT EXISTS (SELECT 1 FROM top WHERE top.company IS NOT DISTINCT FROM monthly.company)"""

NEST_ROLLUP_SQL = f"""
WITH {ALL_ROWS_CTE}
SELECT product, issue, count(*) AS complaints FROM monthly GROUP BY product, issue"""

STATE_REGION_COUNTS_SQL = f"""
WITH {ALL_ROWS_CTE},
c AS (SELECT state, count(*) AS complaints FROM monthly GROUP BY state)
SELECT r.state, r.state_name, r.region, coalesce(c.complaints, 0) AS complaints
FROM map_regions r LEFT JOIN c ON r.state = c.state"""

HIERARCHY_TOTALS_SQL = f"""
WITH {ALL_ROWS_CTE},
j AS (SELECT r.region, m.state FROM monthly m JOIN map_regions r ON m.state = r.state)
SELECT 0 AS depth, NULL AS region, NULL AS state, count(*) AS complaints FROM j
UNION ALL SELECT 1, region, NULL, count(*) FROM j GROUP BY region
UNION ALL SELECT 2, region, state, count(*) FROM j GROUP BY region, state"""

CROSSTAB_SQL = """
SELECT product, submitted_via, count(*) AS complaints FROM complaints_raw GROUP BY product, submitted_via"""

DISTINCT_VALUES_SQL = """
SELECT issue, count(*) AS n FROM complaints_raw GROUP BY issue"""

DASHBOARD_CUBE_SQL = f"""
WITH {BASE_CTE}
SELECT m AS month, company, product, issue, year, count(*) AS complaints
FROM base GROUP BY m, company, product, issue, year"""
