"""Six made-up complaints with hand-worked expected results for the dashboard operators."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sheaf.operators import stats
from sheaf.operators.complaints import monthly_complaints, received_month
from sheaf.operators.facets import CrossFilter, Reducer
from sheaf.operators.ranking import top_n_others
from sheaf.operators.selection import Selection

# made-up rows for the test: id, received date text, company, product, issue, amount
ROWS = [
    ("1", "07/29/13", "A", "Mortgage", "Fees", 10.0),
    ("2", "7/4/13", "A", "Card", "Fees", 20.0),
    ("3", "08/01/2013", "B", "Mortgage", "Fraud", 30.0),
    ("4", "02/29/16", "B", "Card", "Fees", 40.0),
    ("5", "10/03/98", "C", "Loan", "Fraud", 500.0),
    ("6", "02/30/13", "A", "Mortgage", "Fraud", 60.0),
]


@pytest.fixture(scope="module")
def cf(spark):
    raw = spark.createDataFrame(
        ROWS, "complaint_id string, date_received string, company string, product string, "
              "issue string, amount double")
    amounts = raw.select("complaint_id", "amount")
    rows = monthly_complaints(raw.drop("amount").withColumn("state", F.lit(None).cast("string")))
    rows = rows.join(amounts, "complaint_id")
    return CrossFilter(rows, {"month": received_month(), "company": F.col("company"),
                              "product": F.col("product"), "issue": F.col("issue"),
                              "year": F.col("year")})


SEL = Selection().filter_exact("company", "A").filter_exact("product", "Mortgage")


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_parsed_dates(cf):
    got = _map(cf.base.select("complaint_id", F.to_date("received_date").alias("d")), "complaint_id", "d")
    assert got == {"1": datetime.date(2013, 7, 29), "2": datetime.date(2013, 7, 4),
                   "3": datetime.date(2013, 8, 1), "4": datetime.date(2016, 2, 29),
                   "5": datetime.date(1998, 10, 3), "6": None}


def test_selection_and_removal(cf):
    assert sorted(r["complaint_id"] for r in cf.rows(SEL).collect()) == ["1", "6"]
    assert sorted(r["complaint_id"] for r in cf.remove(SEL).collect()) == ["2", "3", "4", "5"]
    assert cf.selected_of_total(SEL).first().asDict() == {"selected": 2, "total": 6}


def test_groups_ignore_their_own_filter(cf):
    d = datetime.date
    assert _map(cf.group("month", SEL), "month", "count") == {
        d(1998, 10, 1): 0, d(2013, 7, 1): 1, d(2013, 8, 1): 0, d(2016, 2, 1): 0, None: 1}
    assert _map(cf.group("company", SEL), "company", "count") == {"A": 2, "B": 1, "C": 0}
    assert _map(cf.group("product", SEL), "product", "count") == {"Card": 1, "Loan": 0, "Mortgage": 2}
    assert _map(cf.group("issue", SEL), "issue", "count") == {"Fees": 1, "Fraud": 1}
    years = _map(cf.group("year", SEL).where("count > 0"), "year", "count")
    assert years == {2013: 1, None: 1}


def test_sums_totals_and_cardinality(cf):
    sums = _map(cf.group("company", SEL, value=F.col("amount"), name="amount"), "company", "amount")
    assert sums == {"A": 70.0, "B": 30.0, "C": 0.0}
    excluding = _map(cf.total_excluding(SEL, ["company"]), "dimension", "total")
    assert excluding == {"company": 3}
    keys = _map(cf.cardinality(["month"]), "dimension", "keys")
    assert keys == {"month": 5}


def test_others_row(cf):
    groups = cf.base.groupBy("company").agg(F.count(F.lit(1)).alias("complaints"))
    assert _map(top_n_others(groups, "company", "complaints", 1), "company", "complaints") == {
        "A": 3, "Others": 3}


def test_histogram_and_box(cf):
    hist = stats.histogram(cf.base, "amount").orderBy("bin").collect()
    assert [r["count"] for r in hist] == [5, 0, 0, 1]
    assert hist[1]["lower"] - hist[0]["lower"] == pytest.approx(122.5)
    keyed = cf.base.select(F.lit(1).alias("g"), "amount")
    box = stats.box_summary(keyed, ["g"], "amount").first()
    assert (box["q1"], box["median"], box["q3"]) == (22.5, 35.0, 55.0)
    assert (box["whisker_low"], box["whisker_high"], box["outliers"]) == (10.0, 60.0, 1)


def test_histogram_with_a_given_range_or_edges(cf):
    counts = [r["count"] for r in stats.histogram(cf.base, "amount", bins=2, span=(10, 40)).orderBy("bin").collect()]
    assert counts == [2, 2]
    rows = stats.histogram(cf.base, "amount", edges=[10, 20, 60]).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in rows] == [(10, 20, 1), (20, 60, 4)]
    assert rows[1]["frequency"] == pytest.approx(4 / 6)


def test_rescale_to_a_given_range(cf):
    scaled = cf.base.select("complaint_id", stats.rescale(cf.base, "amount", to=(100, 2)).alias("y"))
    got = _map(scaled, "complaint_id", "y")
    assert (got["1"], got["5"], got["6"]) == (100, 2, pytest.approx(90))


def test_reducer_with_its_own_state(cf):
    def largest(values):
        return sorted(values, reverse=True)[:2]

    two = Reducer(list, lambda state, amount: largest([*state, amount]), lambda a, b: largest(a + b),
                  lambda state: (state, len(state)), "largest array<double>, n int")
    found = cf.group_fold("company", SEL, ["amount"], two)
    assert _map(found, "company", "largest") == {"A": [60.0, 10.0], "B": [30.0], "C": []}
    months = cf.group_fold("month", SEL, ["amount"], two)
    assert _map(months, "month", "n")[None] == 1 and months.count() == 5
