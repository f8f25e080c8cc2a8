"""Complaint reshaping: raw records to dated monthly-complaint rows.

One output row per input row.  Nothing is trimmed, case-folded or
deduplicated; the received date is parsed once and its parts derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.functions.dates import midnight_utc, parse_us_date, utc_date


def monthly_complaints(raw: DataFrame, date_column: str = "date_received") -> DataFrame:
    """Raw complaints to the nine stored fields.

    ``received_date`` is the parsed US date at midnight UTC; ``year``,
    ``month`` and ``day`` are its parts (null when the date is null).  The
    raw ``day`` field is ignored.
    """
    parsed = raw.select(
        "complaint_id", "product", "issue", "company", "state",
        parse_us_date(F.col(date_column)).alias("__received"),
    )
    return parsed.select(
        "complaint_id",
        F.year("__received").alias("year"),
        F.month("__received").alias("month"),
        F.dayofmonth("__received").alias("day"),
        midnight_utc(F.col("__received")).alias("received_date"),
        "product", "issue", "company", "state",
    )


def received_month() -> Column:
    """First day of the received date's month, as a ``date`` (from year and month)."""
    return F.make_date(F.col("year"), F.col("month"), F.lit(1))


def conform(df: DataFrame, schema) -> DataFrame:
    """Bind columns by name and cast to a declared schema; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def record_key(df: DataFrame) -> DataFrame:
    """Composite text key ``complaint_id:yyyy-MM-dd``; null when either part is null."""
    return df.select(
        "complaint_id", "received_date",
        F.concat(F.col("complaint_id"), F.lit(":"),
                 F.date_format(utc_date(F.col("received_date")), "yyyy-MM-dd")).alias("record_key"),
    )


def complaint_detail(df: DataFrame) -> DataFrame:
    """Nest day, product, issue, company and state into one non-null detail record."""
    return df.select(
        "complaint_id",
        F.struct(*[F.col(f.name) for f in schemas.COMPLAINT_DETAIL.fields]).alias("detail"),
    )
