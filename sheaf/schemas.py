"""Declared record schemas.

Complaint records are read under an explicit schema and bound by field name,
so a source whose columns come in another order, or lack some, still lines up.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw complaint fields in declaration order; all text, any may be null.
RAW_COMPLAINT_FIELDS = [
    "complaint_id", "company", "company_public_response", "company_response_to_consumer",
    "consumer_complaint_narrative", "consumer_consent_provided", "consumer_disputed",
    "date_received", "date_sent_to_company", "issue", "product", "state", "sub_issue",
    "sub_product", "submitted_via", "tags", "timely_response", "zip_code", "day",
]

RAW_COMPLAINT = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_COMPLAINT_FIELDS])

# One stored row per complaint, in stored field order.
MONTHLY_COMPLAINT = T.StructType([
    T.StructField("complaint_id", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("day", T.IntegerType(), True),
    T.StructField("received_date", T.TimestampType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("issue", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
])
MONTHLY_COMPLAINT_FIELDS = [f.name for f in MONTHLY_COMPLAINT.fields]

COMPLAINT_DETAIL = T.StructType([
    T.StructField("day", T.IntegerType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("issue", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
])

RAW_SAMPLE_FIELDS = ["company", "product", "sub_product", "issue", "state"]

# Schemaless project documents: the fields a project scan returns.
PROJECT_TEXT_FIELDS = ["school_state", "resource_type", "poverty_level", "date_posted",
                       "funding_status", "grade_level"]

PROJECT = T.StructType([
    T.StructField("project_id", T.StringType(), True),
    T.StructField("school_state", T.StringType(), True),
    T.StructField("resource_type", T.StringType(), True),
    T.StructField("poverty_level", T.StringType(), True),
    T.StructField("date_posted", T.StringType(), True),
    T.StructField("total_donations", T.DoubleType(), True),
    T.StructField("funding_status", T.StringType(), True),
    T.StructField("grade_level", T.StringType(), True),
])


def pair_array(second: str) -> T.ArrayType:
    """array<struct<word:string, <second>:string>> as used by annotation records."""
    return T.ArrayType(T.StructType([
        T.StructField("word", T.StringType(), True),
        T.StructField(second, T.StringType(), True),
    ]), True)


# One record per sentence; field names keep this case in JSON too.
SENTENCE_ANNOTATION = T.StructType([
    T.StructField("sentence", T.StringType(), True),
    T.StructField("words", T.ArrayType(T.StringType(), True), True),
    T.StructField("POS", pair_array("pos"), True),
    T.StructField("NER", pair_array("ner"), True),
    T.StructField("LEMMA", pair_array("lemma"), True),
    T.StructField("sentiment", T.IntegerType(), True),
])
ANNOTATION_FIELDS = [f.name for f in SENTENCE_ANNOTATION.fields]

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

# Messages as a broker hands them over.
BROKER_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# A status message body.
STATUS_DOCUMENT = T.StructType([
    T.StructField("complaint_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("changed_at", T.StringType(), True),
    T.StructField("note", T.StringType(), True),
])
