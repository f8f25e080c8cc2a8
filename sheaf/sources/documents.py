"""Schemaless JSON documents.

Each document is parsed once into a ``variant``; fields are then taken by
name with their JSON type checked, so an absent field, a JSON null and a
value of the wrong type all give null instead of being coerced to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# A decimal number written as text, such as "12.50" or "-3".
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session of ``df`` read JSON objects that repeat a key; the last value counts.

    By default such an object cannot be read at all, and all of its fields would be lost.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def json_type(doc: Column, field: str) -> Column:
    """JSON type name of a top-level field (STRING, BIGINT, DECIMAL(p,s), ...); null if absent."""
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{field}", "variant"))


def string_field(doc: Column, field: str) -> Column:
    """The field when it is a JSON string, unchanged; otherwise null."""
    return F.when(json_type(doc, field) == "STRING",
                  F.try_variant_get(doc, f"$.{field}", "string"))


def number_field(doc: Column, field: str, accept_text: bool = True) -> Column:
    """The field as a double when it is a JSON number or (optionally) plain decimal text."""
    kind = json_type(doc, field)
    is_number = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
    out = F.when(is_number, F.try_variant_get(doc, f"$.{field}", "double"))
    if accept_text:
        text = F.try_variant_get(doc, f"$.{field}", "string")
        out = out.when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return out


def scan_documents(df: DataFrame, id_column: str, doc_column: str,
                   text_fields: list[str], number_fields: list[str],
                   order: list[str] | None = None) -> DataFrame:
    """One row per document with the chosen fields; absent fields are null."""
    doc = F.try_parse_json(F.col(doc_column))
    parsed = accept_repeated_keys(df).select(F.col(id_column), doc.alias("__doc"))
    cols = {f: string_field(F.col("__doc"), f) for f in text_fields}
    cols.update({f: number_field(F.col("__doc"), f) for f in number_fields})
    names = order or [*text_fields, *number_fields]
    return parsed.select(F.col(id_column), *[cols[n].alias(n) for n in names])
