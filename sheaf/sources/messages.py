"""Keyed broker messages: decoding and status documents.

Keys and values arrive as bytes.  For display they are decoded as UTF-8 with each
invalid sequence replaced by U+FFFD.  A value that is valid UTF-8 and one complete
JSON object is read as a status document.  Redelivered copies share (topic, partition,
offset) and are dropped by that key when a job must count each message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.dates import parse_iso_instant
from sheaf.functions.rows import keep_where
from sheaf.sources.documents import accept_repeated_keys, string_field

STATUS_FIELDS = ("complaint_id", "status", "changed_at", "note")
END_MARK = "end of text"
MESSAGE_ID = ("topic", "partition", "offset")


def decode_utf8(data: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(data.cast("string"))


def valid_text(data: Column) -> Column:
    """Bytes to text; null when they are not valid UTF-8."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_object(text: Column) -> Column:
    """The text parsed as a ``variant`` when it is one complete JSON object, else null."""
    # The parser ignores what follows a value, so the text is read as the first of two
    # elements: only if the second is the mark was the text one whole value.
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    whole = ((F.try_variant_get(pair, "$[1]", "string") == END_MARK)
             & F.try_variant_get(pair, "$[2]", "variant").isNull())
    value = F.try_variant_get(pair, "$[0]", "variant")
    return F.when(whole & F.schema_of_variant(value).startswith("OBJECT"), value)


def status_document(value: Column) -> Column:
    """A struct of the string members complaint_id, status, changed_at, note; null when
    the value is not a complete JSON object (members of other types are null)."""
    obj = json_object(valid_text(value))
    return document_fields(obj)


def document_fields(obj: Column) -> Column:
    """The status struct from an already parsed JSON object (null stays null)."""
    return F.when(obj.isNotNull(), F.struct(*[string_field(obj, f).alias(f) for f in STATUS_FIELDS]))


def with_documents(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``doc``; each value is decoded and parsed once, in its own
    projection, before the members are taken from it."""
    parsed = accept_repeated_keys(messages).select(*keep, json_object(valid_text(F.col("value"))).alias("__obj"))
    return parsed.select(*keep, document_fields(F.col("__obj")).alias("doc"))


def usable_status_messages(messages: DataFrame) -> DataFrame:
    """Status messages counted once each, with a key, a readable document and a parsed time.

    Columns: complaint_id, status, changed_at (timestamp), topic, partition, offset.
    Redelivered copies are whole-row copies, so ``distinct`` over these
    columns drops them with a hash aggregate keyed by the message.
    """
    docs = with_documents(messages.where(F.col("key").isNotNull()), list(MESSAGE_ID))
    parsed = docs.select(
        *MESSAGE_ID,
        F.col("doc.complaint_id").alias("complaint_id"),
        F.col("doc.status").alias("status"),
        parse_iso_instant(F.col("doc.changed_at")).alias("changed_at"))
    usable = keep_where(parsed, F.col("complaint_id").isNotNull() & F.col("status").isNotNull()
                        & F.col("changed_at").isNotNull())
    return usable.distinct()
