"""Ranks and pairs over range partitions, with ties and a column that takes no part in the order."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sheaf.functions.dates import parse_us_date
from sheaf.operators.sequences import consecutive_pairs
from sheaf.operators.stats import rank_within_groups
from sheaf.sources.messages import json_object
from sheaf.streaming.jobs import stream_append_sink, stream_text_source

ROWS = 2_000_000


def test_ranks_are_gapless_with_an_extra_column(spark):
    rows = spark.range(ROWS).select((F.col("id") % 3).alias("g"), F.pmod(F.xxhash64("id"), F.lit(500_000)).alias("v"),
                                    F.concat(F.lit("extra "), "id").alias("extra"))
    ranked = rank_within_groups(rows, ["g"], "v", partitions=7)
    found = ranked.groupBy("g").agg(F.countDistinct("__rank").alias("ranks"), F.max("__rank").alias("last"),
                                    F.max("__n").alias("n"), F.countDistinct("extra").alias("rows")).collect()
    assert len(found) == 3 and all(r["ranks"] == r["last"] == r["n"] == r["rows"] for r in found)
    assert sum(r["n"] for r in found) == ROWS


def test_pairs_of_one_large_group_are_complete(spark):
    rows = spark.range(ROWS).select(F.lit("k").alias("key"), F.col("id").alias("at"), F.col("id").alias("v"), F.uuid().alias("extra"))
    pairs = consecutive_pairs(rows, "key", ["at"], "v", group_limit=10, partitions=7)
    assert pairs.where("current = previous + 1").distinct().count() == pairs.count() == ROWS - 1


def test_text_after_a_value_is_not_accepted(spark):
    texts = ['{"a":"b"}', '{"a":"b"} tail', '{"a":"b"},{"c":1}', '{"a":"b"},"end of text"', '{"a":"b"}]', '["a"]', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(json_object(F.col("t")).isNotNull()).collect()] == [True] + [False] * 7
    dates = spark.createDataFrame([("07/29/13",), ("07/29/13\n",)], "t string").select(parse_us_date(F.col("t")))
    assert [r[0] for r in dates.collect()] == [datetime.date(2013, 7, 29), None]


def test_streams_read_folders_and_empty_tables(spark, tmp_path, tables_root):
    lines = spark.read.parquet(f"{tables_root}/sf0.001/complaint_text.parquet")
    messages = spark.read.parquet(f"{tables_root}/sf0.001/broker_messages.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/complaint_text.parquet")
    messages.limit(0).write.parquet(f"{tmp_path}/broker_messages.parquet")
    assert stream_text_source(spark, str(tmp_path)).count() == lines.count()
    assert stream_append_sink(spark, str(tmp_path)).count() == 0
