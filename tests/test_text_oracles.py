"""Text line steps against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from sheaf.plans import text as TX

from conftest import assert_same_rows, duck, tables_dir

CASES = [
    ("strip_markup", TX.strip_markup, TX.STRIP_MARKUP_SQL),
    ("split_sentences", TX.split_sentences, TX.SPLIT_SENTENCES_SQL),
    ("tokenize", TX.tokenize, TX.TOKENIZE_SQL),
    ("sentence_word_sets", TX.sentence_word_sets, TX.SENTENCE_WORD_SETS_SQL),
    ("time_buckets", TX.time_buckets, TX.TIME_BUCKETS_SQL),
    ("pos_tags", TX.pos_tags, TX.POS_TAGS_SQL),
    ("lemmas", TX.lemmas, TX.LEMMAS_SQL),
    ("entity_tags", TX.entity_tags, TX.ENTITY_TAGS_SQL),
    ("sentence_sentiment", TX.sentence_sentiment, TX.SENTENCE_SENTIMENT_SQL),
    ("annotate_sentences", TX.annotate_sentences, TX.ANNOTATE_SENTENCES_SQL),
    ("narrative_annotation", TX.narrative_annotation, TX.NARRATIVE_ANNOTATION_SQL),
    ("narrative_top_entities", TX.narrative_top_entities, TX.NARRATIVE_TOP_ENTITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)
