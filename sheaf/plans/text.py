"""Sentence annotation of complaint text lines and complaint narratives.

A line is one document.  Markup is stripped, the line is split into
sentences (a sentence never spans lines), and each sentence is tokenised and
annotated with word sets, part of speech, entities, lemmas and a five-class
sentiment.  No sentence needs another one; only the narrative jobs shuffle, to
drop repeated (complaint, sentence) records and to aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf import schemas
from sheaf.functions import text as X
from sheaf.functions.dates import utc_date, week_start_sunday
from sheaf.operators.annotate import Lexicon, annotate
from sheaf.operators.models import WordTagger, annotate_with_tagger
from sheaf.operators.ranking import top_k
from sheaf.session import fresh_path
from sheaf.sources import files
from sheaf.sources.tables import read_raw_complaints, read_table, spread

ANNOTATION_FIELDS = ("words", "POS", "NER", "LEMMA", "sentiment")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complaint text lines table."""
    return read_table(spark, tables_dir, "complaint_text")


def text_lines_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines spread over the cores, for the CPU-heavy annotation jobs."""
    return spread(text_lines(spark, tables_dir))


def load_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """The annotation lexicon (a constant map when its size is within the bound)."""
    return Lexicon.from_table(read_table(spark, tables_dir, "lexicon"))


# -- line and sentence steps -------------------------------------------------------

def strip_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line without markup spans, basic entities decoded once."""
    return text_lines(spark, tables_dir).select(
        "line_id", X.strip_markup(F.col("value")).alias("text"))


def sentence_rows(lines: DataFrame, key: str = "line_id", text: str = "value") -> DataFrame:
    """(key, position, sentence) for every sentence of every line, after markup removal."""
    return lines.select(
        key, F.posexplode(X.sentences(X.strip_markup(F.col(text)))).alias("position", "sentence")
    ).select(key, (F.col("position") + 1).cast("int").alias("position"), "sentence")


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence of every line with its position in the line."""
    return sentence_rows(text_lines(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every sentence, numbered from 1 within the sentence."""
    sent = split_sentences(spark, tables_dir)
    return sent.select(
        "line_id", "position",
        F.posexplode(X.tokens(F.col("sentence"))).alias("index", "token")
    ).select("line_id", "position", (F.col("index") + 1).cast("int").alias("index"), "token")


def sentence_word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct tokens of each sentence, case-sensitive, in binary order."""
    sent = split_sentences(spark, tables_dir)
    return sent.select("line_id", "position", X.word_set(X.tokens(F.col("sentence"))).alias("words"))


def _per_sentence(spark, tables_dir, field: str, alias: str) -> DataFrame:
    lexicon = load_lexicon(spark, tables_dir)
    sent = sentence_rows(text_lines_spread(spark, tables_dir))
    out = annotate(sent, ["line_id", "position"], "sentence", lexicon, fields=(field,))
    return out.select("line_id", "position", F.col(field).alias(alias))


def pos_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct (word, part of speech) pairs of each sentence."""
    return _per_sentence(spark, tables_dir, "POS", "pairs")


def lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct (word, lemma) pairs of each sentence."""
    return _per_sentence(spark, tables_dir, "LEMMA", "pairs")


def entity_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct (word, entity) pairs of each sentence; money, numbers and calendar names
    tagged."""
    return _per_sentence(spark, tables_dir, "NER", "pairs")


def sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negation-aware polarity score and five-class sentiment of each sentence."""
    lexicon = load_lexicon(spark, tables_dir)
    sent = sentence_rows(text_lines_spread(spark, tables_dir))
    out = annotate(sent, ["line_id", "position"], "sentence", lexicon, fields=("score", "sentiment"))
    return out.select("line_id", "position", F.col("score").cast("int").alias("score"), "sentiment")


# -- whole annotation ----------------------------------------------------------------

def distinct_sentences(lines: DataFrame, key: str = "line_id", text: str = "value") -> DataFrame:
    """(key, sentence) once per distinct sentence text of each line."""
    return lines.select(
        key, F.explode(F.array_distinct(X.sentences(X.strip_markup(F.col(text))))).alias("sentence"))


def annotate_lines(lines: DataFrame, lexicon: Lexicon, key: str = "line_id",
                   text: str = "value") -> DataFrame:
    """One annotation record per distinct sentence of each line; no shuffle in map form."""
    return annotate(distinct_sentences(lines, key, text), [key], "sentence", lexicon,
                    fields=ANNOTATION_FIELDS)


def annotate_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One annotation record per distinct sentence of each text line."""
    return annotate_lines(text_lines_spread(spark, tables_dir), load_lexicon(spark, tables_dir))


def annotation_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as one JSON object with fixed key names; nulls written."""
    records = annotate_sentences(spark, tables_dir)
    return records.select("line_id", "sentence", to_annotation_json().alias("json"))


def to_annotation_json():
    """The annotation fields as one JSON object text with fixed key names, nulls written."""
    return F.to_json(F.struct(*[F.col(f) for f in schemas.ANNOTATION_FIELDS]),
                     {"ignoreNullFields": "false"})


def store_annotations(records: DataFrame, store: str) -> None:
    """Append each record as a JSON document (with its line id) to a store; never dedupe."""
    files.append(records.select("line_id", "sentence", to_annotation_json().alias("doc")), store)


def annotation_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one append of every annotation document into a fresh store and read it back."""
    store = fresh_path(spark, "annotation_store")
    store_annotations(annotate_sentences(spark, tables_dir), store)
    return spark.read.parquet(store).select("line_id", "sentence", "doc")


# -- complaint narratives ------------------------------------------------------------

def annotate_narratives(raw: DataFrame, lexicon: Lexicon, fields: tuple = ANNOTATION_FIELDS) -> DataFrame:
    """One record per complaint id and distinct sentence of its narratives.

    Repeated (complaint, sentence) pairs are dropped before annotating, in one
    shuffle keyed by both, so a complaint with many rows still spreads.
    """
    rows = raw.select("complaint_id", F.col("consumer_complaint_narrative").alias("value"))
    pairs = distinct_sentences(rows, "complaint_id").dropDuplicates(["complaint_id", "sentence"])
    return annotate(pairs, ["complaint_id"], "sentence", lexicon, fields=fields)


def narrative_annotation(spark: SparkSession, tables_dir: str, fields: tuple = ANNOTATION_FIELDS) -> DataFrame:
    """One record per complaint id and distinct sentence of its narratives."""
    return annotate_narratives(spread(read_raw_complaints(spark, tables_dir)),
                               load_lexicon(spark, tables_dir), fields)


def narrative_top_entities(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k (word, entity) pairs found in the most narrative sentences."""
    records = narrative_annotation(spark, tables_dir, fields=("NER",))
    # The test moves before the shuffle of the sentences, so most of them are not sent.
    records = records.where(F.size(F.array_remove("NER.ner", "O")) > 0)
    pairs = records.select("complaint_id", F.inline("NER")).where("ner <> 'O'")
    counted = pairs.groupBy("word", "ner").agg(
        F.count(F.lit(1)).alias("sentences"),
        F.count_distinct("complaint_id").alias("complaints"))
    order = [F.col("sentences").desc(), F.col("complaints").desc(), F.col("word").asc(),
             F.col("ner").asc()]
    return top_k(counted, order, k, ["word", "ner", "sentences", "complaints"], name="rank")


# -- text line series -----------------------------------------------------------------

def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines sent per calendar week, weeks starting on Sunday (UTC)."""
    lines = text_lines(spark, tables_dir)
    week = week_start_sunday(utc_date(F.col("sent_at")))
    return lines.groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("lines"))


# -- a caller-configured model -----------------------------------------------------------

def custom_annotator(spark: SparkSession, tables_dir: str, tagger: WordTagger | None = None) -> DataFrame:
    """Annotate every text line with a trained word tagger.

    ``tagger`` may bring other features or training rows; by default one is
    trained on word endings of the lexicon table.
    """
    tagger = tagger or WordTagger().fit(read_table(spark, tables_dir, "lexicon"))
    sentences = distinct_sentences(text_lines_spread(spark, tables_dir))
    return annotate_with_tagger(sentences, ["line_id"], "sentence", tagger)


# -- SQL statements of the results (DuckDB) ---------------------------------------------------------------
# Markup removal, sentence splitting and tokens stated with DuckDB's RE2 patterns
# (no lookaround: neighbouring characters are matched and put back instead).
# chr(57344) and chr(57345) are private-use markers for kept periods and breaks.

def sentences_cte(source: str) -> str:
    """CTEs from ``source`` (a SELECT of a unique line_id, the record key doc_key and
    value) to stripped text, numbered sentences, tokens, per-sentence annotation
    (``classed``) and one record per key and distinct sentence (``records``)."""
    return "\nsource AS (" + source + ")," + _SENTENCE_STEPS


_SENTENCE_STEPS = r"""
stripped AS (
  SELECT line_id,
         replace(replace(replace(replace(replace(regexp_replace(value, '<[^>]*>', '', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS text
  FROM source
),
marked AS (
  SELECT line_id,
         replace(regexp_replace(regexp_replace(regexp_replace(text,
           '(^|[^\p{L}\p{Nd}])(Mrs|Mr|Ms|Dr)\.', '\1\2' || chr(57344), 'g'),
           '([.!?]["''”’]*)([ \t\n\x0B\f\r]|$)', '\1' || chr(57345) || '\2', 'g'),
           '\r\n|\r|\n', chr(57345), 'g'), chr(57344), '.') AS m
  FROM stripped WHERE text IS NOT NULL
),
parts AS (
  SELECT line_id,
         list_filter(list_transform(string_split(m, chr(57345)),
                                    lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
                     lambda x: x <> '') AS s
  FROM marked
),
sentences AS (
  SELECT line_id, CAST(generate_subscripts(s, 1) AS INTEGER) AS position, unnest(s) AS sentence
  FROM parts
),
tokenized AS (
  SELECT line_id, position, sentence,
         regexp_extract_all(sentence,
           '(?:Mrs|Mr|Ms|Dr)\.|[0-9]+(?:[.,][0-9]+)+|[\p{L}\p{Nd}]+(?:''[\p{L}\p{Nd}]+)*|\S') AS toks
  FROM sentences
),
lex AS (
  SELECT lower(word) AS w, list_sort(list_distinct(list(pos))) AS lex_pos,
         list_sort(list_distinct(list(lemma))) AS lex_lemmas,
         min(CASE WHEN entity <> 'O' THEN entity END) AS lex_entity, max(polarity) AS lex_polarity
  FROM lexicon GROUP BY 1
),
token_rows AS (
  SELECT line_id, position, sentence, CAST(generate_subscripts(toks, 1) AS INTEGER) AS idx,
         unnest(toks) AS t
  FROM tokenized
),
tagged AS (
  SELECT r.*, lag(t) OVER (PARTITION BY line_id, position ORDER BY idx) AS prev,
         regexp_full_match(t, '[0-9]+(?:[.,][0-9]+)*') AS is_num, lex.*
  FROM token_rows r LEFT JOIN lex ON lower(r.t) = lex.w
),
per_token AS (
  SELECT line_id, position, sentence, idx, t,
         CASE WHEN w IS NOT NULL THEN list_transform(lex_pos, lambda p: {'word': t, 'pos': p})
              ELSE [{'word': t, 'pos': CASE WHEN is_num THEN 'CD'
                                            WHEN regexp_matches(t, '^\p{Lu}') THEN 'NNP'
                                            WHEN NOT regexp_matches(t, '[\p{L}\p{Nd}]') THEN 'SYM'
                                            ELSE 'NN' END}] END AS pos_pairs,
         CASE WHEN w IS NOT NULL THEN list_transform(lex_lemmas, lambda m: {'word': t, 'lemma': m})
              ELSE [{'word': t, 'lemma': lower(t)}] END AS lemma_pairs,
         {'word': t, 'ner': CASE WHEN is_num AND prev = '$' THEN 'MONEY' WHEN is_num THEN 'NUMBER'
                                 ELSE coalesce(lex_entity, 'O') END} AS ner_pair,
         coalesce(lex_polarity, 0) * CASE WHEN lower(prev) IN ('not', 'never', 'no') THEN -1 ELSE 1 END AS pol
  FROM tagged
),
annotated AS (
  SELECT line_id, position, any_value(sentence) AS sentence,
         list_sort(list_distinct(list(t))) AS words,
         list_sort(list_distinct(flatten(list(pos_pairs)))) AS "POS",
         list_sort(list_distinct(list(ner_pair))) AS "NER",
         list_sort(list_distinct(flatten(list(lemma_pairs)))) AS "LEMMA",
         CAST(sum(pol) AS INTEGER) AS score
  FROM per_token GROUP BY line_id, position
),
classed AS (
  SELECT *, CAST(CASE WHEN score <= -2 THEN 0 WHEN score = -1 THEN 1 WHEN score = 0 THEN 2
                      WHEN score = 1 THEN 3 ELSE 4 END AS INTEGER) AS sentiment
  FROM annotated
),
records AS (
  SELECT DISTINCT ON (s.doc_key, c.sentence) s.doc_key AS line_id, c.sentence, c.words, c."POS",
         c."NER", c."LEMMA", c.sentiment
  FROM classed c JOIN source s ON c.line_id = s.line_id
)"""

TEXT_SENTENCES_CTE = sentences_cte("SELECT line_id, line_id AS doc_key, value FROM complaint_text")
NARRATIVE_SENTENCES_CTE = sentences_cte(
    "SELECT row_number() OVER () AS line_id, complaint_id AS doc_key, value FROM "
    "(SELECT DISTINCT complaint_id, consumer_complaint_narrative AS value FROM complaints_raw)")

STRIP_MARKUP_SQL = f"WITH {TEXT_SENTENCES_CTE} SELECT line_id, text FROM stripped"

SPLIT_SENTENCES_SQL = f"WITH {TEXT_SENTENCES_CTE} SELECT line_id, position, sentence FROM sentences"

TOKENIZE_SQL = f"""
WITH {TEXT_SENTENCES_CTE}
SELECT line_id, position, CAST(generate_subscripts(toks, 1) AS INTEGER) AS index, unnest(toks) AS token
FROM tokenized"""

SENTENCE_WORD_SETS_SQL = f"""
WITH {TEXT_SENTENCES_CTE}
SELECT line_id, position, list_sort(list_distinct(toks)) AS words FROM tokenized"""

TIME_BUCKETS_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day FROM complaint_text)
SELECT CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week, count(*) AS lines
FROM d GROUP BY 1"""

POS_TAGS_SQL = f'WITH {TEXT_SENTENCES_CTE} SELECT line_id, position, "POS" AS pairs FROM classed'
LEMMAS_SQL = f'WITH {TEXT_SENTENCES_CTE} SELECT line_id, position, "LEMMA" AS pairs FROM classed'
ENTITY_TAGS_SQL = f'WITH {TEXT_SENTENCES_CTE} SELECT line_id, position, "NER" AS pairs FROM classed'
SENTENCE_SENTIMENT_SQL = f"WITH {TEXT_SENTENCES_CTE} SELECT line_id, position, score, sentiment FROM classed"
ANNOTATE_SENTENCES_SQL = f"WITH {TEXT_SENTENCES_CTE} SELECT * FROM records"

NARRATIVE_ANNOTATION_SQL = f"""
WITH {NARRATIVE_SENTENCES_CTE}
SELECT line_id AS complaint_id, sentence, words, "POS", "NER", "LEMMA", sentiment FROM records"""

NARRATIVE_TOP_ENTITIES_SQL = f"""
WITH {NARRATIVE_SENTENCES_CTE},
pairs AS (SELECT line_id, unnest("NER") AS p FROM records),
counted AS (SELECT p.word AS word, p.ner AS ner, count(*) AS sentences,
                   count(DISTINCT line_id) AS complaints
            FROM pairs WHERE p.ner <> 'O' GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY sentences DESC, complaints DESC, word, ner) AS INTEGER) AS rank,
       word, ner, sentences, complaints
FROM counted ORDER BY sentences DESC, complaints DESC, word, ner LIMIT 20"""
