"""Text annotation: golden sentences and a brute-force comparison on real tables."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import text_rules as R
from conftest import norm, tables_dir
from sheaf.functions import text as X
from sheaf.operators.annotate import tag_tokens
from sheaf.operators.models import WordTagger
from sheaf.plans import text as TX


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, value string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return TX.load_lexicon(spark, tables_dir("sf0.01"))


def _by_line(records):
    out = {}
    for r in records:
        out.setdefault(r["line_id"], []).append(r)
    return out


def test_golden_sentences(spark, lexicon):
    # made-up lines for the test
    rows = [
        (1, "<p>The bank called.</p> I paid."),
        (2, "Mr. Smith paid $35.00."),
        (3, "Fees and fees and fees."),
        (4, "It failed. It failed."),
        (5, "It failed.\nIt failed."),
        (12, "It failed."),
        (6, "It was good."),
        (7, "It was not good."),
        (8, "It was Monday."),
        (9, ""), (10, "   "), (11, None),
    ]
    got = _by_line(TX.annotate_lines(_lines(spark, rows), lexicon).collect())
    assert [r["sentence"] for r in got[1]] == ["The bank called.", "I paid."]
    assert not any("<" in w for r in got[1] for w in r["words"])
    (mr,) = got[2]
    assert "35.00" in mr["words"]
    assert ("35.00", "MONEY") in [tuple(p) for p in mr["NER"]]
    (fees,) = got[3]
    assert fees["words"] == [".", "Fees", "and", "fees"]
    assert ("fees", "fee") in [tuple(p) for p in fees["LEMMA"]]
    # equal sentences collapse within a line (a row), not across lines
    assert len(got[4]) == 1 and len(got[5]) == 1 and len(got[12]) == 1
    assert got[6][0]["sentiment"] > 2 and got[7][0]["sentiment"] < 2 and got[8][0]["sentiment"] == 2
    assert 9 not in got and 10 not in got and 11 not in got


def test_markup_and_entities_decoded_once(spark):
    # a made-up line for the test
    df = _lines(spark, [(1, "a <b>bold</b> &amp;lt; x &#39;y&#39; <unclosed"), (2, None)])
    got = {r["line_id"]: r["text"] for r in
           df.select("line_id", TX.X.strip_markup(F.col("value")).alias("text")).collect()}
    assert got[1] == "a bold &lt; x 'y' <unclosed"
    assert got[2] is None


def _python_rows(spark, folder):
    path = tables_dir(folder)
    lex = R.lexicon_table([tuple(r) for r in spark.read.parquet(f"{path}/lexicon.parquet")
                           .select("word", "pos", "lemma", "entity", "polarity").collect()])
    lines = spark.read.parquet(f"{path}/complaint_text.parquet").select("line_id", "value").collect()
    return path, lex, lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentences_tokens_and_annotation_match_python_rules(spark, folder):
    path, lex, lines = _python_rows(spark, folder)
    want_sent, want_tok, want_ann = set(), [], set()
    for line_id, value in lines:
        sents = R.sentences(R.strip_markup(value))
        for pos, s in enumerate(sents, 1):
            want_sent.add((line_id, pos, s))
            for idx, t in enumerate(R.tokens(s), 1):
                want_tok.append((line_id, pos, idx, t))
        for s in set(sents):
            a = R.annotate(s, lex)
            want_ann.add(norm((line_id, s, a["words"], a["POS"], a["NER"], a["LEMMA"], a["sentiment"])))
    got_sent = {tuple(r) for r in TX.split_sentences(spark, path).collect()}
    assert got_sent == want_sent
    got_tok = sorted(tuple(r) for r in TX.tokenize(spark, path).collect())
    assert got_tok == sorted(want_tok)
    got_ann = {norm(r) for r in TX.annotate_sentences(spark, path).collect()}
    assert got_ann == want_ann


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_sentence_level_queries_match_python_rules(spark, folder):
    path, lex, lines = _python_rows(spark, folder)
    want = {}
    for line_id, value in lines:
        for pos, s in enumerate(R.sentences(R.strip_markup(value)), 1):
            want[(line_id, pos)] = R.annotate(s, lex)
    for r in TX.pos_tags(spark, path).collect():
        assert norm(r["pairs"]) == norm(want[(r["line_id"], r["position"])]["POS"])
    for r in TX.lemmas(spark, path).collect():
        assert norm(r["pairs"]) == norm(want[(r["line_id"], r["position"])]["LEMMA"])
    for r in TX.entity_tags(spark, path).collect():
        assert norm(r["pairs"]) == norm(want[(r["line_id"], r["position"])]["NER"])
    for r in TX.sentence_sentiment(spark, path).collect():
        w = want[(r["line_id"], r["position"])]
        assert (r["score"], r["sentiment"]) == (w["score"], w["sentiment"])
    words = {(r["line_id"], r["position"]): r["words"] for r in TX.sentence_word_sets(spark, path).collect()}
    assert len(words) == len(want)
    for k, w in words.items():
        assert w == want[k]["words"]


def test_annotation_json_round_trips(spark):
    path = tables_dir("sf0.01")
    from sheaf import schemas
    js = TX.annotation_json(spark, path)
    back = js.select("line_id", F.from_json("json", schemas.SENTENCE_ANNOTATION).alias("r")).select(
        "line_id", "r.*")
    recs = TX.annotate_sentences(spark, path)
    assert back.exceptAll(recs).count() == 0 and recs.exceptAll(back).count() == 0
    keys = json.loads(js.first()["json"]).keys()
    assert list(keys) == ["sentence", "words", "POS", "NER", "LEMMA", "sentiment"]


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "word string, pos string, lemma string, entity string, polarity int")


def test_tagger_learns_endings_from_its_training_rows(spark):
    # made-up labelled words for the test
    verbs = [(w + "ed", "VBD", w, None, -1) for w in ("walk", "talk", "call", "fail", "load")]
    nouns = [(w + "s", "NNS", w, "O", 0) for w in ("cat", "loan", "bank", "fee", "card")]
    odd = [(None, "X", "x", None, 9), ("", "X", "", None, 9), ("lemmaless", "JJ", None, None, None)]
    words = spark.createDataFrame([("jumped",), ("dogs",), ("ed",)], "word string")

    def tags(rows):
        found = WordTagger().fit(_labelled(spark, rows)).entries(words).collect()
        return {r["word"]: (r["pos"], r["lemmas"], r["polarity"]) for r in found}

    got = tags(verbs + nouns + odd)
    assert got["jumped"] == (["VBD"], ["jump"], -1) and got["dogs"] == (["NNS"], ["dog"], 0)
    other = tags([(w, "JJ", w, None, 1) for w, *_ in verbs] + nouns)
    assert other["jumped"] == (["JJ"], ["jumped"], 1) and other["dogs"] == got["dogs"]


def test_custom_annotator_tags_the_same_sentences(spark):
    path = tables_dir("odd")
    lexicon = spark.read.parquet(f"{path}/lexicon.parquet")
    want = sorted(norm((r["line_id"], r["sentence"], r["words"])) for r in TX.annotate_sentences(spark, path).collect())
    for tagger in (None, WordTagger().fit(lexicon.limit(0))):
        got = TX.custom_annotator(spark, path, tagger).collect()
        assert sorted(norm((r["line_id"], r["sentence"], r["words"])) for r in got) == want
        assert all({p["word"] for p in r["POS"]} == set(r["words"]) for r in got)


def test_join_form_for_large_lexicons_equals_map_form(spark):
    """Lexicons above the map bound are joined to the tokens; results are the same."""
    from sheaf.operators.annotate import Lexicon
    path = tables_dir("odd")
    lex_table = spark.read.parquet(f"{path}/lexicon.parquet")
    as_map = Lexicon.from_table(lex_table)
    as_join = Lexicon.from_table(lex_table, limit=0)
    assert as_map.as_map is not None and as_join.as_map is None
    lines = TX.text_lines(spark, path)
    got = {norm(r) for r in TX.annotate_lines(lines, as_join).collect()}
    want = {norm(r) for r in TX.annotate_lines(lines, as_map).collect()}
    assert got == want


def test_has_sentences_agrees_with_splitting(spark):
    from sheaf.functions import text as X
    path = tables_dir("odd")
    raw = spark.read.parquet(f"{path}/complaints_raw.parquet").select(
        F.col("consumer_complaint_narrative").alias("t"))
    mismatches = raw.where(
        X.has_sentences(F.col("t")) != (F.size(X.sentences(X.strip_markup(F.col("t")))) > 0)).count()
    assert mismatches == 0


def test_private_characters_stay_and_any_white_space_parts_tokens(spark):
    text = "Mr. A\ue000b \ue001 c.\u00a0Next\u2003one! \u3000 \rlast\u00a0"
    row = spark.createDataFrame([(text,)], "t string").select(X.sentences(F.col("t")).alias("s")).select(
        "s", F.transform("s", X.tokens).alias("w")).first()
    assert row["s"] == ["Mr. A\ue000b \ue001 c.", "Next\u2003one!", "last"]
    assert row["w"] == [["Mr.", "A", "\ue000", "b", "\ue001", "c", "."], ["Next", "one", "!"], ["last"]]


def test_sentences_end_at_marks_and_breaks_and_are_trimmed(spark):
    # made-up texts for the test
    want = {
        "One.  Two!\r\n\r\nThree \t\n four": ["One.", "Two!", "Three", "four"],
        "\u2003\"Why?\u201d' he said... Mrs. Ox, xMr. Ox\r.": ["\"Why?\u201d'", "he said...", "Mrs. Ox, xMr.", "Ox", "."],
        "a.b 3.5 c!d\u2028e.\u2028f": ["a.b 3.5 c!d\u2028e.", "f"],
        "x": ["x"], "\U0001f600 y.": ["\U0001f600 y."], "": [], " \r\n\u00a0": [], None: [],
    }
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", X.sentences(F.col("t")).alias("s"))
    assert {r["t"]: r["s"] for r in rows.collect()} == want


def test_tokens_of_many_sentences_are_tagged_together():
    lexicon = pa.table({"word": ["good", "may"], "pos": [["JJ"], ["MD", "NNP"]], "lemmas": [["good"], ["may"]],
                        "entity": [None, "DATE"], "polarity": [1, 0]})
    tokens = pa.array([["$", "5", "not", "good", "5"], None, [], ["May", "é"]], pa.list_(pa.string()))
    found = tag_tokens(tokens, lexicon, ("words", "POS", "NER", "LEMMA", "score")).to_pylist()
    assert found[0]["words"] == ["$", "5", "good", "not"] and found[0]["score"] == -1
    assert [(p["word"], p["ner"]) for p in found[0]["NER"]] == [
        ("$", "O"), ("5", "MONEY"), ("5", "NUMBER"), ("good", "O"), ("not", "O")]
    assert found[1] is None
    assert found[2] == {"words": [], "POS": [], "NER": [], "LEMMA": [], "score": 0}
    assert [(p["word"], p["pos"]) for p in found[3]["POS"]] == [("May", "MD"), ("May", "NNP"), ("é", "NN")]
    assert [(p["word"], p["lemma"]) for p in found[3]["LEMMA"]] == [("May", "may"), ("é", "é")]


def test_tagging_of_odd_batches():
    """Nothing to tag, no word known, and lexicon entries with nothing in them."""
    lexicon = pa.table({"word": ["bare"], "pos": pa.array([[]], pa.list_(pa.string())),
                        "lemmas": pa.array([[]], pa.list_(pa.string())), "entity": pa.array([None], pa.string()),
                        "polarity": pa.array([None], pa.int32())})
    fields = ("words", "POS", "NER", "LEMMA", "score")

    def tags(*sentences):
        return tag_tokens(pa.array(sentences, pa.list_(pa.string())), lexicon, fields).to_pylist()

    nothing = {"words": [], "POS": [], "NER": [], "LEMMA": [], "score": 0}
    assert tags() == [] and tags(None, []) == [None, nothing]
    assert tags(["Bare"]) == [nothing | {"words": ["Bare"], "NER": [{"word": "Bare", "ner": "O"}]}]
    assert tags(["b", "a", "b"], ["b"]) == [
        {"words": words, "POS": [{"word": w, "pos": "NN"} for w in words], "NER": [{"word": w, "ner": "O"} for w in words],
         "LEMMA": [{"word": w, "lemma": w} for w in words], "score": 0} for words in (["a", "b"], ["b"])]


def test_custom_annotator_looks_words_up_without_a_join(spark, capsys):
    TX.custom_annotator(spark, tables_dir("sf0.001")).explain()
    assert "Join" not in capsys.readouterr().out


def test_narratives_are_annotated_with_the_asked_fields_only(spark):
    found = TX.narrative_annotation(spark, tables_dir("sf0.001"), fields=("NER",))
    assert found.columns == ["complaint_id", "sentence", "NER"] and found.where("size(NER) > 0").count() == found.count()


def test_top_entities_count_each_sentence_of_a_complaint_once(spark, tmp_path):
    # made-up complaints for the test
    rows = [("1", "Paid on Monday. Nothing else."), ("1", "Paid on Monday. Monday again."), ("1", None), ("2", "Paid $5 on Monday."),
            ("3", "Nothing else."), ("4", ""), (None, "Monday. Monday."), (None, "Monday.")]
    spark.createDataFrame(rows, "complaint_id string, consumer_complaint_narrative string").write.parquet(
        str(tmp_path / "complaints_raw.parquet"))
    _labelled(spark, [("monday", "NNP", "monday", "DATE", 0), ("paid", "VBD", "pay", "O", 0)]).write.parquet(
        str(tmp_path / "lexicon.parquet"))
    found = [tuple(r) for r in TX.narrative_top_entities(spark, str(tmp_path)).collect()]
    assert found == [(1, "Monday", "DATE", 4, 2), (2, "5", "MONEY", 1, 1)]
