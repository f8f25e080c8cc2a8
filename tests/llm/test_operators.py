"""Training-data operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sheaf.llm import captures, chunks, exact, language, near, packing, scoring, sharding, token_files, vectors
from sheaf.llm.attention import MEMBERS, STEP, WIDTH, AttentionModel, Vocabulary, runs, segments
from sheaf.llm.components import connected_components
from sheaf.llm.pieces import PieceEncoder
from sheaf.llm.storage import file_reader

WORDS = "the of and river stone house letter bank money paid late never account loan fee card".split()
SCHEMA = "doc_id long, text string, lang string, source string, keep_id string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


BYTES, LOWER = tokenizer("byte_bpe_50k.json"), tokenizer("word_bpe_49k.json")


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(words))


def documents() -> list[tuple]:
    """Made-up documents: copies, near copies, null, empty and blank texts, one very long, odd characters."""
    base = [sentence(k, 60) for k in range(12)]
    texts = [*base, base[0], base[0] + "  ", base[1].replace(" ", "\n"), base[2].rsplit(" ", 2)[0] + " changed end",
             base[2].upper(), None, "", " \t\n", "one", "One", "don't we'll I'M 'tis  \n\n x", "naïve café 漢字 😀 <|endoftext|> ok",
             sentence(99, 9000), "a" * 5000, "1234 ... !!", base[3] + " tail", base[3] + " tail more"]
    return [(k, t, "en", "src", "clash") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id") -> dict:
    out = {row[key]: row for row in df.collect()}
    return out


TEXTS = {k: t or "" for k, t, *_ in documents()}


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


@pytest.mark.parametrize("path", [BYTES, LOWER])
def test_piece_encoder_equals_the_tokenizer(path):
    rng = random.Random(3)
    parts = ["'s", "'t", "'RE", " ", "  ", "\n", "\t", "a", "É", "é", "ß", "1", "²", ".", "漢", "😀", "İ", " the", " ", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + list(TEXTS.values())
    known = Tokenizer.from_file(path)
    ids, starts = PieceEncoder(path, slots=1 << 10).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [known.encode(t, add_special_tokens=False).ids for t in texts]


def test_exact_deduplication(docs):
    groups = {}
    for k, t in TEXTS.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), []).append(k)
    found = rows(exact.deduplicate(docs))
    assert len(found) == len(TEXTS)
    for text, members in groups.items():
        for k in members:
            assert (found[k]["keep_id"], found[k]["group_size"], found[k]["kept"]) == (members[0], len(members), k == members[0])
            assert bytes(found[k]["digest"]) == hashlib.sha256(text.encode()).digest()


def test_deduplication_against_history(spark, docs, nothing):
    history = exact.build_history(docs.where("doc_id < 5"))
    found = rows(exact.deduplicate(docs.where("doc_id >= 5"), history))
    assert (found[12]["keep_id"], found[12]["kept"]) == (0, False)
    assert found[7]["kept"] and found[7]["keep_id"] == 7
    assert (found[18]["keep_id"], found[18]["group_size"]) == (17, 2)
    assert exact.deduplicate(nothing).count() == 0
    assert exact.deduplicate(docs, exact.build_history(nothing)).where("kept").count() > 0


def test_perfect_hash_has_no_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    assert sorted(exact.PerfectHash.build(keys).slots(keys)) == list(range(5000))


def near_groups(size: int) -> dict[int, int]:
    sets = {}
    for k, t in TEXTS.items():
        w = words_of(t)
        sets[k] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (root(k), len(sets[k])) for k in sets}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(docs, size):
    found = rows(near.near_duplicates(docs, words=size))
    want = near_groups(size)
    assert {k: (r["component_id"], r["n_shingles"]) for k, r in found.items()} == want
    assert all(r["kept"] == (k == want[k][0]) for k, r in found.items())


def test_near_duplicates_of_nothing(nothing):
    assert near.near_duplicates(nothing).count() == 0


def test_near_copies_without_an_id_do_not_merge_groups(spark):
    a, b = sentence(301, 80), sentence(302, 80)
    made = [(4, a), (None, a + " end"), (9, b), (None, b + " end"), (None, sentence(303, 80))]
    found = near.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    got = Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found.collect())
    assert got == Counter([(4, 4, True), (None, 4, False), (9, 9, True), (None, 9, False), (None, None, True)])


def test_blocks_of_a_long_list_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 4)
    base = sentence(5, 100).split()
    made = [(k, " ".join([*base[:50], f"new{k}", *base[51:]])) for k in range(30)]
    found = near.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_token_files_round_trip(docs, nothing):
    known, before = Tokenizer.from_file(BYTES), 0
    files = token_files.write_tokens(docs, BYTES, 2)
    found = rows(token_files.read_tokens(files))
    for k in sorted(TEXTS):
        ids = np.frombuffer(found[k]["ids"], "<u4")
        assert ids.tolist() == [*known.encode(TEXTS[k], add_special_tokens=False).ids, 2]
        assert (found[k]["start"], found[k]["n_tokens"]) == (before, len(ids))
        before += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(nothing, BYTES, 2)).count() == 0
    path = files.first()["path"]
    with file_reader(path) as file:
        data = bytearray(file.read())
    data[40] ^= 255  # made-up damage to the first frame
    with pytest.raises(Exception):
        token_files.TokenFile(pa.BufferReader(bytes(data))).tokens(0)


@pytest.mark.parametrize("bits", [4, 11])
def test_chunked_encoding_equals_the_tokenizer(monkeypatch, bits):
    monkeypatch.setattr(chunks, "CUT_BITS", bits)
    codec, known = chunks.ChunkCodec(PieceEncoder(BYTES)), Tokenizer.from_file(BYTES)
    texts = list(TEXTS.values())
    for text, ids in zip(texts, codec.encode(texts)):
        want = known.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want
        assert codec.decode(ids) == known.decode(want, skip_special_tokens=False)


def test_language_is_learnt_and_short_texts_are_handled():
    # Made-up languages: each draws its letters from its own set of syllables.
    syllables = {"en": ["th", "ing", "ea"], "de": ["sch", "ung", "ei"], "fr": ["eau", "que", "oi"], "es": ["cion", "ll", "ado"]}
    rng = random.Random(2)

    def text(code):
        return " ".join("".join(rng.choice(syllables[code]) for _ in range(3)) for _ in range(12))

    labels = [code for code in syllables for _ in range(60)]
    model = language.fit_rows([text(code) for code in labels], labels)
    names, scores = model.predict([text(code) for code in labels])
    assert np.mean([a == b for a, b in zip(names, labels)]) > 0.97
    assert ((scores >= 0) & (scores <= 1)).all()
    assert model.predict([None, "", "12 !?"])[0] == ["und"] * 3
    assert language.LanguageModel([]).predict(["text"])[0] == ["und"]


def test_packing_places_every_id_once(docs, nothing):
    known = Tokenizer.from_file(LOWER)
    pieces = packing.pack(docs.coalesce(1), LOWER, 1, window=128).collect()
    fill, by_doc = Counter(), {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == fill[p["sequence_id"]]
        fill[p["sequence_id"]] += p["length"]
        by_doc.setdefault(p["doc_id"], []).append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
    for k, text in TEXTS.items():
        assert [i for _, ids in sorted(by_doc[k]) for i in ids] == [*known.encode(text, add_special_tokens=False).ids, 1]
    assert max(fill.values()) == 128 and sum(n < 128 for n in fill.values()) <= 1
    assert packing.pack(nothing, LOWER, 1).count() == 0


def test_closest_fill_equals_brute_force():
    rng = random.Random(8)
    for _ in range(50):
        counts, room = [0] * 31, rng.randint(1, 30)
        for _ in range(6):
            counts[rng.randint(1, 30)] += 1
        sums = {0}
        for length, n in enumerate(counts):
            for _ in range(n):
                sums |= {s + length for s in sums}
        used = packing.closest_fill(counts, room)
        assert all(n <= counts[length] for length, n in used.items())
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= room)


def test_shards_are_even_and_keep_copies_together(spark, nothing):
    made = [(k, f"text {k % 90}" if k < 180 else f"own {k}") for k in range(600)] + [(None, None), (5, "text 5")]
    found = sharding.shard_documents(spark.createDataFrame(made, "doc_id long, text string"), shards=7).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 602 and len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert found[found["linked"]].groupby("text_crc32")["shard"].nunique().mean() < 1.2
    assert sharding.shard_documents(nothing).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    held = {k: rng.standard_normal(12) * rng.uniform(0.2, 3) for k in range(700)}
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (None, [1.0] * 12)]
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in held.items()] + odd, "vec_id long, embedding array<double>")
    found = vectors.nearest(frame, frame.where("vec_id % 50 = 0"), count=5).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = {k: float(v @ held[query]) for k, v in held.items() if k != query}
        assert np.allclose([scores[k] for k in part["vec_id"]], part["score"])
        hits += len(set(part["vec_id"]) & set(sorted(scores, key=lambda k: (-scores[k], k))[:5]))
    assert found["query_id"].nunique() == 14 and hits >= 0.95 * 70
    assert vectors.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_equal_vectors_answer_with_their_smallest_ids(spark):
    rng = np.random.default_rng(6)
    others = [(int(k), rng.standard_normal(8).tolist()) for k in range(1000, 1300)]
    copies = [(int(k), [9.0] * 8) for k in rng.permutation(300)]
    frame = spark.createDataFrame(others + copies, "vec_id long, embedding array<double>")
    found = vectors.nearest(frame, frame.where("vec_id in (2, 299)"), count=5).collect()
    answers = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (2, 299)}
    assert answers == {2: [0, 1, 3, 4, 5], 299: [0, 1, 2, 3, 4]}


def test_captures_come_back_through_the_index(spark, monkeypatch):
    monkeypatch.setattr(captures, "BLOCK_CAPTURES", 3)
    page = "<p>" + "x" * 1500
    made = [(1, "http://www.b.org/x", page), (2, "https://a.b.org/?q=1", page), (3, None, None), (4, "http://b.org/x", "short"),
            (5, "not a url [", "short"), (6, "http://é.org/a b\n", "é" * 600), (7, "http://b.org/x", page), (None, "http://c.org", "z")]
    found = captures.write_archives(spark.createDataFrame(made, "page_id long, url string, html string"))
    index = captures.write_index(found)
    back = rows(captures.read_captures(captures.look_up(index, found.selectExpr("key first", "key last"))), "page_id")
    assert len(back) == len(made)
    for page_id, _, html in made:
        data, row = (html or "").encode(), back[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 7) if page_id in (1, 2) else ("response", None))
    key = captures.url_key("http://b.org/x")
    one = captures.look_up(index, spark.createDataFrame([(key + " ", key + "!")], "first string, last string"))
    assert {r["page_id"] for r in one.collect()} == {1, 4, 7}


def test_language_model_counts_and_scores(docs, nothing):
    found = rows(scoring.score(docs, docs["doc_id"] % 4 != 0, BYTES))
    seen = Counter()
    for k, t in TEXTS.items():
        if k % 4:
            seen.update([*words_of(t), None])
    total, mass = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    for k, t in TEXTS.items():
        tokens = [*words_of(t), None]
        row = found[k]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert math.isclose(row["base_score"], sum(math.log10((seen[w] + 0.1) / mass) for w in tokens), rel_tol=1e-9)
        assert math.isfinite(row["score"]) and row["score"] < 0
    assert scoring.score(nothing, nothing["doc_id"] > 0, BYTES).count() == 0


def test_language_model_counts_no_break_spaces_as_words(spark):
    """The tokenizer has one id for several no-break spaces with blanks between them."""
    made = [(k, text) for k, text in enumerate(["one \u00a0 \u00a0 \u00a0 \u00a0 two", "\u00a0 \u00a0", "one\u00a0 \u00a0two \u3000 \u00a0"])]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    found = rows(scoring.score(frame, frame["doc_id"] >= 0, BYTES))
    seen = Counter(w for _, text in made for w in [*words_of(text), None])
    mass = sum(seen.values()) + 0.1 * (len(seen) + 1)
    for k, text in made:
        tokens = [*words_of(text), None]
        assert (found[k]["n_tokens"], found[k]["n_known"]) == (len(tokens), len(tokens))
        assert math.isclose(found[k]["base_score"], sum(math.log10((seen[w] + 0.1) / mass) for w in tokens), rel_tol=1e-9)


def test_language_model_encodes_texts_once(docs, monkeypatch):
    """Counting, learning and scoring all work on the ids that were stored."""
    given, kept = [], scoring.encoded
    monkeypatch.setattr(scoring, "encoded", lambda *a: given.append(1) or kept(*a))
    seen, whole = [], scoring.learn_everywhere
    monkeypatch.setattr(scoring, "learn_everywhere", lambda start, ids, *a: seen.append(ids.dtypes) or whole(start, ids, *a))
    assert scoring.score(docs, docs["doc_id"] % 4 != 0, BYTES).count() == len(TEXTS)
    assert (given, seen) == ([1], [[("ids", "binary")]])


def test_attention_learns_from_every_text(spark):
    """Of texts with the same words, the one in the order of the long training texts is likelier."""
    made = [(k, "stone river house bank " * 6000) for k in range(4)]
    made += [(8, "stone river house bank " * 20), (9, "bank house river stone " * 20)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    found = rows(scoring.score(frame, frame["doc_id"] < 8, BYTES))
    assert math.isclose(found[8]["base_score"], found[9]["base_score"])
    assert found[8]["score"] > found[9]["score"] + 10


def plain_attention(model: AttentionModel, vocabulary: Vocabulary, ids: list[int]) -> list[float]:
    """log10 probability of each id and of the end, one place at a time."""
    w = {name: x.astype(float) for name, x in model.weights.items()}
    inputs, filler, found = [vocabulary.inputs[k] for k in [vocabulary.end, *ids]], len(w["embed"]) - 1, []

    def log_softmax(x: np.ndarray) -> np.ndarray:
        return x - np.log(np.exp(x).sum())

    for place, target in enumerate([*ids, vocabulary.end]):
        first = place // STEP * STEP - STEP
        seen = w["embed"][[inputs[k] if k >= 0 else filler for k in range(first, place + 1)]]
        keys, values = np.split(seen @ w["before"], [WIDTH], axis=1)
        query, own = np.split(seen[-1] @ w["latest"], [WIDTH])
        attention = np.exp(log_softmax(keys @ query / WIDTH ** 0.5 + w["distance"][place - first::-1]))
        hidden = np.maximum(attention @ values @ w["hidden"] + own + w["hidden_bias"], 0)
        group, member = divmod(int(vocabulary.classes[target]), MEMBERS)
        chance = log_softmax(hidden @ w["group"] + w["group_bias"])[group]
        chance += log_softmax(hidden @ w["member"][group] + w["member_bias"][group])[member]
        found.append(chance / math.log(10) + vocabulary.within[target])
    return found


def test_attention_scores_equal_a_plain_pass():
    rng = np.random.default_rng(4)
    uses = rng.integers(0, 50, 3000).astype(float)
    vocabulary = Vocabulary.of(uses, np.arange(3000), 2999)
    texts = [rng.integers(0, 2999, n).tolist() for n in (0, 1, STEP - 1, STEP, 3 * STEP + 2, 700)]
    ids, starts = np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)])
    model = AttentionModel()
    expected = [x for text in texts for x in plain_attention(model, vocabulary, text)]
    assert np.allclose(model.each(ids, starts, vocabulary), expected, atol=1e-4)


def test_attention_gradients_equal_differences():
    rng = np.random.default_rng(6)
    vocabulary = Vocabulary.of(rng.integers(0, 50, 3000).astype(float), np.arange(3000), 2999)
    ids, starts = rng.integers(0, 2999, 500), np.array([0, 3, 3, 320, 500])
    inputs, targets = runs(*segments(ids, starts, vocabulary))
    model, start = AttentionModel(), AttentionModel()
    found = model.gradients(inputs, vocabulary.classes_of(targets))

    def loss() -> float:
        classes = vocabulary.classes[np.insert(ids, starts[1:], vocabulary.end)]
        return -(model.each(ids, starts, vocabulary) - vocabulary.within[np.insert(ids, starts[1:], vocabulary.end)]).sum() * (
            math.log(10) / len(classes))

    for name, slopes in found.items():
        values = []
        for step in (0.03, -0.03):
            model.weights[name] = start.weights[name] + np.float32(step) * slopes / np.float32(np.linalg.norm(slopes))
            values.append(loss())
        model.weights[name] = start.weights[name]
        assert math.isclose((values[0] - values[1]) / 0.06, np.linalg.norm(slopes), rel_tol=0.01, abs_tol=3e-4), name


def test_attention_goes_on_through_all_partitions(spark):
    text = " stone river house bank" * 6000
    ids, starts = PieceEncoder(BYTES).encode(pa.array([text[:2000]], pa.large_string()))
    end = PieceEncoder(BYTES).tokenizer.get_vocab_size() - 1
    vocabulary = Vocabulary.of(np.bincount(ids, minlength=end + 1), np.zeros(end + 1, np.int64), end)
    before = AttentionModel().each(ids, starts, vocabulary).mean()
    frame = spark.createDataFrame([(text,)] * 40, "text string").repartition(2)
    learnt = scoring.learn_everywhere(AttentionModel(), frame, vocabulary, BYTES)
    assert learnt.each(ids, starts, vocabulary).mean() > before + 0.1


def test_pipeline_keeps_one_of_each_group(spark, docs):
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 1, 2, 5, 6} <= ids and not ids & {12, 13, 14, 16, 17, 18, 19, 26}
    assert {p["doc_id"] for p in corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()} == ids


def test_pipeline_keeps_lettered_texts_without_labels(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in corpus_pipeline.identify_language(spark, unlabelled, "").collect()}
    assert kept == {k for k, t in TEXTS.items() if any(c.isalpha() for c in t or "")}


@pytest.mark.parametrize("stage", [corpus_pipeline.remove_copies, corpus_pipeline.remove_near_copies])
def test_pipeline_keeps_one_row_of_each_text_whatever_the_ids(spark, stage):
    a, b, c, d = (sentence(k, 40) for k in range(200, 204))
    made = [(7, a), (3, a), (7, b), (5, c), (5, c), (None, d), (None, d), (None, a)]
    kept = stage(spark, spark.createDataFrame(made, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(3, a), (7, b), (5, c), (None, d)])


def test_language_is_learnt_from_long_texts(spark):
    made = [(code, f"{word} " * 6000) for code, word in [("en", "the house"), ("fi", "talo on")] for _ in range(3)]
    model = language.fit(spark.createDataFrame(made, "lang string, text string"))
    assert model.predict(["the house the house", "talo on talo on"])[0] == ["en", "fi"]


def test_crc_split_matches_zlib(spark):
    held = spark.range(200).withColumnRenamed("id", "doc_id").select("doc_id", language.held_out().alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in held)


def alternating(steps: int) -> tuple[str, str]:
    """Two different made-up words, each the other with a and b swapped, that polynomial hashes modulo 2**64 confuse."""
    word, swap = "a", str.maketrans("ab", "ba")
    for _ in range(steps):
        word += word.translate(swap)
    return word, word.translate(swap)


@pytest.mark.parametrize("path", [BYTES, LOWER])
def test_pieces_with_equal_hashes_keep_their_own_ids(path):
    one, two = alternating(11)
    texts = [one, f"before {two} after", f"{one} {two}", "plain text", two]
    library = Tokenizer.from_file(path)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    known = PieceEncoder(path)
    ids, starts = known.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == want
    assert [known.encode_one(t).tolist() for t in texts] == want
    if path == BYTES:
        codec = chunks.ChunkCodec(PieceEncoder(path))
        assert [i.tolist() for i in codec.encode(texts)] == want
        assert [codec.encode([t])[0].tolist() for t in texts] == want
