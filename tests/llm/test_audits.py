"""Source wording, benchmark passages and fill-in-the-middle texts against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from sheaf.llm import contamination, divergence, frames

WORDS = "the of and river stone house letter bank money paid late never account loan fee card Año naïve 漢字".split()
SCHEMA = "doc_id long, text string, lang string, source string, items string"


def sentence(seed: int, words: int, mark: str = " ") -> str:
    rng = random.Random(seed)
    return mark.join(rng.choice(WORDS) + rng.choice(["", "s", "1", "2"]) for _ in range(words))


ITEMS = [(1, sentence(1, 30)), (2, sentence(2, 12)), (3, "Short one"), (4, "word"), (5, None), (6, " ... "), (10, sentence(1, 30)),
         (7, "a a a a a a a a a a a"), (8, sentence(8, 10)), (None, sentence(9, 11)), (9, sentence(1, 30)[3:150])]
TEXTS = [
    None, "", " \n ", "word", "Word, WORD; words", "a short-one here", sentence(1, 30), "x " + sentence(1, 30, ", ") + " y",
    sentence(2, 12).upper(), sentence(8, 10) + " " + sentence(2, 12), sentence(8, 10)[:-2], "a " * 9, "a " * 10, "a " * 40 + "b",
    sentence(5, 50) + " " + " ".join(sentence(1, 30).split()[4:20]) + " " + sentence(6, 50), sentence(9, 11), "line\n\nline\n",
    "one\ntwo\nthree", "\n", "with <S> mark", "<", "<P\n<S\n<M\n", sentence(77, 30_000, "\n"), "é\n" * 50_000, "no line end " * 9_000,
    *[sentence(k % 3 + 20, 25, "\n") for k in range(12)]]
ROWS = [(k, t, ["en", "de", None][k % 3], f"src{k % 4}" if k % 7 else None, "clash") for k, t in enumerate(TEXTS)]
ROWS += [ROWS[6], ROWS[9], (None, sentence(1, 30), "en", "src1", "clash"), (900, "alone", "fr", "src0", ""), (901, "", "xx", "a", ""),
         (902, "", "xx", "b", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_passages(text: str | None, size: int = 10) -> tuple:
    words, hit, items = plain_words(text), set(), set()
    for name, item in ITEMS:
        of_item = plain_words(item)
        length = min(size, len(of_item))
        for at in range(len(of_item) - length + 1) if length else ():
            for start in range(len(words) - length + 1):
                if words[start:start + length] == of_item[at:at + length]:
                    hit.update(range(start, start + length))
                    items.add("" if name is None else str(name))
    return len(words), sorted(hit), sorted(items)


@pytest.mark.parametrize("block_bytes", [1 << 24, 400])
def test_benchmark_passages_equal_a_plain_search(spark, docs, block_bytes):
    short = docs.where("length(text) < 5000 or text is null")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination.benchmark_passages(short, benchmark, block_bytes=block_bytes).collect()
    got = sorted(((r["doc_id"] is None, r["doc_id"], r["n_words"],
                   [s["first"] + k for s in r["spans"] for k in range(s["words"])], r["items"]) for r in found), key=repr)
    want = sorted(((i is None, i, *plain_passages(t)) for i, t, *_ in ROWS if len(t or "") < 5000), key=repr)
    assert got == want
    assert any(len(hit) for _, _, _, hit, _ in want)


def test_no_benchmark_and_no_documents(spark, docs, nothing):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contamination.benchmark_passages(nothing, benchmark).count() == 0
    found = contamination.benchmark_passages(docs, benchmark.where("false")).collect()
    assert len(found) == len(ROWS) and not any(r["items"] or r["spans"] for r in found)


def plain_divergence(rows: list[tuple], least: int, top: int) -> list[tuple]:
    scale, uses, held, groups = 10**9, defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang or "", source or ""))
        uses[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in held[lang].items() if n >= least)
        sources = sorted(s for g, s in groups if g == lang)

        def shares(counts: Counter) -> dict:
            total = sum(counts[t] for t in kept)
            return {t: 1 + scale * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            marks = [(-((p[s][t] - whole[t])**2 // whole[t]), t.encode()) for t in kept if uses[lang, s][t] and p[s][t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", marks, top)):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(3, 200), (1, 3), (99, 5)])
def test_source_divergence_equals_a_plain_count(docs, least, top):
    found = divergence.source_divergence(docs, least, top).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, found)) == plain_divergence(ROWS, least, top)


def test_source_divergence_of_no_documents(nothing):
    assert divergence.source_divergence(nothing).count() == 0


def plain_arrangement(doc_id: int | None, text: str | None, percent: int = 100) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("percent", [100, 40])
def test_fill_in_middle_equals_plain_cuts_and_restores_the_text(docs, percent):
    framed, rule = frames.store_frames(docs), frames.FillInMiddle(percent=percent)
    want = sorted((plain_arrangement(i, t, percent) for i, t, *_ in ROWS), key=repr)
    assert sorted(map(tuple, frames.fill_in_middle(framed, rule).collect()), key=repr) == want
    found = frames.arrangement_digests(framed, rule).select("doc_id", "output_sha256", "restored_sha256").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, found), key=repr) == sorted(
        ((i, sha(plain_arrangement(i, t, percent)[-1]), sha(t or "")) for i, t, *_ in ROWS), key=repr)
    assert {"plain", "psm", "spm"} == {w[2] for w in want}


def test_fill_in_middle_of_no_documents(nothing):
    assert frames.arrangement_digests(frames.store_frames(nothing)).count() == 0


def test_frames_are_independent_and_hold_marks_across_their_edge():
    data = b"x" * (frames.FRAME_BYTES - 1) + b"<S>\n" + "é\n".encode() * 9
    text = frames.FramedText.pack([data[:7], data[7:]])
    assert len(text.frames) == 2 and text.lines == 10 and text.size == len(data)
    assert text.find(re.compile(b"<S>"), 3) == frames.FRAME_BYTES - 1
    assert text.cut(1) == (frames.FRAME_BYTES + 3, frames.FRAME_BYTES + 3)
    text.frames[0] = b"damaged"
    text.kept = -1, b""
    assert b"".join(text.read(*(text.cut(k)[0] for k in (3, 5)))) == "é\né\n".encode()
