"""A plain-Python statement of the text rules, used as a brute-force check.

It scans characters instead of rewriting with patterns, so it is an
independent implementation of the same rules as the Spark jobs.
"""

from __future__ import annotations

import regex

WHITESPACE = " \t\n\x0b\x0c\r"
CLOSING_QUOTES = "\"'”’"
TITLES = ("Mr", "Mrs", "Ms", "Dr")
ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}
TOKEN = regex.compile(r"(?:Mrs|Mr|Ms|Dr)\.|[0-9]+(?:[.,][0-9]+)+|[\p{L}\p{Nd}]+(?:'[\p{L}\p{Nd}]+)*|\S")
NUMBER = regex.compile(r"[0-9]+(?:[.,][0-9]+)*")
ALNUM = regex.compile(r"[\p{L}\p{Nd}]")
UPPER_START = regex.compile(r"\p{Lu}")


def strip_markup(text):
    if text is None:
        return None
    out, i = [], 0
    while i < len(text):
        if text[i] == "<":
            j = text.find(">", i + 1)
            if j >= 0:
                i = j + 1
                continue
        out.append(text[i])
        i += 1
    s = "".join(out)
    res, i = [], 0
    while i < len(s):
        for ent, ch in ENTITIES.items():
            if s.startswith(ent, i):
                res.append(ch)
                i += len(ent)
                break
        else:
            res.append(s[i])
            i += 1
    return "".join(res)


def _ends_title(before: str) -> bool:
    for t in TITLES:
        if before.endswith(t):
            k = len(before) - len(t)
            if k == 0 or not ALNUM.match(before[k - 1]):
                return True
    return False


def sentences(text):
    if text is None:
        return []
    out = []
    for line in regex.split(r"\r\n|\r|\n", text):
        start, i, n = 0, 0, len(line)
        while i < n:
            c = line[i]
            if c in ".!?":
                j = i + 1
                while j < n and line[j] in CLOSING_QUOTES:
                    j += 1
                at_end = j == n or line[j] in WHITESPACE
                is_title = c == "." and _ends_title(line[:i])
                if at_end and not is_title:
                    out.append(line[start:j])
                    start = j
                    i = j
                    continue
            i += 1
        out.append(line[start:])
    trimmed = [s.strip(WHITESPACE) for s in out]
    return [s for s in trimmed if s]


def tokens(sentence):
    return TOKEN.findall(sentence)


def lexicon_table(rows):
    table = {}
    for word, pos, lemma, entity, polarity in rows:
        e = table.setdefault(word.lower(), {"pos": set(), "lemma": set(), "entity": set(),
                                            "polarity": None})
        e["pos"].add(pos)
        e["lemma"].add(lemma)
        if entity != "O":
            e["entity"].add(entity)
        e["polarity"] = polarity if e["polarity"] is None else max(e["polarity"], polarity)
    return table


def fallback_pos(tok):
    if NUMBER.fullmatch(tok):
        return "CD"
    if UPPER_START.match(tok):
        return "NNP"
    if not ALNUM.search(tok):
        return "SYM"
    return "NN"


def annotate(sentence, lex):
    toks = tokens(sentence)
    pos, lemma, ner = set(), set(), set()
    score = 0
    for k, t in enumerate(toks):
        e = lex.get(t.lower())
        prev = toks[k - 1] if k > 0 else None
        if e:
            pos.update((t, p) for p in e["pos"])
            lemma.update((t, m) for m in e["lemma"])
        else:
            pos.add((t, fallback_pos(t)))
            lemma.add((t, t.lower()))
        if NUMBER.fullmatch(t):
            ner.add((t, "MONEY" if prev == "$" else "NUMBER"))
        else:
            ner.add((t, min(e["entity"]) if e and e["entity"] else "O"))
        p = e["polarity"] if e else 0
        if prev is not None and prev.lower() in ("not", "never", "no"):
            p = -p
        score += p
    cls = 0 if score <= -2 else 1 if score == -1 else 2 if score == 0 else 3 if score == 1 else 4

    def key(pairs):
        return sorted(pairs, key=lambda x: (x[0].encode("utf-8"), x[1].encode("utf-8")))

    return {
        "words": sorted(set(toks), key=lambda x: x.encode("utf-8")),
        "POS": key(pos), "NER": key(ner), "LEMMA": key(lemma),
        "score": score, "sentiment": cls,
    }
