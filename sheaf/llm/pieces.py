"""Exact and fast encoding with a `tokenizers` BPE file.

A BPE tokenizer first cuts a text into pieces (words with their leading space,
numbers, punctuation, white space) and then encodes each piece by itself.  Texts
repeat their pieces, so ``PieceEncoder`` finds the cuts of a whole batch with
numpy, hands every distinct piece to the tokenizer once, and looks the rest up.
The result is what ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

Two piece rules are known: byte-level BPE with its usual split pattern, and
lower-cased word BPE that drops white space.  Texts that hold special-token
strings or characters whose treatment depends on their neighbours are encoded
by the tokenizer as a whole, and so is everything when a file has another rule.
A hash finds a piece in the cache, and its characters are then compared: texts
in which a piece only shares its hash with another go to the tokenizer as well.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

WINDOW_BYTES = 1 << 19
CODES = 0x20000
NO_CHARACTER = 0xFFFFFFFF
LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
BYTE_LEVEL, WORDS = "byte-level", "words"
SPLIT_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=1)
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class, lower case, and whether a character needs the tokenizer itself (per rule)."""
    classes = np.full(CODES, OTHER, np.uint8)
    lower = np.arange(CODES, dtype=np.uint32)
    unsure = np.zeros(CODES, bool)
    composed = np.zeros(CODES, bool)
    letter, number, space = (regex.compile(p) for p in (r"\p{L}", r"\p{N}", r"\s"))
    for code in range(CODES):
        char = chr(code)
        category = unicodedata.category(char)
        if category in ("Cn", "Cs"):
            unsure[code] = True
            continue
        if letter.match(char):
            classes[code] = LETTER
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
            else:
                composed[code] = True
        elif number.match(char):
            classes[code] = NUMBER
        elif space.match(char):
            classes[code] = SPACE
        if category[0] == "M" or 0x1100 <= code < 0x1200:
            composed[code] = True
        elif code > 0x7F and unicodedata.normalize("NFC", char) != char:
            composed[code] = True
        elif classes[code] != LETTER and char.lower() != char:
            lower[code] = ord(char.lower())
    return classes, lower, unsure, unsure | composed


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@functools.lru_cache(maxsize=1)
def _character_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, CODES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``codes``; equal spans have equal hashes."""
    up, down = _powers(1 << max(20, int(len(codes)).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_character_values()[codes & np.uint32(CODES - 1)] * up[:len(codes)], out=sums[1:])
    return _stirred((sums[ends] - sums[starts]) * down[starts], ends - starts)


def _stirred(h: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    h += lengths.astype(np.uint64) * _MIX
    h ^= h >> np.uint64(32)
    h *= _ODD
    h ^= h >> np.uint64(29)
    return np.maximum(h, np.uint64(1))


def part_sums(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For ``joined_hashes``: the sum that each part adds to a hash, and its length."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths)
    up, down = _powers(1 << max(20, int(ends[-1]).bit_length()))
    sums = np.zeros(ends[-1] + 1, np.uint64)
    np.cumsum(_character_values()[np.frombuffer(b"".join(parts), np.uint8)] * up[:ends[-1]], out=sums[1:])
    return (sums[ends] - sums[ends - lengths]) * down[ends - lengths], lengths


def joined_hashes(ids: np.ndarray, firsts: np.ndarray, sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``span_hashes`` of the bytes that runs of parts spell; a run starts at each of ``firsts``, the first at 0."""
    if not len(ids):
        return np.zeros(0, np.uint64)
    ends = np.append(0, np.cumsum(lengths[ids]))
    up, down = _powers(1 << max(20, int(ends[-1]).bit_length()))
    edges = ends[np.append(firsts, len(ids))]
    return _stirred(np.add.reduceat(sums[ids] * up[ends[:-1]], firsts) * down[edges[:-1]], np.diff(edges))


def text_column(texts) -> pa.Array:
    """One contiguous string array, nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not isinstance(texts, (pa.Array, pa.ChunkedArray)):
        texts = pa.array(texts, pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    return pc.fill_null(texts.cast(pa.large_string()), "")


def windows(texts: pa.Array, limit: int = WINDOW_BYTES):
    """(first row, last row + 1) of runs of rows that hold about ``limit`` bytes, one row at least."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, last
        first = last


class PieceEncoder:
    """Encode batches of texts exactly as the tokenizer does, each distinct piece once."""

    def __init__(self, path: str, slots: int = 1 << 20):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.rule = _rule(config)
        self.special = [t["content"] for t in config.get("added_tokens") or []]
        self.mask = np.uint64(slots - 1)
        self.limit = slots * 6 // 10
        self._clear()

    def _clear(self) -> None:
        slots = int(self.mask) + 1
        self.keys = np.zeros(slots, np.uint64)
        self.at = np.zeros(slots, np.int32)
        self.count = np.zeros(slots, np.int32)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.spelt_at = np.zeros(slots, np.int64)
        self.spelt = np.zeros(1 << 20, np.uint32)
        self.used = self.filled = self.written = 0

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32) and the first position of each text, plus the end."""
        texts = text_column(texts)
        ids, lengths = [], []
        for first, last in windows(texts):
            part_ids, part_lengths = self._window(texts.slice(first, last - first))
            ids.append(part_ids)
            lengths.append(part_lengths)
        starts = np.zeros(len(texts) + 1, np.int64)
        if lengths:
            np.cumsum(np.concatenate(lengths), out=starts[1:])
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), starts

    def encode_one(self, text: str) -> np.ndarray:
        return self.encode([text])[0]

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _window(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_pylist()
        if self.rule is None:
            return _joined(self._library(strings))
        if len(strings) == 1 and len(strings[0]) > 4 * WINDOW_BYTES:
            parts = split_long(strings[0])
            if len(parts) > 1 and not any(s in strings[0] for s in self.special):
                ids, starts = self.encode(parts)
                return ids, starts[-1:]
        whole = "".join(strings)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        odd = self._needs_library(strings, whole, codes, sizes)
        if odd.any():
            return self._mixed(strings, odd)
        return self._pieces(strings, whole, codes, sizes)

    def _needs_library(self, strings, whole, codes, sizes) -> np.ndarray:
        odd = np.zeros(len(strings), bool)
        _, _, unsure, composed = _character_tables()
        high = codes >= CODES
        bad = (composed if self.rule == WORDS else unsure)[np.where(high, 0, codes)] | high
        if bad.any():
            odd[np.searchsorted(np.cumsum(sizes), np.flatnonzero(bad), "right")] = True
        if any(s in whole for s in self.special):
            odd |= np.array([any(s in t for s in self.special) for t in strings])
        return odd

    def _mixed(self, strings: list[str], odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_library = iter(self._library([t for t, o in zip(strings, odd) if o]))
        ids, starts = self.encode([t for t, o in zip(strings, odd) if not o])
        rest = (ids[a:b] for a, b in zip(starts[:-1], starts[1:]))
        return _joined([next(by_library) if o else next(rest) for o in odd])

    def _pieces(self, strings: list[str], whole: str, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(sizes), np.int64)
        firsts = np.cumsum(sizes) - sizes
        classes, lower, _, _ = _character_tables()
        kinds = classes[codes]
        if self.rule == WORDS:
            codes = lower[codes]
        begins = piece_starts(codes, kinds, firsts[sizes > 0], self.rule)
        ends = np.append(begins[1:], len(codes))
        if self.rule == WORDS:
            solid = kinds[begins] != SPACE
            begins, ends = begins[solid], ends[solid]
        slots = self._slots(whole, codes, kinds, begins, ends)
        foreign = self._foreign(codes, begins, ends, slots)
        if len(foreign):
            odd = np.zeros(len(strings), bool)
            odd[np.searchsorted(np.cumsum(sizes), begins[foreign], "right")] = True
            return self._mixed(strings, odd)
        counts = self.count[slots].astype(np.int64)
        after = np.cumsum(counts)
        total = int(after[-1]) if len(after) else 0
        take = np.repeat(self.at[slots] - (after - counts), counts) + np.arange(total)
        edges = np.append(0, after)[np.searchsorted(begins, np.append(firsts, len(codes)))]
        return self.pool[take], np.diff(edges)

    def _foreign(self, codes, begins, ends, slots) -> np.ndarray:
        """The pieces whose slot holds another piece of the same hash."""
        lengths = ends - begins
        after = np.cumsum(lengths)
        own = np.arange(after[-1] if len(after) else 0) - np.repeat(after - lengths, lengths)
        cached = self.spelt.take(np.repeat(self.spelt_at[slots], lengths) + own, mode="clip")
        differs = np.flatnonzero(codes[np.repeat(begins, lengths) + own] != cached)
        longer = np.flatnonzero(self.spelt.take(self.spelt_at[slots] + lengths, mode="clip") != NO_CHARACTER)
        return np.unique(np.append(np.searchsorted(after, differs, "right"), longer))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of pieces of letters: one call for all, with a mark between them, is quicker."""
        if not words:
            return _joined([])
        ids = np.array(self._library(["!" + "!".join(words)])[0], np.uint32)
        marks = np.flatnonzero(ids == ids[0])
        return np.delete(ids, marks), np.diff(np.append(marks, len(ids))) - 1

    def _slots(self, whole, codes, kinds, begins, ends) -> np.ndarray:
        """The cache slot of each piece; new pieces go through the tokenizer first."""
        hashes = span_hashes(codes, begins, ends)
        slots, missing = self._find(hashes)
        if len(missing):
            new, where = np.unique(hashes[missing], return_index=True)
            if self.filled + len(new) > self.limit:
                self._clear()
                missing = np.arange(len(hashes))
                new, where = np.unique(hashes, return_index=True)
                while len(new) > self.limit:
                    self.mask = self.mask * np.uint64(2) + np.uint64(1)
                    self.limit *= 2
                    self._clear()
            where = missing[where]
            begins, ends = begins[where], ends[where]
            spelt_at = self._spell(codes, begins, ends)
            text = [whole[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
            word = (kinds[ends - 1] == LETTER) & (codes[begins] != 39)
            self._store(new[word], spelt_at[word], *self._words(text if word.all() else [t for t, w in zip(text, word) if w]))
            self._store(new[~word], spelt_at[~word], *_joined(self._library([t for t, w in zip(text, word) if not w])))
            slots[missing], left = self._find(hashes[missing])
            assert not len(left)
        return slots

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (hashes & self.mask).astype(np.int64)
        found = self.keys[slots]
        left = np.flatnonzero(found != hashes)
        found, missing = found[left], [np.zeros(0, np.int64)]
        while len(left):
            missing.append(left[found == 0])
            left = left[found != 0]
            slots[left] = (slots[left] + 1) & int(self.mask)
            found = self.keys[slots[left]]
            wrong = found != hashes[left]
            left, found = left[wrong], found[wrong]
        return slots, np.concatenate(missing)

    def _spell(self, codes, begins, ends) -> np.ndarray:
        """Keep the characters of new pieces, each closed by a mark that no text has; returns where they start."""
        lengths = ends - begins + 1
        after = np.cumsum(lengths)
        while self.written + after[-1] > len(self.spelt):
            self.spelt = np.concatenate([self.spelt, np.zeros_like(self.spelt)])
        at = after - lengths
        take = np.minimum(np.arange(after[-1]) - np.repeat(at - begins, lengths), len(codes) - 1)
        new = codes[take]
        new[after - 1] = NO_CHARACTER
        self.spelt[self.written:self.written + len(new)] = new
        self.written += len(new)
        return self.written - len(new) + at

    def _store(self, hashes: np.ndarray, spelt_at: np.ndarray, flat: np.ndarray, counts: np.ndarray) -> None:
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(flat)] = flat
        at = self.used + np.cumsum(counts) - counts
        self.used += len(flat)
        self.filled += len(hashes)
        left, slots = np.arange(len(hashes)), (hashes & self.mask).astype(np.int64)
        while len(left):
            free = self.keys[slots] == 0
            _, one = np.unique(slots[free], return_index=True)
            put = np.flatnonzero(free)[one]
            self.keys[slots[put]] = hashes[left[put]]
            self.at[slots[put]], self.count[slots[put]] = at[left[put]], counts[left[put]]
            self.spelt_at[slots[put]] = spelt_at[left[put]]
            stay = np.ones(len(left), bool)
            stay[put] = False
            left, slots = left[stay], (slots[stay] + 1) & int(self.mask)


def _rule(config: dict) -> str | None:
    pre, normal = config.get("pre_tokenizer") or {}, config.get("normalizer")
    if (config.get("model") or {}).get("type") != "BPE":
        return None
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and normal is None:
        return BYTE_LEVEL
    split = (pre.get("pretokenizers") or [{}])[0]
    steps = [n.get("type") for n in (normal or {}).get("normalizers") or []]
    if steps == ["NFC", "Replace", "Lowercase"] and split.get("pattern") == {"Regex": SPLIT_WORDS} and split.get("invert"):
        return WORDS
    return None


def _joined(ids: list) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.concatenate([np.asarray(i, np.uint32) for i in ids]) if len(ids) < 50_000 and counts.sum() > 8 * len(ids) else \
        np.fromiter((x for i in ids for x in i), np.uint32, int(counts.sum()))
    return flat, counts


def split_long(text: str, size: int = WINDOW_BYTES) -> list[str]:
    """Cut before a space between two ASCII letters about every ``size`` characters.

    Every piece rule cuts there too, so the parts encode as the whole does.  A
    text without such places stays whole.
    """
    cut = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
    parts, first = [], 0
    while len(text) - first > size and (m := cut.search(text, first + size)):
        parts.append(text[first:m.start()])
        first = m.start()
    return [*parts, text[first:]]


def piece_starts(codes: np.ndarray, kinds: np.ndarray, firsts: np.ndarray, rule: str) -> np.ndarray:
    """Positions where a piece starts, over texts laid end to end that start at ``firsts``."""
    n = len(codes)
    new_text = np.zeros(n + 1, bool)
    new_text[firsts] = True
    new_text[n] = True
    changed = np.ones(n, bool)
    changed[1:] = kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    starts = changed.copy()
    if rule == BYTE_LEVEL:
        # One space belongs to the word after it; the rest of a run of white space stands alone.
        blank = codes == 32
        starts[1:] &= ~blank[:-1] | space[1:]
        starts[:-1] |= space[:-1] & ~space[1:] & ~new_text[1:n]
    else:
        starts |= kinds == NUMBER
    starts |= new_text[:n]
    marks = np.flatnonzero((codes == 39) & starts)
    if len(marks):
        _contractions(codes, kinds, new_text, starts, marks, rule)
    return np.flatnonzero(starts)


def _contractions(codes, kinds, new_text, starts, marks, rule) -> None:
    """'s 't 'm 'd 're 've 'll are pieces of their own where an apostrophe starts a piece."""
    padded = np.append(codes, [0, 0, 0])
    ends = np.append(new_text, [True, True])
    one = np.where(ends[marks + 1], 0, padded[marks + 1])
    two = np.where(ends[marks + 1] | ends[marks + 2], 0, padded[marks + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for which, size in ((short, 2), (long, 3)):
        at = marks[which]
        starts[at + 1] = False
        after = at + size
        after = after[after < len(codes)]
        # What follows starts a piece, but for the non-blank that a single space already leads.
        starts[after] = True


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a file, kept for the life of a worker process."""
    return PieceEncoder(path)
