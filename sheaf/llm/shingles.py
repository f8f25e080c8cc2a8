"""Hashed word shingles and their MinHash signatures, for whole batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sheaf.llm.pieces import span_hashes

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes with A-Z in lower case, start and end of each word, and words per text.

    Words are runs of bytes other than space and the controls 9 to 13.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    solid = (data != 32) & ((data < 9) | (data > 13))
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] |= solid[inner]
    last[inner - 1] |= solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return lower, starts, ends, np.diff(np.searchsorted(starts, edges))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text after text, and their number per text.

    A text of fewer words gives one shingle of them all; a text without words gives none.
    """
    data, starts, ends, counts = word_spans(texts)
    words = np.append(span_hashes(data, starts, ends), np.zeros(size, np.uint64))
    firsts = np.cumsum(counts) - counts
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.cumsum(runs) - runs
    at = np.arange(runs.sum()) - np.repeat(begins - firsts, runs)
    room = np.repeat(firsts + counts, runs) - at
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _SPREAD + np.where(room > k, words[at + k], np.uint64(k + 1))
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29)), runs


def distinct(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    ends = np.cumsum(counts)
    return [np.unique(hashes[b - n:b]) for b, n in zip(ends.tolist(), counts.tolist())]


def signatures(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of 32 bits for each text that has a shingle.

    The share of coordinates in which two texts agree estimates the share of
    their shingles that they have in common.
    """
    counts = counts[counts > 0]
    starts = np.cumsum(counts) - counts
    rng = np.random.default_rng(97)
    out = np.empty((len(counts), size), np.uint32)
    for k in range(size):
        factor, shift = rng.integers(1, 1 << 63, 2, dtype=np.uint64)
        mixed = hashes * (factor | np.uint64(1)) + shift
        mixed ^= mixed >> np.uint64(33)
        mixed *= _SPREAD
        out[:, k] = np.minimum.reduceat(mixed, starts) >> np.uint64(32)
    return out
