"""Encoding and decoding with content-defined chunk reuse.

A rolling hash over the last ``ROLLING`` bytes cuts texts behind spaces where its
high bits are zero, so a passage gets the same cuts wherever it stands.  Each distinct
chunk is encoded once in a worker process and its ids are reused.  A cut
parts a space from its word, so the ids on both sides may differ from those of
the whole text.  Every join is therefore repaired: the text between the nearest places on
both sides where any tokenisation agrees (a space between two letters) is encoded
again and replaces what the chunks had there.  Where a chunk has no such place,
the stretch grows over the next chunks.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.pieces import BYTE_LEVEL, PieceEncoder, encoder, span_hashes, text_column, windows

ROLLING = 24
CUT_BITS = 11
CACHE_IDS = 1 << 23


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ChunkCodec:
    """Encodes texts chunk by chunk and decodes ids, as the tokenizer's own encode and decode do."""

    def __init__(self, pieces: PieceEncoder):
        if pieces.rule != BYTE_LEVEL:
            raise ValueError("chunk reuse needs a byte-level tokenizer")
        self.pieces = pieces
        alphabet = byte_alphabet()
        count = max(pieces.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.bytes = [b""] * count
        for token, k in pieces.tokenizer.get_vocab(with_added_tokens=True).items():
            self.bytes[k] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)
        self.cache: dict[int, tuple[bytes, np.ndarray]] = {}
        self.cached = 0

    def encode(self, texts) -> list[np.ndarray]:
        """The ids of each text; nulls are empty."""
        texts = text_column(texts)
        out: list[np.ndarray] = []
        for first, last in windows(texts):
            out += self._window([t.encode() for t in texts.slice(first, last - first).to_pylist()])
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _window(self, texts: list[bytes]) -> list[np.ndarray]:
        whole = b"".join(texts)
        data = np.frombuffer(whole, np.uint8).astype(np.uint32)
        edges = np.append(0, np.cumsum([len(t) for t in texts]))
        cuts = np.unique(np.concatenate([edges, chunk_cuts(data)]))
        bounds = agreed_places(data, cuts)
        bounds[edges] = True
        bounds = np.flatnonzero(bounds)
        chunks = self._chunks(whole, span_hashes(data, cuts[:-1], cuts[1:]).tolist(), cuts)
        inner = cuts[~np.isin(cuts, edges)]
        # The stretch to encode again around each cut: never beyond the text's own ends.
        text_of = np.searchsorted(edges, inner, "right") - 1
        left = np.maximum(bounds[np.searchsorted(bounds, inner - 1) - 1], edges[text_of])
        right = np.minimum(bounds[np.searchsorted(bounds, inner, "right")], edges[text_of + 1])
        stretches = _merged(left.tolist(), right.tolist())
        again, starts = self.pieces.encode([whole[a:b].decode() for a, b in stretches])
        repairs = [(a, b, again[i:j]) for (a, b), i, j in zip(stretches, starts[:-1], starts[1:])]
        return self._joined(edges.tolist(), cuts.tolist(), chunks, repairs)

    def _chunks(self, whole: bytes, hashes: list[int], cuts: np.ndarray) -> list[np.ndarray]:
        if self.cached > CACHE_IDS:
            self.cache, self.cached = {}, 0
        spans = dict(zip(hashes, zip(cuts[:-1].tolist(), cuts[1:].tolist())))
        new = [h for h in spans if h not in self.cache]
        ids, starts = self.pieces.encode([whole[slice(*spans[h])].decode() for h in new])
        for h, a, b in zip(new, starts[:-1], starts[1:]):
            self.cache[h] = whole[slice(*spans[h])], ids[a:b].copy()
        self.cached += len(ids)
        out = []
        for h, a, b in zip(hashes, cuts[:-1].tolist(), cuts[1:].tolist()):
            chunk, known = self.cache[h]
            # Another chunk may have the same hash; this one is then encoded by itself.
            out.append(known if chunk == whole[a:b] else self.pieces.encode_one(whole[a:b].decode()))
        return out

    def _joined(self, edges, cuts, chunks, repairs) -> list[np.ndarray]:
        """Chunk ids outside the repaired stretches and new ids inside them, text by text."""
        out, parts, k, at = [], [], 0, 0
        repairs = iter([*repairs, (cuts[-1] + 1, cuts[-1] + 1, None)])
        a, b, ids = next(repairs)
        for text_end in edges[1:]:
            while at < text_end:
                if at == a:
                    parts.append(ids)
                    at = b
                    a, b, ids = next(repairs)
                    continue
                while cuts[k + 1] <= at:
                    k += 1
                stop = min(a, cuts[k + 1])
                chunk = chunks[k]
                if at > cuts[k] or stop < cuts[k + 1]:
                    ends = np.cumsum(self.sizes[chunk])
                    first = np.searchsorted(ends, at - cuts[k], "right") if at > cuts[k] else 0
                    chunk = chunk[first:np.searchsorted(ends, stop - cuts[k], "right")]
                parts.append(chunk)
                at = stop
            out.append(np.concatenate(parts) if parts else np.zeros(0, np.uint32))
            parts = []
        return out


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Positions where the rolling hash ends a chunk; never inside a character."""
    if len(data) <= ROLLING:
        return np.zeros(0, np.int64)
    ends = np.flatnonzero(data[ROLLING:] == 32) + ROLLING + 1
    ends = ends[ends < len(data)]
    hashes = span_hashes(data, ends - ROLLING, ends)
    return ends[hashes >> np.uint64(64 - CUT_BITS + 2) == 0]


def agreed_places(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Marks spaces between ASCII letters, all three in one chunk: a token starts there in any case."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    marks = np.zeros(len(data) + 1, bool)
    marks[1:-2] = letter[:-2] & (data[1:-1] == 32) & letter[2:]
    marks[cuts] = False
    marks[cuts[1:] - 1] = False
    return marks


def _merged(lefts: list[int], rights: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in zip(lefts, rights):
        if out and a < out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


@functools.lru_cache(maxsize=2)
def codec(path: str) -> ChunkCodec:
    return ChunkCodec(encoder(path))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and the decoded text.

    One row per input row; null texts are empty, null ids stay null, other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, text in _encoded(batches, tokenizer_path):
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(map(len, ids), pa.int64()), pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                 pa.array(text, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return _rows(docs, id_column, text_column).mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string")


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of the ids (decimal, joined by commas)
    and of the decoded text, for comparing tokenisations without moving them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = [str(k) for k in range(len(codec(tokenizer_path).bytes))]
        for doc_ids, ids, text in _encoded(batches, tokenizer_path):
            numbers = [",".join(map(decimal.__getitem__, i.tolist())) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(map(len, ids), pa.int64()), pa.array(map(_sha256, numbers), pa.string()),
                 pa.array(map(_sha256, text), pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _rows(docs, id_column, text_column).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))


def _encoded(batches, tokenizer_path: str):
    known = codec(tokenizer_path)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids = known.encode(part.column(1))
            yield part.column(0), ids, [known.decode(i) for i in ids]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
