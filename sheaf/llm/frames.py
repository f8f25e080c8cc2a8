"""Fill-in-the-middle training texts from seekable compressed frames.

A text is stored as independent Zstandard frames, with the bytes, lines and
characters that lie before each.  The places where a text is cut are found by
those counts: only the two frames that hold a cut are expanded for it.  The
rearranged text is then a few byte ranges, read frame by frame in their order, so
digests of very long texts never need one in full.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.storage import stored

FRAME_BYTES = 1 << 16
NEWLINE = 10
FRAMED = "doc_id long, frames array<binary>, before array<array<long>>"
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


def characters(data: np.ndarray) -> int:
    """Code points that start in a stretch of UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


class FramedText:
    """UTF-8 text in frames; ``before`` has (bytes, line ends, characters) ahead of each frame and in all."""

    def __init__(self, frames: list[bytes], before: list[list[int]]):
        self.frames, self.before = frames, np.array(before, np.int64).reshape(-1, 3)
        self.kept: tuple[int, bytes] = (-1, b"")

    @classmethod
    def pack(cls, chunks: Iterable[bytes]) -> FramedText:
        """Compress a stream of bytes, ``FRAME_BYTES`` to a frame."""
        frames, before, pending = [], [[0, 0, 0]], b""

        def close(data: bytes) -> None:
            codes = np.frombuffer(data, np.uint8)
            frames.append(_compressor().compress(data))
            here = len(data), int(np.count_nonzero(codes == NEWLINE)), characters(codes)
            before.append([a + b for a, b in zip(before[-1], here)])

        for chunk in chunks:
            pending = pending + chunk if pending else chunk
            if len(pending) > FRAME_BYTES:
                whole = len(pending) // FRAME_BYTES * FRAME_BYTES
                for at in range(0, whole, FRAME_BYTES):
                    close(pending[at:at + FRAME_BYTES])
                pending = pending[whole:]
        if pending:
            close(pending)
        return cls(frames, before)

    @property
    def size(self) -> int:
        return int(self.before[-1, 0])

    @property
    def lines(self) -> int:
        """Lines, a last one without a line end included."""
        return int(self.before[-1, 1]) + (self.size > 0 and self.frame(len(self.frames) - 1)[-1] != NEWLINE)

    def frame(self, k: int) -> bytes:
        if self.kept[0] != k:
            self.kept = k, _expander().decompress(self.frames[k])
        return self.kept[1]

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and characters that the first ``lines`` lines take up."""
        if lines == 0:
            return 0, 0
        if lines > self.before[-1, 1]:
            return self.size, int(self.before[-1, 2])
        k = int(np.searchsorted(self.before[:, 1], lines)) - 1
        data = np.frombuffer(self.frame(k), np.uint8)
        end = int(np.flatnonzero(data == NEWLINE)[lines - self.before[k, 1] - 1]) + 1
        return int(self.before[k, 0]) + end, int(self.before[k, 2]) + characters(data[:end])

    def read(self, first: int = 0, last: int | None = None) -> Iterator[bytes]:
        """The bytes from ``first`` to ``last``, from the frames that hold them."""
        last = self.size if last is None else last
        if first >= last:
            return
        k = int(np.searchsorted(self.before[:, 0], first, "right")) - 1
        while k < len(self.frames) and self.before[k, 0] < last:
            start = int(self.before[k, 0])
            yield self.frame(k)[max(0, first - start):last - start]
            k += 1

    def find(self, pattern: re.Pattern[bytes], longest: int) -> int:
        """Position of the first match of at most ``longest`` bytes, also across frames; -1 if there is none."""
        tail, at = b"", 0
        for chunk in self.read():
            data = tail + chunk
            if match := pattern.search(data):
                return at - len(tail) + match.start()
            at += len(chunk)
            tail = data[-(longest - 1):] if longest > 1 else b""
        return -1


_tools: dict[str, object] = {}


def _compressor() -> zstandard.ZstdCompressor:
    return _tools.setdefault("compressor", zstandard.ZstdCompressor(level=1))


def _expander() -> zstandard.ZstdDecompressor:
    return _tools.setdefault("expander", zstandard.ZstdDecompressor())


@dataclass(frozen=True)
class FillInMiddle:
    """How texts are cut and rearranged, decided by ``seed`` and the document's id alone.

    Of 100 documents ``percent`` are rearranged, ``suffix_first`` of these 100 with
    the suffix in front.  Texts that hold a mark stay plain, since they could not
    be restored.
    """

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def arrange(self, doc_id: int | None, text: FramedText) -> Arrangement:
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        one, two, whether, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
        marks = [m.encode() for m in (self.prefix, self.suffix, self.middle)]
        lines = text.lines
        if not text.size or whether % 100 >= self.percent or text.find(
                re.compile(b"|".join(map(re.escape, marks))), max(map(len, marks))) >= 0:
            return Arrangement(self, text, "plain", lines)
        (a, before), (b, until) = (text.cut(k) for k in sorted((one % (lines + 1), two % (lines + 1))))
        form = "spm" if order % 100 < self.suffix_first else "psm"
        return Arrangement(self, text, form, lines, before, until - before, (a, b))

    def restored(self, output: FramedText, form: str) -> Iterator[bytes]:
        """The original text, from a rearranged one and its form."""
        if form == "plain":
            yield from output.read()
            return
        marks = {name: getattr(self, name).encode() for name in ("prefix", "suffix", "middle")}
        found = sorted((output.find(re.compile(re.escape(m)), len(m)), name) for name, m in marks.items())
        ends = [at for at, _ in found[1:]] + [output.size]
        parts = {name: (at + len(marks[name]), end) for (at, name), end in zip(found, ends)}
        for name in ("prefix", "middle", "suffix"):
            yield from output.read(*parts[name])


@dataclass
class Arrangement:
    """A text in training order: ``chunks`` streams it from its frames."""

    rule: FillInMiddle
    text: FramedText
    form: str
    lines: int
    prefix_chars: int | None = None
    middle_chars: int | None = None
    cuts: tuple[int, int] = (0, 0)

    def chunks(self) -> Iterator[bytes]:
        if self.form == "plain":
            yield from self.text.read()
            return
        (a, b), rule = self.cuts, self.rule
        prefix, suffix = (rule.prefix, 0, a), (rule.suffix, b, None)
        for mark, first, last in ([suffix, prefix] if self.form == "spm" else [prefix, suffix]) + [(rule.middle, a, b)]:
            yield mark.encode()
            yield from self.text.read(first, last)


def store_frames(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write every text as compressed frames: ``doc_id``, ``frames`` and what lies ``before`` each.

    One row per input row; null texts have no frame, null and repeated ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            framed = [FramedText.pack([t] if t else []) for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f.frames for f in framed], pa.list_(pa.binary())),
                 pa.array([f.before.tolist() for f in framed], pa.list_(pa.list_(pa.int64())))],
                ["doc_id", "frames", "before"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return stored(rows.mapInArrow(run, FRAMED), "text-frames")


def _arranged(framed: DataFrame, rule: FillInMiddle, names: list[str], values) -> DataFrame:
    """The cuts of every stored text, and the texts that ``values`` draws from each arrangement."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, frames, before in zip(*(c.to_pylist() for c in batch.columns)):
                one = rule.arrange(doc_id, FramedText(frames, before))
                rows.append((doc_id, one.lines, one.form, one.prefix_chars, one.middle_chars, *values(one)))
            if rows:
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * len(names)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", *names])

    return framed.select("doc_id", "frames", "before").mapInArrow(
        run, ARRANGED + "".join(f", {name} string" for name in names))


def fill_in_middle(framed: DataFrame, rule: FillInMiddle = FillInMiddle()) -> DataFrame:
    """Training texts of stored frames: ``doc_id``, ``n`` (lines), ``form`` (plain, psm or spm),
    ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.

    Empty texts are plain; rows without an id are all drawn alike.
    """
    return _arranged(framed, rule, ["output"], lambda one: (b"".join(one.chunks()).decode(),))


def arrangement_digests(framed: DataFrame, rule: FillInMiddle = FillInMiddle()) -> DataFrame:
    """As ``fill_in_middle``, with SHA-256 digests of the output and of the text restored from it."""

    def digests(one: Arrangement) -> tuple[str, str]:
        output = FramedText.pack(one.chunks())
        return _digest(output.read()), _digest(rule.restored(output, one.form))

    return _arranged(framed, rule, ["output_sha256", "restored_sha256"], digests)


def _digest(chunks: Iterable[bytes]) -> str:
    state = hashlib.sha256()
    for chunk in chunks:
        state.update(chunk)
    return state.hexdigest()
