"""Token ids in seekable Zstandard files.

A file holds the ids of consecutive documents as one stream, cut every
``FRAME_IDS`` ids into independent Zstandard frames.  Two skippable frames end
it: the documents (ids and token counts), and a seek table in the public
Zstandard seekable layout with the sizes and the checksum of every frame.  Any
Zstandard tool can expand the file; ``TokenFile`` reads single documents and
expands only the frames that hold them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.pieces import encoder
from sheaf.llm.storage import binary_folder, file_reader, new_file, stored

FRAME_IDS = 1 << 16
SKIPPABLE_DOCUMENTS, SKIPPABLE_SEEK_TABLE, SEEKABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
DOCUMENTS_HEADER = struct.Struct("<QQB")
NO_ID = np.iinfo(np.int64).min


def checksum(data) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenWriter:
    """Appends documents to one file; ``close`` writes the directory and the seek table."""

    def __init__(self, out, width: int = 2):
        self.out, self.type = out, np.dtype(f"<u{width}")
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.frames, self.pending, self.waiting = [], [], 0
        self.ids, self.counts = [], []

    def add(self, doc_ids: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> None:
        self.ids.append(doc_ids)
        self.counts.append(counts)
        self.pending.append(tokens.astype(self.type))
        self.waiting += len(tokens)
        if self.waiting >= FRAME_IDS:
            data = np.concatenate(self.pending)
            whole = len(data) // FRAME_IDS * FRAME_IDS
            for at in range(0, whole, FRAME_IDS):
                self._frame(data[at:at + FRAME_IDS])
            self.pending, self.waiting = [data[whole:].copy()], len(data) - whole

    def _frame(self, ids: np.ndarray) -> None:
        data = self.compressor.compress(ids.tobytes())
        self.frames.append(struct.pack("<III", len(data), ids.nbytes, checksum(ids.tobytes())))
        self.out.write(data)

    def close(self) -> None:
        if self.waiting:
            self._frame(np.concatenate(self.pending))
        ids = np.concatenate(self.ids) if self.ids else np.zeros(0, np.int64)
        counts = np.concatenate(self.counts) if self.counts else np.zeros(0, np.int64)
        body = self.compressor.compress(ids.astype("<i8").tobytes() + counts.astype("<i8").tobytes())
        head = DOCUMENTS_HEADER.pack(len(ids), len(body), self.type.itemsize)
        self.out.write(struct.pack("<II", SKIPPABLE_DOCUMENTS, len(body) + len(head)) + body + head)
        table = b"".join(self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table) + 9) + table
                       + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE_END))
        self.out.close()


class TokenFile:
    """Reads documents of one file by position; damaged frames raise an error."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        frames, flags, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE_END or flags != 0x80:
            raise ValueError("not a seekable token file")
        table_at = end - 9 - 12 * frames
        table = np.frombuffer(self._at(table_at, 12 * frames), "<u4").reshape(-1, 3)
        self.sizes, self.checks = table[:, 0].astype(np.int64), table[:, 2]
        self.frame_at = np.append(0, np.cumsum(self.sizes))
        head_at = table_at - 8 - DOCUMENTS_HEADER.size
        count, size, width = DOCUMENTS_HEADER.unpack(self._at(head_at, DOCUMENTS_HEADER.size))
        body = np.frombuffer(zstandard.decompress(self._at(head_at - size, size), 16 * count), "<i8")
        self.type = np.dtype(f"<u{width}")
        self.doc_ids, self.counts = body[:count], body[count:]
        self.starts = np.append(0, np.cumsum(self.counts))
        self.kept: tuple[int, np.ndarray] = (-1, np.zeros(0, self.type))

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def _frame(self, k: int) -> np.ndarray:
        if self.kept[0] != k:
            data = zstandard.decompress(self._at(int(self.frame_at[k]), int(self.sizes[k])))
            if checksum(data) != self.checks[k]:
                raise ValueError(f"frame {k} is damaged")
            self.kept = k, np.frombuffer(data, self.type)
        return self.kept[1]

    def tokens(self, position: int) -> np.ndarray:
        """Ids of the document at ``position``, from the frames that hold it."""
        first, last = int(self.starts[position]), int(self.starts[position + 1])
        parts = [self._frame(k)[max(0, first - k * FRAME_IDS):last - k * FRAME_IDS]
                 for k in range(first // FRAME_IDS, -(-last // FRAME_IDS))]
        return np.concatenate(parts) if parts else np.zeros(0, self.type)


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending order of the id.

    Returns a row per file: ``part`` (order of the files), ``path``, ``docs``,
    ``tokens`` and ``start`` (ids in all files before).  Null texts are empty,
    rows without an id come first, repeated rows are kept, other columns are
    ignored, and an empty table gives no file.
    """
    folder = binary_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, totals, known = None, [0, 0], encoder(tokenizer_path)
        width = 2 if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                path, out = new_file(folder, "tok.zst")
                writer = TokenWriter(out, width)
            ids, starts = known.encode(batch.column(1))
            doc_ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            writer.add(doc_ids, np.insert(ids, starts[1:], end_id), np.diff(starts) + 1)
            totals = [totals[0] + batch.num_rows, totals[1] + len(ids) + batch.num_rows]
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int64()), "path": [path],
                "docs": pa.array([totals[0]], pa.int64()), "tokens": pa.array([totals[1]], pa.int64())})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInArrow(write, "part long, path string, docs long, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with file_reader(path) as file:
                    tokens = TokenFile(file)
                    step = 2000
                    for first in range(0, len(tokens.doc_ids), step):
                        part = slice(first, first + step)
                        doc_ids = tokens.doc_ids[part]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(doc_ids, mask=doc_ids == NO_ID),
                            pa.array(tokens.starts[:-1][part] + start),
                            pa.array(tokens.counts[part]),
                            pa.array([tokens.tokens(first + k).astype("<u4").tobytes() for k in range(len(doc_ids))],
                                     pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
