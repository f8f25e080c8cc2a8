"""Pack documents into fixed windows of tokens with minimum bin slack.

Documents longer than a window fill whole windows; what is left of each goes
into a pool.  From the pool, the longest piece opens a window, and a subset-sum
over the remaining lengths picks the multiset that comes closest to its
capacity: an integer serves as the bit set of reachable sums, and walking back
over its earlier states gives how often each length is used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.pieces import encoder

POOL = 4096
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECE_COLUMNS = [column.split()[0] for column in PIECES.split(", ")]
PIECE_TYPES = [pa.binary() if name == "ids" else pa.int64() for name in PIECE_COLUMNS]


def closest_fill(counts: list[int], room: int) -> dict[int, int]:
    """How often to use each length so that the sum comes closest to ``room`` from below.

    ``counts[length]`` pieces of each length are there.
    """
    sums, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in range(room, 0, -1):
        left, group = min(counts[length], room // length), 1
        while left:
            take = min(group, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & full
            left, group = left - take, group * 2
        if sums >> room:
            break
    total, used = sums.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return dict(used)


class WindowPacker:
    """Places documents, known by a key, as (key, start, length, sequence, offset) pieces."""

    def __init__(self, window: int):
        self.window, self.sequences, self.pooled = window, 0, 0
        self.pool: dict[int, list] = defaultdict(list)
        self.counts = [0] * (window + 1)

    def add(self, key, tokens: int) -> Iterator[tuple]:
        """Place the document's full windows and pool the rest."""
        rest = tokens % self.window
        for start in range(0, tokens - rest, self.window):
            yield key, start, self.window, self.sequences, 0
            self.sequences += 1
        if rest:
            self._put(rest, (key, tokens - rest))

    def fill(self, final: bool = False) -> Iterator[tuple]:
        """Close windows: all at the end, else down to half a pool so that good fills stay in reach."""
        while self.pooled > (0 if final else POOL // 2):
            longest = self._longest()
            chosen = [(longest, self._take(longest))]
            for length, times in closest_fill(self.counts, self.window - longest).items():
                chosen += [(length, self._take(length)) for _ in range(times)]
            offset = 0
            for length, (key, start) in chosen:
                yield key, start, length, self.sequences, offset
                offset += length
            if offset < self.window and self.pooled:
                # No multiset fits exactly: the longest piece left is cut to fill the window.
                length, gap = self._longest(), self.window - offset
                key, start = self._take(length)
                yield key, start, gap, self.sequences, offset
                self._put(length - gap, (key, start + gap))
            self.sequences += 1

    def _longest(self) -> int:
        return next(x for x in range(self.window - 1, 0, -1) if self.counts[x])

    def _put(self, length: int, piece: tuple) -> None:
        self.pool[length].append(piece)
        self.counts[length] += 1
        self.pooled += 1

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.pooled -= 1
        return self.pool[length].pop()


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and lay all ids out in sequences of ``window`` ids.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Each scan partition packs
    its own documents, without a shuffle; only its last sequence can be short,
    and is padded by the reader.  Null texts are empty documents of one id,
    repeated rows are packed each, and rows without an id keep a null id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, known = WindowPacker(window), encoder(tokenizer_path)
        first_sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, tuple] = {}

        def placed(pieces: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            rows = []
            for key, start, length, sequence, offset in pieces:
                doc_id, ids = waiting[key]
                rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids),
                             first_sequence + sequence, offset))
                if start + length == len(ids):  # a document's last piece is placed last
                    del waiting[key]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_COLUMNS)

        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, POOL // 2):
                part = batch.slice(at, POOL // 2)
                ids, starts = known.encode(part.column(1))
                pieces: list[tuple] = []
                for doc_id, a, b in zip(part.column(0).to_pylist(), starts[:-1], starts[1:]):
                    waiting[number] = doc_id, np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    pieces += packer.add(number, int(b - a) + 1)
                    number += 1
                yield from placed(chain(pieces, packer.fill()))
        yield from placed(packer.fill(final=True))

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, PIECES)
