"""Web captures in WARC archives with a two-level index.

Archives hold one compressed member per record.  The index sorts captures by
their URL with the host reversed (``org,example)/path``), so that a site's pages
lie together, and stores them in compressed blocks.  Each index file ends with a
sparse directory of its blocks' first keys.  A lookup searches the files' first
keys, then the directory, then one block, and reads only the record's own bytes
from the archive.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.storage import binary_folder, file_reader, new_file, stored

BLOCK_CAPTURES = 3000
FOOTER = struct.Struct("<QI4s")
MAGIC = b"CIX1"
RECORD_ID = "urn:page:"
CAPTURE = "key string, page_id long, path string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts reversed, then the path and query, in lower case."""
    url = (url or "").strip().lower()
    try:
        parts = urlsplit(url if "://" in url else f"//{url}")
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return quote(url, safe="/:?&=%,)")
    key = ",".join(reversed(host.removeprefix("www.").split(".")))
    key += f":{port}" if port not in (None, 80, 443) else ""
    return quote(f"{key}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="/:?&=%,)~+;@!$'(*")


def capture_key(url: str | None, page_id: int | None) -> str:
    """``url_key`` and the page, so that every capture of a URL has its own place."""
    return f"{url_key(url)} {page_id if page_id is not None else -1:020d}"


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: the response with its payload, or a revisit with the HTTP header only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = head.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers of a record, with ``payload`` (None for a revisit) and ``payload_bytes``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return fields | {"payload": payload if fields["WARC-Type"] == "response" else None, "payload_bytes": size}


def write_archives(pages: DataFrame, revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); returns where each lies.

    Of pages with the same payload of at least ``revisit_bytes``, the one with
    the largest id holds it and the others refer to it.  A null html is an empty
    payload, a null URL has no target header, and rows without a page id are
    responses.  Tasks write their own files; a repeated task writes new ones, and
    only those in the returned table count.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    large = rows.where((F.octet_length("html") >= revisit_bytes) & F.col("page_id").isNotNull())
    repeated = stored(large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").select("digest", "first"), "repeated-payloads")
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    marked = rows.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    folder = binary_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, 500):
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    if out is None:
                        path, out = new_file(folder, "warc.gz")
                    packer = zlib.compressobj(1, wbits=31)
                    data = packer.compress(record(page_id, url, html.encode(), digest, refers_to, date)) + packer.flush()
                    out.write(data)
                    found.append((capture_key(url, page_id), page_id, path, at, len(data)))
                    at += len(data)
            if found:
                yield _batch(found, CAPTURE)
        if out is not None:
            out.close()

    return stored(marked.mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame) -> DataFrame:
    """Sort captures into index files: ``part``, ``path`` and the ``first`` key of each file."""
    folder = binary_folder(captures.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, directory, lines = None, 0, [], []

        def block() -> int:
            data = zlib.compress("\n".join(lines).encode(), 6)
            out.write(data)
            directory.append((lines[0].split("\t")[0], at, len(data)))
            return at + len(data)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, out = new_file(folder, "cix")
                lines.append("\t".join("" if v is None else str(v) for v in row))
                if len(lines) == BLOCK_CAPTURES:
                    at = block()
                    lines.clear()
        if out is not None:
            if lines:
                at = block()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + footer(at, len(data)))
            out.close()
            yield _batch([(TaskContext.get().partitionId(), path, directory[0][0])], INDEX_FILE)

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(write, INDEX_FILE), "index-files")


INDEX_FILE = "part int, path string, first string"


def footer(at: int, length: int) -> bytes:
    """Where the directory lies, at the end of an index file."""
    return FOOTER.pack(at, length, MAGIC)


class IndexFile:
    """Reads one index file; keeps its directory and the last block."""

    def __init__(self, path: str):
        self.file = file_reader(path)
        size = self.file.size()
        self.file.seek(size - FOOTER.size)
        at, length, magic = FOOTER.unpack(self.file.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a capture index")
        self.file.seek(at)
        self.directory = json.loads(zlib.decompress(self.file.read(length)))
        self.first = [entry[0] for entry in self.directory]
        self.block = functools.lru_cache(maxsize=2)(self._block)

    def _block(self, k: int) -> tuple[list[str], list[list[str]]]:
        _, at, length = self.directory[k]
        self.file.seek(at)
        rows = [line.split("\t") for line in zlib.decompress(self.file.read(length)).decode().split("\n")]
        return [row[0] for row in rows], rows

    def find(self, first: str, last: str) -> Iterator[list[str]]:
        """Captures with ``first`` <= key <= ``last``, from the blocks that can hold them."""
        for k in range(max(0, bisect_left(self.first, first) - 1), bisect_right(self.first, last)):
            keys, rows = self.block(k)
            yield from rows[bisect_left(keys, first):bisect_right(keys, last)]


def look_up(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Captures in the key ranges of ``wanted`` (``first``, ``last``, both included).

    For all captures of a URL, search from ``url_key(url) + " "`` to
    ``url_key(url) + "!"``.  The files' first keys, one per index file, travel
    with the tasks.
    """
    files = [(row["first"], row["path"]) for row in index.orderBy("part").collect()]
    firsts = [first for first, _ in files]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = functools.lru_cache(maxsize=4)(IndexFile)
        for batch in batches:
            found = []
            for first, last in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for k in range(max(0, bisect_left(firsts, first) - 1), bisect_right(firsts, last)):
                    found += [(key, int(page_id) if page_id else None, path, int(offset), int(length))
                              for key, page_id, path, offset, length in opened(files[k][1]).find(first, last)]
            if found:
                yield _batch(found, CAPTURE)

    return wanted.select("first", "last").repartitionByRange("first").sortWithinPartitions("first").mapInArrow(find, CAPTURE)


def read_captures(captures: DataFrame) -> DataFrame:
    """Read the records of ``captures`` by their byte ranges.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits).  A payload
    that does not match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = []
                for path, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    if path != current:
                        current, file = path, file_reader(path)
                    file.seek(offset)
                    found.append(_described(parse_record(zlib.decompress(file.read(length), wbits=31))))
                yield _batch(found, PAGE)

    ordered = captures.select("path", "offset", "length").repartitionByRange("path", "offset")
    return ordered.sortWithinPartitions("path", "offset").mapInArrow(read, PAGE)


PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _described(fields: dict) -> tuple:
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    payload = fields["payload"]
    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    page_id = fields["WARC-Record-ID"][1 + len(RECORD_ID):-1]
    refers_to = fields.get("WARC-Refers-To")
    return (int(page_id) if page_id else None, fields["payload_bytes"], digest, fields["WARC-Type"],
            int(refers_to[1 + len(RECORD_ID):-1]) if refers_to else None, payload)


ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, ARROW[kind]) for column, (_, kind) in zip(zip(*rows), fields)],
                                      [name for name, _ in fields])
