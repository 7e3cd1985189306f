"""Web archives: WARC files of page captures with a two-level index by address.

Every capture is a gzip member of its own, so it can be read by its offset and
length alone.  A payload that was captured before, under any address, is stored once: later
captures are ``revisit`` records that refer to the first.

The index lists all captures by address key, which starts with the reversed
host name and so keeps a site's pages together.  Index files hold compressed blocks of
sorted entries and end with a sparse directory: the first key, offset and length of each
block.  A lookup finds its first block there by binary search, and reads only blocks that can hold the key.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm import storage

BLOCK = 2000
FILE_SIZE = 1 << 30
READ_AT_ONCE = 8 << 20
READ_PER_TASK = 16 << 20
_RECORD = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def url_key(url: str | None) -> str:
    """An address with its host reversed, as in ``org,example,www)/path?query``; scheme, port and fragment are left out."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").strip(".")
    except ValueError:  # not an address: it is its own key
        return _UNSAFE.sub("", url)
    query = f"?{parts.query}" if parts.query else ""
    return _UNSAFE.sub("", f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}")


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One capture as a gzip member: a response, or a revisit of page ``first``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    name = "" if page_id is None else page_id
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Date: {date}",
             f"WARC-Record-ID: {_RECORD.format(name)}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Refers-To: {_RECORD.format(first)}", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """The fields of a capture; raises :class:`ValueError` where the payload does not match its digest."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[len("<urn:page:"):-1]
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload if is_response else None}


def write_index(out, entries: Iterable[tuple[str, int, str, int, int]]) -> tuple[str, str, int] | None:
    """Write sorted ``(key, page_id, file, offset, length)`` to an index file; returns its first and last key and their number."""
    directory, block, at, count, last = [], [], 0, 0, ""

    def flush() -> None:
        nonlocal at
        data = zlib.compress("".join("\t".join(map(str, e)) + "\n" for e in block).encode())
        directory.append((block[0][0], at, len(data)))
        out.write(data)
        at += len(data)
        block.clear()

    for entry in entries:
        block.append(entry)
        count, last = count + 1, entry[0]
        if len(block) == BLOCK:
            flush()
    if block:
        flush()
    data = zlib.compress("".join(f"{key}\t{offset}\t{length}\n" for key, offset, length in directory).encode())
    out.write(data + struct.pack("<Q", len(data)))
    return (directory[0][0], last, count) if directory else None


class Index:
    """An index file open for lookups."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2) - 8
        source.seek(end)
        size, = struct.unpack("<Q", source.read(8))
        source.seek(end - size)
        rows = [line.split("\t") for line in zlib.decompress(source.read(size)).decode().split("\n")[:-1]]
        self.firsts = [row[0] for row in rows]
        self.places = [(int(offset), int(length)) for _, offset, length in rows]

    def entries(self, first: str = "", last: str | None = None) -> Iterator[tuple[str, str, int, int]]:
        """``(key, file, offset, length)`` of all captures with keys from ``first`` to ``last``, both included."""
        at = max(0, bisect_left(self.firsts, first) - 1)  # the block before may end with the key
        while at < len(self.firsts) and (last is None or self.firsts[at] <= last):
            offset, length = self.places[at]
            self.source.seek(offset)
            for line in zlib.decompress(self.source.read(length)).decode().split("\n")[:-1]:
                key, _, file, start, size = line.split("\t")
                if key >= first and (last is None or key <= last):
                    yield key, file, int(start), int(size)
            at += 1


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages(page_id, url, html, ...)`` below ``folder`` and index the captures.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    ``page_id`` is stored as response and the others revisit it.  A null html is an empty payload; a row
    that repeats a ``page_id`` is stored again; other columns are ignored.  Returns the table of index
    files: ``file``, ``first_key``, ``last_key`` and ``captures``.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(shared, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = out = None
        at = 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None or at > FILE_SIZE:
                        if out:
                            out.close()
                        (uri, out), at = storage.create_file(f"{folder}/warc", ".warc.gz"), 0
                    member = record(page_id, url, payload, first, date)
                    out.write(member)
                    rows.append((url_key(url), page_id, uri, at, len(member)))
                    at += len(member)
                yield _batch(rows, ENTRY)
        finally:
            if out:
                out.close()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out = storage.create_file(f"{folder}/index", ".cdx")
        with out:
            found = write_index(out, (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))))
        yield _batch([(uri, *found)] if found else [], PART)

    # Rows that repeat a page_id can have different payloads.
    written = pages.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "first").mapInArrow(write, _ddl(ENTRY))
    entries = storage.stored(written, folder, "captures")
    in_order = entries.repartitionByRange("key", "page_id", "offset").sortWithinPartitions("key", "page_id", "offset")
    return storage.stored(in_order.mapInArrow(index, _ddl(PART)), folder, "index-files")


def captures(index_files: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """``(key, file, offset, length)`` of all captures, or of those whose address has the key of one of ``urls(url)``.

    For a lookup, the list of index files, one per task that wrote them, goes to every task.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                with storage.open_file(uri) as source:
                    yield from _batches(Index(source).entries(), FOUND)

    if urls is None:
        return index_files.select("file").repartition(max(1, index_files.count()), "file").mapInArrow(scan, _ddl(FOUND))
    files = sorted(index_files.select("first_key", "last_key", "file").collect())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = sorted({url_key(url) for batch in batches for url in batch.column(0).to_pylist()})
        for first_key, last_key, uri in files:
            wanted = keys[bisect_left(keys, first_key):bisect_left(keys, last_key + "\0")]
            if wanted:
                with storage.open_file(uri) as source:
                    index = Index(source)
                    yield from _batches((entry for key in wanted for entry in index.entries(key, key)), FOUND)

    found = urls.select("url").distinct().repartitionByRange("url").mapInArrow(look_up, _ddl(FOUND))
    return found.distinct()  # two addresses can have one key


def read_captures(found: DataFrame) -> DataFrame:
    """The records behind ``found(file, offset, length)``, read by range, neighbours together.

    Returns ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``; the
    payload of a revisit is null, and its digest and length are those of the response it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = opened = None
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            i = 0
            while i < len(rows):
                file, first, size = rows[i]
                j = i + 1
                while j < len(rows) and rows[j][0] == file and rows[j][1] == first + size and size < READ_AT_ONCE:
                    size += rows[j][2]
                    j += 1
                if file != opened:
                    source, opened = storage.open_file(file), file
                source.seek(first)
                data = source.read(size)
                yield _batch([tuple(parse_record(data[o - first:o - first + n]).values()) for _, o, n in rows[i:j]], RECORD)
                i = j

    # The places are few bytes, the records behind them many: the number of tasks follows the latter.
    size = found.agg(F.sum("length")).first()[0] or 0
    return (found.select("file", "offset", "length").repartitionByRange(1 + size // READ_PER_TASK, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(run, _ddl(RECORD)))


ENTRY = {"key": "string", "page_id": "bigint", "file": "string", "offset": "bigint", "length": "bigint"}
PART = {"file": "string", "first_key": "string", "last_key": "string", "captures": "bigint"}
FOUND = {"key": "string", "file": "string", "offset": "bigint", "length": "bigint"}
RECORD = {"page_id": "bigint", "url": "string", "record_type": "string", "refers_to": "bigint",
          "payload_digest": "string", "payload_bytes": "bigint", "payload": "binary"}
_ARROW = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def _batch(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, _ARROW[k]) for v, k in zip(values, columns.values())], list(columns))


def _batches(rows: Iterable[tuple], columns: dict[str, str], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield _batch(some, columns)
            some = []
    yield _batch(some, columns)
