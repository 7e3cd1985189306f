"""Token files: one zstandard frame per document, with a seek table at the end.

Layout of a file, which any zstandard reader can also decompress as a whole:

* per document, in ascending ``doc_id`` order, a frame of its ids as
  little-endian unsigned integers of 2 or 4 bytes,
* a skippable frame: the byte ``2`` or ``4`` for that width, then the
  ``doc_id`` of every frame as little-endian signed 64-bit integers,
* the seek table of the zstandard seekable format: compressed size,
  decompressed size and checksum (low half of XXH64) of every frame.

A reader loads the last two parts and then only the frames it wants.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm import storage
from lograft.llm.tokens import encoder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 1 << 7
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: A missing doc_id is stored as the smallest 64-bit integer.
NO_ID = -(1 << 63)
READ_AT_ONCE = 8 << 20


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_tokens(out, documents: Iterable[tuple[int, np.ndarray]], width: int) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs to the binary stream ``out``; returns the number of documents and of ids."""
    compressor = zstandard.ZstdCompressor(level=1)
    frames, names, tokens = [], [], 0
    for doc_id, ids in documents:
        data = ids.astype(f"<u{width}", copy=False).tobytes()
        packed = compressor.compress(data)
        out.write(packed)
        frames.append((len(packed), len(data), _checksum(data)))
        names.append(doc_id)
        tokens += len(ids)
    index = bytes([width]) + np.array(names, "<i8").tobytes()
    out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
    frames.append((len(index) + 8, 0, 0))
    table = np.array(frames, FRAME).tobytes()
    out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table
              + struct.pack("<IBI", len(frames), WITH_CHECKSUMS, SEEKABLE))
    return len(names), tokens


def read_tokens(source, wanted: Sequence[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(doc_id, start, ids)`` of the wanted documents, or of all, from a seekable binary file.

    ``start`` counts the ids of the documents before it.  Frames side by side
    are fetched together; frames between them that nobody wants are not read.
    Raises :class:`ValueError` where a frame does not match its checksum.
    """
    end = source.seek(0, 2)
    source.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable zstandard file")
    table_at = end - 9 - count * FRAME.itemsize
    source.seek(table_at)
    frames = np.frombuffer(source.read(count * FRAME.itemsize), FRAME)
    source.seek(table_at - 8 - int(frames["packed"][-1]) + 8)
    index = source.read(int(frames["packed"][-1]) - 8)
    width, names, frames = index[0], np.frombuffer(index, "<i8", offset=1), frames[:-1]
    places = np.concatenate(([0], np.cumsum(frames["packed"], dtype=np.int64)))
    starts = np.concatenate(([0], np.cumsum(frames["size"] // width, dtype=np.int64)))
    chosen = np.arange(len(names)) if wanted is None else np.flatnonzero(np.isin(names, np.asarray(wanted, np.int64)))
    unpack, i = zstandard.ZstdDecompressor(), 0
    while i < len(chosen):
        j, first = i + 1, places[chosen[i]]
        while j < len(chosen) and chosen[j] == chosen[j - 1] + 1 and places[chosen[j] + 1] - first <= READ_AT_ONCE:
            j += 1
        source.seek(int(first))
        block = source.read(int(places[chosen[j - 1] + 1] - first))
        for k in chosen[i:j]:
            packed = block[places[k] - first:places[k + 1] - first]
            data = unpack.decompress(packed, max_output_size=int(frames["size"][k])) if frames["size"][k] else b""
            if _checksum(data) != frames["checksum"][k]:
                raise ValueError(f"document {names[k]}: its frame does not match its checksum")
            yield int(names[k]), int(starts[k]), np.frombuffer(data, f"<u{width}")
        i = j


def encoded(batches: Iterable[pa.RecordBatch], path: str, end_id: int | None) -> Iterator[tuple[int, np.ndarray]]:
    """``(doc_id, ids)`` for batches of ``(doc_id, text)``, each document closed by ``end_id`` if given."""
    encode = encoder(path)
    tail = np.array([] if end_id is None else [end_id], encode.dtype)
    for batch in batches:
        names, texts = batch.columns
        for name, ids in zip(names.fill_null(NO_ID).to_pylist(), encode.encode_all(texts)):
            yield name, np.concatenate((ids, tail))


def save_documents(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = 0) -> DataFrame:
    """Encode ``docs(doc_id, text, ...)`` into token files below ``folder``, in ascending ``doc_id`` order.

    Returns the table of files: ``part``, in order, ``file``, ``documents``
    and ``tokens``.  Null and empty texts have no ids but ``end_id``; rows
    that repeat a ``doc_id`` are stored one after the other, by text; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        uri, out = storage.create_file(folder, ".tokens.zst")
        with out:
            found = encoded(chain([first], batches), tokenizer, end_id)
            documents, tokens = write_tokens(out, found, encoder(tokenizer).dtype.itemsize)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [uri],
                                          "documents": [documents], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "part bigint, file string, documents bigint, tokens bigint")
    return storage.stored(files, folder, "files")


def load_documents(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of every stored document.

    ``start`` is the number of ids in all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, before in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                with storage.open_file(uri) as source:
                    for doc_id, start, ids in read_tokens(source):
                        rows.append((None if doc_id == NO_ID else doc_id, before + start, ids.astype("<u4").tobytes()))
                        size += 4 * len(ids)
                        if size > READ_AT_ONCE:
                            yield _table(rows)
                            rows, size = [], 0
                yield _table(rows)

    # One row per file: the running sum is over a short list.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return parts.repartition(max(1, files.count()), "file").mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
