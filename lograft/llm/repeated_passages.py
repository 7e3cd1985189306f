"""Remove passages that an earlier document already holds, found through difference-cover anchors.

Two equal runs of words begin at places that differ by some shift.  For every
shift, a difference cover of a period has two places that far apart, so of any
``period`` neighbouring places in one run, at least one is a cover place in
both documents.  Only the short windows (anchors) that begin at cover places
are hashed and compared across the corpus.  Where an anchor occurs in several documents, it is
extended: the full windows around it are hashed, and every window that an
earlier document holds too is removed.

The texts are dealt into parts of bounded size, stored once.  Hashes cross the
network once per part, however many of its documents hold them, so a passage
in a third of all documents is a short list of parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm import storage

#: Perfect difference sets: every shift modulo the period is the difference of two places.
COVERS = {1: (0,), 7: (1, 2, 4), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27), 57: (0, 1, 6, 15, 22, 26, 45, 55)}
#: Bytes of text in a part, unless a single text is longer.
PART_BYTES = 16 << 20
PARTS_PER_TASK = 8
#: Odd bases of the two window hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Stands for a missing doc_id, which comes after all others.
LAST = (1 << 63) - 1


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period whose anchors still have over a third of the window's words, with its cover places."""
    return max((period, places) for period, places in COVERS.items() if period == 1 or 3 * period <= 2 * window)


class Rolling:
    """Hashes of all windows of a sequence of 64-bit values, by differences of prefix sums modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, base: np.uint64, size: int) -> np.ndarray:
        factors = np.full(size, base)
        factors[0] = 1
        return np.cumprod(factors)

    def __call__(self, values: np.ndarray, window: int) -> np.ndarray:
        if len(values) < window:
            return np.empty(0, np.int64)
        if len(self.up) < len(values):
            size = 1 << len(values).bit_length()
            self.up, self.down = self._powers(self.base, size), self._powers(self.inverse, size)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * self.up[:len(values)])))
        return ((sums[window:] - sums[:-window]) * self.down[:len(values) - window + 1]).view(np.int64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _once(columns: list[np.ndarray], docs: np.ndarray) -> pa.Table:
    """Equal hashes of a part as one row, with the smallest and the largest document that holds them."""
    order = np.argsort(columns[0], kind="stable")
    columns, docs = [c[order] for c in columns], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    lows, highs = (f.reduceat(docs, starts) if len(starts) else docs for f in (np.minimum, np.maximum))
    names = ["a", "b"][:len(columns)]
    return pa.table([*(c[starts] for c in columns), lows, highs], [*names, "low", "high"])


class Lookup:
    """Finds values in a sorted array; most that are not there are told apart by a table of their low bits."""

    def __init__(self, ordered: np.ndarray):
        self.ordered, self.mask = ordered, (8 << len(ordered).bit_length()) - 1
        self.seen = np.zeros(self.mask + 1, bool)
        self.seen[ordered & self.mask] = True

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the values that are there, and where each is first found."""
        maybe = np.flatnonzero(self.seen[values & self.mask])
        at = np.searchsorted(self.ordered, values[maybe])
        found = self.ordered[np.minimum(at, len(self.ordered) - 1)] == values[maybe] if len(maybe) else np.empty(0, bool)
        return maybe[found], at[found]


class Passages:
    """The steps over one part of the texts, for windows of a number of words."""

    def __init__(self, window: int):
        self.window, (self.period, places) = window, cover_for(window)
        self.places = np.isin(np.arange(self.period), places)
        self.anchor = window - self.period + 1
        self.first, self.second = map(Rolling, BASES)

    def _anchors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cover places of a document and the hashes of the anchors there."""
        hashes = self.first(values, self.anchor)
        at = np.flatnonzero(np.resize(self.places, len(hashes)))
        return at, hashes[at]

    def anchors(self, texts: Iterator[tuple[int | None, bytes]], found: pa.Table) -> Iterator[pa.Table]:
        """The anchors of a part."""
        hashes, docs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for doc_id, text in texts:
            words = text.split()
            if len(words) >= self.window:
                hashes.append(self._anchors(word_hashes(words))[1])
                docs.append(np.full(len(hashes[-1]), LAST if doc_id is None else doc_id))
        yield _once([np.concatenate(hashes)], np.concatenate(docs))

    def extended(self, texts: Iterator[tuple[int | None, bytes]], found: pa.Table) -> Iterator[pa.Table]:
        """The full windows around the anchors that several documents hold."""
        shared = Lookup(np.sort(found["a"].to_numpy()))
        columns, docs = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]], [np.empty(0, np.int64)]
        for doc_id, text in texts if len(found) else ():
            words = text.split()
            if len(words) < self.window:
                continue
            values = word_hashes(words)
            at, hashes = self._anchors(values)
            at = at[shared(hashes)[0]]
            if len(at):
                size = len(words) - self.window + 1
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, np.maximum(at - self.period + 1, 0), 1)
                np.add.at(change, at + 1, -1)
                around = np.flatnonzero(np.cumsum(change)[:size])
                for column, rolling in zip(columns, (self.first, self.second)):
                    column.append(rolling(values, self.window)[around])
                docs.append(np.full(len(around), LAST if doc_id is None else doc_id))
        yield _once([np.concatenate(c) for c in columns], np.concatenate(docs))

    def cleaned(self, texts: Iterator[tuple[int | None, bytes]], found: pa.Table) -> Iterator[pa.Table]:
        """The documents of a part without the words of windows that an earlier document holds."""
        a, b, least = (found[name].to_numpy() for name in ("a", "b", "least"))
        order = np.argsort(a)
        known, b, least = Lookup(a[order]), b[order], least[order]
        rows, size = [], 0
        for doc_id, text in texts:
            words = text.split()
            kept = words
            if len(a) and len(words) >= self.window:
                values = word_hashes(words)
                at, i = known(self.first(values, self.window))
                if len(at):
                    earlier = least[i] < (LAST if doc_id is None else doc_id)
                    at = at[earlier & (b[i] == self.second(values, self.window)[at])]
                    change = np.zeros(len(words) + 1, np.int64)
                    change[at] += 1
                    change[at + self.window] -= 1
                    kept = list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))
            rows.append((doc_id, b" ".join(kept), len(words), len(words) - len(kept)))
            size += len(rows[-1][1])
            if size > PART_BYTES:
                yield _documents(rows)
                rows, size = [], 0
        yield _documents(rows)


def _documents(rows: list[tuple]) -> pa.Table:
    kinds = {"doc_id": pa.int64(), "text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def _store_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Write the texts in parts: ``(part, file)``, numbered from 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = out = uri = None
        held = 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(ends):
                before = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, before + PART_BYTES - held, "right")))
                if writer is None:
                    uri, out = storage.create_file(folder, ".arrow")
                    writer = pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
                writer.write_batch(batch.slice(begin, end - begin))
                held, begin = held + int(ends[end - 1] - before), end
                if held >= PART_BYTES or begin < len(ends):
                    writer.close()
                    out.close()
                    yield pa.RecordBatch.from_pydict({"file": [uri]})
                    writer, held = None, 0
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [uri]})

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    files = storage.stored(texts.mapInArrow(run, "file string"), folder, "files")
    # One row per part, so one task can number them.
    numbers = files.select((F.row_number().over(Window.orderBy("file")) - 1).alias("part"), "file")
    return storage.stored(numbers, folder, "parts")


def _texts(uri: str) -> Iterator[tuple[int | None, bytes]]:
    with storage.open_file(uri) as source:
        for batch in pa.ipc.open_stream(source):
            for doc_id, text in zip(*batch.columns):
                yield doc_id.as_py(), text.as_py() or b""


def _over_parts(parts: DataFrame, found: DataFrame | None, step: Callable, schema: str) -> DataFrame:
    """Run ``step(texts, found)`` for every part with its rows of ``found``; only those rows are shuffled."""
    def per_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """The rows of each part; they arrive side by side."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            part = batch["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for begin, end in zip(cuts, cuts[1:]):
                if held and begin < end and held[-1]["part"][0].as_py() != part[begin]:
                    yield pa.Table.from_batches(held)
                    held = []
                if begin < end:
                    held.append(batch.slice(begin, end - begin))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in per_part(batches):
            uri = pc.max(rows["file"]).as_py()
            for result in step(_texts(uri), rows.filter(pc.is_null(rows["file"]))):
                if "low" in result.column_names:
                    result = result.append_column("part", pa.array(np.full(len(result), rows["part"][0].as_py(), np.int32)))
                yield from result.to_batches()

    rows = parts.select("part", "file", *[F.lit(None).cast("bigint").alias(c) for c in ("a", "b", "least")])
    if found is not None:
        rows = rows.unionByName(found, allowMissingColumns=True)
    count = parts.count()
    tasks = max(1, min(count, max(count // PARTS_PER_TASK, 4 * parts.sparkSession.sparkContext.defaultParallelism)))
    return rows.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part").mapInArrow(run, schema)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs(doc_id, text, ...)`` without passages of ``window`` words or more that an earlier document holds.

    Words are separated by ASCII white space.  A word goes if it lies in a run of ``window``
    words that also occurs in the input text of a document with a smaller ``doc_id``.
    Returns ``doc_id``, ``text`` (the words kept, with one space between them), ``n_words``
    and ``n_removed``, one row per row of ``docs``.

    Null and empty texts have no words.  Rows that repeat a ``doc_id`` do not
    remove each other's words; rows without one come after all others.  Other columns are ignored.
    A text of any length is handled whole, in one task.
    """
    folder = storage.shared_folder(docs.sparkSession, "passages")
    parts, steps = _store_texts(docs, folder), Passages(window)

    def across(*keys: str) -> tuple:
        same = Window.partitionBy(*keys)  # one row per part at most
        return F.min("low").over(same).alias("least"), F.max("high").over(same).alias("greatest")

    anchors = _over_parts(parts, None, steps.anchors, "a bigint, low bigint, high bigint, part int")
    shared = anchors.select("part", "a", *across("a")).where("least < greatest").select("part", "a")
    windows = _over_parts(parts, shared, steps.extended, "a bigint, b bigint, low bigint, high bigint, part int")
    repeated = windows.select("part", "a", "b", "high", *across("a", "b")).where("least < high")
    cleaned = _over_parts(parts, repeated.select("part", "a", "b", "least"), steps.cleaned,
                          "doc_id bigint, text binary, n_words bigint, n_removed bigint")
    return cleaned.withColumn("text", F.col("text").cast("string"))
