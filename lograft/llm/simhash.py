"""Near-duplicate documents by 64-bit SimHash, linked through vantage-point partitioning.

Fingerprint: the bitwise majority over the hashes of all word shingles.
Two documents are linked when their fingerprints differ in at most
``max_distance`` bits; groups are the connected components of these links.

Finding the links.  Distances over 64 bits crowd around 32, so a
vantage-point tree over whole fingerprints would hardly prune.  The
fingerprint is therefore cut into slices of equal width: two fingerprints
within distance ``d`` are within ``d // slices`` of each other in at least one
slice.  Per slice, fixed vantage points divide all values into cells by
Hamming distance.  A fingerprint lives in one cell and also visits each cell
that the triangle inequality cannot rule out.  Every cell is then searched on
its own, splitting it further around vantage points of its own and checking
the surviving candidates on all 64 bits.  The links found are exactly those of
a comparison of all pairs.

Equal fingerprints are merged beforehand, and a cell reports a spanning forest
of its links rather than the links themselves, so large groups of copies cost
rows in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.llm.components import connected_components
from lograft.llm.storage import shared_folder, stored

SLICES, SLICE_BITS = 4, 16
#: Words at a pairwise Hamming distance of 8, so that each divides the others' cells evenly.
VANTAGE_POINTS = [0x00FF, 0x0F0F, 0x3333, 0x5555, 0x0FF0, 0x3C3C, 0x5A5A, 0x6666, 0x3CC3, 0x5AA5, 0x6699, 0x6969]
SPLIT_AT = 7
WORDS_AT_ONCE = 1 << 16
LEAF = 128
PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text as an unsigned integer.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    Shingles count as often as they occur; a text with fewer words than a
    shingle counts as one shingle, and one without words (or null) has fingerprint 0.
    """
    rest, carried = (text or "").encode().lower(), []
    ones, total = np.zeros(64, np.int64), 0
    while rest:
        words = rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else b""
        words = carried + words
        if len(words) < shingle and (total or not words):
            break
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        width = min(shingle, len(words))
        spans = map(slice, starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(seed)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        carried = words[len(words) - shingle + 1:] if shingle > 1 else []
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0]) if total else 0


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint)`` per document, the fingerprint's 64 bits as a signed bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle, seed) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _cells(levels: int, radius: int) -> Column:
    """Twice the number of each cell that the slice ``value`` can have links to, plus one for the cell it lives in."""
    def halve(cells: Column, point: Column) -> Column:
        distance = F.bit_count(F.col("value").bitwiseXOR(point))
        outer = (distance > SPLIT_AT).cast("int")
        at_border = distance.between(SPLIT_AT + 1 - radius, SPLIT_AT + radius)

        def halves(c: Column) -> Column:
            home = c.bitwiseAND(F.lit(1))
            own, other = (c - home) * 2 + outer * 2 + home, (c - home) * 2 + (1 - outer) * 2
            return F.when(at_border, F.array(own, other)).otherwise(F.array(own))

        return F.flatten(F.transform(cells, halves))

    points = F.array(*map(F.lit, VANTAGE_POINTS[:levels])).cast("array<int>")
    return F.aggregate(points, F.array(F.lit(1)), halve)


class _Forest:
    """Union-find over array positions that takes whole arrays of links at once."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def _search(bits: np.ndarray, part: np.ndarray, members: np.ndarray, visitors: np.ndarray, radius: int,
            max_distance: int, forest: _Forest) -> None:
    """Link all ``visitors`` to the ``members`` within ``max_distance``, halving the members around vantage points."""
    stack = [(members, visitors)]
    while stack:
        members, visitors = stack.pop()
        if not len(members) or not len(visitors):
            continue
        if len(members) > LEAF:
            distance = np.bitwise_count(part[members] ^ part[members[0]])
            border = min(int(np.median(distance)), int(distance.max()) - 1)
            if border >= 0:  # else all members agree in this slice
                theirs = np.bitwise_count(part[visitors] ^ part[members[0]]).astype(np.int16)
                inside = distance <= border
                stack.append((members[inside], visitors[theirs <= border + radius]))
                stack.append((members[~inside], visitors[theirs > border - radius]))
                continue
        step = max(1, PAIRS_AT_ONCE // len(members))
        for i in range(0, len(visitors), step):
            some = visitors[i:i + step]
            a, b = np.nonzero(np.bitwise_count(bits[some][:, None] ^ bits[members][None, :]) <= max_distance)
            forest.link(some[a], members[b])


def links(representatives: DataFrame, max_distance: int = 4, cell_size: int = 1 << 15) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints chained by steps of ``max_distance`` bits or fewer.

    ``representatives`` holds one ``(doc_id, fingerprint)`` per distinct
    fingerprint.  Cells are made smaller as their number grows, about ``cell_size`` each.
    """
    radius = max_distance // SLICES
    representatives = representatives.where("doc_id is not null")
    cells = max(1, representatives.count() / cell_size)
    levels = min(len(VANTAGE_POINTS), int(np.ceil(np.log2(cells))))
    value = F.expr(f"cast(shiftrightunsigned(fingerprint, slice * {SLICE_BITS}) & {(1 << SLICE_BITS) - 1} as int)")
    dealt = (representatives.withColumn("slice", F.explode(F.array(*map(F.lit, range(SLICES)))))
             .withColumn("value", value).withColumn("at", F.explode(_cells(levels, radius)))
             .select("slice", F.expr("at div 2").alias("cell"), F.expr("at % 2 = 1").alias("home"),
                     "doc_id", "fingerprint"))

    def search(table: pa.Table) -> pa.Table:
        bits = table["fingerprint"].to_numpy().view(np.uint64)
        ids, home = table["doc_id"].to_numpy(), table["home"].to_numpy()
        part = (bits >> np.uint64(SLICE_BITS * table["slice"][0].as_py())).astype(np.uint16)
        forest = _Forest(len(bits))
        _search(bits, part, np.flatnonzero(home), np.arange(len(bits)), radius, max_distance, forest)
        linked = np.flatnonzero(forest.root != np.arange(len(bits)))
        return pa.table({"a": ids[linked], "b": ids[forest.root[linked]]})

    return dealt.groupBy("slice", "cell").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document of ``docs(doc_id, text, ...)``.

    The fingerprint is given as 16 hexadecimal digits; the component is the
    smallest ``doc_id`` reachable over links, the document's own included.
    Null and empty texts have fingerprint 0 and are linked like any other; a
    repeated row is returned as often as it occurs; other columns are ignored.
    A row without ``doc_id`` is grouped by its exact fingerprint only.
    """
    folder = shared_folder(docs.sparkSession, "simhash")
    prints = stored(fingerprints(docs, shingle), folder, "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    smallest = stored(smallest.select("doc_id", "fingerprint"), folder, "distinct")
    found = stored(links(smallest, max_distance), folder, "links")
    component = connected_components(found, folder).withColumnRenamed("node", "doc_id")
    groups = smallest.join(component, "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
