"""Find benchmark items in documents, up to a share of edited characters.

An item of length m with room for k edits is split into k + 1 pieces.  At most
k of them can be touched by k edits, so any occurrence contains a piece
unchanged.  Each hit of a piece is checked around the place where the item
would lie, with Myers' bit-parallel edit distance.

Short pieces also occur by chance, so a hit is first checked with the pieces around it.  The pieces
are halved again and again.  Where a group of n pieces has fewer than n edits, one half has fewer edits than
pieces too; an occurrence therefore has a piece all of whose groups pass.

Pieces are found by hashes of all places of a text at once.  All hits together are then checked with the piece
next to them and with the smallest group of three or more pieces.  Few are left for the comparison with larger
groups and the whole item.

Letter case, punctuation and white space do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.storage import shared_folder, stored

_BETWEEN_WORDS = re.compile(r"[\W_]+")
#: Characters of items searched together; more are searched in further passes.
BLOCK_CHARS = 4 << 20
#: Characters of texts hashed at a time.
STEP = 1 << 16
#: Characters of a piece that are searched for, at most.
LONG = 32
#: Base of the hashes, any large odd number.
BASE = 0x9E3779B97F4A7C15
#: Characters are told apart by the rest of their code; by this number Latin letters, digits and the space differ.
COLUMNS = 91


def normalised(text: str | None) -> str:
    """Lower-cased words with one space between them."""
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def least_distance(pattern: dict[str, int], length: int, text: str, limit: int) -> int | None:
    """The smallest edit distance of a pattern to any part of ``text``, or None if it is over ``limit``.

    ``pattern`` maps each character to the bits of its places among ``length``.
    """
    ones, last = (1 << length) - 1, 1 << length - 1
    up, down, distance, best = ones, 0, length, length
    for c in text:
        match = pattern.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & ones, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        best = min(best, distance)
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up, down = fall | ~(diagonal | rise) & ones, rise & diagonal
    return best if best <= limit else None


@lru_cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the base and of its inverse, modulo 2 ** 64."""
    both = np.ones((2, n), np.uint64)
    both[0, 1:], both[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(both, axis=1, dtype=np.uint64))


def part_hash(part: str) -> np.uint64:
    """The hash that :class:`Hashes` gives a part of a text."""
    total = 0
    for c in reversed(part):
        total = total * BASE + ord(c) & (1 << 64) - 1
    return np.uint64(total)


class Hashes:
    """Hashes of all parts of a text; equal parts have equal hashes."""

    def __init__(self, text: str):
        powers, self.inverse = _powers(1 << len(text).bit_length())
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.codes * powers[:len(self.codes)], out=self.sums[1:])

    def all(self, first: int, last: int, length: int) -> np.ndarray:
        """Hashes of the parts of one length that start at ``first`` up to before ``last``."""
        return (self.sums[first + length:last + length] - self.sums[first:last]) * self.inverse[first:last]


def _groups(first: int, last: int) -> dict[int, list[tuple[int, int]]]:
    """The groups around each piece from ``first`` up to before ``last``, smallest first, when pieces are halved repeatedly.

    All pieces but the last of an odd number lie in pairs that begin with an even number.
    """
    if last - first == 1:
        return {first: []}
    half = (last - first) // 2
    middle = first + (half + half % 2 if last - first > 2 else 1)
    return {piece: [*groups, (first, last)] for half in ((first, middle), (middle, last))
            for piece, groups in _groups(*half).items()}


def _packed(part: str) -> tuple[int, int]:
    """The columns of up to eight characters in one number, and the bits that they take."""
    return sum(ord(c) % COLUMNS << 7 * i for i, c in enumerate(part)), (1 << 7 * len(part)) - 1


def _beside(text: str, here: tuple[int, int], other: tuple[int, int]) -> tuple[int, ...]:
    """The near and the far half of the piece beside one: offset from its start, packed characters and their bits."""
    middle = sum(other) // 2
    if other > here:
        near, far = (other[0], min(middle, other[0] + 8)), (middle, min(other[1], middle + 6))
    else:
        near, far = (max(middle, other[1] - 8), other[1]), (other[0], min(middle, other[0] + 6))
    return near[0] - here[0], *_packed(text[slice(*near)]), far[0] - here[0] - 1, *_packed(text[slice(*far)])


class Pieces:
    """Pieces of one length: the hash of each, what lies beside it, and its item, start there, number and group."""

    def __init__(self, length: int, hashes: np.ndarray, places: np.ndarray, beside: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.length, self.keys, self.places, self.beside = length, hashes[order], places[order], beside[order].T.copy()
        # A table of the hashes' first bits, mostly empty, settles nearly all places of a text.
        bits = max(16, len(order).bit_length() + 4)
        self.shift, self.known = np.uint64(64 - bits), np.zeros(1 << bits, bool)
        self.known[self.keys >> self.shift] = True

    def hits(self, text: Hashes, packed: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin in a part of the text, and which, if the piece beside may have at most one edit."""
        found = text.all(first, last, self.length)
        at = np.flatnonzero(self.known[found >> self.shift])
        low = np.searchsorted(self.keys, found[at])
        known = self.keys[np.minimum(low, len(self.keys) - 1)] == found[at]
        at, low = at[known], low[known]
        many = np.searchsorted(self.keys, found[at], "right") - low
        row = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        at = np.repeat(at, many) + first
        # With at most one edit, one half of the piece beside is unchanged: the near one in its place, or the far one
        # up to a character off.
        near_at, near, near_bits, far_at, far, far_bits = (column[row] for column in self.beside)
        good = (packed[at + near_at] ^ near) & near_bits == 0
        around = packed[at + far_at]
        for off in (0, 7, 14):
            good |= (around >> off ^ far) & far_bits == 0
        return at[good], self.places[row[good]]


class Groups:
    """Small groups of neighbouring pieces, compared with many places of a text at once."""

    def __init__(self, groups: list[tuple[str, int]]):
        self.length = np.array([len(text) for text, _ in groups], np.int64)
        self.edits = np.array([edits for _, edits in groups], np.int64)
        self.steps = int((self.length + 2 * self.edits).max(initial=0))
        # Which bits a character has in a group.  Characters may share a column; then a group may pass wrongly, never fail.
        self.bits = np.zeros((len(groups), COLUMNS), np.uint64)
        for bits, (text, _) in zip(self.bits, groups):
            for i, c in enumerate(text):
                bits[ord(c) % COLUMNS] |= np.uint64(1 << i)

    def near(self, columns: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Whether each group lies about ``start`` within its edits, by the same steps as :func:`least_distance`."""
        one = np.uint64(1)
        distance = self.length[group]
        last = (distance - 1).astype(np.uint64)
        best, at = distance.copy(), start - self.edits[group]
        up, down = np.full(len(group), ~np.uint64(0)), np.zeros(len(group), np.uint64)
        for step in range(self.steps if len(group) else 0):
            match = self.bits[group, columns[at + step]]
            diagonal = (((match & up) + up) ^ up) | match | down
            rise, fall = down | ~(diagonal | up), up & diagonal
            distance = distance + (rise >> last & one).astype(np.int64) - (fall >> last & one).astype(np.int64)
            np.minimum(best, distance, out=best)
            rise, fall = rise << one, fall << one
            up, down = fall | ~(diagonal | rise), rise & diagonal
        return best <= self.edits[group]


class Items:
    """Normalised items ready to be searched for; items of fewer than ``least`` characters are left out."""

    def __init__(self, items: Iterable[tuple[int, str]], edits: float, least: int):
        self.items: list[tuple[int, str, int, list[int], dict[int, list[tuple[int, int]]]]] = []
        self.bits: dict[tuple[int, int, int], dict[str, int]] = {}
        places: dict[int, list[tuple[int, ...]]] = {}
        hashes: dict[int, list[np.uint64]] = {}
        beside: dict[int, list[tuple[int, ...]]] = {}
        small: dict[tuple[str, int], int] = {}
        for item_id, text in items:
            if len(text) < least:
                continue
            limit = int(len(text) * edits)
            cuts = [len(text) * i // (limit + 1) for i in range(limit + 2)]
            around = _groups(0, limit + 1)
            for piece, (i, j) in enumerate(zip(cuts, cuts[1:])):
                first, last = next((g for g in around[piece] if g[1] - g[0] > 2), (piece, piece + 1))
                if cuts[last] - cuts[first] > 64:  # bits of a number
                    first, last = piece, piece + 1
                a, b = cuts[first], min(cuts[last], cuts[first] + 64)
                group = small.setdefault((text[a:b], last - first - 1), len(small))
                # The last piece may be alone; then the one beside is empty.  Long pieces rarely occur by chance, so their
                # first characters are enough to find them.
                other = tuple(cuts[piece ^ 1:][:2]) if piece ^ 1 <= limit and j - i <= LONG else (i, i)
                j = min(j, i + LONG)
                places.setdefault(j - i, []).append((len(self.items), i, piece, group, a - i))
                hashes.setdefault(j - i, []).append(part_hash(text[i:j]))
                beside.setdefault(j - i, []).append(_beside(text, (i, j), other))
            self.items.append((item_id, text, limit, cuts, around))
        self.pieces = [Pieces(n, np.array(hashes[n]), np.array(places[n]), np.array(beside[n])) for n in places]
        self.groups = Groups(list(small))
        #: How far a text is looked at on both sides of a piece.
        self.reach = 2 * max(places, default=0) + self.groups.steps + 8

    def _distance(self, n: int, first: int, last: int, text: str, start: int, limit: int) -> int | None:
        """Distance of the pieces ``first`` up to before ``last`` of an item that begins about ``start``, if within the limit."""
        _, item, _, cuts, _ = self.items[n]
        a, b = cuts[first], cuts[last]
        bits = self.bits.get((n, first, last))
        if bits is None:
            bits = self.bits[n, first, last] = {}
            for i, c in enumerate(item[a:b]):
                bits[c] = bits.get(c, 0) | 1 << i
        return least_distance(bits, b - a, text[max(0, start + a - limit):max(0, start + b + limit)], limit)

    def _hits(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Place, item, start within the item and number of each piece found with the group around it."""
        pad = "\0" * self.reach
        for begin in range(0, len(text) if self.items else 0, STEP):
            size = min(STEP, len(text) - begin)
            before = text[max(0, begin - self.reach):begin]
            part = Hashes(pad[len(before):] + before + text[begin:begin + size + self.reach] + pad)
            columns = part.codes % COLUMNS
            packed = np.append(columns, np.zeros(7, np.uint32)).astype(np.int64)
            for width in (1, 2, 4):
                packed = packed[:-width] | packed[width:] << 7 * width
            hits = [pieces.hits(part, packed, self.reach, self.reach + size) for pieces in self.pieces]
            at, places = (np.concatenate(found) for found in zip(*hits))
            good = self.groups.near(columns, at + places[:, 4], places[:, 3])
            yield from zip((at[good] + (begin - self.reach)).tolist(), *places[good, :3].T.tolist())

    def search_all(self, texts: list[str]) -> list[dict[int, int]]:
        """For each normalised text the items that occur in it, each with its smallest distance."""
        found: list[dict[int, int]] = [{} for _ in texts]
        gap = "\0" * self.reach
        starts = np.cumsum([0] + [len(t) + self.reach for t in texts])
        tried = set()
        for at, n, piece_start, piece in self._hits(gap.join(texts)):
            which = int(np.searchsorted(starts, at, "right")) - 1
            text, start = texts[which], at - int(starts[which]) - piece_start
            item_id, item, limit, _, around = self.items[n]
            if found[which].get(item_id) == 0 or (which, n, start) in tried:
                continue
            if start >= 0 and text.startswith(item, start):
                distance = 0
            elif all(self._distance(n, a, b, text, start, b - a - 1) is not None for a, b in around[piece]):
                distance = self._distance(n, 0, limit + 1, text, start, limit)
            else:
                continue
            tried.add((which, n, start))
            if distance is not None:
                found[which][item_id] = min(distance, found[which].get(item_id, distance))
        return found

    def search(self, text: str) -> dict[int, int]:
        """The items that occur in one normalised text."""
        return self.search_all([text])[0]


@lru_cache(maxsize=1)
def _stored_items(table: str, block: int, edits: float, least: int) -> Items:
    """One block of the stored items; a worker keeps it for its next task."""
    store, path = pyarrow.fs.FileSystem.from_uri(table)
    rows = pyarrow.parquet.read_table(path, filesystem=store, filters=[("block", "=", block)])
    return Items(((i, normalised(text)) for i, text in zip(*(rows[c].to_pylist() for c in ("item_id", "text")))), edits, least)


def _together(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of consecutive texts with about ``STEP`` characters each."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= STEP:
            yield group
            group, size = [], 0
    yield group


def leaks(docs: DataFrame, benchmark: DataFrame, edits: float = 0.15, least: int = 24) -> DataFrame:
    """``(doc_id, item_id, distance)`` for each item of ``benchmark(item_id, text)`` in a document of ``docs(doc_id, text)``.

    An item occurs if some part of the document is within ``edits`` times the item's length of it.  Items
    shorter than ``least`` characters occur by chance and are ignored, as
    are null and empty texts.  Repeated rows give repeated results; other columns are ignored.

    The items are stored in blocks in the shared folder, where tasks read them; documents are read once per block.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    folder = shared_folder(docs.sparkSession, "benchmark")
    stored(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), folder, "items")

    def search(block: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search_all = _stored_items(f"{folder}/items", block, edits, least).search_all
            for batch in batches:
                found = (f for texts in _together(normalised(t.as_py()) for t in batch.column(1)) for f in search_all(texts))
                rows = [(doc_id.as_py(), item_id, distance) for doc_id, items in zip(batch.column(0), found)
                        for item_id, distance in sorted(items.items())]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                                 ["doc_id", "item_id", "distance"])

        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            run, "doc_id bigint, item_id bigint, distance bigint")

    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    return found
