"""Pack documents into training sequences by choosing where to cut the token stream.

Documents are laid end to end in ``doc_id`` order and cut into sequences of at
most ``size`` tokens.  A cut may fall at the end of a document for free, at
the end of a sentence for ``sentence_cost``, and inside a long sentence, on a
grid, for ``inside_cost``.  Dynamic programming chooses the cuts with the
least sum of padding and these penalties:

    cost(j) = penalty(j) + min over i of cost(i) + padding(position j - position i)

The padding is linear in position i, so that minimum is one over a sliding
window, which a monotone queue gives in constant time.  Sequences whose length is a power of
two need no padding; those steps are looked up besides.

Every partition of the ordered documents is packed on its own, in stretches of
bounded length whose last sequences are left open for the next stretch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lograft.llm.storage import ship_package
from lograft.llm.token_store import NO_ID, encoded

STRETCH = 1 << 19
#: Tokens between possible cuts where a sentence does not end.
GRID = 64
#: Sentences closer together than this share a cut.
NEAR = 16
#: Sequence ids are numbered from this step for each partition.
PER_PARTITION = 1 << 40


@cache
def sentence_marks(path: str) -> tuple[np.ndarray, np.ndarray]:
    """By token id of a vocabulary file: whether a sentence can end with it, and whether a new word can start with it."""
    tokenizer = Tokenizer.from_file(path)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    ends = [t.rstrip("\"')]} ").endswith((".", "!", "?", "\n", "。", "！", "？")) for t in texts]
    return np.array(ends), np.array([t[:1].isspace() for t in texts])


def possible_cuts(ids: np.ndarray, marks: tuple[np.ndarray, np.ndarray], sentence_cost: float,
                  inside_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a document after which it can be cut, its end included, with their penalties."""
    ends, starts = marks
    sentences = np.flatnonzero(ends[ids[:-1]] & starts[ids[1:]]) + 1
    if len(sentences):
        sentences = sentences[np.diff(sentences // NEAR, prepend=-1) > 0]
    grid = np.arange(GRID, len(ids), GRID)
    if len(sentences):  # only where no sentence ends nearby
        after = np.searchsorted(sentences, grid)
        to_next = np.append(sentences, len(ids))[after] - grid
        from_last = grid - np.concatenate(([0], sentences))[after]
        grid = grid[(to_next >= GRID) & (from_last >= GRID)]
    at = np.concatenate((sentences, grid, [len(ids)]))
    cost = np.repeat([sentence_cost, inside_cost, 0.0], [len(sentences), len(grid), 1])
    order = np.argsort(at, kind="stable")
    return at[order], cost[order]


def best_cuts(at: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """Indices into ``at`` (rising, from 0) of the cheapest chain of cuts from the first position to the last."""
    at = at.astype(np.int64)
    exact: dict[int, list[int]] = {}
    for power in range(size.bit_length()):
        i = np.searchsorted(at, at - (1 << power))
        for j in np.flatnonzero((at[i] == at - (1 << power)) & (i < np.arange(len(at)))) if 1 << power >= GRID else ():
            exact.setdefault(int(j), []).append(int(i[j]))
    positions, penalties = at.tolist(), penalty.tolist()
    cost, back = [0.0] * len(positions), [0] * len(positions)
    height = [0.0] * len(positions)  # cost + position: what a cut there adds to any later one in reach
    height[0] = positions[0]
    queue = deque([0])
    for j in range(1, len(positions)):
        here = positions[j]
        while positions[queue[0]] < here - size:
            queue.popleft()
        best, i = height[queue[0]] + size - here, queue[0]
        for k in exact.get(j, ()):
            if cost[k] < best:
                best, i = cost[k], k
        cost[j], back[j] = best + penalties[j], i
        height[j] = cost[j] + here
        while queue and height[queue[-1]] >= height[j]:
            queue.pop()
        queue.append(j)
    chain = [len(positions) - 1]
    while chain[-1]:
        chain.append(back[chain[-1]])
    return chain[::-1]


def pack(documents: Iterable[tuple[int, np.ndarray]], marks: tuple[np.ndarray, np.ndarray], size: int,
         sentence_cost: float, inside_cost: float) -> Iterator[tuple]:
    """Pieces ``(doc_id, start, ids, doc_tokens, sequence, offset)`` of non-empty documents, in their order."""
    waiting: list[tuple[int, int, np.ndarray, int]] = []  # doc_id, start, ids, doc_tokens
    at, cost = [np.zeros(1, np.int64)], [np.zeros(1)]
    length = sequence = 0

    def settle(last: bool) -> Iterator[tuple]:
        """Emit sequences of this stretch, all or all but the last two."""
        nonlocal waiting, at, cost, length, sequence
        positions, costs = np.concatenate(at), np.concatenate(cost)
        chain = best_cuts(positions, costs, size)
        chain = chain if last else chain[:-2]
        begin = done = 0
        for cut in positions[chain[1:]].tolist():
            offset = 0
            while begin < cut:
                doc_id, start, ids, total = waiting[done]
                taken = min(len(ids), cut - begin)
                yield doc_id, start, ids[:taken], total, sequence, offset
                begin, offset = begin + taken, offset + taken
                if taken == len(ids):
                    done += 1
                else:
                    waiting[done] = doc_id, start + taken, ids[taken:], total
            sequence += 1
        waiting, length = waiting[done:], length - begin
        at, cost = [positions[chain[-1]:] - begin], [costs[chain[-1]:]]

    for doc_id, ids in documents:
        cuts, penalties = possible_cuts(ids, marks, sentence_cost, inside_cost)
        for start in range(0, len(ids), STRETCH):
            part = ids[start:start + STRETCH]
            i, j = np.searchsorted(cuts, [start, start + len(part)], "right")
            waiting.append((doc_id, start, part, len(ids)))
            at.append(cuts[i:j] - start + length)
            cost.append(penalties[i:j])
            length += len(part)
            if length >= STRETCH:
                yield from settle(False)
    if length:
        yield from settle(True)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, sentence_cost: float = 4.0,
                   inside_cost: float = 16.0) -> DataFrame:
    """Pack ``docs(doc_id, text, ...)`` into sequences of at most ``size`` token ids.

    Each document is its ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` there.  Every id is in exactly one piece.  Rows that repeat a ``doc_id``
    are packed as documents of their own; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, first = sentence_marks(tokenizer), TaskContext.get().partitionId() * PER_PARTITION
        rows, held = [], 0
        for doc_id, start, ids, total, sequence, offset in pack(
                encoded(batches, tokenizer, end_id), marks, size, sentence_cost, inside_cost):
            rows.append((None if doc_id == NO_ID else doc_id, start, ids.astype("<u4").tobytes(), total,
                         first + sequence, offset))
            held += len(ids)
            if held > STRETCH:
                yield _table(rows)
                rows, held = [], 0
        if rows:
            yield _table(rows)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
