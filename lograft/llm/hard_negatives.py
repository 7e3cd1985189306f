"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are rounded to whole numbers, so scores are exact inner products.  Anchors are
scored against all rows in blocks: a task holds one block of anchors and
streams one share of the stored vectors past it.  It passes on only what can still be
among the first few of its kind, so little is shuffled.

The scores then go through a secondary sort with keys of anchor, descending
score and row id.  A reader of the sorted rows opens a window at each
positive and hands it the negatives that follow, until the window is full or
the scores fall below its floor.  It holds a few open windows, never an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm import storage

ANCHORS_PER_BLOCK = 1024
ROWS_AT_ONCE = 4096
#: Shares of the table that a block of anchors is compared with in parallel.
SHARES = 32
#: Components are rounded down to multiples of one in so many.
STEPS = 256
#: Larger components and scores count as this much.
LIMIT = 1 << 56


def quantised(vectors: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of the narrowest whole numbers; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.clip(np.floor(STEPS * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)), -LIMIT, LIMIT)
    largest = np.abs(values).max(initial=0)
    kind = np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.int64
    rows = np.zeros((len(lengths), lengths.max(initial=0)), kind)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values
    return rows


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    width = min(a.shape[1], b.shape[1])  # beyond it, one side is zero
    a, b = a[:, :width], b[:, :width]
    bound = width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if bound < 1 << 53:
        kind = np.float32 if bound < 1 << 24 else np.float64
        return a.astype(kind) @ b.astype(kind).T
    return np.clip(a.astype(object) @ b.astype(object).T, -LIMIT, LIMIT).astype(np.int64)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows(vec_id, label, vector)``, one file of whole-number blocks per partition: ``(part, file)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = None
        for batch in batches:
            for begin in range(0, len(batch), ROWS_AT_ONCE):
                if uri is None:
                    uri, out = storage.create_file(folder, ".vectors")
                ids, labels, vectors = batch.slice(begin, ROWS_AT_ONCE).columns
                for block in (ids.to_numpy(), labels.to_numpy(), quantised(vectors)):
                    np.lib.format.write_array(out, block, allow_pickle=False)
        if uri is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [uri]})

    return storage.stored(rows.mapInArrow(run, "part int, file string"), folder, "files")


def _blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of each block of a file."""
    with storage.open_file(uri) as source:
        end = source.size()
        while source.tell() < end:
            yield tuple(np.lib.format.read_array(source, allow_pickle=False) for _ in range(3))


class Best:
    """For each anchor, the first rows at or below each of its ``tops`` and not below the matching ``floors``."""

    def __init__(self, tops: np.ndarray, floors: np.ndarray, count: int):
        self.tops, self.floors, self.count = tops, floors, count
        self.highest, self.lowest = tops.max(1), floors.min(1)
        self.anchor = self.ids = self.scores = np.empty(0, np.int64)

    def add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        anchor, ids, scores = (np.concatenate(pair) for pair in (
            (self.anchor, anchor), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, anchor))
        anchor, ids, scores = anchor[order], ids[order], scores[order]
        ends = np.searchsorted(anchor, np.arange(len(self.tops)), "right")
        starts = np.concatenate(([0], ends[:-1]))
        wanted, lowest = np.zeros(len(anchor), bool), np.full(len(self.tops), LIMIT)
        for top, floor in zip(self.tops.T, self.floors.T):
            first = starts + np.bincount(anchor, scores > top[anchor], len(self.tops)).astype(np.int64)
            picks = first[:, None] + np.arange(self.count)
            inside = picks < ends[:, None]
            picks = np.where(inside, picks, 0)
            if len(anchor):
                inside &= scores[picks] >= floor[:, None]
                wanted[picks[inside]] = True
                # Once a window is full, only what comes before its last row matters.
                floor = np.where(inside.all(1), scores[picks[:, -1]], floor)
            lowest = np.minimum(lowest, floor)
        self.anchor, self.ids, self.scores, self.lowest = anchor[wanted], ids[wanted], scores[wanted], lowest


def _compare(work: DataFrame, same_label: bool, count: int, floor_percent: int) -> DataFrame:
    """The best rows of each share of the table for each anchor: ``(block, anchor_id, vec_id, score)``.

    ``work`` names a block of anchors, files of rows and, for other labels, the anchors' positive scores.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (row for batch in batches for row in batch.to_pylist()):
            ids, labels, vectors = (np.concatenate(c) if c[0].ndim == 1 else _stacked(c)
                                    for c in zip(*_blocks(task["anchors"])))
            tops, floors = np.full((len(ids), 1), LIMIT), np.full((len(ids), 1), -LIMIT)
            if not same_label:
                tops, floors = _windows(ids, task["positives"], floor_percent)
            best = Best(tops, floors, count)
            for file in task["files"]:
                for row_ids, row_labels, rows in _blocks(file):
                    scores = inner_products(vectors, rows)
                    near = (scores >= best.lowest.astype(scores.dtype)[:, None]) & (
                        scores <= best.highest.astype(scores.dtype)[:, None])
                    near &= (labels[:, None] == row_labels) == same_label
                    anchor, row = np.nonzero(near)
                    other = ids[anchor] != row_ids[row]
                    anchor, row = anchor[other], row[other]
                    if len(anchor):
                        best.add(anchor, row_ids[row], scores[anchor, row].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(best.ids), task["block"], np.int32)), pa.array(ids[best.anchor]),
                 pa.array(best.ids), pa.array(best.scores)], ["block", "anchor_id", "vec_id", "score"])

    return work.mapInArrow(run, "block int, anchor_id bigint, vec_id bigint, score bigint")


def _stacked(blocks: tuple[np.ndarray, ...]) -> np.ndarray:
    width = max(b.shape[1] for b in blocks)
    return np.concatenate([np.pad(b, ((0, 0), (0, width - b.shape[1]))) for b in blocks])


def _windows(ids: np.ndarray, positives: list[dict], floor_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Highest and lowest score wanted for each positive of each anchor; anchors with fewer have windows nothing fits."""
    scores: dict[int, list[int]] = {}
    for positive in positives or ():
        scores.setdefault(positive["anchor_id"], []).append(positive["score"])
    most = max(map(len, scores.values()), default=1)
    tops, floors = np.full((len(ids), most), -LIMIT - 1), np.full((len(ids), most), LIMIT)
    for i, anchor_id in enumerate(ids.tolist()):
        for k, score in enumerate(scores.get(anchor_id, ())):
            tops[i, k], floors[i, k] = score, -(-floor_percent * score // 100)
    return tops, floors


def _emit(batches: Iterator[pa.RecordBatch], count: int, floor_percent: int) -> Iterator[pa.RecordBatch]:
    """Negatives per positive, from rows sorted by anchor, descending score, positives first, and id."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    current, windows = None, []  # [positive, its score, lowest score, negatives so far]
    for batch in batches:
        rows = []
        for anchor_id, score, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor_id != current:
                current, windows = anchor_id, []
            if not negative:
                windows.append([vec_id, score, -(-floor_percent * score // 100), 0])
                continue
            windows = [w for w in windows if w[3] < count and w[2] <= score]
            for window in windows:
                window[3] += 1
                rows.append((anchor_id, window[0], window[3], vec_id, window[1], score))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   floor_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives``, the first ``negatives`` that score as high or a little lower.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Scores are inner
    products with the anchor after rounding components down to 1/256, in units of 1/65536; higher ones come
    first, ties by the smaller ``vec_id``.  Positives are other rows of the anchor's label.  Negatives have another
    label and a score from ``floor_percent`` of the positive's up to the positive's.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without id, label or vector, or with a missing or infinite component, take no part.
    Shorter vectors count as ending in zeros.  A repeated ``vec_id`` is one anchor (its smallest label and
    vector), never its own partner, and a partner of others as often as it occurs.  Anchors without
    positives or fitting negatives have no rows; other columns are ignored.
    """
    folder = storage.shared_folder(vectors.sparkSession, "negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                          F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", "row.vector")
    anchors = storage.stored(anchors, folder, "anchors")
    blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    anchor_files = _store(anchors.repartition(blocks, "vec_id"), f"{folder}/anchor-blocks").select(
        F.col("part").alias("block"), F.col("file").alias("anchors"))
    row_files = _store(rows.select("vec_id", "label", "vector"), f"{folder}/row-blocks")

    shares = row_files.groupBy((F.col("part") % SHARES).alias("share")).agg(F.collect_list("file").alias("files"))
    work = anchor_files.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))).join(shares, "share")
    tasks = blocks * SHARES
    number = F.col("block") * SHARES + F.col("share")

    best = _compare(work.repartitionById(tasks, number), True, positives, floor_percent)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = storage.stored(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank"),
                          folder, "positives")
    of_block = best.groupBy("block").agg(F.collect_list(F.struct("anchor_id", "score")).alias("positives"))
    near = _compare(work.join(of_block, "block").repartitionById(tasks, number), False, negatives, floor_percent)

    keys = ["anchor_id", "score", "negative", "vec_id"]
    scored = best.withColumn("negative", F.lit(False)).select(keys).unionByName(
        near.withColumn("negative", F.lit(True)).select(keys))
    return scored.repartition("anchor_id").sortWithinPartitions(
        "anchor_id", F.desc("score"), "negative", "vec_id").mapInArrow(
        lambda batches: _emit(batches, negatives, floor_percent),
        "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
