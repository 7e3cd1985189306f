"""Toxicity of texts by a factorization machine over hashed words.

The score of a text is a logistic function of a bias, a weight for each of its
words, and the products of the words' factors for each pair of them:

    bias + sum(w[i] x[i]) + sum over i < j of <v[i], v[j]> x[i] x[j]

so that two words together can count for more, or less, than the sum of both,
which additive weights cannot express.  The sum over pairs needs one pass over
the words.  Words are hashed to ``SIZE`` places; each distinct one counts equally, once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.storage import ship_package

SIZE = 1 << 18
_WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> np.ndarray:
    """The places of a text's distinct lower-cased words, rising."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(w.encode()) % SIZE for w in words), np.int32, len(words)))


@dataclass
class FactorizationMachine:
    """Weights of the words that training found often enough; all others count nothing.

    ``places`` are those words' hashed places, rising; ``weights`` and ``factors`` go with them.
    """

    places: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known(self, found: np.ndarray) -> np.ndarray:
        """Rows of the weights for those of the ``found`` places that have any."""
        if not len(self.places):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.places, found), len(self.places) - 1)
        return at[self.places[at] == found]

    def margin(self, known: np.ndarray) -> float:
        factors = self.factors[known]
        total = factors.sum(0)
        return float(self.bias + self.weights[known].sum() + (total @ total - (factors * factors).sum()) / 2)

    def score(self, text: str | None) -> float:
        """Likeliness of being toxic, 0 to 1; a null or empty text gets that of a text without known words."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(self.known(terms(text))), -500, 500))))


def telling_places(texts: list[np.ndarray], labels: np.ndarray, doubt: float = 2.0) -> np.ndarray:
    """Places whose words go with label 1 more often than chance explains, given how many words there are.

    Each is tested by the likelihood ratio of its 2 x 2 table of texts; a larger ``doubt`` asks for stronger evidence.
    """
    empty = [np.empty(0, np.int32)]
    places, seen = np.unique(np.concatenate(empty + texts), return_counts=True)
    marked, seen_marked = np.unique(np.concatenate(empty + [t for t, y in zip(texts, labels) if y]), return_counts=True)
    both = np.zeros(len(places))
    both[np.searchsorted(places, marked)] = seen_marked
    ratio = np.zeros(len(places))
    for y, cell in ((1, both), (0, seen - both)):
        total = (labels == y).sum()
        for count, margin in ((cell, seen), (total - cell, len(texts) - seen)):
            expected = margin * total / max(1, len(texts))
            ratio += 2 * count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9))
    more = both * len(texts) > seen * labels.sum()
    return places[more & (ratio > doubt * np.log(len(places) + 1))]


def useful_places(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Telling places, and those that tell something, either way, among the texts that have a telling one."""
    telling = telling_places(texts, labels)
    some = [i for i, t in enumerate(texts) if np.isin(t, telling).any()]
    texts, labels = [texts[i] for i in some], labels[some]
    return np.unique(np.concatenate((telling, telling_places(texts, labels, 4.0), telling_places(texts, 1 - labels, 4.0))))


def fit(texts: list[np.ndarray], labels: np.ndarray, factors: int = 4, rounds: int = 150, penalty: float = 0.005,
        pair_penalty: float = 1.0, rate: float = 0.05, seed: int = 7) -> FactorizationMachine:
    """Train on term places per text and labels 0 or 1, by Adam over small batches.

    Only words that tell something about the label are used.  ``penalty`` draws their weights
    towards zero and ``pair_penalty`` their factors, so that pairs explain what single words do not.
    """
    random = np.random.default_rng(seed)
    places = useful_places(texts, labels)
    machine = FactorizationMachine(places, 0.0, np.zeros(len(places)), random.normal(0, 0.01, (len(places), factors)))
    if not len(places):
        machine.bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        return machine
    known = [machine.known(t) for t in texts]
    machine.bias = float(np.log(labels.mean() / (1 - labels.mean())))
    table = np.column_stack([machine.weights, machine.factors])
    mean, square = np.zeros_like(table), np.zeros_like(table)
    penalties, step = np.array([penalty] + [pair_penalty] * factors), 0
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 256)):
            sizes = np.array([len(known[i]) for i in batch])
            rows, words = np.repeat(np.arange(len(batch)), sizes), np.concatenate([known[i] for i in batch])
            values = table[words]
            sums = np.zeros((len(batch), table.shape[1]))
            np.add.at(sums, rows, values)
            squares = np.zeros(len(batch))
            np.add.at(squares, rows, (values[:, 1:] ** 2).sum(1))
            margin = machine.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
            error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - labels[batch]
            slope = np.column_stack([np.ones(len(words)), sums[rows, 1:] - values[:, 1:]]) * error[rows, None]
            gradient = np.zeros_like(table)
            np.add.at(gradient, words, slope)
            gradient = gradient / len(batch) + penalties / 256 * table
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            table -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
            machine.bias -= rate * float(error.mean())
    machine.weights, machine.factors = table[:, 0].copy(), table[:, 1:].copy()
    return machine


def best_border(margins: np.ndarray, labels: np.ndarray) -> float:
    """The margin that parts the labels with the best F1 score, halfway between the texts on its two sides."""
    order = np.argsort(-margins, kind="stable")
    margins, hits = margins[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(margins) + 1) + max(1, labels.sum()))
    ends = np.flatnonzero(np.append(margins[1:] < margins[:-1], True))  # equal margins stay together
    cut = ends[f1[ends].argmax()]
    return float(margins[cut] + margins[min(cut + 1, len(margins) - 1)]) / 2


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000, threshold: float = 0.7) -> FactorizationMachine:
    """Train on ``docs(doc_id, text, ...)`` joined to ``labels(doc_id, toxic, ...)``, on about ``sample`` labelled rows.

    The sample is drawn by a hash of ``doc_id``.  The bias is set so that a score of ``threshold`` parts the labels
    best.  Rows without a label are not used; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    labels = labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int").alias("toxic")).where(
        "doc_id is not null and toxic is not null")
    share = int(min(1.0, sample / max(1, labels.count())) * (1 << 31))
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(1 << 31)) < share

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([terms(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "terms"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text").where(drawn).mapInArrow(find, "doc_id bigint, terms binary")
    rows = sorted(found.join(labels.where(drawn), "doc_id").select("doc_id", "toxic", "terms").collect())
    texts, marks = [np.frombuffer(r.terms, np.int32) for r in rows], np.array([r.toxic for r in rows], np.int64)
    machine = fit(texts, marks)
    if len(machine.places):
        margins = np.array([machine.margin(machine.known(t)) for t in texts])
        machine.bias += float(np.log(threshold / (1 - threshold))) - best_border(margins, marks)
    return machine


def score(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs(doc_id, text, ...)``; other columns are ignored."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([machine.score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
