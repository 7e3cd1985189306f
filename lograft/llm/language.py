"""Language of documents by the nearest of several centroids per language.

A text is a vector of counts of its character n-grams, hashed to ``SIZE``
dimensions, damped, weighted by inverse document frequency and normalised.  The vectors
of each labelled language are clustered, so that a language can have several
styles, and a text gets the language of the centroid with the largest cosine.
A text far from all centroids is rejected: its cosine falls below a floor
learned from the labelled texts' own distances.  Texts of a few words are far
from everything, so their distance does not count against them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.storage import ship_package

SIZE = 1 << 12
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII bytes that are not letters count as a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_AT_ONCE = 1 << 20
#: Texts with fewer n-grams are not rejected for their distance.
_ENOUGH = 200


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's lower-cased byte trigrams and bigrams by hashed dimension."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_PLAIN) + b" ", np.uint8)
    counts = np.zeros(SIZE, np.int64)
    for i in range(0, len(data), _AT_ONCE):
        part = data[i:i + _AT_ONCE + 2].astype(np.uint32)
        pairs = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] + part[2:] * np.uint32(0xC2B2AE3D)
        for grams in (pairs[:_AT_ONCE] ^ np.uint32(0x27D4EB2F), triples):
            grams = grams * np.uint32(0x165667B1)
            counts += np.bincount(grams >> np.uint32(32 - SIZE.bit_length() + 1), minlength=SIZE)
    return counts


@dataclass(frozen=True)
class Model:
    """Centroids (rows of unit length) with their languages, the n-gram weights and the rejection floor."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    floor: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its centroid, and whether the text is rejected.

        A null text or one without letters, or any text if nothing was learned, is ``und``, 0 and rejected.
        """
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, True
        counts = ngram_counts(text)
        vector = np.log1p(counts) * self.weights
        near = self.centroids @ (vector / np.linalg.norm(vector)).astype(np.float32)
        best = int(near.argmax())
        score = float(min(max(near[best], 0.0), 1.0))
        return self.languages[best], score, score < self.floor and int(counts.sum()) >= _ENOUGH


def _clusters(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from texts that are far from each other."""
    chosen = [vectors.mean(0)]
    for _ in range(min(count, len(vectors))):
        chosen.append(vectors[np.max(vectors @ np.array(chosen).T, axis=1).argmin()])
    centroids = np.array(chosen[1:])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        centroids = np.array([vectors[own == k].mean(0) for k in np.unique(own)])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def learn(docs: DataFrame, per_language: int = 300, clusters: int = 3) -> Model:
    """Fit centroids to a sample of about ``per_language`` documents of each ``lang`` in ``docs(doc_id, text, lang)``.

    The sample is chosen by a hash of ``doc_id``.  Rows without text or language are not used; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select(F.xxhash64("doc_id").alias("draw"), "lang", "text").where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((0, SIZE)), np.ones(SIZE), 0.0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, per_language / n) * 2**31))])
    sample = labelled.where((F.pmod("draw", F.lit(2**31)) < F.element_at(share, F.col("lang"))) & F.col("text").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang.as_py(), ngram_counts(text.as_py()).astype("<u4").tobytes())
                    for lang, text in zip(*batch.columns) if _LETTER.search(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                              enumerate((pa.string(), pa.binary()))], ["lang", "counts"])

    rows = sorted(sample.select("lang", "text").mapInArrow(count, "lang string, counts binary").collect())
    if not rows:
        return Model([], np.zeros((0, SIZE)), np.ones(SIZE), 0.0)
    counts = np.array([np.frombuffer(r.counts, "<u4") for r in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 0.1
    vectors = np.log1p(counts) * weights
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    languages, centroids = [], []
    labels = np.array([r.lang for r in rows])
    for lang in sorted(sizes):
        if (labels == lang).any():
            found = _clusters(vectors[labels == lang], clusters)
            languages += [lang] * len(found)
            centroids.append(found)
    centroids = np.concatenate(centroids)
    nearest = (vectors @ centroids.T).max(1)
    # Short texts are never rejected and often lie far from all others, so the floor comes from the long ones.
    long = counts.sum(1) >= _ENOUGH
    return Model(languages, centroids, weights, float(np.quantile(nearest[long] if long.any() else nearest, 0.01) / 2))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` for each row of ``docs(doc_id, text, ...)``; other columns are ignored."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, rejected boolean")


def in_known_language(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs(text, ...)`` that the model does not reject, with all their columns."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not model.predict(t.as_py())[2] for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
