"""How far the sources of a language differ in the words they use, priced on shared segment trees.

Every group of documents (a language and a source) is a segment tree over term
ids with the counts of its terms in the leaves.  Equal subtrees, in one tree or in several,
are one node (hash-consing).  The distance of two groups is found by walking both
trees at once: each pair of nodes that meet, wherever and however often, is priced once.

Terms are dealt into blocks of bounded size, each with a tree per group; a
distance is the sum over blocks.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lograft.llm.storage import shared_folder, stored

#: Letters A-Z, lower-cased, and all bytes of characters beyond ASCII belong to terms; anything else separates them.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
BLOCK_TERMS = 1 << 12
#: Distinct terms that a task counts before it passes them on.
HELD_TERMS = 1 << 19
UNIT = 1_000_000_000
PRIOR = 5


def _count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, uses, docs)``, pre-aggregated; a row without term for every group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, docs = defaultdict(Counter), defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            sizes = [len(terms) + 1 for terms in uses.values()]
            names = [pa.array(name, pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                     for name in (zip(*uses) if uses else ((), ()))]
            terms = pa.array([term for group in uses.values() for term in (*group, None)], pa.binary())
            counts = [np.fromiter((n for group, found in uses.items() for n in (*map(of[group].__getitem__, found), 0)),
                                  np.int64, len(terms)) for of in (uses, docs)]
            uses.clear()
            docs.clear()
            return pa.RecordBatch.from_arrays([*names, terms, *map(pa.array, counts)], ["lang", "source", "term", "uses", "docs"])

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(_TERM_BYTES).split()
                uses[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield counted()
        yield counted()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                         F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return filled.mapInArrow(run, "lang string, source string, term binary, uses bigint, docs bigint").withColumn(
        "term", F.col("term").cast("string"))


def share(uses: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all uses, in billionths, from 1."""
    return (F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (uses + PRIOR).cast("decimal(20,0)"),
                                       (total + PRIOR * terms).cast("decimal(20,0)"))).cast("bigint")


class Forest:
    """Segment trees over the columns of a matrix of counts, one per row, with equal subtrees held once."""

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        # Places beyond the last term hold -1, which costs nothing.
        leaves = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
        self.counts, nodes = np.unique(leaves, return_inverse=True)
        nodes = nodes.reshape(leaves.shape)
        #: From the leaves up: the left and right child of each node.
        self.levels: list[np.ndarray] = []
        while nodes.shape[1] > 1:
            pairs = nodes[:, ::2].astype(np.int64) << 32 | nodes[:, 1::2]
            children, parents = np.unique(pairs, return_inverse=True)
            self.levels.append(np.stack([children >> 32, children & 0xFFFFFFFF]))
            nodes = parents.reshape(pairs.shape)
        self.roots = nodes[:, 0]

    def shares(self, total: int, terms: int) -> np.ndarray:
        """What each distinct count is worth in a group with ``total`` uses."""
        return np.array([0 if n < 0 else 1 + UNIT * (n + PRIOR) // (total + PRIOR * terms)
                         for n in self.counts.tolist()], np.int64)

    def distance(self, a: int, b: int, shares_a: np.ndarray, shares_b: np.ndarray) -> int:
        """The sum of absolute differences of shares between the trees of rows ``a`` and ``b``."""
        meeting, ways = np.array([self.roots[a] << 32 | self.roots[b]]), []
        for children in reversed(self.levels):
            below = (children[:, meeting >> 32] << 32 | children[:, meeting & 0xFFFFFFFF]).ravel()
            meeting, way = np.unique(below, return_inverse=True)
            ways.append(way.reshape(2, -1))
        price = np.abs(shares_a[meeting >> 32] - shares_b[meeting & 0xFFFFFFFF])
        for left, right in reversed(ways):
            price = price[left] + price[right]
        return int(price[0])


def _block_distances(table: pa.Table) -> pa.Table:
    """Distances between all groups of a language over one block of terms.

    Rows with a ``place`` are counts; those without name every group, with its total.
    """
    place = table["place"].to_numpy()
    is_group = np.isnan(place) if place.dtype.kind == "f" else np.zeros(len(place), bool)
    groups, counts = table.filter(pa.array(is_group)).sort_by("source"), table.filter(pa.array(~is_group))
    sources, terms = groups["source"].to_pylist(), groups["terms"][0].as_py()
    rows = {source: i for i, source in enumerate(sources)}
    matrix = np.zeros((len(sources), int(place[~is_group].max(initial=-1)) + 1), np.int64)
    matrix[[rows[s] for s in counts["source"].to_pylist()], place[~is_group].astype(np.int64)] = counts["uses"].to_numpy()
    pairs = [(i, j) for i in range(len(sources)) for j in range(i)]
    found = [0] * len(pairs)
    if len(counts):
        forest = Forest(matrix)
        shares = [forest.shares(total, terms) for total in groups["uses"].to_pylist()]
        found = [forest.distance(i, j, shares[i], shares[j]) for i, j in pairs]
    return pa.table([pa.array([table["lang"][0].as_py()] * len(pairs), pa.string()),
                     pa.array([sources[i] for i, _ in pairs], pa.string()),
                     pa.array([sources[j] for _, j in pairs], pa.string()), pa.array(found, pa.int64())],
                    ["lang", "a", "b", "distance"])


def divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """What sets the sources of ``docs(text, lang, source, ...)`` apart, within each language.

    Terms are runs of letters, A-Z lower-cased; each language keeps those in at least ``least_docs`` of its documents.
    A group's share of a term is smoothed and given in billionths.  Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: every other source of the language, by the sum of absolute differences of shares;
    * part ``term``: the ``top_terms`` terms that the source uses more than the language does, by that difference.

    Ties go to the smaller item.  Null texts, languages and sources count as
    empty ones, and a repeated row as a document of its own.  A language with no kept terms has
    distances of 0; one with a single source has no pairs.  Other columns are ignored.
    """
    folder = shared_folder(docs.sparkSession, "divergence")
    # One shuffle by term serves the sums per group and those per language.
    counted = _count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counted = (counted.withColumn("all_docs", F.sum("docs").over(of_term)).withColumn("all_uses", F.sum("uses").over(of_term))
               .where(F.col("term").isNull() | (F.col("all_docs") >= least_docs)))
    counted = stored(counted.select("lang", "source", "term", "uses", "all_docs", "all_uses"), folder, "counts")
    kept = counted.where("term is not null")

    groups = counted.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(terms, "lang", "left").select(
        "lang", "lang_total", F.coalesce("terms", F.lit(0)).alias("terms"))
    groups = stored(groups.join(languages, "lang"), folder, "groups")

    blocks = 1 + (languages.agg(F.max("terms")).first()[0] or 0) // BLOCK_TERMS
    in_block = Window.partitionBy("lang", "block").orderBy("all_docs", "term")  # alike counts lie side by side
    placed = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).select(
        "lang", "source", "uses", F.lit(None).cast("bigint").alias("terms"), "block",
        (F.dense_rank().over(in_block) - 1).alias("place"))
    everywhere = groups.select("lang", "source", F.col("total").alias("uses"), "terms",
                               F.explode(F.sequence(*[F.lit(n).cast("bigint") for n in (0, blocks - 1)])).alias("block"),
                               F.lit(None).cast("int").alias("place"))
    distances = placed.select(everywhere.columns).unionByName(everywhere).groupBy("lang", "block").applyInArrow(
        _block_distances, "lang string, a string, b string, distance bigint")
    distances = distances.groupBy("lang", "a", "b").agg(F.sum("distance").alias("value"))
    pairs = distances.select("lang", "value", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))).withColumn("part", F.lit("pair"))

    excess = share(F.col("uses"), F.col("total"), F.col("terms")) - share(F.col("all_uses"), F.col("lang_total"), F.col("terms"))
    telling = kept.where("uses > 0").join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), excess.alias("value"), F.lit("term").alias("part")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return pairs.select(*columns, rank).unionByName(telling.select(*columns, rank).where(F.col("rank") <= top_terms))
