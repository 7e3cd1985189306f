"""Connected components of a large, possibly skewed graph by alternating star contractions.

Each round re-hangs neighbours onto the smallest node in sight, first looking
up (larger neighbours), then down (smaller ones).  The number of rounds grows
with the logarithm of the longest path.  Minimums are aggregated before the
shuffle, and joins on a hub's key are ones that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.llm.storage import stored


def _star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    return edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _star(both.where("b > a"), smallest).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _star(edges, smallest).unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its smallest node.

    ``edges`` has two bigint columns, in either direction, repeats allowed;
    links of a node to itself and links with a null end are ignored.  Every round is
    written below ``folder``, so a lost executor costs one round at most.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before, step = None, 0
    while True:
        # Large stars point from the larger node to the smaller, as small stars expect.
        edges = stored(_small_star(_large_star(edges)), folder, f"links-{step}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, step = now, step + 1
