"""State kept as one folder per micro-batch, with older folders merged into a base.

A batch reads the last base and the few folders written since, so its cost
does not grow with the age of the stream.  Which folders those are follows from
the batch's number alone, and a base is built only from finished
batches: a batch that runs again reads and writes the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lograft.streaming.sinks import batch_path, read_batches

MERGE_EVERY = 16
Merge = Callable[[DataFrame], DataFrame]


def latest_of(keys: Sequence[str], order: Sequence[str]) -> Merge:
    """Merge by keeping each key's last row in ``order``."""
    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max_by(F.struct("*"), F.struct(*order)).alias("row"))
        return last.select("row.*").select(rows.columns)
    return merge


def total_of(keys: Sequence[str], values: Sequence[str]) -> Merge:
    """Merge by adding up ``values`` per key."""
    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(v).cast(rows.schema[v].dataType).alias(v) for v in values]
        return rows.groupBy(*keys).agg(*sums).select(rows.columns)
    return merge


def _base(folder: str, before: int) -> str:
    return f"{folder.rstrip('/')}-merged/before={before}"


def _merged(spark: SparkSession, folder: str, start: int, end: int, schema: StructType | str, merge: Merge) -> DataFrame:
    """The base of all batches before ``start`` and the batches up to ``end``, excluded, as one merged table."""
    paths = [batch_path(folder, i) for i in range(start, end)] + ([_base(folder, start)] if start else [])
    return merge(reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(path) for path in paths]))


def merged_before(spark: SparkSession, folder: str, batch_id: int, schema: StructType | str, merge: Merge) -> DataFrame | None:
    """The merged rows of all batches before ``batch_id``, for use within that batch; None in the first one.

    ``merge`` must give the same result however often and in whatever groups it is applied.
    """
    if not batch_id:
        return None
    start = (batch_id - 1) // MERGE_EVERY * MERGE_EVERY
    if start and start == batch_id - 1:
        base = _merged(spark, folder, start - MERGE_EVERY, start, schema, merge)
        base.write.mode("overwrite").parquet(_base(folder, start))
    return _merged(spark, folder, start, batch_id, schema, merge)


def merged_now(spark: SparkSession, folder: str, schema: StructType | str, merge: Merge) -> DataFrame:
    """The merged rows of all finished batches, for readers outside the stream."""
    last = read_batches(spark, folder).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return _merged(spark, folder, max(0, last - 1) // MERGE_EVERY * MERGE_EVERY, last + 1, schema, merge)
