"""Replay-safe micro-batch outputs and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(spark: SparkSession, files_per_batch: int | None = None) -> DataStreamReader:
    """A stream reader whose batches take every waiting file, or at most ``files_per_batch``."""
    reader = spark.readStream
    return reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, base: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder ``batch_id=N`` under ``base``.

    Only that batch's folder is replaced, and only when an earlier attempt of
    the same batch wrote it; this is what makes a replayed batch add nothing.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(base, batch_id))


def batch_writer(base: str, transform: Callable[[DataFrame], DataFrame],
                 partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` replay-safely under ``base``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), base, batch_id, partition_by)
    return run


def read_batches(spark: SparkSession, base: str) -> DataFrame:
    """All micro-batch outputs under ``base`` with their ``batch_id`` column."""
    return spark.read.parquet(base)


def summed_counters(spark: SparkSession, base: str, keys: list[str], value: str) -> DataFrame:
    """Counter table from per-batch deltas: the sum of ``value`` per key over all batches."""
    return read_batches(spark, base).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def latest_updates(spark: SparkSession, base: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Upsert table from per-batch updates: each key's row from its latest batch, or latest ``before`` a batch."""
    rows = read_batches(spark, base)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch_id")
