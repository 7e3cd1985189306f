"""Aggregates of a caller's own, kept per key on a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.operators.folds import Fold, fold_ranges
from lograft.streaming.merged import latest_of, merged_before, merged_now
from lograft.streaming.records import each_record_once
from lograft.streaming.sinks import read_batches, write_batch


def start_fold(records: DataFrame, rows_of: Callable[[DataFrame], DataFrame], keys: Sequence[str], order: Sequence[str],
               bucket: str, fold: Fold, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``fold`` of ``rows_of(new records)`` per key; every batch writes the keys that it changes.

    A batch's rows are folded first, so a busy key meets its stored result as one
    row.  Batches are merged in the order they arrive in; a ``merge`` that takes sides by the
    rows' own order gives the same result for any arrival.
    """
    def write(fresh: DataFrame, batch_id: int) -> None:
        spark, folder = fresh.sparkSession, f"{out_dir}/rows"
        new = fold_ranges(rows_of(fresh), keys, order, bucket, fold).withColumn("batch", F.lit(batch_id).cast("bigint"))
        before = merged_before(spark, folder, batch_id, new.schema, latest_of(keys, ["batch"]))
        if before is not None:
            old = before.select(*keys, F.col("folded").alias("before"))
            new = new.join(old, list(keys), "left").withColumn("folded", F.when(
                F.col("before").isNull(), F.col("folded")).otherwise(fold.merge(F.col("before"), F.col("folded")))).drop("before")
        write_batch(new, folder, batch_id)

    return each_record_once(records, write, f"{out_dir}/seen", checkpoint_dir, available_now)


def read_fold(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current result of every key, in column ``folded``."""
    folder = f"{out_dir}/rows"
    schema = read_batches(spark, folder).drop("batch_id").schema
    return merged_now(spark, folder, schema, latest_of(keys, ["batch"])).drop("batch")
