"""Clicks enriched with the user's region while regions change on the same stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.operators.temporal import as_of_lookup
from lograft.plans.pageviews import user_clicks
from lograft.plans.profiles import profile_rows
from lograft.streaming.records import each_record_once, read_rows
from lograft.streaming.sinks import read_batches, write_batch


def start_region_clicks(records: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write every click once, with its user's region as of the click.

    Profile changes of each micro-batch are stored before its clicks look
    regions up, so a click finds all profiles up to its own time that have
    arrived with it or before.  Changes that come later never move it.
    """
    def write(fresh: DataFrame, batch_id: int) -> None:
        keyed = fresh.where(F.col("key").isNotNull())
        changes = profile_rows(keyed.where(F.col("topic") == "user_profiles"))
        write_batch(changes.select("user", "ts", "partition", "offset", "deleted", "region"), f"{out_dir}/profiles", batch_id)
        known = read_batches(fresh.sparkSession, f"{out_dir}/profiles").where(F.col("batch_id") <= batch_id)
        clicks = user_clicks(keyed.where(F.col("topic") == "user_clicks"))
        found = as_of_lookup(clicks, known, "user", "ts", ["partition", "offset"], ["region"], "deleted", prefix="")
        write_batch(found.withColumn("region", F.coalesce("region", F.lit("UNKNOWN"))), f"{out_dir}/rows", batch_id)

    both = records.where(F.col("topic").isin("user_profiles", "user_clicks"))
    return each_record_once(both, write, f"{out_dir}/seen", checkpoint_dir, available_now)


def read_region_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Click records, total and largest click count per region so far."""
    return read_rows(spark, out_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("records"), F.sum("clicks").alias("total_clicks"), F.max("clicks").alias("largest"))
