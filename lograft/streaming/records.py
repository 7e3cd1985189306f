"""Record-log streams: subscribe by topic pattern, mirror topics, and feed
the click counters.

Offline, a record log is a folder of Parquet files with the ``topic_log``
columns; on a cluster the same functions accept a Kafka stream
(:func:`kafka_records`).  A record may be delivered again, and it may arrive
at any time, so no watermark is involved: each micro-batch stores the identities
of its records by day of record time, and records that an earlier batch has stored are
left out (:func:`each_record_once`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.plans.clicks import daily_course_clicks, parse_click_records, referrer_course_clicks
from lograft.plans.recordlog import LOG_COLUMNS, mirror
from lograft.sources.records import RECORD_ID
from lograft.sources.tables import SCHEMAS
from lograft.streaming.sinks import file_stream_reader, read_batches, summed_counters, write_batch


def record_file_stream(spark: SparkSession, log_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Records of all files below ``log_dir``, old and new; a batch takes every waiting file unless limited."""
    return file_stream_reader(spark, files_per_batch).schema(SCHEMAS["topic_log"]).parquet(log_dir)


def kafka_records(spark: SparkSession, bootstrap_servers: str, subscribe_pattern: str) -> DataFrame:
    """A Kafka subscription shaped like the offline record log (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribePattern", subscribe_pattern).load())
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def each_record_once(records: DataFrame, write: Callable[[DataFrame, int], None], seen_dir: str, checkpoint_dir: str,
                     available_now: bool = True, interval: str = "60 seconds") -> StreamingQuery:
    """Call ``write(new records, batch id)`` per micro-batch, each record being new exactly once.

    A batch is compared only with the stored identities of the days it has
    records of, and never with its own, so that a batch run again after a failure
    gives the same records.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(RECORD_ID).withColumn("day", F.to_date("ts")).persist()
        write_batch(batch.select(*RECORD_ID, "day"), seen_dir, batch_id, ["day"])
        days = [row.day for row in batch.select("day").distinct().collect()]
        seen = (batch.sparkSession.read.schema(SEEN).parquet(seen_dir)
                .where((F.col("batch_id") < batch_id) & F.col("day").isin(days)))
        write(batch.join(seen, RECORD_ID, "left_anti").drop("day"), batch_id)
        batch.unpersist()

    w = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


SEEN = "topic string, partition int, offset bigint, batch_id bigint, day date"


def start_rows(records: DataFrame, transform: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint_dir: str,
               available_now: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Store ``transform(new records)`` of every micro-batch below ``out_dir``, for :func:`read_rows`."""
    def write(fresh: DataFrame, batch_id: int) -> None:
        write_batch(transform(fresh), f"{out_dir}/rows", batch_id, partition_by)

    return each_record_once(records, write, f"{out_dir}/seen", checkpoint_dir, available_now)


def read_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """What :func:`start_rows` has stored so far, with the ``batch_id`` of each row."""
    return read_batches(spark, f"{out_dir}/rows")


def start_subscription(records: DataFrame, pattern: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Copy every record of topics wholly matching ``pattern``, once each."""
    chosen = records.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return start_rows(chosen, lambda fresh: fresh.select(*LOG_COLUMNS), out_dir, checkpoint_dir, available_now)


def start_mirror(records: DataFrame, include: str, exclude: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Mirror chosen topics into ``mirror.<topic>`` copies, every record once."""
    return start_rows(records, lambda fresh: mirror(fresh, include, exclude), out_dir, checkpoint_dir, available_now,
                      ["target_topic"])


def read_file_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by a file sink (its commit log hides files of failed attempts)."""
    return spark.read.parquet(out_dir)


def click_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("topic") == "course_clicks")


def kept_clicks(records: DataFrame) -> DataFrame:
    """Kept clicks of new click records, parsed exactly as in batch."""
    return parse_click_records(records).where(F.col("reason").isNull())


def start_click_counters(records: DataFrame, counters_dir: str, checkpoint_dir: str, by_referrer: bool = False,
                         available_now: bool = True) -> StreamingQuery:
    """Per-batch click count deltas (by day and course, or day, host and course), replay-safe."""
    counts = referrer_course_clicks if by_referrer else daily_course_clicks
    return start_rows(click_records(records), lambda fresh: counts(kept_clicks(fresh)), counters_dir, checkpoint_dir,
                      available_now)


def read_daily_counters(spark: SparkSession, counters_dir: str) -> DataFrame:
    return summed_counters(spark, f"{counters_dir}/rows", ["day", "course_id"], "clicks")


def read_referrer_counters(spark: SparkSession, counters_dir: str) -> DataFrame:
    return summed_counters(spark, f"{counters_dir}/rows", ["day", "host", "course_id"], "clicks")


def _batch_totals(batch: DataFrame) -> DataFrame:
    return batch.groupBy("course_id").agg(F.count(F.lit(1)).alias("clicks"))


def start_per_batch_counts(records: DataFrame, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Clicks per course within each micro-batch on its own (not cumulative)."""
    return start_rows(click_records(records), lambda fresh: _batch_totals(kept_clicks(fresh)), out_dir, checkpoint_dir,
                      available_now)


def read_per_batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_rows(spark, out_dir).select("batch_id", "course_id", F.col("clicks").cast("bigint"))
