"""Clean access-log files as they land.

Each landed file holds one log file's lines as ``(path, line_no, value)``.
Every micro-batch is parsed once with the batch parser and kept on local disk
until both outputs are written.  Cities come from the static range table,
clean rows are appended partitioned by day and rejected lines go to a
quarantine; both outputs of a batch live in a folder named by its batch id, so
a batch re-run after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.plans.access import LINE_COLUMNS, clean_access_log, parse_access_lines, rejected_access_lines
from lograft.sources.tables import SCHEMAS
from lograft.streaming.sinks import file_stream_reader, write_batch


def access_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream_reader(spark, files_per_batch).schema(SCHEMAS["access_log"]).parquet(landing_dir)


def start_access_clean(spark: SparkSession, landing_dir: str, ranges: DataFrame, out_dir: str,
                       quarantine_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the streaming clean; with ``available_now`` it stops after the files present now."""
    def run(batch: DataFrame, batch_id: int) -> None:
        # Both outputs need the parsed lines; only rejected ones also need their text.
        rejected = F.col("reason").isNotNull()
        parsed = parse_access_lines(batch).withColumns({c: F.when(rejected, F.col(c)) for c in LINE_COLUMNS})
        parsed.persist(StorageLevel.DISK_ONLY)
        try:
            write_batch(clean_access_log(parsed, ranges), out_dir, batch_id, ["day"])
            write_batch(rejected_access_lines(parsed), quarantine_dir, batch_id)
        finally:
            parsed.unpersist()

    writer = (access_file_stream(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(run).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


CLEAN_SCHEMA = ("url string, cms_type string, cms_id bigint, traffic bigint, ip string, city string, "
                "time string, batch_id bigint, day string")


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned rows written so far, in the batch job's column order."""
    return (spark.read.schema(CLEAN_SCHEMA).parquet(out_dir)
            .select("url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"))
