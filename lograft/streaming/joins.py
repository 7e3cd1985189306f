"""Streaming joins and counts: stream-static anti join, stream-stream interval
join with watermarks, and a running word count over landed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.plans.clicks import CLEAN_COLUMNS, drop_blocked
from lograft.plans.pageviews import JOIN_COLUMNS, page_views, user_clicks
from lograft.plans.words import count_words
from lograft.streaming.records import click_records, kept_clicks, start_rows
from lograft.streaming.sinks import batch_writer, file_stream_reader, latest_updates
from lograft.streaming.state import deduplicated_within, start_append


def start_unblocked_clicks(records: DataFrame, blocklist: DataFrame, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Clean clicks of a record stream minus blocked addresses (a static table)."""
    def unblocked(fresh: DataFrame) -> DataFrame:
        return drop_blocked(kept_clicks(fresh).select(*CLEAN_COLUMNS), blocklist)

    return start_rows(click_records(records), unblocked, out_dir, checkpoint_dir, available_now)


def window_join_stream(records: DataFrame, within_s: int = 10, lateness: str = "3 hours") -> DataFrame:
    """Page views joined to clicks of the same user within ``within_s`` seconds, as a stream.

    Both sides carry a watermark on their event time, and the time-range
    condition lets Spark drop join state once no future row can match.  The
    join key adds a time slice, so that a view is compared with the clicks
    around it and not with all that its user has in the state; a click waits
    in each slice that its range touches.
    """
    views = deduplicated_within(page_views(records.where(F.col("topic") == "page_views")), lateness, "event_time")
    clicks = user_clicks(records.where(F.col("topic") == "user_clicks")).withColumnRenamed("ts", "click_time")
    clicks = deduplicated_within(clicks, lateness, "click_time")
    width = max(2000 * within_s, 1)
    near = [F.floor((F.unix_millis("click_time") + ms) / width) for ms in (-1000 * within_s, 1000 * within_s)]
    v = views.select("user", F.col("partition").alias("pv_partition"), F.col("offset").alias("pv_offset"),
                     "page", "event_time", F.floor(F.unix_millis("event_time") / width).alias("slice"))
    c = clicks.select(F.col("user").alias("c_user"), F.col("partition").alias("click_partition"),
                      F.col("offset").alias("click_offset"), "clicks", "click_time",
                      F.explode(F.sequence(*near)).alias("c_slice"))
    cond = ((F.col("user") == F.col("c_user")) & (F.col("slice") == F.col("c_slice"))
            & (F.col("click_time") >= F.col("event_time") - F.expr(f"INTERVAL {within_s} SECONDS"))
            & (F.col("click_time") <= F.col("event_time") + F.expr(f"INTERVAL {within_s} SECONDS")))
    return v.join(c, cond, "inner").select(*JOIN_COLUMNS)


def start_window_join(records: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    return start_append(window_join_stream(records), out_dir, checkpoint_dir, available_now)


def start_word_count(spark: SparkSession, text_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running word counts over text files as they land; updated counts are upserted per batch."""
    lines = file_stream_reader(spark, files_per_batch).text(text_dir)
    counts = count_words(lines, "value")
    w = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir, lambda b: b))
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(spark, out_dir, ["word"]).select("word", "count")
