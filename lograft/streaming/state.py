"""Windowed and keyed-state streams: late data within retention, per-key
stateful transforms, periodic emission on stream time, and a regrouped
changelog count that emits updated counts.

Keyed state is per key (``applyInPandasWithState``), so the stream is
re-keyed first; within a micro-batch a key's rows are processed in the
given order, and order across batches is the source's (arrival order).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lograft.functions.text import to_long_strict
from lograft.plans.pageviews import page_views
from lograft.sources.records import RECORD_ID
from lograft.streaming.merged import merged_before, merged_now, total_of
from lograft.streaming.sinks import batch_path, batch_writer, latest_updates, write_batch


def _rows(batches: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    """A key's rows of one micro-batch, in ``order``."""
    frames = [b for b in batches if len(b)]
    if not frames:
        return pd.DataFrame(columns=order)
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")


def deduplicated_within(records: DataFrame, delay: str, time_col: str) -> DataFrame:
    """Drop copies of a record (same topic, partition and offset), and records later than ``delay``.

    For streams whose feature is a bound on lateness: the watermark on
    ``time_col`` serves their later stateful steps too.
    """
    return records.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(RECORD_ID)


def windowed_view_counts(views: DataFrame, size: str = "1 minute") -> DataFrame:
    """Views per user and tumbling window of a stream watermarked on ``event_time``.

    A window accepts late views until the watermark (max event time minus the
    retention) passes its end.
    """
    return (views
            .groupBy("user", F.window("event_time", size).alias("w"))
            .agg(F.count(F.lit(1)).alias("views"))
            .select("user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views"))


def start_late_window_counts(records: DataFrame, out_dir: str, checkpoint_dir: str, size: str = "1 minute",
                             retention: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Stream page-view window counts in update mode into a replay-safe upsert folder."""
    views = deduplicated_within(page_views(records.where(F.col("topic") == "page_views")), retention, "event_time")
    counts = windowed_view_counts(views, size)
    w = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir, lambda b: b))
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count of every window: its latest emitted update."""
    return latest_updates(spark, out_dir, ["user", "window_start"]).select(
        "user", "window_start", "window_end", "views")


CLICK_DELTA_SCHEMA = ("partition int, offset bigint, user string, clicks bigint, "
                      "previous_clicks bigint, delta bigint")
CLICK_STATE_SCHEMA = "last_clicks bigint"


def click_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user: each click count with the user's previous count and the change.

    The key-value state holds the user's last count between micro-batches.
    """
    rows = _rows(batches, ["ts", "partition", "offset"])
    last = state.get[0] if state.exists else None
    prev_col, delta_col = [], []
    for clicks in rows["clicks"].tolist():
        prev_col.append(last)
        delta_col.append(None if last is None or clicks is None else clicks - last)
        last = clicks
    state.update((last,))
    yield pd.DataFrame({"partition": rows["partition"].astype("int32"), "offset": rows["offset"],
                        "user": key[0], "clicks": rows["clicks"],
                        "previous_clicks": pd.array(prev_col, dtype="Int64"),
                        "delta": pd.array(delta_col, dtype="Int64")})


def click_delta_stream(records: DataFrame) -> DataFrame:
    """Stateful transform over ``user_clicks``: previous count and change per record, in order of arrival.

    Records may come at any time, so the identities of all of them stay in the state store.
    """
    clicks = (records.where((F.col("topic") == "user_clicks") & F.col("key").isNotNull()).dropDuplicates(RECORD_ID)
              .select("partition", "offset", "ts", F.col("key").alias("user"), to_long_strict("value").alias("clicks"))
              .where(F.col("clicks").isNotNull()))
    return clicks.groupBy("user").applyInPandasWithState(
        click_deltas, CLICK_DELTA_SCHEMA, CLICK_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


PERIODIC_SCHEMA = "page string, emit_at timestamp, views bigint"
PERIODIC_STATE = "views bigint, pending_ms bigint"


def _periodic(period_ms: int):
    def emit(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        page = key[0]
        views, pending = state.get if state.exists else (0, -1)
        out = []
        if state.hasTimedOut:
            if pending >= 0:
                out.append((page, pending, views))
            state.update((views, -1))
        else:
            rows = _rows(batches, ["event_ms", "partition", "offset"])
            watermark = state.getCurrentWatermarkMs()
            for ms in rows["event_ms"].tolist():
                period_end = (ms // period_ms + 1) * period_ms
                if pending >= 0 and period_end > pending:
                    out.append((page, pending, views))
                    pending = -1
                views += 1
                pending = max(pending, period_end)
            if pending >= 0 and pending <= watermark:
                out.append((page, pending, views))
                pending = -1
            state.update((views, pending))
            if pending >= 0:
                state.setTimeoutTimestamp(pending)
        if out:
            frame = pd.DataFrame(out, columns=["page", "emit_ms", "views"])
            yield pd.DataFrame({"page": frame["page"], "emit_at": pd.to_datetime(frame["emit_ms"], unit="ms"),
                                "views": frame["views"].astype("int64")})
    return emit


def periodic_view_counts(records: DataFrame, period_ms: int = 60_000, lateness: str = "2 hours") -> DataFrame:
    """Running views per page, emitted once per period of stream (event) time in which the page changed."""
    views = deduplicated_within(page_views(records.where(F.col("topic") == "page_views")), lateness, "event_time")
    return views.groupBy("page").applyInPandasWithState(
        _periodic(period_ms), PERIODIC_SCHEMA, PERIODIC_STATE, "append", GroupStateTimeout.EventTimeTimeout)


REGION_COUNT_SCHEMA = "region string, users bigint"
_add_up = total_of(["region"], ["users"])
USER_REGION_STATE = "region string, ts timestamp, partition int, offset bigint"


def _move_users(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per user: emit -1 for the region left and +1 for the region joined.

    The state holds the last applied record; one that is older, or the same again, moves nobody,
    but its region is listed with 0.
    """
    rows = _rows(batches, ["ts", "partition", "offset"])
    current, *applied = state.get if state.exists else (None, None, None, None)
    out = []
    for region, *order in rows[["region", "ts", "partition", "offset"]].itertuples(index=False):
        region = None if pd.isna(region) else region
        if applied[0] is not None and tuple(order) <= tuple(applied):
            out.append((region, 0))
            continue
        out += [(current, -1), (region, 1)]
        current, applied = region, order
    state.update((current, *applied))
    out = [(region, users) for region, users in out if region is not None]
    if out:
        yield pd.DataFrame(out, columns=["region", "users"]).astype({"users": "int64"})


def region_moves(records: DataFrame) -> DataFrame:
    """Signed region membership changes from the profile changelog stream, whatever order records come in."""
    profiles = records.where((F.col("topic") == "user_profiles") & F.col("key").isNotNull())
    changes = profiles.select("partition", "offset", "ts", F.col("key").alias("user"),
                              F.when(F.col("value").isNotNull(), F.get_json_object("value", "$.region")).alias("region"))
    return changes.groupBy("user").applyInPandasWithState(
        _move_users, REGION_COUNT_SCHEMA, USER_REGION_STATE, "append", GroupStateTimeout.NoTimeout)


def start_region_counts(records: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream the updated number of users of every region that a micro-batch touches."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{out_dir}/moves"
        write_batch(batch.groupBy("region").agg(F.sum("users").alias("users")), folder, batch_id)
        counts = moved = spark.read.schema(REGION_COUNT_SCHEMA).parquet(batch_path(folder, batch_id))
        before = merged_before(spark, folder, batch_id, REGION_COUNT_SCHEMA, _add_up)
        if before is not None:
            counts = moved.join(before.withColumnRenamed("users", "before"), "region", "left").select(
                "region", (F.col("users") + F.coalesce("before", F.lit(0))).alias("users"))
        write_batch(counts, f"{out_dir}/rows", batch_id)

    w = region_moves(records).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_region_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current users per region, those that emptied included."""
    return merged_now(spark, f"{out_dir}/moves", REGION_COUNT_SCHEMA, _add_up)


def start_append(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to a Parquet file sink (exactly-once with its checkpoint)."""
    w = (df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
