"""Page views joined as a stream to the clicks their user made just before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.operators.temporal import interval_join
from lograft.plans.pageviews import page_views, user_clicks
from lograft.streaming.records import each_record_once
from lograft.streaming.sinks import read_batches, write_batch

WITHIN_MS = 10_000
ARRIVAL = "struct<ts:timestamp,topic:string,partition:int,offset:bigint>"
VIEWS = f"user string, page string, event_ms bigint, viewed {ARRIVAL}, day date"
CLICKS = f"user string, click_ms bigint, clicked {ARRIVAL}, day date"


def _days(rows: DataFrame, ms: str) -> list:
    """The few days on which a match of the rows can lie."""
    nearby = F.explode(F.array(*[F.to_date(F.timestamp_millis(F.col(ms) + d)) for d in (-WITHIN_MS, WITHIN_MS)]))
    return [row.day for row in rows.select(nearby.alias("day")).distinct().collect()]


def start_page_responses(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write each view with every click of its user that came before it, within ten seconds of its event time.

    Views without a match get a row with a null click.  Both sides are stored by day;
    a batch joins its new views to all clicks of their days, and its new clicks to the earlier
    batches' views.  A click that is delivered after a view it belongs to
    therefore still counts, and the split into batches changes nothing.
    """
    def write(fresh: DataFrame, batch_id: int) -> None:
        spark, arrival = fresh.sparkSession, F.struct("ts", "topic", "partition", "offset")
        views = page_views(fresh.where(F.col("topic") == "page_views")).select(
            "user", "page", "event_ms", arrival.alias("viewed"), F.to_date("event_time").alias("day"))
        clicks = user_clicks(fresh.where(F.col("topic") == "user_clicks")).select(
            "user", F.unix_millis("ts").alias("click_ms"), arrival.alias("clicked"), F.to_date("ts").alias("day"))
        sides = []
        for name, rows, schema in (("views", views, VIEWS), ("clicks", clicks, CLICKS)):
            write_batch(rows, f"{out_dir}/{name}", batch_id, ["day"])
            stored = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out_dir}/{name}")
            sides.append((stored.where(F.col("batch_id") == batch_id), stored))
        (new_views, all_views), (new_clicks, all_clicks) = sides

        def matches(v: DataFrame, c: DataFrame) -> DataFrame:
            pairs = interval_join(v.drop("day", "batch_id"), c.drop("day", "batch_id"), "user", "event_ms", "click_ms",
                                  WITHIN_MS, WITHIN_MS)
            return pairs.where("clicked < viewed").select("page", "viewed", "clicked")

        known = all_clicks.where((F.col("batch_id") <= batch_id) & F.col("day").isin(_days(new_views, "event_ms")))
        waiting = all_views.where((F.col("batch_id") < batch_id) & F.col("day").isin(_days(new_clicks, "click_ms")))
        padded = new_views.select("page", "viewed", F.lit(None).cast(ARRIVAL).alias("clicked"))
        found = matches(new_views, known)
        unmatched = padded.join(found.select("viewed").distinct(), "viewed", "left_anti").select(padded.columns)
        write_batch(found.unionByName(unmatched).unionByName(matches(waiting, new_clicks)), f"{out_dir}/rows", batch_id)

    both = records.where(F.col("topic").isin("page_views", "user_clicks"))
    return each_record_once(both, write, f"{out_dir}/seen", checkpoint_dir, available_now)


def read_page_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per page: all views, those with a click before them, and the number of such clicks."""
    per_view = read_batches(spark, f"{out_dir}/rows").groupBy("page", "viewed").agg(F.count("clicked").alias("n"))
    return per_view.groupBy("page").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(F.col("n") > 0).alias("clicked_views"), F.sum("n").alias("matches"))
