"""A joined table of users kept from two changelog streams: profiles and click counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions.text import to_long_strict
from lograft.operators.scan import last_non_null
from lograft.sources.records import RECORD_ID
from lograft.streaming.merged import latest_of, merged_before, merged_now
from lograft.streaming.records import each_record_once
from lograft.streaming.sinks import latest_updates, read_batches, write_batch

PROFILES, CLICKS = "user_profiles", "user_clicks"
ORDER = ["ts", *RECORD_ID]
CHANGES = ("topic string, partition int, offset bigint, ts timestamp, user string, deleted boolean, region string, "
           "clicks bigint")
_latest_change = latest_of(["user", "topic"], ORDER)


def _changes(records: DataFrame) -> DataFrame:
    """Records of both topics as changes of a user's row in one of two tables; null values delete it."""
    return records.where(F.col("key").isNotNull()).select(
        *RECORD_ID, "ts", F.col("key").alias("user"), F.col("value").isNull().alias("deleted"),
        F.when(F.col("topic") == PROFILES, F.get_json_object("value", "$.region")).alias("region"),
        F.when(F.col("topic") == CLICKS, to_long_strict("value")).alias("clicks"))


def _present(side: str) -> Column:
    return F.coalesce(~F.col(side)["deleted"], F.lit(False))


def joined_after_each(changes: DataFrame) -> DataFrame:
    """The user's joined row just after each change, in record order, from all earlier changes among the rows."""
    rows = changes.withColumn("hour", F.expr("unix_seconds(ts) div 3600"))
    for side, topic, value in (("profile", PROFILES, "region"), ("count", CLICKS, "clicks")):
        own = F.when(F.col("topic") == topic, F.struct("deleted", value))
        rows = last_non_null(rows.withColumn("own", own), ["user"], ORDER, "hour", "own", side).drop("own")
    live = _present("profile") & _present("count")
    return rows.withColumn("live", live).withColumns({
        "region": F.when(F.col("live"), F.col("profile.region")), "clicks": F.when(F.col("live"), F.col("count.clicks"))})


def start_active_users(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write, for every record of the two topics, the user's joined row just after it.

    A batch needs only the last change of each user in each table.  Where a record
    comes after later ones of its user, that user's later rows are written again, corrected.
    """
    def write(fresh: DataFrame, batch_id: int) -> None:
        spark, folder = fresh.sparkSession, f"{out_dir}/changes"
        write_batch(_changes(fresh), folder, batch_id)
        new = spark.read.schema(CHANGES).parquet(f"{folder}/batch_id={batch_id}")
        rows = new.withColumn("wanted", F.lit(True))
        before = merged_before(spark, folder, batch_id, CHANGES, _latest_change)
        if before is not None:
            since = new.groupBy("user").agg(F.min(F.struct(*ORDER)).alias("since"))
            known = before.join(since, "user").withColumn("wanted", F.struct(*ORDER) > F.col("since")).persist()
            late = known.where("wanted").select("user", "since").distinct()
            if not late.isEmpty():
                history = read_batches(spark, folder).where(F.col("batch_id") < batch_id).join(late, "user")
                rows = rows.unionByName(history.withColumn("wanted", F.struct(*ORDER) > F.col("since")).select(rows.columns))
            rows = rows.unionByName(known.join(late, "user", "left_anti").select(rows.columns))
        joined = joined_after_each(rows).where("wanted")
        write_batch(joined.select(*RECORD_ID, "user", "live", "region", "clicks"), f"{out_dir}/rows", batch_id)
        if before is not None:
            known.unpersist()

    both = records.where(F.col("topic").isin(PROFILES, CLICKS))
    return each_record_once(both, write, f"{out_dir}/seen", checkpoint_dir, available_now)


def read_user_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The joined row after every record so far; ``live`` is false where that deletes it."""
    return latest_updates(spark, f"{out_dir}/rows", RECORD_ID)


def read_active_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """The joined table as it stands: users with both a profile and a click count."""
    now = merged_now(spark, f"{out_dir}/changes", CHANGES, _latest_change).where("not deleted")
    profiles, counts = (now.where(F.col("topic") == topic) for topic in (PROFILES, CLICKS))
    return profiles.select("user", "region").join(counts.select("user", "clicks"), "user")
