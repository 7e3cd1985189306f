"""Jobs over an archived record log (topic, partition, offset, ts, key, value).

These are the data rules of a log broker expressed as table jobs: compaction,
retention, offset lookups, consumer lag, mirroring, gap audits and copy
comparison.  Per-partition scans use offset buckets (see
:mod:`lograft.operators.scan`) so a large partition is not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.operators.scan import previous, running
from lograft.sources.records import RECORD_ID, distinct_records, topic_records
from lograft.sources.tables import read_table

TP = ["topic", "partition"]
LOG_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]
OFFSET_BUCKET = 1 << 16


def _offset_bucket() -> F.Column:
    return F.floor(F.col("offset") / F.lit(OFFSET_BUCKET))


def compact(log: DataFrame, delete_horizon: dt.datetime) -> DataFrame:
    """Keep the highest-offset record per (topic, partition, key); drop null keys and old deletions.

    Kept records are unchanged, offsets included.
    """
    keyed = log.where(F.col("key").isNotNull())
    last = (keyed.groupBy("topic", "partition", "key")
            .agg(F.max_by(F.struct(*LOG_COLUMNS), F.col("offset")).alias("r"))
            .select("r.*"))
    expired = F.col("value").isNull() & (F.col("ts") < F.lit(delete_horizon))
    return last.where(~expired).select(*LOG_COLUMNS)


def log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record log compacted to the newest record per key, expired deletions dropped."""
    horizon = dt.datetime(2024, 3, 13, tzinfo=dt.timezone.utc)
    return compact(topic_records(spark, data_dir, copies=True), horizon)


def write_log_version(log: DataFrame, versions_dir: str, version: str) -> str:
    """Write ``log`` as a new version folder; data being read is never overwritten."""
    path = f"{versions_dir.rstrip('/')}/version={version}"
    log.write.mode("errorifexists").partitionBy("topic").parquet(path)
    return path


def retain(log: DataFrame, as_of: dt.datetime, max_age: dt.timedelta, max_bytes: int) -> DataFrame:
    """Records young enough whose partition suffix (this and all later offsets) fits in ``max_bytes``."""
    size = (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint")
    sized = log.select(*TP, "offset", "ts", size.alias("size"), _offset_bucket().alias("__bucket"))
    suffix = running(sized, TP, ["offset"], "__bucket", {"suffix_bytes": ("size", "sum")}, descending=True)
    keep = (F.col("ts") >= F.lit(as_of - max_age)) & (F.col("suffix_bytes") <= max_bytes)
    return suffix.where(keep).select(*TP, "offset")


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records kept by age and by the size of each partition's newest records."""
    return retain(topic_records(spark, data_dir), dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc),
                  dt.timedelta(days=7), 1_000_000)


def offsets(log: DataFrame, at: dt.datetime) -> DataFrame:
    """First offset, end offset and first offset at or after ``at`` per partition."""
    return log.groupBy(*TP).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.min(F.when(F.col("ts") >= F.lit(at), F.col("offset"))).alias("offset_at"))


def log_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First offset, end offset and first offset at or after a time, per partition."""
    return offsets(topic_records(spark, data_dir, columns=["ts"]), dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """End offset, latest committed offset and lag per group, topic it reads and partition."""
    ends = log.groupBy(*TP).agg((F.max("offset") + 1).alias("end_offset"))
    latest = (commits.groupBy("group_id", *TP)
              .agg(F.max_by("committed_offset", F.struct("commit_ts", "committed_offset")).alias("c")))
    reads = commits.select("group_id", "topic").distinct()
    grid = reads.join(ends, "topic", "inner")
    out = grid.join(latest, ["group_id", *TP], "left")
    committed = F.when(F.col("c") != -1, F.col("c"))
    return out.select("group_id", "topic", "partition", "end_offset", committed.alias("committed_offset"),
                      (F.col("end_offset") - committed).alias("lag"))


def log_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed offset and lag of each consumer group per partition it reads."""
    return consumer_lag(topic_records(spark, data_dir, columns=[]), read_table(spark, data_dir, "consumer_commits"))


def backlog(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records that each reader has still to read, from ``positions(group_id, topic, partition, position)``.

    A null partition stands for all partitions of the topic that have no position of their own; a null
    position for the first record.
    """
    own = positions.where(F.col("partition").isNotNull())
    grid = (positions.select("group_id", "topic").distinct().join(log.select(*TP).distinct(), "topic")
            .join(own, ["group_id", *TP], "left"))
    at_or_after = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return log.join(grid, TP).where(at_or_after).select("group_id", *TP, "offset", "ts", "key", "value")


def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's next offset per partition, by its latest commit; -1 means none."""
    latest = F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
    return (commits.groupBy("group_id", *TP).agg(latest.alias("c"))
            .select("group_id", *TP, F.when(F.col("c") != -1, F.col("c")).alias("position")))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that each consumer group has not read yet, from its committed offsets."""
    return backlog(topic_records(spark, data_dir), committed_positions(read_table(spark, data_dir, "consumer_commits")))


def mirror(log: DataFrame, include: str, exclude: str, prefix: str = "mirror.") -> DataFrame:
    """Records of topics wholly matching ``include`` and not wholly matching ``exclude``, renamed."""
    chosen = F.col("topic").rlike(f"^(?:{include})$") & ~F.col("topic").rlike(f"^(?:{exclude})$")
    return log.where(chosen).select(F.concat(F.lit(prefix), "topic").alias("target_topic"),
                                    F.col("partition").alias("src_partition"),
                                    F.col("offset").alias("src_offset"), "ts", "key", "value")


def log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of chosen topics mirrored under 'mirror.' names with key, value and time kept."""
    return mirror(topic_records(spark, data_dir), "user_.*|page_views|course_clicks", ".*_clicks")


def offset_gaps(log: DataFrame) -> DataFrame:
    """Neighbouring distinct offsets more than one apart, per partition."""
    offs = log.select(*TP, "offset").distinct().withColumn("__bucket", _offset_bucket())
    with_prev = previous(offs, TP, ["offset"], "__bucket", "offset", "prev_offset")
    gaps = with_prev.where(F.col("offset") - F.col("prev_offset") > 1)
    return gaps.select(*TP, "prev_offset", F.col("offset").alias("next_offset"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def log_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between neighbouring offsets in each partition."""
    return offset_gaps(topic_records(spark, data_dir, columns=[]))


def copy_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positions (topic, partition, offset) whose records differ between two copies.

    Records are compared by a 64-bit checksum of ts, key and value with nulls
    equal, so the records themselves are not shuffled; ``kind`` is 'changed',
    'missing_in_b' or 'missing_in_a'.
    """
    record = ["ts", "key", "value"]
    # The hash passes over nulls, so it also gets to know where they are.
    checksum = F.xxhash64(*record, *[F.isnull(c) for c in record])
    left = a.select(*RECORD_ID, checksum.alias("ra"))
    right = b.select(*RECORD_ID, checksum.alias("rb"))
    j = left.join(right, RECORD_ID, "full")
    kind = (F.when(F.col("rb").isNull(), F.lit("missing_in_b"))
            .when(F.col("ra").isNull(), F.lit("missing_in_a"))
            .when(F.col("ra") != F.col("rb"), F.lit("changed")))
    return j.select(*RECORD_ID, kind.alias("kind")).where(F.col("kind").isNotNull())


# Reference SQL (DuckDB dialect) over the landed tables as views.

_DISTINCT_LOG_SQL = """
WITH log AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log)
"""

LOG_COMPACT_SQL = _DISTINCT_LOG_SQL + """
SELECT topic, partition, "offset", ts, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn
  FROM log WHERE key IS NOT NULL)
WHERE rn = 1 AND NOT (value IS NULL AND ts < TIMESTAMPTZ '2024-03-13 00:00:00+00')"""

LOG_RETENTION_SQL = _DISTINCT_LOG_SQL + """
SELECT topic, partition, "offset" FROM (
  SELECT *, sum(coalesce(strlen(key), 0) + coalesce(strlen(value), 0))
              OVER (PARTITION BY topic, partition ORDER BY "offset" DESC) AS suffix
  FROM log)
WHERE ts >= TIMESTAMPTZ '2024-03-08 00:00:00+00' AND suffix <= 1000000"""

LOG_OFFSETS_SQL = _DISTINCT_LOG_SQL + """
SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       min("offset") FILTER (WHERE ts >= TIMESTAMPTZ '2024-03-08 00:00:00+00') AS offset_at
FROM log GROUP BY 1, 2"""

LOG_CONSUMER_LAG_SQL = _DISTINCT_LOG_SQL + """
, ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM log GROUP BY 1, 2),
latest AS (SELECT group_id, topic, partition, committed_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                               ORDER BY commit_ts DESC, committed_offset DESC) AS rn FROM consumer_commits)
  WHERE rn = 1),
reads AS (SELECT DISTINCT group_id, topic FROM consumer_commits)
SELECT r.group_id, r.topic, e.partition, e.end_offset,
       CASE WHEN l.committed_offset <> -1 THEN l.committed_offset END AS committed_offset,
       e.end_offset - CASE WHEN l.committed_offset <> -1 THEN l.committed_offset END AS lag
FROM reads r JOIN ends e ON e.topic = r.topic
LEFT JOIN latest l ON l.group_id = r.group_id AND l.topic = r.topic AND l.partition = e.partition"""

LOG_REPLAY_SQL = _DISTINCT_LOG_SQL + """
SELECT 'mirror.' || topic AS target_topic, partition AS src_partition, "offset" AS src_offset, ts, key, value
FROM log WHERE regexp_full_match(topic, 'user_.*|page_views|course_clicks')
  AND NOT regexp_full_match(topic, '.*_clicks')"""

LOG_GAP_AUDIT_SQL = _DISTINCT_LOG_SQL + """
SELECT topic, partition, prev_offset, "offset" AS next_offset, "offset" - prev_offset - 1 AS missing FROM (
  SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev_offset
  FROM (SELECT DISTINCT topic, partition, "offset" FROM log))
WHERE "offset" - prev_offset > 1"""

CONSUMER_BACKLOG_SQL = """
WITH log AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", ts, key, value FROM topic_log),
c AS (SELECT DISTINCT ON (group_id, topic, partition) * FROM consumer_commits
      ORDER BY group_id, topic, partition, commit_ts DESC, committed_offset DESC)
SELECT r.group_id, log.* FROM (SELECT DISTINCT group_id, topic FROM consumer_commits) r JOIN log USING (topic)
LEFT JOIN c ON c.group_id = r.group_id AND c.topic = log.topic AND c.partition = log.partition
WHERE log."offset" >= coalesce(c.committed_offset, -1)"""
