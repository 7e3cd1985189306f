"""Course-click stream jobs: clean click lines, daily and referrer counters, reports.

A click record's value is ``ip TAB time TAB "GET <path> HTTP/1.1" TAB status TAB referrer``.
The same column expressions clean a batch of archived records and a live
stream, so both produce identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import split_fields
from lograft.functions.times import STRICT_DATETIME, datetime_from_parts, datetime_parts
from lograft.operators.stages import evaluate_once
from lograft.sources.records import topic_records
from lograft.sources.tables import read_table

CLICK_TOPIC = "course_clicks"
CLEAN_COLUMNS = ["partition", "offset", "ip", "time", "course_id", "status_code", "refer"]


def parse_click_records(records: DataFrame) -> DataFrame:
    """Typed click fields plus ``reason``: null for a kept click, else why it is left out.

    Reasons ``field_count`` and ``not_a_course`` mark lines that are dropped;
    ``bad_course_id``, ``bad_time`` and ``bad_status`` mark rejected lines.
    Works on batch and streaming DataFrames alike.  The line is split once and
    each field parsed once (see :func:`lograft.operators.stages.evaluate_once`).
    """
    split = records.select("partition", "offset", "ts", "value", split_fields("value", "\t").alias("f"))
    fields = split.select("partition", "offset", "ts", "value", F.size("f").alias("n"),
                          F.get("f", 0).alias("ip"), F.get("f", 1).alias("t_txt"),
                          F.get(F.split(F.get("f", 2), " "), 1).alias("path"),
                          F.get("f", 3).alias("status_txt"), F.get("f", 4).alias("refer"))
    parts = fields.select("*", F.get(F.split("path", "/"), 2).alias("part"),
                          F.col("t_txt").rlike(STRICT_DATETIME).alias("t_ok"),
                          datetime_parts(F.col("t_txt")).alias("t_parts"))
    last_dot = F.length("part") - F.locate(".", F.reverse("part")) + 1
    id_text = F.when(F.locate(".", F.reverse("part")) > 0, F.substr("part", F.lit(1), last_dot - 1))
    course_id = F.when(id_text.rlike("^[+-]?[0-9]+$"), id_text.try_cast("int"))
    typed = parts.select(
        "partition", "offset", "ts", "value", "n", "ip", "refer",
        F.when(F.col("path").startswith("/class"), course_id).otherwise(F.lit(0)).alias("course_id"),
        datetime_from_parts(F.col("t_ok"), F.col("t_parts")).alias("t"),
        F.when(F.col("status_txt").rlike("^[+-]?[0-9]+$"), F.col("status_txt").try_cast("int")).alias("status_code"))
    reason = (F.when(F.col("value").isNull() | (F.col("n") != 5), F.lit("field_count"))
              .when(F.col("course_id").isNull(), F.lit("bad_course_id"))
              .when(F.col("course_id") == 0, F.lit("not_a_course"))
              .when(F.col("t").isNull(), F.lit("bad_time"))
              .when(F.col("status_code").isNull(), F.lit("bad_status")))
    return evaluate_once(typed.select(
        "partition", "offset", "ts", "value", "ip",
        F.date_format("t", "yyyyMMddHHmmss").alias("time"),
        "course_id", "status_code", "refer", reason.alias("reason")))


def clean_clicks(records: DataFrame) -> DataFrame:
    """Kept course-page clicks."""
    return parse_click_records(records).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_clicks(records: DataFrame) -> DataFrame:
    """Click lines rejected for a bad course id, time or status, with the reason."""
    return (parse_click_records(records)
            .where(F.col("reason").isin("bad_course_id", "bad_time", "bad_status"))
            .select("partition", "offset", "value", "reason"))


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected click lines of the click topic with the reason."""
    return rejected_clicks(click_records(spark, data_dir))


def click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_records(spark, data_dir, CLICK_TOPIC, columns=["ts", "value"])


def click_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course-page clicks parsed from the click topic, one row per kept record."""
    return clean_clicks(click_records(spark, data_dir))


def daily_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per day (from the click's own time) and course."""
    return (clicks.select(F.substr("time", F.lit(1), F.lit(8)).alias("day"), "course_id")
            .groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("clicks")))


def clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day and course."""
    return daily_course_clicks(click_log_clean(spark, data_dir))


def referrer_host(refer: str = "refer") -> F.Column:
    """Host of a referrer URL, or '' when the referrer has nothing after the host."""
    parts = split_fields(F.replace(F.col(refer), F.lit("//"), F.lit("/")), "/")
    return F.when(F.size(parts) > 2, F.get(parts, 1)).otherwise(F.lit(""))


def referrer_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per day, referring host and course; clicks without a host count nowhere."""
    return (clicks.select(F.substr("time", F.lit(1), F.lit(8)).alias("day"),
                          referrer_host("refer").alias("host"), "course_id")
            .where(F.col("host") != "")
            .groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("clicks")))


def clicks_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, referring host and course."""
    return referrer_course_clicks(click_log_clean(spark, data_dir))


def counters_with_prefix(counters: DataFrame, prefix: str) -> DataFrame:
    """Referrer counters whose text key ``day_host_course`` starts with ``prefix``."""
    return counters.where(F.concat_ws("_", "day", "host", "course_id").startswith(prefix))


def referrer_summary(counters: DataFrame, courses: DataFrame) -> DataFrame:
    """Clicks per referring host with its most clicked course (ties to the smaller id)."""
    per_course = counters.groupBy("host", "course_id").agg(F.sum("clicks").alias("clicks"))
    top = F.max_by("course_id", F.struct("clicks", -F.col("course_id")))
    hosts = per_course.groupBy("host").agg(F.sum("clicks").alias("clicks"), top.cast("int").alias("top_course_id"))
    names = courses.select(F.col("course_id").alias("top_course_id"), F.col("course_name").alias("top_course_name"))
    return hosts.join(names, "top_course_id", "left").select("host", "clicks", "top_course_id", "top_course_name")


def referrer_report(spark: SparkSession, data_dir: str, prefix: str = "202403") -> DataFrame:
    """One month's referring hosts with their clicks and most clicked course, read by key prefix."""
    counters = counters_with_prefix(clicks_by_referrer(spark, data_dir), prefix)
    return referrer_summary(counters, read_table(spark, data_dir, "courses"))


def day_report(daily: DataFrame, courses: DataFrame, day: str) -> DataFrame:
    """One day's counters with course names (null for unknown courses)."""
    names = courses.select(F.col("course_id").alias("cid"), "course_name")
    rows = daily.where(F.col("day") == day)
    return (rows.join(names, rows["course_id"] == names["cid"], "left")
            .select("course_id", "course_name", "clicks"))


def clicks_report(spark: SparkSession, data_dir: str, day: str = "20240305") -> DataFrame:
    """One day's click counters with course names."""
    return day_report(clicks_daily(spark, data_dir), read_table(spark, data_dir, "courses"), day)


def drop_blocked(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Clicks whose ip equals no blocked address exactly."""
    blocked = blocklist.select("ip").where(F.col("ip").isNotNull())
    return clicks.join(blocked, "ip", "left_anti").select(*CLEAN_COLUMNS)


def join_anti_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks minus those from blocked addresses."""
    return drop_blocked(click_log_clean(spark, data_dir), read_table(spark, data_dir, "blocklist"))


def status_branch(status: str = "status_code") -> F.Column:
    """'ok' for 200-399, 'not_found' for 404, 'error' for 500-599; null otherwise."""
    s = F.col(status)
    return (F.when(s.between(200, 399), F.lit("ok"))
            .when(s == 404, F.lit("not_found"))
            .when(s.between(500, 599), F.lit("error")))


def branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks labelled ok, not_found or error by status code."""
    return (click_log_clean(spark, data_dir).select("partition", "offset", status_branch().alias("branch"))
            .where(F.col("branch").isNotNull()))


def write_branches(clicks: DataFrame, out_dir: str) -> None:
    """Write each branch's clicks to its own folder ``branch=<name>``."""
    (clicks.withColumn("branch", status_branch()).where(F.col("branch").isNotNull())
     .write.mode("errorifexists").partitionBy("branch").parquet(out_dir))


def counters_for_all(daily: DataFrame, courses: DataFrame, first_day: dt.date,
                     last_day: dt.date) -> DataFrame:
    """Counters for every known course and day in the range, 0 where none was stored."""
    grid = courses.select(
        F.col("course_id"),
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("d"))
    grid = grid.select(F.date_format("d", "yyyyMMdd").alias("day"), "course_id")
    stored = daily.select("day", F.col("course_id").cast("bigint").alias("course_id"), "clicks")
    return (grid.join(stored, ["day", "course_id"], "left")
            .select("day", "course_id", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks")))


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counters for every known course and day of the period, zero where none."""
    return counters_for_all(clicks_daily(spark, data_dir), read_table(spark, data_dir, "courses"),
                            dt.date(2024, 3, 1), dt.date(2024, 3, 14))


def click_messages(clicks: DataFrame) -> DataFrame:
    """One outgoing record per click: key the course id, value the click as compact JSON."""
    value = F.to_json(F.struct("ip", "time", "course_id", "status_code", "refer"))
    return clicks.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                         F.col("course_id").cast("string").alias("key"), value.alias("value"))


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks as outgoing records keyed by course with compact JSON values."""
    return click_messages(click_log_clean(spark, data_dir))


def next_offsets(spark: SparkSession, log_dir: str, topic: str) -> dict[int, int]:
    """The first free offset of each partition of ``topic`` in an offline record log; none for a log yet to be written."""
    try:
        stored = spark.read.parquet(log_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    last = stored.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset").alias("last"))
    return {row.partition: row["last"] + 1 for row in last.collect()}


def write_topic(messages: DataFrame, out_dir: str, topic: str, partitions: int = 8) -> None:
    """Append messages to an offline record log ``(topic, partition, offset, ts, key, value)``.

    The partition is a hash of the key.  Offsets go on from the highest stored
    one (gaps allowed); only one writer may append to a topic at a time.
    """
    free = next_offsets(messages.sparkSession, out_dir, topic)
    starts = F.array(*[F.lit(free.get(p, 0)).cast("bigint") for p in range(partitions)])
    keyed = messages.withColumn("partition", F.pmod(F.hash("key"), F.lit(partitions)).cast("int"))
    # A busy partition is written by many tasks.  Rows are ordered inside each
    # task before numbering, so a retried task assigns the same offsets.
    (keyed.repartition("partition", F.expr("src_offset div 100000"))
     .sortWithinPartitions("partition", "src_partition", "src_offset")
     .select(F.lit(topic).alias("topic"), "partition",
             (F.get(starts, F.col("partition")) + F.monotonically_increasing_id()).alias("offset"),
             F.current_timestamp().alias("ts"), "key", "value", "src_partition", "src_offset")
     .write.mode("append").partitionBy("topic").parquet(out_dir))


# Reference SQL (DuckDB dialect) over the landed tables as views.

CLEAN_CLICKS_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value
  FROM topic_log WHERE topic = 'course_clicks'
), f AS (
  SELECT partition, "offset",
         CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM rec
), p AS (
  SELECT *, string_split(f[3], ' ')[2] AS path FROM f WHERE len(f) = 5
), q AS (
  SELECT *, string_split(path, '/')[3] AS part FROM p
), r AS (
  SELECT partition, "offset", f,
         CASE WHEN starts_with(path, '/class') THEN
           CASE WHEN strpos(part, '.') > 0
                 AND regexp_full_match(left(part, length(part) - strpos(reverse(part), '.')), '[+-]?[0-9]+')
                THEN TRY_CAST(left(part, length(part) - strpos(reverse(part), '.')) AS INTEGER) END
         ELSE 0 END AS course_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS t,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS status_code
  FROM q
), clean AS (
  SELECT partition, "offset", f[1] AS ip, strftime(t, '%Y%m%d%H%M%S') AS time, course_id, status_code,
         f[5] AS refer
  FROM r WHERE course_id IS NOT NULL AND course_id <> 0 AND t IS NOT NULL AND status_code IS NOT NULL
)
"""

CLICK_LOG_CLEAN_SQL = CLEAN_CLICKS_SQL + "SELECT * FROM clean"

CLICKS_DAILY_SQL = CLEAN_CLICKS_SQL + """
SELECT left(time, 8) AS day, course_id, count(*) AS clicks FROM clean GROUP BY 1, 2"""

CLICKS_BY_REFERRER_SQL = CLEAN_CLICKS_SQL + """
, h AS (
  SELECT left(time, 8) AS day, replace(refer, '//', '/') AS r, course_id FROM clean
), parts AS (
  SELECT day, course_id,
         CASE WHEN r <> '' AND rtrim(r, '/') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(r, '/'), '/') END AS p FROM h
)
SELECT day, CASE WHEN len(p) > 2 THEN p[2] ELSE '' END AS host, course_id, count(*) AS clicks
FROM parts WHERE (CASE WHEN len(p) > 2 THEN p[2] ELSE '' END) <> '' GROUP BY 1, 2, 3"""

CLICKS_REPORT_SQL = CLEAN_CLICKS_SQL + """
, d AS (SELECT course_id, count(*) AS clicks FROM clean WHERE left(time, 8) = '20240305' GROUP BY 1)
SELECT d.course_id, c.course_name, d.clicks FROM d LEFT JOIN courses c ON c.course_id = d.course_id"""

JOIN_ANTI_BLACKLIST_SQL = CLEAN_CLICKS_SQL + """
SELECT * FROM clean WHERE ip NOT IN (SELECT ip FROM blocklist WHERE ip IS NOT NULL)"""

BRANCH_SQL = CLEAN_CLICKS_SQL + """
SELECT partition, "offset", b AS branch FROM (
  SELECT partition, "offset", CASE WHEN status_code BETWEEN 200 AND 399 THEN 'ok'
         WHEN status_code = 404 THEN 'not_found' WHEN status_code BETWEEN 500 AND 599 THEN 'error' END AS b
  FROM clean) WHERE b IS NOT NULL"""

COUNTER_LOOKUP_SQL = CLEAN_CLICKS_SQL + """
, d AS (SELECT left(time, 8) AS day, course_id, count(*) AS clicks FROM clean GROUP BY 1, 2),
days AS (SELECT strftime(x, '%Y%m%d') AS day
         FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-14', INTERVAL 1 DAY) t(x))
SELECT days.day, c.course_id, coalesce(d.clicks, 0) AS clicks
FROM courses c CROSS JOIN days LEFT JOIN d ON d.day = days.day AND d.course_id = c.course_id"""

SINK_TOPIC_SQL = CLEAN_CLICKS_SQL + """
SELECT partition AS src_partition, "offset" AS src_offset, CAST(course_id AS VARCHAR) AS key,
       json_object('ip', ip, 'time', time, 'course_id', course_id, 'status_code', status_code,
                   'refer', refer)::VARCHAR AS value
FROM clean"""

CLICK_REJECTS_SQL = CLEAN_CLICKS_SQL + """
SELECT r.partition, r."offset", rec.value,
       CASE WHEN r.course_id IS NULL THEN 'bad_course_id' WHEN r.t IS NULL THEN 'bad_time' ELSE 'bad_status' END AS reason
FROM r JOIN rec ON rec.partition = r.partition AND rec."offset" = r."offset"
WHERE r.course_id IS NULL OR (r.course_id <> 0 AND (r.t IS NULL OR r.status_code IS NULL))"""

REFERRER_REPORT_SQL = f"""
WITH counters AS ({CLICKS_BY_REFERRER_SQL}),
c AS (SELECT host, course_id, sum(clicks)::BIGINT AS clicks FROM counters WHERE starts_with(day, '202403') GROUP BY ALL),
t AS (SELECT DISTINCT ON (host) host, course_id FROM c ORDER BY host, clicks DESC, course_id)
SELECT s.host, s.clicks, t.course_id AS top_course_id, n.course_name AS top_course_name
FROM (SELECT host, sum(clicks)::BIGINT AS clicks FROM c GROUP BY host) s JOIN t USING (host)
LEFT JOIN courses n ON n.course_id = t.course_id"""
