"""Page-view and user-click stream jobs: event time, windows, as-of region
enrichment, window joins and running totals.

Page views are ``page_views`` records keyed by user with JSON values
``{"user", "page", "timestamp" (epoch ms)}``; user clicks are ``user_clicks``
records keyed by user with a click count as text.  Regions come from the
``user_profiles`` changelog as of each record's arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions import json as J
from lograft.functions.text import to_long_strict
from lograft.functions.times import epoch_millis_to_ts, usable_millis
from lograft.operators.scan import running
from lograft.operators.stages import evaluate_once
from lograft.operators.temporal import arrival_left_join, as_of_lookup, eager_outer_join, interval_join
from lograft.plans.profiles import profile_changes
from lograft.sources.records import topic_records

ORDER = ["ts", "partition", "offset"]
HOUR = 3600


def _hour_bucket(col: str = "ts") -> F.Column:
    s = F.unix_seconds(col)
    return s - F.pmod(s, F.lit(HOUR))


def event_times(records: DataFrame) -> DataFrame:
    """Page-view records with event time from the JSON payload, plus ``reason`` for rejects.

    A record is rejected when its value is null or not JSON, or its timestamp
    is missing, not an integer, negative, or beyond what a timestamp can hold.
    """
    parsed = records.select("partition", "offset", "key", "ts", "value", J.parse("value").alias("v"))
    v = F.col("v")
    typed = parsed.select("*", J.json_type(v, "$.timestamp").alias("t_type"),
                          J.get(v, "$.timestamp", "bigint").alias("ms"))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(v.isNull(), F.lit("not_json"))
              .when(F.col("t_type").isNull(), F.lit("missing_timestamp"))
              .when(~F.col("t_type").isin(J.INTEGER_TYPES), F.lit("timestamp_not_integer"))
              .when(F.col("ms") < 0, F.lit("negative_timestamp"))
              .when(usable_millis("ms").isNull(), F.lit("timestamp_out_of_range")))
    return evaluate_once(typed.select("partition", "offset", F.col("key").alias("user"),
                                      epoch_millis_to_ts("ms").alias("event_time"), "ts", "value",
                                      reason.alias("reason")))


def stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted page views with their payload event time."""
    rows = event_times(topic_records(spark, data_dir, "page_views"))
    return rows.where(F.col("reason").isNull()).select("partition", "offset", "user", "event_time", "ts")


def page_view_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views without a usable event time, with the reason, for the quarantine output."""
    rows = event_times(topic_records(spark, data_dir, "page_views"))
    return rows.where(F.col("reason").isNotNull()).select("partition", "offset", "user", "value", "ts", "reason")


def page_views(records: DataFrame) -> DataFrame:
    """Keyed page views with page and event time; records without a usable timestamp are dropped."""
    parsed = (records.where(F.col("key").isNotNull())
              .select("topic", "partition", "offset", "ts", "key", J.parse("value").alias("v")))
    v = F.col("v")
    ms = F.when(J.is_number(v, "$.timestamp"), J.get(v, "$.timestamp", "bigint"))
    views = evaluate_once(parsed.select("topic", "partition", "offset", "ts", F.col("key").alias("user"),
                                        J.get(v, "$.page", "string").alias("page"), usable_millis(ms).alias("event_ms")))
    return views.where(F.col("event_ms").isNotNull()).withColumn("event_time", F.timestamp_millis("event_ms"))


def user_clicks(records: DataFrame) -> DataFrame:
    """Keyed click records whose value is an integer."""
    return (records.where(F.col("key").isNotNull())
            .select("topic", "partition", "offset", "ts", F.col("key").alias("user"),
                    to_long_strict("value").alias("clicks"))
            .where(F.col("clicks").isNotNull()))


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(topic_records(spark, data_dir, "page_views"))


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_clicks(topic_records(spark, data_dir, "user_clicks"))


def views_per_minute(views: DataFrame) -> DataFrame:
    """Views per user in one-minute tumbling windows of event time."""
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(60_000))
    return (views.groupBy("user", start.alias("s")).agg(F.count(F.lit(1)).alias("views"))
            .select("user", F.timestamp_millis("s").alias("window_start"),
                    F.timestamp_millis(F.col("s") + 60_000).alias("window_end"), "views"))


def window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per user in one-minute tumbling windows of event time."""
    return views_per_minute(_views(spark, data_dir))


def views_since(views: DataFrame, start: dt.datetime) -> DataFrame:
    """Views per page in one endless window opened at ``start``."""
    return (views.where(F.col("event_time") >= F.lit(start))
            .groupBy("page").agg(F.count(F.lit(1)).alias("views")))


def window_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per page since a fixed start time."""
    return views_since(_views(spark, data_dir), dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc))


def fetch_windows(windows: DataFrame, user: str, first_start: dt.datetime, last_start: dt.datetime) -> DataFrame:
    """One user's stored window counts whose start lies in [first_start, last_start]."""
    return windows.where((F.col("user") == user)
                         & F.col("window_start").between(F.lit(first_start), F.lit(last_start)))


def state_window_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user's one-minute view counts for windows starting in a time range."""
    utc = dt.timezone.utc
    return fetch_windows(window_tumbling(spark, data_dir), "u99900001",
                         dt.datetime(2024, 3, 2, tzinfo=utc), dt.datetime(2024, 3, 2, 23, 59, tzinfo=utc))


def _with_region(events: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return as_of_lookup(events, profile_changes(spark, data_dir), "user", "ts", ["partition", "offset"],
                        ["region"], "deleted", prefix="")


def join_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view with its user's region as of the view's arrival (null when none or deleted)."""
    enriched = _with_region(_views(spark, data_dir), spark, data_dir)
    return enriched.select("partition", "offset", "user", "page", "region")


def clicks_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click total per region, each click counted in its user's region at arrival."""
    enriched = _with_region(_clicks(spark, data_dir), spark, data_dir)
    rows = (enriched.withColumn("region", F.coalesce("region", F.lit("UNKNOWN")))
            .withColumn("__bucket", _hour_bucket()))
    out = running(rows, ["region"], ORDER, "__bucket", {"running_total": ("clicks", "sum")})
    return out.select("partition", "offset", "user", "region", "clicks",
                      F.col("running_total").cast("bigint").alias("running_total"))


def pageviews_by_region(spark: SparkSession, data_dir: str, size_s: int = 7 * 24 * 3600,
                        step_s: int = 1) -> DataFrame:
    """Views per region over ``size_s`` windows advancing by ``step_s``, as change points.

    A view at time t lies in every window whose start s (a non-negative
    multiple of the step) satisfies t - size < s <= t.  Rather than emitting
    each of those windows, the view adds +1 at the first such start and -1
    after the last; a running sum per region over these points gives the
    count.  Each output row says: windows starting at ``window_start``, up to
    the region's next listed start, hold ``views`` views.
    """
    enriched = _with_region(_views(spark, data_dir), spark, data_dir)
    enriched = enriched.withColumn("region", F.coalesce("region", F.lit("UNKNOWN")))
    size_ms, step_ms = size_s * 1000, step_s * 1000
    last = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(step_ms))
    first = F.col("event_ms") - F.lit(size_ms)
    first = first - F.pmod(first, F.lit(step_ms)) + F.lit(step_ms)
    first = F.greatest(first, F.lit(0))
    points = enriched.select("region", F.explode(F.array(
        F.struct(first.alias("s"), F.lit(1).alias("d")),
        F.struct((last + F.lit(step_ms)).alias("s"), F.lit(-1).alias("d")))).alias("p"))
    deltas = (points.groupBy("region", F.col("p.s").alias("s")).agg(F.sum("p.d").alias("d"))
              .where(F.col("d") != 0))
    deltas = deltas.withColumn("__bucket", F.col("s") - F.pmod(F.col("s"), F.lit(86_400_000)))
    counts = running(deltas, ["region"], ["s"], "__bucket", {"views": ("d", "sum")})
    return counts.select("region", F.timestamp_millis("s").alias("window_start"),
                         F.col("views").cast("bigint").alias("views"))


def _join_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    v = _views(spark, data_dir).select(
        "user", F.col("partition").alias("pv_partition"), F.col("offset").alias("pv_offset"), "page",
        "event_ms", F.struct("ts", "topic", "partition", "offset").alias("pv_arrival"))
    c = _clicks(spark, data_dir).select(
        "user", F.col("partition").alias("click_partition"), F.col("offset").alias("click_offset"), "clicks",
        F.unix_millis("ts").alias("click_ms"), F.struct("ts", "topic", "partition", "offset").alias("click_arrival"))
    return v, c


JOIN_COLUMNS = ["pv_partition", "pv_offset", "click_partition", "click_offset", "user", "page", "clicks"]


def join_window_inner(spark: SparkSession, data_dir: str, within_ms: int = 10_000) -> DataFrame:
    """Page views and clicks of the same user within ``within_ms`` of each other (inclusive)."""
    v, c = _join_sides(spark, data_dir)
    return interval_join(v, c, "user", "event_ms", "click_ms", within_ms, within_ms).select(*JOIN_COLUMNS)


def join_window_left(spark: SparkSession, data_dir: str, within_ms: int = 10_000) -> DataFrame:
    """Each view with the earlier-arrived clicks of its user within the window, or padded."""
    v, c = _join_sides(spark, data_dir)
    return arrival_left_join(v, c, "user", "event_ms", "click_ms", within_ms, within_ms,
                             "pv_arrival", "click_arrival", ["pv_partition", "pv_offset"]).select(*JOIN_COLUMNS)


def join_window_outer(spark: SparkSession, data_dir: str, within_ms: int = 10_000) -> DataFrame:
    """Eager outer window join: pairs, plus rows padded when nothing matched at their arrival."""
    v, c = _join_sides(spark, data_dir)
    return eager_outer_join(v, c, "user", "event_ms", "click_ms", within_ms, within_ms,
                            "pv_arrival", "click_arrival", ["pv_partition", "pv_offset"],
                            ["click_partition", "click_offset"]).select(*JOIN_COLUMNS)


def running_clicks(clicks: DataFrame) -> DataFrame:
    """Running sum and running maximum of clicks per user, one row per record."""
    rows = clicks.withColumn("__bucket", _hour_bucket())
    out = running(rows, ["user"], ORDER, "__bucket",
                  {"running_sum": ("clicks", "sum"), "running_max": ("clicks", "max")})
    return out.select("partition", "offset", "user", "clicks", F.col("running_sum").cast("bigint").alias("running_sum"),
                      "running_max")


def window_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum and maximum of click counts per user, one row per record."""
    return running_clicks(_clicks(spark, data_dir))


def retention(views: DataFrame) -> DataFrame:
    """Users who view a page again, by the day of their first view and the days since then."""
    days = views.select("user", F.to_date("event_time").alias("day")).distinct()
    first = days.groupBy("user").agg(F.min("day").alias("cohort"))
    back = days.join(first, "user").groupBy("cohort", F.date_diff("day", "cohort").alias("day_number")).agg(
        F.count(F.lit(1)).alias("users"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))  # one row per day
    return back.join(sizes, "cohort").withColumn("share", F.col("users") / F.col("cohort_users"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back to the site, by the day of their first page view."""
    return retention(_views(spark, data_dir))


# Reference SQL (DuckDB dialect) over the landed tables as views.

_VIEWS_SQL = """
WITH pv AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, key AS "user",
         json_extract_string(value, '$.page') AS page,
         CAST(json_extract(value, '$.timestamp') AS BIGINT) AS event_ms
  FROM topic_log WHERE topic = 'page_views' AND key IS NOT NULL AND value IS NOT NULL AND json_valid(value)
    AND json_type(value, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), uc AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, key AS "user", CAST(value AS BIGINT) AS clicks
  FROM topic_log WHERE topic = 'user_clicks' AND key IS NOT NULL AND regexp_full_match(value, '-?[0-9]+')
), prof AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, key AS "user",
         CASE WHEN value IS NOT NULL THEN json_extract_string(value, '$.region') END AS region, value IS NULL AS deleted
  FROM topic_log WHERE topic = 'user_profiles' AND key IS NOT NULL
)
"""

STREAM_EVENT_TIME_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") * FROM topic_log WHERE topic = 'page_views')
SELECT partition, "offset", key AS "user", make_timestamp(CAST(json_extract(value, '$.timestamp') AS BIGINT) * 1000)
       AS event_time, ts
FROM r WHERE value IS NOT NULL AND json_valid(value) AND json_type(value, '$.timestamp') IN ('UBIGINT', 'BIGINT')
  AND CAST(json_extract(value, '$.timestamp') AS BIGINT) >= 0"""

WINDOW_TUMBLING_SQL = _VIEWS_SQL + """
SELECT "user", make_timestamp((event_ms - event_ms % 60000) * 1000) AS window_start,
       make_timestamp((event_ms - event_ms % 60000 + 60000) * 1000) AS window_end, count(*) AS views
FROM pv GROUP BY 1, 2, 3"""

WINDOW_LANDMARK_SQL = _VIEWS_SQL + """
SELECT page, count(*) AS views FROM pv WHERE event_ms >= 1709856000000 GROUP BY 1"""

STATE_WINDOW_FETCH_SQL = WINDOW_TUMBLING_SQL.replace("FROM pv GROUP BY 1, 2, 3", """FROM pv
WHERE "user" = 'u99900001' GROUP BY 1, 2, 3
HAVING window_start BETWEEN TIMESTAMP '2024-03-02 00:00:00' AND TIMESTAMP '2024-03-02 23:59:00'""")

_AS_OF_SQL = """
, region_as_of AS (
  SELECT e.partition, e."offset", (SELECT p.region FROM prof p WHERE p."user" = e."user" AND p.ts <= e.ts
                                   ORDER BY p.ts DESC, p.partition DESC, p."offset" DESC LIMIT 1) AS region,
         (SELECT p.deleted FROM prof p WHERE p."user" = e."user" AND p.ts <= e.ts
          ORDER BY p.ts DESC, p.partition DESC, p."offset" DESC LIMIT 1) AS deleted
  FROM {src} e)
"""

JOIN_STREAM_TABLE_SQL = _VIEWS_SQL + _AS_OF_SQL.format(src="pv") + """
SELECT pv.partition, pv."offset", pv."user", pv.page, CASE WHEN NOT a.deleted THEN a.region END AS region
FROM pv JOIN region_as_of a ON a.partition = pv.partition AND a."offset" = pv."offset\""""

CLICKS_BY_REGION_SQL = _VIEWS_SQL + _AS_OF_SQL.format(src="uc") + """
, r AS (SELECT uc.*, coalesce(CASE WHEN NOT a.deleted THEN a.region END, 'UNKNOWN') AS region
        FROM uc JOIN region_as_of a ON a.partition = uc.partition AND a."offset" = uc."offset")
SELECT partition, "offset", "user", region, clicks,
       sum(clicks) OVER (PARTITION BY region ORDER BY ts, partition, "offset")::BIGINT AS running_total
FROM r"""

JOIN_WINDOW_INNER_SQL = _VIEWS_SQL + """
SELECT pv.partition AS pv_partition, pv."offset" AS pv_offset, uc.partition AS click_partition,
       uc."offset" AS click_offset, pv."user", pv.page, uc.clicks
FROM pv JOIN uc ON uc."user" = pv."user"
 AND epoch_ms(uc.ts) BETWEEN pv.event_ms - 10000 AND pv.event_ms + 10000"""

JOIN_WINDOW_LEFT_SQL = _VIEWS_SQL + """
SELECT pv.partition AS pv_partition, pv."offset" AS pv_offset, uc.partition AS click_partition,
       uc."offset" AS click_offset, pv."user", pv.page, uc.clicks
FROM pv LEFT JOIN uc ON uc."user" = pv."user"
 AND epoch_ms(uc.ts) BETWEEN pv.event_ms - 10000 AND pv.event_ms + 10000
 AND (uc.ts, 'user_clicks', uc.partition, uc."offset") < (pv.ts, 'page_views', pv.partition, pv."offset")"""

WINDOW_RUNNING_REDUCE_SQL = _VIEWS_SQL + """
SELECT partition, "offset", "user", clicks,
       sum(clicks) OVER (PARTITION BY "user" ORDER BY ts, partition, "offset")::BIGINT AS running_sum,
       max(clicks) OVER (PARTITION BY "user" ORDER BY ts, partition, "offset") AS running_max
FROM uc"""

JOIN_WINDOW_OUTER_SQL = _VIEWS_SQL + """
, pairs AS (
  SELECT pv.partition AS pv_partition, pv."offset" AS pv_offset, uc.partition AS click_partition,
         uc."offset" AS click_offset, pv."user", pv.page, uc.clicks,
         (uc.ts, 'user_clicks', uc.partition, uc."offset") < (pv.ts, 'page_views', pv.partition, pv."offset")
           AS click_first
  FROM pv JOIN uc ON uc."user" = pv."user" AND epoch_ms(uc.ts) BETWEEN pv.event_ms - 10000 AND pv.event_ms + 10000)
SELECT pv_partition, pv_offset, click_partition, click_offset, "user", page, clicks FROM pairs
UNION ALL
SELECT partition, "offset", NULL, NULL, "user", page, NULL FROM pv
WHERE NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.pv_partition = pv.partition AND pairs.pv_offset = pv."offset"
                  AND pairs.click_first)
UNION ALL
SELECT NULL, NULL, partition, "offset", "user", NULL, clicks FROM uc
WHERE NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.click_partition = uc.partition AND pairs.click_offset = uc."offset"
                  AND NOT pairs.click_first)"""

REGION_CLICK_TOTALS_SQL = f"""
SELECT region, count(*) AS records, sum(clicks)::BIGINT AS total_clicks, max(clicks) AS largest
FROM ({CLICKS_BY_REGION_SQL}) GROUP BY region"""

USER_RETENTION_SQL = """
WITH v AS (
  SELECT key, CASE WHEN json_valid(value) THEN value END AS v FROM topic_log
  WHERE topic = 'page_views' AND key IS NOT NULL),
d AS (SELECT DISTINCT key, CAST(epoch_ms(CAST(json_extract(v, '$.timestamp') AS BIGINT)) AS DATE) AS day
      FROM v WHERE json_type(v, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
f AS (SELECT *, min(day) OVER (PARTITION BY key) AS cohort FROM d),
n AS (SELECT cohort, CAST(day - cohort AS INTEGER) AS day_number, count(*) AS users FROM f GROUP BY ALL)
SELECT cohort, day_number, users, first_value(users) OVER w AS cohort_users, users / first_value(users) OVER w AS share
FROM n WINDOW w AS (PARTITION BY cohort ORDER BY day_number)"""
