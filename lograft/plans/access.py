"""Web access-log jobs: clean raw lines, look up cities, top-N and traffic reports.

A raw line is ``time TAB url TAB traffic TAB ip``.  Cleaning keeps every valid
line (re-sent copies stay separate rows), types its fields, derives content
type and id from the site URL, and attaches the city of the address from an
inclusive IPv4 range table.  Invalid lines go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.functions.net import ipv4_to_long
from lograft.functions.text import split_fields, to_long_if_digits
from lograft.functions.times import LOOSE_DATETIME, datetime_from_parts, datetime_parts
from lograft.operators.ranges import range_lookup
from lograft.operators.stages import evaluate_once
from lograft.sources.tables import read_spread, read_table

SITE_PREFIX = "http://www.coursesite.example/"

LINE_COLUMNS = ("path", "line_no", "value")
CLEAN_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]


def parse_access_lines(lines: DataFrame, keep: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """Parse ``value`` of raw access lines; adds typed fields and ``reason`` (null when valid).

    ``keep`` names the input columns carried along (the line's identity and
    text for quarantine); jobs that need only the parsed fields pass ``()`` so
    the scan reads ``value`` alone.  The parse runs in stages (split the line
    once, then the URL and the time once) so every expensive expression is
    evaluated once per row.
    """
    keep = tuple(keep)
    lines = lines.select(*keep, *(() if "value" in keep else ("value",)))
    split = lines.select(*keep, *(() if "value" in keep else ("value",)), split_fields("value", "\t").alias("f"))
    fields = split.select(
        *keep, F.size("f").alias("n"), F.get("f", 0).alias("t_txt"),
        F.get("f", 1).alias("url"), F.get("f", 2).alias("traffic_txt"), F.get("f", 3).alias("ip"))
    pieces = fields.select(
        "*", F.col("t_txt").rlike(LOOSE_DATETIME).alias("t_ok"), datetime_parts(F.col("t_txt")).alias("t_parts"),
        F.col("url").startswith(SITE_PREFIX).alias("on_site"),
        split_fields(F.substr("url", F.lit(len(SITE_PREFIX) + 1)), "/").alias("segs"))
    typed = pieces.select(
        *keep, "n", "url", "ip",
        datetime_from_parts(F.col("t_ok"), F.col("t_parts")).alias("ts"),
        to_long_if_digits(F.col("traffic_txt")).alias("traffic"),
        (F.col("on_site") & (F.size("segs") >= 2)).alias("has_two"), "segs")
    typed = typed.select(
        "*", F.when(F.col("has_two"), to_long_if_digits(F.get("segs", 1)))
        .otherwise(F.lit(0).cast("bigint")).alias("cms_id"))
    reason = (F.when(F.col("n") < 4, F.lit("too_few_fields"))
              .when(F.col("ts").isNull(), F.lit("bad_time"))
              .when(F.col("traffic").isNull(), F.lit("bad_traffic"))
              .when(F.col("cms_id").isNull(), F.lit("bad_content_id")))
    return evaluate_once(typed.select(
        *keep, "url",
        F.when(F.col("has_two"), F.get("segs", 0)).otherwise(F.lit("")).alias("cms_type"),
        "cms_id", "traffic", "ip",
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("time"),
        F.date_format("ts", "yyyyMMdd").alias("day"),
        reason.alias("reason"),
    ))


def ip_range_table(ranges: DataFrame) -> DataFrame:
    """Range table with numeric bounds; rows whose bounds are not IPv4 are left out."""
    return ranges.select("range_id", "city",
                         ipv4_to_long("ip_from").alias("ip_lo"),
                         ipv4_to_long("ip_to").alias("ip_hi"))


def attach_city(rows: DataFrame, ranges: DataFrame, ip_col: str = "ip",
                keep: tuple[str, ...] = ("city",)) -> DataFrame:
    """Add the range columns ``keep`` for the IPv4 address in ``ip_col`` (null when none)."""
    with_num = rows.withColumn("ip_num", ipv4_to_long(ip_col))
    return range_lookup(with_num, "ip_num", ip_range_table(ranges), "ip_lo", "ip_hi",
                        list(keep))


def _parsed(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return lines if "reason" in lines.columns else parse_access_lines(lines, keep)


def clean_access_log(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Valid access lines, raw or parsed before, as typed visit rows with city and day."""
    parsed = _parsed(lines, keep=()).where(F.col("reason").isNull())
    return attach_city(parsed, ranges).select(*CLEAN_COLUMNS)


def rejected_access_lines(lines: DataFrame) -> DataFrame:
    """Invalid access lines, raw or parsed before, with their path, line number, text and reason."""
    return (_parsed(lines, keep=LINE_COLUMNS).where(F.col("reason").isNotNull())
            .select(*LINE_COLUMNS, "reason"))


def access_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean visit rows of the ``access_log`` table, cities from ``ip_ranges``."""
    return clean_access_log(read_spread(spark, data_dir, "access_log"),
                            read_table(spark, data_dir, "ip_ranges"))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of the ``access_log`` table."""
    return rejected_access_lines(read_spread(spark, data_dir, "access_log"))


def _videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log_clean(spark, data_dir).where(F.col("cms_type") == "video")


def video_visits(clean: DataFrame) -> DataFrame:
    """Visits per day and video, most visited first; every video, no limit."""
    return (clean.where(F.col("cms_type") == "video")
            .groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"))
            .orderBy(F.desc("times"), "day", "cms_id"))


def video_visits_by_city(clean: DataFrame, top: int = 3) -> DataFrame:
    """Top ``top`` videos by visits per day and city (a null city is its own group)."""
    counts = (clean.where(F.col("cms_type") == "video")
              .groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    w = Window.partitionBy("day", "city").orderBy(F.desc("times"), F.asc("cms_id"))
    return (counts.withColumn("times_rank", F.row_number().over(w))
            .where(F.col("times_rank") <= top))


def video_traffic(clean: DataFrame) -> DataFrame:
    """Total traffic per day and video, largest first; every video, no limit."""
    return (clean.where(F.col("cms_type") == "video")
            .groupBy("day", "cms_id").agg(F.sum("traffic").alias("traffics"))
            .orderBy(F.desc("traffics"), "day", "cms_id"))


def valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid access lines as typed visit rows, for reports that do not ask for the city."""
    return parse_access_lines(read_spread(spark, data_dir, "access_log"), ()).where(F.col("reason").isNull())


def top_content_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per day for every video, most visited first."""
    return video_visits(valid_visits(spark, data_dir))


def top_content_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three videos by visits for each day and city."""
    return video_visits_by_city(access_log_clean(spark, data_dir))


def top_content_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per day for every video, largest first."""
    return video_traffic(valid_visits(spark, data_dir))


def sessions(visits: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Visits of one address grouped while no pause between them is longer than ``idle_seconds``.

    Time is cut into slots of that length, whose visits always belong together. They are summed up before they are
    shuffled, so a busy address sends no more rows than it has slots, and slots are then joined in order of time.
    """
    slot = F.timestamp_seconds(F.floor(F.unix_timestamp("ts") / idle_seconds) * idle_seconds)
    # Grouping by a session window brings all slots of an address together, so joining them needs no second shuffle.
    # The window is so short that it never joins two slots by itself.
    slots = (visits.groupBy("ip", F.session_window(slot, "1 millisecond"))
             .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                  F.count(F.lit(1)).alias("visits"), F.sum("traffic").alias("traffic")))
    in_time = Window.partitionBy("ip").orderBy("session_start")
    pause = F.unix_timestamp("session_start") - F.unix_timestamp(F.lag("session_end").over(in_time))
    numbered = slots.withColumn("starts", (pause > idle_seconds).cast("int")).withColumn(
        "number", F.coalesce(F.sum("starts").over(in_time), F.lit(0)))
    return (numbered.groupBy("ip", "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("visits").alias("visits"), F.sum("traffic").alias("traffic"))
            .drop("number"))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's requests grouped into sessions: a pause of over 30 minutes starts a new one."""
    return sessions(valid_visits(spark, data_dir).select("ip", F.to_timestamp("time", "yyyy-MM-dd HH:mm:ss").alias("ts"), "traffic"))


def join_ip_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and range of every access line's fourth field read as IPv4."""
    lines = read_table(spark, data_dir, "access_log").select(
        "path", "line_no", F.get(F.split("value", "\t"), 3).alias("ip"))
    return (attach_city(lines, read_table(spark, data_dir, "ip_ranges"),
                        keep=("range_id", "city"))
            .select("path", "line_no", "ip", "ip_num", "range_id", "city"))


def daily_visitors(clean: DataFrame) -> DataFrame:
    """Per day: visits, exact distinct visitor IPs and traffic."""
    return clean.groupBy("day").agg(F.count(F.lit(1)).alias("visits"),
                                    F.count_distinct("ip").alias("visitors"),
                                    F.sum("traffic").alias("traffic"))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, distinct visitor addresses and traffic per day."""
    return daily_visitors(valid_visits(spark, data_dir))


def top_traffic_contents(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` contents with most traffic over all days, ranked 1..n."""
    totals = (clean.where(F.col("cms_type") != "")
              .groupBy("cms_type", "cms_id").agg(F.sum("traffic").alias("traffic")))
    order = [F.desc("traffic"), F.asc("cms_type"), F.asc("cms_id")]
    top = totals.orderBy(*order).limit(n)
    # At most n rows remain, so the unpartitioned numbering window is tiny.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "cms_type", "cms_id", "traffic")


def topk_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten contents with the most traffic over the whole log, ranked."""
    return top_traffic_contents(valid_visits(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# landed tables registered as views under their own names.

IPV4_NUMBER_SQL = """
CASE WHEN regexp_full_match({ip}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
      AND CAST(split_part({ip}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part({ip}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({ip}, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part({ip}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({ip}, '.', 2) AS BIGINT) * 65536
        + CAST(split_part({ip}, '.', 3) AS BIGINT) * 256 + CAST(split_part({ip}, '.', 4) AS BIGINT) END"""

CLEAN_ACCESS_LOG_SQL = f"""
WITH raw AS (
  SELECT path, line_no, value,
         CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
  FROM access_log
), parsed AS (
  SELECT path, line_no, f, f[2] AS url, f[4] AS ip,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS traffic,
         starts_with(f[2], '{SITE_PREFIX}') AS on_site,
         CASE WHEN substr(f[2], {len(SITE_PREFIX) + 1}) <> '' AND rtrim(substr(f[2], {len(SITE_PREFIX) + 1}), '/') = ''
              THEN []::VARCHAR[]
              ELSE string_split(rtrim(substr(f[2], {len(SITE_PREFIX) + 1}), '/'), '/') END AS segs
  FROM raw
), typed AS (
  SELECT *, coalesce(on_site AND len(segs) >= 2, false) AS has_two,
         CASE WHEN coalesce(on_site AND len(segs) >= 2, false)
              THEN CASE WHEN regexp_full_match(segs[2], '[0-9]+') THEN TRY_CAST(segs[2] AS BIGINT) END
              ELSE 0 END AS cms_id
  FROM parsed
), valid AS (
  SELECT url, CASE WHEN has_two THEN segs[1] ELSE '' END AS cms_type, cms_id, traffic, ip,
         strftime(ts, '%Y-%m-%d %H:%M:%S') AS time, strftime(ts, '%Y%m%d') AS day,
         {IPV4_NUMBER_SQL.format(ip='ip')} AS ip_num
  FROM typed
  WHERE len(f) >= 4 AND ts IS NOT NULL AND traffic IS NOT NULL AND cms_id IS NOT NULL
), ranges AS (
  SELECT city, {IPV4_NUMBER_SQL.format(ip='ip_from')} AS lo, {IPV4_NUMBER_SQL.format(ip='ip_to')} AS hi
  FROM ip_ranges
), clean AS (
  SELECT v.url, v.cms_type, v.cms_id, v.traffic, v.ip, r.city, v.time, v.day
  FROM valid v LEFT JOIN ranges r ON v.ip_num BETWEEN r.lo AND r.hi
)
"""

ACCESS_LOG_CLEAN_SQL = CLEAN_ACCESS_LOG_SQL + "SELECT * FROM clean"

ACCESS_LOG_REJECTS_SQL = CLEAN_ACCESS_LOG_SQL.split("), valid AS (")[0] + """)
SELECT t.path, t.line_no, a.value,
       CASE WHEN len(t.f) < 4 THEN 'too_few_fields' WHEN t.ts IS NULL THEN 'bad_time'
            WHEN t.traffic IS NULL THEN 'bad_traffic' ELSE 'bad_content_id' END AS reason
FROM typed t JOIN access_log a ON a.path = t.path AND a.line_no = t.line_no
WHERE len(t.f) < 4 OR t.ts IS NULL OR t.traffic IS NULL OR t.cms_id IS NULL"""

TOP_CONTENT_BY_VISITS_SQL = CLEAN_ACCESS_LOG_SQL + """
SELECT day, cms_id, count(*) AS times FROM clean WHERE cms_type = 'video'
GROUP BY day, cms_id ORDER BY times DESC, day, cms_id"""

TOP_CONTENT_BY_CITY_SQL = CLEAN_ACCESS_LOG_SQL + """
, counts AS (SELECT day, city, cms_id, count(*) AS times FROM clean WHERE cms_type = 'video'
             GROUP BY day, city, cms_id)
SELECT day, city, cms_id, times, CAST(times_rank AS INTEGER) AS times_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS times_rank
  FROM counts) WHERE times_rank <= 3"""

TOP_CONTENT_BY_TRAFFIC_SQL = CLEAN_ACCESS_LOG_SQL + """
SELECT day, cms_id, sum(traffic)::BIGINT AS traffics FROM clean WHERE cms_type = 'video'
GROUP BY day, cms_id ORDER BY traffics DESC, day, cms_id"""

AGG_COUNT_DISTINCT_SQL = CLEAN_ACCESS_LOG_SQL + """
SELECT day, count(*) AS visits, count(DISTINCT ip) AS visitors, sum(traffic)::BIGINT AS traffic
FROM clean GROUP BY day"""

TOPK_GLOBAL_SQL = CLEAN_ACCESS_LOG_SQL + """
SELECT CAST(row_number() OVER (ORDER BY traffic DESC, cms_type, cms_id) AS INTEGER) AS rank,
       cms_type, cms_id, traffic
FROM (SELECT cms_type, cms_id, sum(traffic)::BIGINT AS traffic FROM clean WHERE cms_type <> ''
      GROUP BY cms_type, cms_id)
ORDER BY traffic DESC, cms_type, cms_id LIMIT 10"""

JOIN_IP_REGION_SQL = f"""
WITH lines AS (
  SELECT path, line_no, string_split(value, chr(9))[4] AS ip FROM access_log
), nums AS (SELECT *, {IPV4_NUMBER_SQL.format(ip='ip')} AS ip_num FROM lines),
ranges AS (
  SELECT range_id, city, {IPV4_NUMBER_SQL.format(ip='ip_from')} AS lo,
         {IPV4_NUMBER_SQL.format(ip='ip_to')} AS hi FROM ip_ranges)
SELECT n.path, n.line_no, n.ip, n.ip_num, r.range_id, r.city
FROM nums n LEFT JOIN ranges r ON n.ip_num BETWEEN r.lo AND r.hi"""

VISIT_SESSIONS_SQL = CLEAN_ACCESS_LOG_SQL + """
, v AS (SELECT ip, strptime(time, '%Y-%m-%d %H:%M:%S') AS ts, traffic FROM clean),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, TRUE) AS fresh FROM v WINDOW w AS (PARTITION BY ip ORDER BY ts)),
s AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY ip ORDER BY ts) AS n FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits, sum(traffic)::BIGINT AS traffic
FROM s GROUP BY ip, n"""
