"""Jobs over landed raw text files (one row per line): video metadata, phone
traffic, ad clicks, file listings and packing, and broker state-change logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lograft.functions.text import split_fields
from lograft.sources.tables import read_table

_LANDING = "landing_files"


def _folder_lines(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_table(spark, data_dir, _LANDING).where(F.col("path").startswith(prefix))


def clean_video_lines(lines: DataFrame) -> DataFrame:
    """Video metadata lines with at least nine fields, re-joined in the clean layout.

    Spaces are removed from the category field (3); related ids (fields 9
    onward) are joined with '&' after a TAB.  Shorter lines are dropped.
    """
    f = split_fields("value", "\t")
    n = F.size(f)
    head = F.transform(F.slice(f, 1, 9),
                       lambda x, i: F.when(i == 3, F.replace(x, F.lit(" "), F.lit(""))).otherwise(x))
    related = F.array_join(F.slice(f, F.lit(10), F.greatest(n - 9, F.lit(1))), "&")
    value = F.when(n > 9, F.concat(F.array_join(head, "\t"), F.lit("\t"), related)).otherwise(
        F.array_join(head, "\t"))
    return lines.where(n >= 9).select("path", "line_no", value.alias("value"))


def video_metadata_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video metadata lines with enough fields, categories without spaces and related ids joined by '&'."""
    return clean_video_lines(_folder_lines(spark, data_dir, "video/"))


def clean_counters(lines: DataFrame) -> DataFrame:
    """Lines read, kept and dropped by the video clean, from one pass over the input."""
    kept = F.size(split_fields("value", "\t")) >= 9
    return (lines.agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(kept).alias("lines_kept"))
            .select("lines_read", "lines_kept", (F.col("lines_read") - F.col("lines_kept")).alias("lines_dropped")))


def observed_clean(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """The video clean with read/kept counters gathered while it runs (no extra pass).

    The counters are filled once an action (e.g. the write of the cleaned
    lines) has consumed the returned DataFrame: ``observation.get``.
    """
    obs = Observation("video_clean_counters")
    kept = F.size(split_fields("value", "\t")) >= 9
    marked = lines.observe(obs, F.count(F.lit(1)).alias("lines_read"), F.count_if(kept).alias("lines_kept"))
    return clean_video_lines(marked), obs


def etl_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, kept and dropped by the video metadata clean."""
    return clean_counters(_folder_lines(spark, data_dir, "video/"))


def video_categories(clean: DataFrame) -> DataFrame:
    """One row per video and category piece of the cleaned category field."""
    f = F.split("value", "\t")
    pieces = F.filter(F.split(F.get(f, 3), "&"), lambda x: x != F.lit(""))
    return clean.select("path", "line_no", F.get(f, 0).alias("video_id"),
                        F.explode(pieces).alias("category"))


def udtf_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per video and category piece of the cleaned category field."""
    return video_categories(video_metadata_clean(spark, data_dir))


def category_links(clean: DataFrame) -> DataFrame:
    """Categories ranked by how many related-video entries name one of their videos.

    Entries are counted per video id before they meet the categories, so a popular video costs one row.
    """
    members = video_categories(clean).select("video_id", "category").distinct()
    related = clean.select(F.explode(F.split(F.get(F.split("value", "\t"), 9), "&")).alias("video_id"))
    entries = related.where("video_id <> ''").groupBy("video_id").agg(F.count(F.lit(1)).alias("entries"))
    totals = (members.join(entries, "video_id", "left").groupBy("category")
              .agg(F.count(F.lit(1)).alias("videos"), F.coalesce(F.sum("entries"), F.lit(0)).alias("links")))
    # One row per category.
    return totals.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("links"), "category")))


def video_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video categories ranked by how often the related-video lists lead to them."""
    return category_links(video_metadata_clean(spark, data_dir))


def subscriber_traffic(lines: DataFrame) -> DataFrame:
    """Up, down and total bytes per phone; amounts are third and second from the end."""
    f = split_fields("value", "\t")
    up = F.try_element_at(f, F.lit(-3))
    down = F.try_element_at(f, F.lit(-2))
    ok = (F.size(f) >= 9) & up.rlike("^[0-9]+$") & down.rlike("^[0-9]+$")
    rows = lines.select(F.get(f, 1).alias("phone"), up.try_cast("bigint").alias("up"),
                        down.try_cast("bigint").alias("down"), ok.alias("ok"))
    rows = rows.where(F.col("ok") & F.col("up").isNotNull() & F.col("down").isNotNull())
    return (rows.groupBy("phone").agg(F.sum("up").alias("up_bytes"), F.sum("down").alias("down_bytes"))
            .withColumn("total_bytes", F.col("up_bytes") + F.col("down_bytes")))


def traffic_by_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload, download and total bytes per phone number."""
    return subscriber_traffic(_folder_lines(spark, data_dir, "flows/"))


def top_ads(lines: DataFrame, top: int = 3) -> DataFrame:
    """Top ``top`` ads by clicks per province from ``ts province city user ad`` lines."""
    f = split_fields("value", " ")
    counts = (lines.where(F.size(f) >= 5)
              .select(F.get(f, 1).alias("province"), F.get(f, 4).alias("ad"))
              .groupBy("province", "ad").agg(F.count(F.lit(1)).alias("clicks")))
    w = Window.partitionBy("province").orderBy(F.desc("clicks"), F.asc("ad"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three ads by clicks in each province."""
    return top_ads(_folder_lines(spark, data_dir, "ads/"))


def file_listing(lines: DataFrame) -> DataFrame:
    """One row per file: top folder, line count and byte length (newline per line)."""
    return (lines.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"))
            .select("path", F.substring_index("path", "/", 1).alias("folder"), "lines", "bytes"))


def scan_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with its folder, line count and byte length."""
    return file_listing(read_table(spark, data_dir, _LANDING))


def packed_files(lines: DataFrame) -> DataFrame:
    """One row per file with its whole content (lines in order, each newline-terminated)."""
    per_file = lines.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("ls"))
    content = F.array_join(F.transform("ls", lambda s: F.concat(s["value"], F.lit("\n"))), "")
    return per_file.select(F.substring_index("path", "/", 1).alias("folder"), "path",
                           content.alias("content")).withColumn("length", F.octet_length("content").cast("bigint"))


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file packed as one row of path and whole content, by folder."""
    return packed_files(read_table(spark, data_dir, _LANDING))


def write_containers(packed: DataFrame, out_dir: str) -> None:
    """Write a Parquet container of (path, content) per folder; a large one is written by several tasks, as several files."""
    (packed.repartition("folder", F.pmod(F.xxhash64("path"), F.lit(16))).write.mode("errorifexists").partitionBy("folder")
     .parquet(out_dir))


_STATE_LINE = r"^\[([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})\]"
_TAG = r"\[([A-Za-z0-9_.\-]+),([0-9]+)\]"


def state_change_timeline(lines: DataFrame, topic: str, start: dt.datetime, end: dt.datetime,
                          partitions: list[int] | None = None) -> DataFrame:
    """Timed, tagged state-change lines of ``topic`` between ``start`` and ``end`` (inclusive, UTC)."""
    parts = [F.regexp_extract("value", _STATE_LINE, i).try_cast("int") for i in range(1, 7)]
    millis = F.regexp_extract("value", _STATE_LINE, 7).try_cast("int")
    secs = (parts[5].cast("decimal(8,3)") + millis.cast("decimal(8,3)") / 1000).cast("decimal(8,3)")
    ts = F.try_make_timestamp(parts[0], parts[1], parts[2], parts[3], parts[4], secs, F.lit("UTC"))
    rows = lines.where(F.col("value").rlike(_STATE_LINE) & F.col("value").rlike(_TAG)).select(
        F.when(parts[5] < 60, ts).alias("ts"),
        F.regexp_extract("value", _TAG, 1).alias("topic"),
        F.regexp_extract("value", _TAG, 2).try_cast("int").alias("partition"),
        "path", "line_no", F.col("value").alias("line"))
    rows = rows.where((F.col("topic") == topic) & F.col("ts").between(F.lit(start), F.lit(end)))
    if partitions is not None:
        rows = rows.where(F.col("partition").isin(partitions))
    return rows.orderBy("ts", "path", "line_no")


def log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed, tagged state-change lines of one topic in a time range, in timeline order."""
    utc = dt.timezone.utc
    return state_change_timeline(_folder_lines(spark, data_dir, "statechange/"), "page_views",
                                 dt.datetime(2024, 3, 2, tzinfo=utc),
                                 dt.datetime(2024, 3, 5, 23, 59, 59, 999000, tzinfo=utc))


# Reference SQL (DuckDB dialect) over the landed tables as views.

_SPLIT_TAB = """CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, chr(9)), chr(9)) END"""

VIDEO_METADATA_CLEAN_SQL = f"""
WITH f AS (SELECT path, line_no, {_SPLIT_TAB} AS f FROM landing_files WHERE starts_with(path, 'video/'))
SELECT path, line_no,
       array_to_string(f[1:3], chr(9)) || chr(9) || replace(f[4], ' ', '') || chr(9) || array_to_string(f[5:9], chr(9))
       || CASE WHEN len(f) > 9 THEN chr(9) || array_to_string(f[10:], '&') ELSE '' END AS value
FROM f WHERE len(f) >= 9"""

ETL_COUNTERS_SQL = f"""
WITH f AS (SELECT {_SPLIT_TAB} AS f FROM landing_files WHERE starts_with(path, 'video/'))
SELECT count(*) AS lines_read, count(*) FILTER (WHERE len(f) >= 9) AS lines_kept,
       count(*) - count(*) FILTER (WHERE len(f) >= 9) AS lines_dropped FROM f"""

UDTF_SPLIT_SQL = f"""
WITH f AS (SELECT path, line_no, {_SPLIT_TAB} AS f FROM landing_files WHERE starts_with(path, 'video/')),
c AS (SELECT path, line_no, f[1] AS video_id, unnest(string_split(replace(f[4], ' ', ''), '&')) AS category
      FROM f WHERE len(f) >= 9)
SELECT * FROM c WHERE category <> ''"""

TRAFFIC_BY_SUBSCRIBER_SQL = f"""
WITH f AS (SELECT {_SPLIT_TAB} AS f FROM landing_files WHERE starts_with(path, 'flows/')),
r AS (SELECT f[2] AS phone, f[len(f) - 2] AS up, f[len(f) - 1] AS down FROM f WHERE len(f) >= 9)
SELECT phone, sum(CAST(up AS BIGINT))::BIGINT AS up_bytes, sum(CAST(down AS BIGINT))::BIGINT AS down_bytes,
       (sum(CAST(up AS BIGINT)) + sum(CAST(down AS BIGINT)))::BIGINT AS total_bytes
FROM r WHERE regexp_full_match(up, '[0-9]+') AND regexp_full_match(down, '[0-9]+') GROUP BY 1"""

TOP_ADS_BY_PROVINCE_SQL = """
WITH f AS (SELECT CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ' '), ' ') END AS f
           FROM landing_files WHERE starts_with(path, 'ads/')),
c AS (SELECT f[2] AS province, f[5] AS ad, count(*) AS clicks FROM f WHERE len(f) >= 5 GROUP BY 1, 2)
SELECT province, ad, clicks, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad) AS rank FROM c)
WHERE rank <= 3"""

SCAN_WHOLE_FILES_SQL = """
SELECT path, split_part(path, '/', 1) AS folder, count(*) AS lines, sum(strlen(value) + 1)::BIGINT AS bytes
FROM landing_files GROUP BY path"""

COMPACT_SMALL_FILES_SQL = """
SELECT split_part(path, '/', 1) AS folder, path, string_agg(value || chr(10), '' ORDER BY line_no) AS content,
       strlen(string_agg(value || chr(10), '' ORDER BY line_no))::BIGINT AS length
FROM landing_files GROUP BY path"""

LOG_MERGE_SQL = """
WITH l AS (
  SELECT path, line_no, value,
         try_strptime(regexp_extract(value, '^\\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})\\]', 1),
                      '%Y-%m-%d %H:%M:%S,%g') AS ts,
         regexp_extract(value, '\\[([A-Za-z0-9_.\\-]+),([0-9]+)\\]', 1) AS topic,
         TRY_CAST(regexp_extract(value, '\\[([A-Za-z0-9_.\\-]+),([0-9]+)\\]', 2) AS INTEGER) AS partition
  FROM landing_files WHERE starts_with(path, 'statechange/')
    AND regexp_matches(value, '^\\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\\]')
    AND regexp_matches(value, '\\[([A-Za-z0-9_.\\-]+),([0-9]+)\\]'))
SELECT ts, topic, partition, path, line_no, value AS line FROM l
WHERE topic = 'page_views' AND ts BETWEEN TIMESTAMP '2024-03-02 00:00:00' AND TIMESTAMP '2024-03-05 23:59:59.999'
ORDER BY ts, path, line_no"""

VIDEO_CATEGORY_LINKS_SQL = f"""
WITH v AS ({VIDEO_METADATA_CLEAN_SQL}), k AS ({UDTF_SPLIT_SQL}),
m AS (SELECT DISTINCT video_id, category FROM k),
e AS (SELECT unnest(string_split(string_split(value, chr(9))[10], '&')) AS video_id FROM v),
n AS (SELECT category, count(DISTINCT m.video_id) AS videos, count(e.video_id) AS links
      FROM m LEFT JOIN e ON e.video_id = m.video_id AND e.video_id <> '' GROUP BY category)
SELECT *, row_number() OVER (ORDER BY links DESC, category)::INT AS rank FROM n"""
