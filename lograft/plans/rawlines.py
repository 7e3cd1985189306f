"""Jobs over raw access-log lines: chunked scans, key-value reads, routing, sampling,
and address sets shared with the click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.operators.sampling import bernoulli_sample, bloom_filter, bloom_parameters, bloom_probe
from lograft.operators.scan import row_index
from lograft.sources.records import topic_records
from lograft.sources.tables import read_table

ROUTES = [("/video/", "video"), ("/article/", "article"), ("/code/", "code")]


def line_chunks(lines: DataFrame, n: int = 1000) -> DataFrame:
    """Group each file's lines into chunks of ``n`` with byte offsets.

    A line takes its UTF-8 bytes plus a newline.  Lines are aggregated per
    chunk first; the running offset is then a window over the much smaller
    per-chunk table, so one large file never sits in one task line by line.
    """
    chunks = (lines.select("path", ((F.col("line_no") - 1) / n).cast("bigint").alias("chunk"),
                           "line_no", (F.octet_length("value") + 1).cast("bigint").alias("b"))
              .where(F.col("chunk").isNotNull())
              .groupBy("path", "chunk")
              .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"),
                   F.sum("b").alias("bytes")))
    earlier = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select("path", "chunk", "first_line", "lines",
                         F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).cast("bigint").alias("byte_offset"),
                         "bytes")


def scan_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log file's lines grouped into chunks of 1000 with byte offsets and sizes."""
    return line_chunks(read_table(spark, data_dir, "access_log"), 1000)


def route_column(text: str = "value", rules: list[tuple[str, str]] = ROUTES,
                 default: str = "other") -> F.Column:
    """First rule whose substring occurs in ``text`` (case-sensitive) names the route."""
    expr = None
    for needle, name in rules:
        cond = F.col(text).contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def routed_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("route", route_column("value"))


def sink_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every raw access line by content kind."""
    return routed_lines(read_table(spark, data_dir, "access_log")).select("path", "line_no", "route")


def write_routed(routed: DataFrame, out_dir: str) -> None:
    """Write each route's lines under ``out_dir/route=<name>/`` as text."""
    routed.select("route", "value").write.mode("errorifexists").partitionBy("route").text(out_dir)


def key_value_lines(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Split each line at its first ``sep`` into key and value (key is the whole line without one)."""
    pos = F.instr("value", sep)
    return lines.select(F.when(pos > 0, F.substr("value", F.lit(1), pos - 1)).otherwise(F.col("value")).alias("key"),
                        F.when(pos > 0, F.substr("value", pos + len(sep))).alias("rest"))


def scan_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per key, the key being the text before the first TAB."""
    kv = key_value_lines(read_table(spark, data_dir, "access_log"))
    return kv.groupBy("key").agg(F.count(F.lit(1)).alias("lines"))


def sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded one-percent sample of raw access lines, each row at most once."""
    return bernoulli_sample(read_table(spark, data_dir, "access_log"), fraction, seed, ["path", "line_no"])


def access_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourth TAB field of every access line that has one."""
    ip = F.get(F.split("value", "\t"), 3)
    return read_table(spark, data_dir, "access_log").select(ip.alias("ip")).where(F.col("ip").isNotNull())


def click_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """First TAB field of every course-click record value."""
    ip = F.get(F.split("value", "\t"), 0)
    clicks = read_table(spark, data_dir, "topic_log").where(F.col("topic") == "course_clicks")
    return clicks.select(ip.alias("ip")).where(F.col("ip").isNotNull())


def set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses present in both the access log and the click stream, once each."""
    return access_ips(spark, data_dir).intersect(click_ips(spark, data_dir))


def set_membership(spark: SparkSession, data_dir: str, false_positive_rate: float = 0.002) -> DataFrame:
    """Click-stream addresses that may appear in the access log (Bloom filter test).

    Every address truly present is returned; absent ones slip through at about
    ``false_positive_rate``.  The filter is sized from an approximate distinct
    count of the seen set.
    """
    seen = access_ips(spark, data_dir)
    n = seen.agg(F.approx_count_distinct("ip", 0.05).alias("n")).first()["n"]
    m, k = bloom_parameters(int(n * 1.1) + 1, false_positive_rate)
    words = bloom_filter(seen, "ip", m, k)
    return bloom_probe(click_ips(spark, data_dir), "ip", words, m, k)


# Reference SQL (DuckDB dialect) over the landed tables as views.

SCAN_LINE_CHUNKS_SQL = """
WITH c AS (
  SELECT path, (line_no - 1) // 1000 AS chunk, min(line_no) AS first_line, count(*) AS lines,
         sum(strlen(value) + 1)::BIGINT AS bytes
  FROM access_log GROUP BY 1, 2)
SELECT path, chunk, first_line, lines,
       coalesce(sum(bytes) OVER (PARTITION BY path ORDER BY chunk
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS byte_offset,
       bytes
FROM c"""

SINK_ROUTED_SQL = """
SELECT path, line_no,
       CASE WHEN contains(value, '/video/') THEN 'video' WHEN contains(value, '/article/') THEN 'article'
            WHEN contains(value, '/code/') THEN 'code' ELSE 'other' END AS route
FROM access_log"""

SCAN_KEY_VALUE_SQL = """
SELECT CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1) ELSE value END AS key,
       count(*) AS lines
FROM access_log GROUP BY 1"""

SET_INTERSECT_SQL = """
SELECT string_split(value, chr(9))[4] AS ip FROM access_log WHERE string_split(value, chr(9))[4] IS NOT NULL
INTERSECT
SELECT string_split(value, chr(9))[1] FROM topic_log WHERE topic = 'course_clicks'
  AND string_split(value, chr(9))[1] IS NOT NULL"""


def zip_by_position(left: DataFrame, left_order: list[str], left_bucket: F.Column,
                    right: DataFrame, right_order: list[str], right_bucket: F.Column) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (each in its own order).

    Positions come from per-bucket numbering plus bucket offsets, so neither
    side is funnelled through one task.  Pairs stop at the shorter side.
    """
    a = row_index(left.withColumn("__lb", left_bucket), left_order, "__lb").drop("__lb")
    b = row_index(right.withColumn("__rb", right_bucket), right_order, "__rb").drop("__rb")
    return a.join(b, "position", "inner")


def set_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines (by path, line) paired by position with log records (by topic, partition, offset)."""
    lines = read_table(spark, data_dir, "access_log").select("path", "line_no")
    records = read_table(spark, data_dir, "topic_log").select("topic", "partition", "offset")
    return zip_by_position(
        lines, ["path", "line_no"], F.concat("path", F.lit("\x01"), F.lpad(F.expr("string(line_no div 65536)"), 19, "0")),
        records, ["topic", "partition", "offset"],
        F.concat_ws("\x01", "topic", F.lpad(F.col("partition").cast("string"), 10, "0"),
                    F.lpad(F.floor(F.col("offset") / 65536).cast("string"), 19, "0")))

SET_ZIP_SQL = """
WITH a AS (SELECT path, line_no, row_number() OVER (ORDER BY path, line_no) - 1 AS position FROM access_log),
b AS (SELECT topic, partition, "offset", row_number() OVER (ORDER BY topic, partition, "offset") - 1 AS position
      FROM topic_log)
SELECT a.position, a.path, a.line_no, b.topic, b.partition, b."offset" FROM a JOIN b ON a.position = b.position"""
