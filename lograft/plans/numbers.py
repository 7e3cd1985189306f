"""Keyed numeric statistics over the ``smoke_numbers`` topic (key ``lo-hi``, integer text values)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import to_long_strict
from lograft.sources.records import topic_records


def numbers(records: DataFrame) -> DataFrame:
    return records.where(F.col("key").isNotNull()).select("key", "ts", to_long_strict("value").alias("v"))


def key_statistics(rows: DataFrame) -> DataFrame:
    """min, max, sum, count, range and mean of the values per key; null values are skipped."""
    agg = rows.groupBy("key").agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"),
                                  F.sum("v").alias("sum_value"), F.count("v").alias("count"))
    return agg.select("key", "min_value", "max_value", "sum_value", "count",
                      (F.col("max_value") - F.col("min_value")).alias("range"),
                      F.try_divide(F.col("sum_value").cast("double"), F.col("count")).alias("mean"))


def keyed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, sum, count, range and mean of the values of each numeric key."""
    return key_statistics(numbers(topic_records(spark, data_dir, "smoke_numbers", columns=["ts", "key", "value"])))


def window_counts(rows: DataFrame, size: str = "1 minute") -> DataFrame:
    """Records per key in tumbling windows of the record time (null values counted)."""
    w = F.window("ts", size)
    return (rows.groupBy("key", w.alias("w")).agg(F.count(F.lit(1)).alias("records"))
            .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records"))


def keys_per_count(stats: DataFrame) -> DataFrame:
    """How many keys ended with each value count."""
    return stats.groupBy("count").agg(F.count(F.lit(1)).alias("keys"))


def keyed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key record counts of the smoke-number topic in one-minute tumbling windows of record time."""
    return window_counts(numbers(topic_records(spark, data_dir, "smoke_numbers", columns=["ts", "key", "value"])))


def keys_per_final_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many smoke-number keys ended with each value count."""
    return keys_per_count(keyed_stats(spark, data_dir))


KEYED_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") key, ts FROM topic_log
           WHERE topic = 'smoke_numbers' AND key IS NOT NULL)
SELECT key, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS records
FROM r GROUP BY 1, 2, 3"""

KEYED_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") key,
                  CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS v
           FROM topic_log WHERE topic = 'smoke_numbers' AND key IS NOT NULL)
SELECT key, min(v) AS min_value, max(v) AS max_value, sum(v)::BIGINT AS sum_value, count(v) AS count,
       max(v) - min(v) AS range, CAST(sum(v) AS DOUBLE) / count(v) AS mean
FROM r GROUP BY key"""

KEYS_PER_FINAL_COUNT_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") key,
                  CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS v
           FROM topic_log WHERE topic = 'smoke_numbers' AND key IS NOT NULL),
s AS (SELECT key, count(v) AS c FROM r GROUP BY key)
SELECT c AS count, count(*) AS keys FROM s GROUP BY c"""
