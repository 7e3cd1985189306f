"""Declared schemas of the landed tables and a reader that enforces them.

Reading with a declared schema skips inference, lets Parquet prune columns
and push filters, and fails loudly when a landed file drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "access_log": "path string, line_no bigint, value string",
    "landing_files": "path string, line_no bigint, value string",
    "ip_ranges": "range_id bigint, ip_from string, ip_to string, city string",
    "topic_log": "topic string, partition int, offset bigint, ts timestamp, key string, value string",
    "consumer_commits": ("group_id string, topic string, partition int, committed_offset bigint, "
                         "commit_ts timestamp, metadata string"),
    "stock_orders": "ordernumber string, locationid string, dateid string",
    "stock_details": ("ordernumber string, rownum int, itemid string, number int, "
                      "price double, amount double"),
    "calendar_days": ("dateid string, years int, theyear int, month int, day int, weekday int, "
                      "week int, quarter int, period int, halfmonth int"),
    "meal_ratings": "user_id string, meal_id string, rating string, review_time bigint",
    "courses": "course_id bigint, course_name string",
    "blocklist": "ip string, reason string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy parsing: spread over all cores where its scan has fewer splits than there are cores.

    Only the scan is planned to find out; no job runs.  Large tables have many more splits and are not shuffled.
    """
    table, cores = read_table(spark, data_dir, name), spark.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``, under its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
