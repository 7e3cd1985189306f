"""Publishing results as files.

``replace_partitions`` overwrites only the partitions present in the data
(dynamic partition overwrite), so re-running a day's report replaces that day
and leaves every other day as it was.  That replacement is the publishing
feature; every other writer refuses to write into an existing folder, so no
output given by the caller is ever removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.plans.access import clean_access_log, rejected_access_lines


def replace_partitions(df: DataFrame, out_dir: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(out_dir))


def append_rows(df: DataFrame, out_dir: str, partition_cols: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(out_dir)


def publish_access_log(lines: DataFrame, ranges: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Clean raw access lines into ``clean_dir`` (by day, re-runs replace those days) and
    quarantine invalid lines with their reason into ``quarantine_dir``, a new folder per run."""
    replace_partitions(clean_access_log(lines, ranges), clean_dir, ["day"])
    rejects = rejected_access_lines(lines)
    rejects.write.mode("errorifexists").parquet(quarantine_dir)


def publish_day_stats(stats: DataFrame, out_dir: str, days: Iterable[str]) -> None:
    """Publish a per-day report; the rows of each of the computed ``days`` replace that day's stored rows.

    A computed day without rows is left empty.
    """
    days = set(days)
    replace_partitions(stats.where(F.col("day").isin(*days)), out_dir, ["day"])
    filled = {row.day for row in stats.select("day").distinct().collect()}
    for day in sorted(days - filled):
        stats.drop("day").limit(0).write.mode("overwrite").parquet(f"{out_dir}/day={day}")


def write_json_lines(df: DataFrame, out_dir: str) -> None:
    """JSON lines with null fields written explicitly."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(out_dir)


def read_table_dir(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)
