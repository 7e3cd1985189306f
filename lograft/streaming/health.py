"""Running health summary of every host on the metrics stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions import json as J
from lograft.operators.folds import Fold
from lograft.operators.stages import evaluate_once
from lograft.streaming.aggregates import read_fold, start_fold

ORDER = ["ts", "partition", "offset"]
_AT = "at:struct<ts:timestamp,partition:int,offset:bigint>"
SUMMARY = (f"struct<records:bigint,failures:bigint,timed:bigint,total_ms:double,slowest:struct<ms:double,name:string,{_AT}>,"
           f"last:struct<dc:string,{_AT}>>")


def _summary(records: Column, failures: Column, timed: Column, total_ms: Column, slowest: Column, last: Column) -> Column:
    return F.struct(records, failures, timed, total_ms, slowest, last).cast(SUMMARY)


def _first_if(better: Column, a: Column, b: Column) -> Column:
    """``b`` if it is better or ``a`` is missing, else ``a``."""
    return F.when(a.isNull() | F.coalesce(better, F.lit(False)), b).otherwise(a)


def _merge(a: Column, b: Column) -> Column:
    slower = (b["slowest"]["ms"] > a["slowest"]["ms"]) | (
        (b["slowest"]["ms"] == a["slowest"]["ms"]) & (b["slowest"]["at"] < a["slowest"]["at"]))
    return _summary(*[a[c] + b[c] for c in ("records", "failures", "timed", "total_ms")],
                    _first_if(slower, a["slowest"], b["slowest"]),
                    _first_if(b["last"]["at"] > a["last"]["at"], a["last"], b["last"]))


def _of_row(row: Column) -> Column:
    at = F.struct(*[row[c].alias(c) for c in ORDER])
    timed = row["latency"].isNotNull()
    return _summary(F.lit(1), F.when(row["failed"], 1).otherwise(0), timed.cast("int"), F.coalesce(row["latency"], F.lit(0.0)),
                    F.when(timed, F.struct(row["latency"], row["name"], at)), F.struct(row["dc"], at))


HEALTH = Fold(initial=lambda: _summary(*[F.lit(0)] * 4, F.lit(None), F.lit(None)),
              add=lambda summary, row: _merge(summary, _of_row(row)), merge=_merge)


def host_records(records: DataFrame) -> DataFrame:
    """Metric records that name a host, with latency, failure flag and data centre where given."""
    v = F.col("v")
    latency = F.when(J.is_number(v, "$.fields.latency_ms"), J.get(v, "$.fields.latency_ms", "double"))
    parsed = records.where(F.col("topic") == "app_metrics").select(*ORDER, J.parse("value").alias("v"))
    rows = evaluate_once(parsed.select(
        *ORDER, F.when(J.is_string(v, "$.tags.host"), J.get(v, "$.tags.host", "string")).alias("host"),
        J.get(v, "$.name", "string").alias("name"), J.get(v, "$.tags.dc", "string").alias("dc"),
        F.coalesce(~J.get(v, "$.fields.ok", "boolean"), F.lit(False)).alias("failed"), latency.alias("latency")))
    return rows.where(F.col("host").isNotNull()).withColumn("hour", F.expr("unix_seconds(ts) div 3600"))


def start_host_health(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the summary of every host; every batch writes the hosts that it has records of."""
    metrics = records.where(F.col("topic") == "app_metrics")
    return start_fold(metrics, host_records, ["host"], ORDER, "hour", HEALTH, out_dir, checkpoint_dir, available_now)


def read_host_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per host: records, failures, mean and highest latency with its metric, and the last record's data centre."""
    f = F.col("folded")
    return read_fold(spark, out_dir, ["host"]).select(
        "host", f["records"].alias("records"), f["failures"].alias("failures"),
        F.when(f["timed"] > 0, f["total_ms"] / f["timed"]).alias("mean_latency"), f["slowest"]["ms"].alias("slowest_ms"),
        f["slowest"]["name"].alias("slowest_name"), f["last"]["dc"].alias("last_dc"))
