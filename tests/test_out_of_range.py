"""Records with values that no column can hold do not stop the jobs that read them."""

import base64
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from lograft.plans import envelopes, pageviews

FAR = 9 * 10**18


@pytest.fixture(scope="module")
def odd_dir(spark, data_root, tmp_path_factory):
    """The record log with one made-up record of each kind far in the future, and long decimals."""
    folder = str(tmp_path_factory.mktemp("odd"))
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "topic_log.parquet"))
    long_fee = base64.b64encode((12345 * 10**20).to_bytes(15, "big")).decode()
    enrollment = json.loads(log.where("topic = 'enrollments' and offset > 5 and value like '%\"version\":2%tier%'").first().value)
    enrollment["payload"] |= {"id": 7, "score": 1.5, "fee": long_fee, "enrolled_at": FAR}
    records = [("page_views", "u1", json.dumps({"user": "u1", "page": "p", "timestamp": FAR})),
               ("user_profiles", "u1", json.dumps({"region": "far", "timestamp": FAR})),
               ("app_metrics", None, json.dumps({"name": "far", "timestamp": FAR, "fields": {"latency_ms": 3}})),
               ("enrollments", "7", json.dumps(enrollment))]
    ts = log.agg(F.max("ts")).first()[0]
    extra = spark.createDataFrame([(topic, 99, 0, ts, key, value) for topic, key, value in records], log.schema)
    log.unionByName(extra).write.parquet(f"{folder}/topic_log.parquet")
    return folder


def test_values(spark, odd_dir):
    rejected = pageviews.page_view_rejects(spark, odd_dir).where("partition = 99").first()
    assert rejected.reason == "timestamp_out_of_range"
    read = envelopes.envelope_ingest(spark, odd_dir).where("partition = 99").first()
    assert read.enrolled_at is None and read.fee == decimal.Decimal(12345 * 10**18)
    written = json.loads(envelopes.envelope_export(spark, odd_dir).where("partition = 99").first().value)
    assert int.from_bytes(base64.b64decode(written["payload"]["fee"]), "big", signed=True) == 12345 * 10**20


def test_decimal_bytes(spark):
    numbers = [0, 1, -1, 127, 128, -128, -129, 255, 256, 2**63, -2**63, -2**63 - 1, 10**35, -10**35, 2**64 - 1, -2**90]
    rows = spark.createDataFrame([(decimal.Decimal(n).scaleb(-2),) for n in numbers], "fee decimal(38,2)")
    written = rows.select(envelopes._decimal_base64(F.col("fee"), 2).alias("b")).collect()
    for n, row in zip(numbers, written):
        assert base64.b64decode(row.b) == n.to_bytes(max(1, (n if n >= 0 else ~n).bit_length() // 8 + 1), "big", signed=True)
