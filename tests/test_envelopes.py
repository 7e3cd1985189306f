"""Envelope decoding on made-up records, including the format's golden vectors."""

import base64
import json

import numpy

from pyspark.sql import functions as F

from lograft.plans.envelopes import decode, parse_envelopes

FIELDS = [
    {"field": "id", "type": "int64", "optional": False},
    {"field": "score", "type": "float", "optional": True},
    {"field": "small", "type": "int8", "optional": True},
    {"field": "fee", "type": "bytes", "optional": True, "name": "logical.Decimal", "version": 1,
     "parameters": {"scale": "2"}},
    {"field": "quiz_scores", "type": "map", "keys": {"type": "int32", "optional": False},
     "values": {"type": "int32", "optional": True}, "optional": True},
    {"field": "tier", "type": "string", "optional": True, "default": "basic"},
]


def _env(payload, version=2, schema=True):
    s = {"type": "struct", "name": "enrollment", "optional": False, "version": version, "fields": FIELDS}
    return json.dumps({"schema": s if schema else None, "payload": payload})


def _run(spark, values):
    # Made-up enrollment records for the test.
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    return parse_envelopes(df.withColumn("ts", F.current_timestamp()))


def test_reasons(spark):
    values = [
        _env({"id": 1}),
        None,
        "{not json",
        json.dumps({"schema": None, "payload": [1, 2]}),
        _env({"score": 1.5}),
        _env({"id": 1, "small": 300}),
        _env({"id": 1, "quiz_scores": [[1, "x"]]}),
        _env({"id": 1, "fee": "***"}),
        _env({"id": "7"}),
        _env({"id": None, "score": "x"}, schema=False),
    ]
    got = {r.offset: r.reason for r in _run(spark, values).collect()}
    assert got == {0: None, 1: "unparseable", 2: "unparseable", 3: "unparseable", 4: "missing_required",
                   5: "wrong_type", 6: "wrong_type", 7: "wrong_type", 8: "wrong_type", 9: None}


def test_golden_map_and_decimal(spark):
    fee = base64.b64encode(bytes([0x00, 0x9C])).decode()
    neg = base64.b64encode((-156).to_bytes(2, "big", signed=True)).decode()
    rows = decode(_run(spark, [_env({"id": 5, "fee": fee, "quiz_scores": [[1, 12], [2, 15]], "score": 0.1}),
                               _env({"id": 6, "fee": neg, "tier": "plus"}),
                               _env({"id": 7, "score": 2}, schema=False)])).orderBy("offset").collect()
    assert rows[0].quiz_scores == {1: 12, 2: 15}
    assert str(rows[0].fee) == "1.56" and rows[0].tier == "basic"
    assert rows[0].score == float(numpy.float32(0.1))
    assert str(rows[1].fee) == "-1.56" and rows[1].tier == "plus"
    assert rows[2].schema_version is None and rows[2].score == 2.0 and rows[2].fee is None and rows[2].tier is None
