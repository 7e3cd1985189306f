"""Envelope validation and decoding compared with a record-at-a-time Python model."""

import base64
import datetime as dt
import decimal
import json
import os
import re

import numpy
import pytest

from lograft.plans import envelopes

RANGES = {"int8": 7, "int16": 15, "int32": 31, "int64": 63}
B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _fits_scalar(x, t):
    if t in RANGES:
        return _is_int(x) and -(1 << RANGES[t]) <= x < (1 << RANGES[t])
    if t in ("float", "float32", "double", "float64"):
        return (_is_int(x) or isinstance(x, float))
    if t == "boolean":
        return isinstance(x, bool)
    if t == "string":
        return isinstance(x, str)
    if t == "bytes":
        return isinstance(x, str) and bool(B64.match(x))
    if t == "struct":
        return isinstance(x, dict)
    return False


def _fits_element(x, el):
    if x is None:
        return bool((el or {}).get("optional"))
    return _fits_scalar(x, (el or {}).get("type"))


def _fits(x, f):
    t = f.get("type")
    if t == "map":
        if isinstance(x, list):
            return all(isinstance(p, list) and len(p) == 2 and p[0] is not None
                       and _fits_element(p[0], f.get("keys")) and _fits_element(p[1], f.get("values")) for p in x)
        if isinstance(x, dict) and (f.get("keys") or {}).get("type") == "string":
            return all(_fits_element(v, f.get("values")) for v in x.values())
        return False
    if t == "array":
        return isinstance(x, list) and all(_fits_element(v, f.get("items")) for v in x)
    return _fits_scalar(x, t)


def model_reason(value):
    try:
        env = json.loads(value) if value is not None else None
    except ValueError:
        env = None
    if not isinstance(env, dict) or not isinstance(env.get("payload"), dict):
        return "unparseable"
    schema, payload = env.get("schema"), env["payload"]
    if schema is None:
        return None
    fields = schema.get("fields") or []
    if any(not f.get("optional", False) and payload.get(f.get("field")) is None for f in fields):
        return "missing_required"
    if any(payload.get(f.get("field")) is not None and not _fits(payload[f.get("field")], f) for f in fields):
        return "wrong_type"
    return None


def model_row(value):
    env = json.loads(value)
    schema, p = env.get("schema"), env["payload"]
    fields = {f["field"]: f for f in (schema or {}).get("fields") or []}
    score = float(p["score"]) if _is_int(p.get("score")) or isinstance(p.get("score"), float) else None
    if score is not None and fields.get("score", {}).get("type") in ("float", "float32"):
        score = float(numpy.float32(score))
    fee = None
    ff = fields.get("fee")
    if schema is not None and ff and ff.get("name") == "logical.Decimal" and isinstance(p.get("fee"), str):
        raw = base64.b64decode(p["fee"])
        if raw:
            unscaled = int.from_bytes(raw, "big", signed=True)
            fee = (decimal.Decimal(unscaled).scaleb(-int((ff.get("parameters") or {}).get("scale", 0)))
                   .quantize(decimal.Decimal("0.01")))
    quiz = None
    if isinstance(p.get("quiz_scores"), list):
        quiz = {}
        for k, v in p["quiz_scores"]:
            if k is not None:
                quiz[k] = v
    tier = None
    if "tier" in fields:
        tier = p.get("tier") if isinstance(p.get("tier"), str) else fields["tier"].get("default")
    at = p.get("enrolled_at")
    return ((schema or {}).get("version"), p.get("id") if _is_int(p.get("id")) else None,
            p.get("student") if isinstance(p.get("student"), str) else None, score,
            dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc).replace(tzinfo=None) if _is_int(at) else None,
            fee, quiz, tier)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _records(spark, data_dir):
    from lograft.sources.records import topic_records
    return topic_records(spark, data_dir, "enrollments").collect()


def test_validation_matches_model(spark, data_dir):
    expect = {(r.partition, r.offset): model_reason(r.value) for r in _records(spark, data_dir)}
    got = {(r.partition, r.offset): r.reason for r in envelopes.schema_validate(spark, data_dir).collect()}
    assert got == expect


def test_decoding_matches_model(spark, data_dir):
    expect = {(r.partition, r.offset): model_row(r.value) for r in _records(spark, data_dir)
              if model_reason(r.value) is None}
    got = {(r.partition, r.offset): (r.schema_version, r.id, r.student, r.score, r.enrolled_at, r.fee,
                                      r.quiz_scores, r.tier)
           for r in envelopes.envelope_ingest(spark, data_dir).collect()}
    assert got == expect
