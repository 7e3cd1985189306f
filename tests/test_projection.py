"""Schema projection against a value-at-a-time model, over random pairs of schemas."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.operators.projection import first_mismatch, projected
from lograft.plans.envelopes import REPORT_SCHEMA, schema_project

NUMBERS = {"int8": T.ByteType(), "int16": T.ShortType(), "int32": T.IntegerType(), "int64": T.LongType(),
           "float": T.FloatType(), "double": T.DoubleType()}
SCALARS = {**NUMBERS, "string": T.StringType(), "boolean": T.BooleanType()}


def random_type(rng, depth):
    """A schema as JSON."""
    kind = rng.choice([*SCALARS, "struct", "array", "map"] if depth else list(SCALARS))
    schema = {"type": kind, "optional": rng.random() < 0.6}
    if kind == "struct":
        schema["fields"] = [{**random_type(rng, depth - 1), "field": name} for name in rng.sample("abcd", rng.randint(1, 3))]
    elif kind == "array":
        schema["items"] = random_type(rng, depth - 1)
    elif kind == "map":
        schema |= {"keys": {"type": rng.choice(["int8", "int32", "string"])}, "values": random_type(rng, depth - 1)}
    return schema


def changed(rng, schema):
    """A similar schema: widened, optional or not, with fields gone or added."""
    new = dict(schema, optional=rng.random() < 0.8)
    if schema["type"] in NUMBERS and rng.random() < 0.4:
        new["type"] = rng.choice(list(NUMBERS))
    elif rng.random() < 0.04:
        return {"type": "string", "optional": True}
    if "fields" in schema:
        new["fields"] = [{**changed(rng, f), "field": f["field"]} for f in schema["fields"] if rng.random() < 0.8]
        if not new["fields"] or rng.random() < 0.3:
            new["fields"].append({"type": "string", "optional": rng.random() < 0.5, "field": "new"})
        for field in new["fields"]:
            if field["type"] == "string" and rng.random() < 0.6:
                field["default"] = "none"
    for part in {"items", "values"} & set(schema):
        new[part] = changed(rng, schema[part])
    return new


def spark_type(schema):
    if schema["type"] == "struct":
        return T.StructType([T.StructField(f["field"], spark_type(f), f["optional"], {"default": f.get("default")})
                             for f in schema["fields"]])
    if schema["type"] == "array":
        return T.ArrayType(spark_type(schema["items"]), schema["items"]["optional"])
    if schema["type"] == "map":
        return T.MapType(spark_type(schema["keys"]), spark_type(schema["values"]), schema["values"]["optional"])
    return SCALARS[schema["type"]]


def random_value(rng, schema):
    if schema.get("optional") and rng.random() < 0.3:
        return None
    kind = schema["type"]
    if kind == "struct":
        return {f["field"]: random_value(rng, f) for f in schema["fields"]}
    if kind == "array":
        return [random_value(rng, schema["items"]) for _ in range(rng.randrange(3))]
    if kind == "map":
        return [[random_value(rng, schema["keys"]), random_value(rng, schema["values"])] for _ in range(rng.randrange(4))]
    return {"string": rng.choice("xyz"), "boolean": rng.random() < 0.5}.get(kind, rng.randrange(3))


class Mismatch(Exception):
    pass


def check(source, target, path):
    order = list(NUMBERS)
    a, b = source["type"], target["type"]
    if a != b and not (a in order and b in order and order.index(a) <= order.index(b)):
        raise Mismatch(path)
    if source.get("optional") and not target.get("optional") and path and target.get("default") is None:
        raise Mismatch(path)
    if b == "struct":
        fields = {f["field"]: f for f in source["fields"]}
        for f in target["fields"]:
            name = f"{path}.{f['field']}".lstrip(".")
            if f["field"] in fields:
                check(fields[f["field"]], f, name)
            elif not f["optional"] and f.get("default") is None:
                raise Mismatch(name)
    for part in ("items", "keys", "values"):
        if part in target:
            check(source[part], target[part], path or "?")


def convert(value, source, target):
    if value is None:
        return None if target.get("optional") else target.get("default")
    if target["type"] == "struct":
        fields = {f["field"]: f for f in source["fields"]}
        return {f["field"]: convert(value[f["field"]], fields[f["field"]], f) if f["field"] in fields else f.get("default")
                for f in target["fields"]}
    if target["type"] == "array":
        return [convert(x, source["items"], target["items"]) for x in value]
    if target["type"] == "map":
        return {k: convert(x, source["values"], target["values"]) for k, x in value}
    return value


def plain(value):
    if isinstance(value, T.Row):
        return {k: plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    return [plain(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("seed", range(6))
def test_random_schemas(spark, seed):
    rng = random.Random(seed)
    base = {"type": "struct", "fields": [{**random_type(rng, 2), "field": name} for name in "abcde"]}
    target = changed(rng, base)
    rows, expected = [], []
    for _ in range(60):
        source = changed(rng, base)
        value = random_value(rng, {**source, "optional": False})
        rows.append((len(rows), json.dumps(source), json.dumps(value)))
        try:
            check(source, target, "")
            expected.append((None, convert(value, source, target)))
        except Mismatch as error:
            expected.append((str(error), None))
    kind = spark_type(target)
    table = spark.createDataFrame(rows, "i int, source string, value string").select(
        "i", F.parse_json("source").alias("source"), F.parse_json("value").alias("value"))
    found = table.withColumn("failed", first_mismatch(F.col("source"), kind)).select("i", "failed", F.when(
        F.col("failed").isNull(), projected(F.col("value"), F.col("source"), kind)).alias("row"))
    assert found.schema["row"].dataType.simpleString() == kind.simpleString()
    assert [(r.failed, plain(r.row)) for r in found.orderBy("i").collect()] == expected


def test_enrollments(spark, tiny_dir):
    found = schema_project(spark, tiny_dir)
    assert found.columns == ["partition", "offset", "failed_field", *REPORT_SCHEMA.names]
    counts = {r.failed_field: (r.n, r.filled) for r in found.groupBy("failed_field").agg(
        F.count("*").alias("n"), F.count("id").alias("filled")).collect()}
    assert set(counts) == {None, "score"} and counts[None][0] == counts[None][1] and counts["score"][1] == 0
    assert found.where("failed_field is null and tier is null").count() == 0
