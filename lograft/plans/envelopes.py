"""Self-describing JSON envelopes ``{"schema": ..., "payload": ...}``: validate,
decode into a typed table, project onto a newer schema, and export back.

Each record carries its own schema, so validation walks the record's schema
fields with higher-order functions (``exists``/``forall``) against the payload
read as ``map<string, variant>``: no schema list is gathered on the driver and
any number of schema versions can appear.  Schema types follow the envelope
convention: int8/16/32/64, float, double, boolean, string, bytes (base64),
array, map (an array of [key, value] pairs) and struct; logical types
``logical.Timestamp`` (epoch ms) and ``logical.Decimal`` (base64 big-endian
two's-complement unscaled value with a ``scale`` parameter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.functions import json as J
from lograft.functions.times import epoch_millis_to_ts
from lograft.operators.projection import first_mismatch, projected
from lograft.operators.stages import evaluate_once
from lograft.sources.records import topic_records

_ELEMENT = "struct<type:string,optional:boolean>"
FIELD_DDL = (f"struct<field:string,type:string,optional:boolean,name:string,version:int,"
             f"parameters:map<string,string>,default:string,keys:{_ELEMENT},values:{_ELEMENT},"
             f"items:{_ELEMENT}>")
SCHEMA_DDL = f"struct<type:string,name:string,optional:boolean,version:int,fields:array<{FIELD_DDL}>>"

BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
_INT_RANGES = {"int8": (-(1 << 7), (1 << 7) - 1), "int16": (-(1 << 15), (1 << 15) - 1),
               "int32": (-(1 << 31), (1 << 31) - 1), "int64": (-(1 << 63), (1 << 63) - 1)}

#: Any number of so many bytes has at most 38 digits.
DECIMAL_BYTES = 15

TYPED_COLUMNS = ["partition", "offset", "schema_version", "id", "student", "score", "enrolled_at", "fee",
                 "quiz_scores", "tier"]


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_null(v: Column) -> Column:
    return v.isNull() | (_vtype(v) == F.lit("VOID"))


def _fits_scalar(v: Column, type_name: Column) -> Column:
    """Whether a non-null variant fits a scalar schema type."""
    t = _vtype(v)
    is_int = t.isin(J.INTEGER_TYPES)
    as_long = F.try_variant_get(v, "$", "bigint")
    cond = F.lit(False)
    expr = None
    for name, (lo, hi) in _INT_RANGES.items():
        c = is_int & as_long.between(F.lit(lo), F.lit(hi))
        expr = F.when(type_name == name, c) if expr is None else expr.when(type_name == name, c)
    number = is_int | t.isin(J.FLOAT_TYPES) | t.startswith("DECIMAL")
    expr = (expr.when(type_name.isin("float", "float32", "double", "float64"), number)
            .when(type_name == "boolean", t == "BOOLEAN")
            .when(type_name == "string", t == "STRING")
            .when(type_name == "bytes", (t == "STRING") & F.try_variant_get(v, "$", "string").rlike(BASE64))
            .when(type_name == "struct", t.startswith("OBJECT"))
            .otherwise(cond))
    return F.coalesce(expr, F.lit(False))


def _fits_element(v: Column, element: Column) -> Column:
    """A map key/value or array item: null allowed only when the element schema is optional."""
    return F.when(_is_null(v), F.coalesce(element["optional"], F.lit(False))).otherwise(
        _fits_scalar(v, element["type"]))


def _fits(v: Column, f: Column) -> Column:
    """Whether a present (non-null) payload value fits its field schema ``f``."""
    t = _vtype(v)
    arr = F.try_variant_get(v, "$", "array<variant>")
    pairs_ok = F.forall(arr, lambda p: F.coalesce(
        _vtype(p).startswith("ARRAY")
        & (F.size(F.try_variant_get(p, "$", "array<variant>")) == 2)
        & ~_is_null(F.get(F.try_variant_get(p, "$", "array<variant>"), 0))
        & _fits_element(F.get(F.try_variant_get(p, "$", "array<variant>"), 0), f["keys"])
        & _fits_element(F.get(F.try_variant_get(p, "$", "array<variant>"), 1), f["values"]), F.lit(False)))
    obj_map_ok = t.startswith("OBJECT") & (f["keys"]["type"] == "string") & F.forall(
        F.map_values(F.try_variant_get(v, "$", "map<string,variant>")),
        lambda x: _fits_element(x, f["values"]))
    items_ok = F.forall(arr, lambda x: _fits_element(x, f["items"]))
    return (F.when(f["type"] == "map", F.coalesce((t.startswith("ARRAY") & pairs_ok) | obj_map_ok, F.lit(False)))
            .when(f["type"] == "array", F.coalesce(t.startswith("ARRAY") & items_ok, F.lit(False)))
            .otherwise(_fits_scalar(v, f["type"])))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Envelope parts: schema (typed), payload as map<string, variant>, schemaless flag, reason."""
    raw = records.select("partition", "offset", "ts", "value", J.parse("value").alias("v"))
    v = F.col("v")
    parts = raw.select("partition", "offset", "ts", "value", v.isNull().alias("not_json"),
                       F.try_variant_get(v, "$.payload", "variant").alias("payload_v"),
                       F.try_variant_get(v, "$.schema", "variant").alias("schema_v"))
    parsed = evaluate_once(parts.select(
        "partition", "offset", "ts", "value",
        (F.col("not_json") | ~F.coalesce(_vtype(F.col("payload_v")).startswith("OBJECT"), F.lit(False))).alias("bad"),
        _is_null(F.col("schema_v")).alias("schemaless"),
        F.from_json(F.to_json("schema_v"), SCHEMA_DDL).alias("schema"),
        F.try_variant_get("payload_v", "$", "map<string,variant>").alias("payload")))
    fields = F.coalesce(F.col("schema.fields"), F.array().cast(f"array<{FIELD_DDL}>"))

    def value_of(f: Column) -> Column:
        return F.try_element_at(F.col("payload"), f["field"])

    missing = F.exists(fields, lambda f: ~F.coalesce(f["optional"], F.lit(False)) & _is_null(value_of(f)))
    wrong = F.exists(fields, lambda f: ~_is_null(value_of(f)) & ~_fits(value_of(f), f))
    reason = (F.when(F.col("bad"), F.lit("unparseable"))
              .when(F.col("schemaless"), F.lit(None).cast("string"))
              .when(missing, F.lit("missing_required"))
              .when(wrong, F.lit("wrong_type")))
    return evaluate_once(parsed.withColumn("reason", reason))


def validate(records: DataFrame) -> DataFrame:
    env = parse_envelopes(records)
    return env.select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_records(spark, data_dir, "enrollments", columns=["ts", "value"])


def schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flag and rejection reason of every enrollment envelope."""
    return validate(_records(spark, data_dir))


def rejected_envelopes(records: DataFrame) -> DataFrame:
    """Rejected envelopes with their reason, for the quarantine output."""
    return (parse_envelopes(records).where(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected enrollment envelopes with their reason."""
    return rejected_envelopes(_records(spark, data_dir))


def _field(name: str) -> Column:
    """The schema field named ``name`` (null when the schema has none)."""
    return F.get(F.filter(F.coalesce(F.col("schema.fields"), F.array().cast(f"array<{FIELD_DDL}>")),
                          lambda f: f["field"] == name), 0)


def _payload(name: str) -> Column:
    return F.try_element_at(F.col("payload"), F.lit(name))


def _typed(name: str, type_name: str, fits: Column) -> Column:
    x = _payload(name)
    return F.when(~_is_null(x) & fits, F.try_variant_get(x, "$", type_name))


def _unscaled_decimal(b64: Column, scale: Column) -> Column:
    """Base64 big-endian two's-complement bytes with ``scale`` as decimal(38, 2); null where that cannot hold them."""
    raw = F.unbase64(F.when(F.octet_length(F.unbase64(b64)) <= DECIMAL_BYTES, b64))
    hexs = F.hex(raw)
    n = F.octet_length(raw)
    digits = F.transform(F.sequence(F.lit(0), n - 1),
                         lambda i: F.conv(F.substr(hexs, i * 2 + 1, F.lit(2)), 16, 10).cast("decimal(38,0)"))
    unsigned = F.aggregate(digits, F.lit(0).cast("decimal(38,0)"),
                           lambda acc, d: (acc * F.lit(256) + d).cast("decimal(38,0)"))
    span = F.aggregate(digits, F.lit(1).cast("decimal(38,0)"), lambda acc, d: (acc * F.lit(256)).cast("decimal(38,0)"))
    negative = F.get(digits, 0) >= 128
    signed = F.when(negative, (unsigned - span).cast("decimal(38,0)")).otherwise(unsigned)
    scaled = F.concat(signed.cast("string"), F.lit("E"), -scale).try_cast("decimal(38,2)")
    return F.when(n > 0, scaled)


def _pairs_to_map(v: Column) -> Column:
    pairs = F.try_variant_get(v, "$", "array<array<int>>")
    entries = F.transform(pairs, lambda p: F.struct(F.get(p, 0).alias("k"), F.get(p, 1).alias("v")))
    entries = F.filter(entries, lambda e: e["k"].isNotNull())
    # Keep the last entry of a repeated key.
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                                                     lambda x: x["k"] == e["k"]))
    return F.map_from_entries(last)


def decode(envelopes: DataFrame) -> DataFrame:
    """Typed rows of valid envelopes, applying logical types and schema defaults."""
    env = envelopes.where(F.col("reason").isNull())

    def vt(name: str) -> Column:
        return _vtype(_payload(name))

    def is_int(name: str) -> Column:
        return vt(name).isin(J.INTEGER_TYPES)

    def is_num(name: str) -> Column:
        return vt(name).isin(J.INTEGER_TYPES + J.FLOAT_TYPES) | vt(name).startswith("DECIMAL")

    score_type = _field("score")["type"]
    score = _typed("score", "double", is_num("score"))
    score = F.when(score_type.isin("float", "float32"), score.cast("float").cast("double")).otherwise(score)
    fee_field = _field("fee")
    fee_scale = F.coalesce(fee_field["parameters"]["scale"].try_cast("int"), F.lit(0))
    fee = F.when(~F.col("schemaless") & (fee_field["name"] == "logical.Decimal"),
                 _unscaled_decimal(_typed("fee", "string", vt("fee") == "STRING"), fee_scale))
    quiz = F.when(~_is_null(_payload("quiz_scores")) & vt("quiz_scores").startswith("ARRAY"),
                  _pairs_to_map(_payload("quiz_scores")))
    tier_field = _field("tier")
    tier = F.when(tier_field.isNotNull(),
                  F.coalesce(_typed("tier", "string", vt("tier") == "STRING"), tier_field["default"]))
    return env.select(
        "partition", "offset", F.col("schema.version").alias("schema_version"),
        _typed("id", "bigint", is_int("id")).alias("id"),
        _typed("student", "string", vt("student") == "STRING").alias("student"),
        score.alias("score"),
        epoch_millis_to_ts(_typed("enrolled_at", "bigint", is_int("enrolled_at"))).alias("enrolled_at"),
        fee.alias("fee"),
        quiz.alias("quiz_scores"),
        tier.alias("tier"))


def envelope_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed enrollment rows from valid envelopes of any schema version."""
    return decode(parse_envelopes(_records(spark, data_dir)))


V2_DEFAULTS = {"tier": "basic"}


def project_to_v2(rows: DataFrame) -> DataFrame:
    """Project typed rows of versions 1 and 2 onto version 2: widen, fill defaults, drop extras."""
    rows = rows.where(F.col("schema_version").isin(1, 2))
    return rows.select(
        "partition", "offset", F.lit(2).alias("schema_version"), "id", "student",
        F.col("score").cast("double").alias("score"), "enrolled_at", "fee", "quiz_scores",
        F.when(F.col("schema_version") == 1, F.lit(V2_DEFAULTS["tier"])).otherwise(F.col("tier")).alias("tier"))


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows of schema versions 1 and 2 projected onto version 2."""
    return project_to_v2(envelope_ingest(spark, data_dir))


#: What the course reports read of an enrollment, whatever version it was written with.
REPORT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False), T.StructField("student", T.StringType()),
    T.StructField("score", T.FloatType()), T.StructField("quiz_scores", T.MapType(T.LongType(), T.DoubleType())),
    T.StructField("tier", T.StringType(), False, {"default": "basic"})])


def project_envelopes(records: DataFrame, target: T.StructType) -> DataFrame:
    """Valid envelopes with a schema, projected from that onto ``target`` by the rules of :mod:`lograft.operators.projection`.

    ``failed_field`` names the first field that cannot be projected; the target's columns are null then.
    """
    valid = parse_envelopes(records).where(F.col("reason").isNull() & ~F.col("schemaless"))
    parts = evaluate_once(valid.select("partition", "offset", J.parse("value").alias("v")).select(
        "partition", "offset", F.try_variant_get("v", "$.schema", "variant").alias("source"),
        F.try_variant_get("v", "$.payload", "variant").alias("payload")))
    failed = evaluate_once(parts.withColumn("failed_field", first_mismatch(F.col("source"), target)))
    row = F.when(F.col("failed_field").isNull(), projected(F.col("payload"), F.col("source"), target))
    rows = evaluate_once(failed.select("partition", "offset", "failed_field", row.alias("row")))
    return rows.select("partition", "offset", "failed_field", *[F.col("row")[name].alias(name) for name in target.names])


def schema_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments projected from the schema each carries onto the one that course reports read."""
    return project_envelopes(_records(spark, data_dir), REPORT_SCHEMA)


_CONNECT_TYPES = {T.ByteType: "int8", T.ShortType: "int16", T.IntegerType: "int32", T.LongType: "int64",
                  T.FloatType: "float", T.DoubleType: "double", T.BooleanType: "boolean",
                  T.StringType: "string", T.BinaryType: "bytes"}


def _field_schema(field: T.StructField) -> dict:
    dtype = field.dataType
    out: dict = {"field": field.name, "optional": field.nullable}
    if isinstance(dtype, T.TimestampType):
        out.update(type="int64", name="logical.Timestamp", version=1)
    elif isinstance(dtype, T.DecimalType):
        out.update(type="bytes", name="logical.Decimal", version=1, parameters={"scale": str(dtype.scale)})
    elif isinstance(dtype, T.MapType):
        out.update(type="map", keys={"type": _CONNECT_TYPES[type(dtype.keyType)], "optional": False},
                   values={"type": _CONNECT_TYPES[type(dtype.valueType)], "optional": dtype.valueContainsNull})
    elif isinstance(dtype, T.ArrayType):
        out.update(type="array", items={"type": _CONNECT_TYPES[type(dtype.elementType)],
                                        "optional": dtype.containsNull})
    else:
        out.update(type=_CONNECT_TYPES[type(dtype)])
    return {k: out[k] for k in ["field", "type", "optional", "name", "version", "parameters", "keys", "values",
                                "items"] if k in out}


def envelope_schema(schema: T.StructType, name: str, version: int) -> dict:
    """The envelope schema describing a Spark schema."""
    return {"type": "struct", "name": name, "optional": False, "version": version,
            "fields": [_field_schema(f) for f in schema.fields]}


def _decimal_base64(c: Column, scale: int) -> Column:
    """Minimal big-endian two's-complement bytes of the unscaled value, base64 encoded."""
    high, low = F.replace(c.cast("string"), F.lit(".")).cast("decimal(38,0)"), []
    word = F.lit(1 << 32).cast("decimal(10,0)")
    for _ in range(2):
        rest = F.pmod(high, word).cast("bigint")
        low.insert(0, F.lpad(F.hex(rest), 8, "0"))
        high = ((high - rest) / word).cast("decimal(38,0)")
    # 128 bits; leading bytes that only repeat the sign are left out.
    digits = F.concat(F.lpad(F.hex(high.cast("bigint")), 16, "0"), *low)
    return F.base64(F.unhex(F.regexp_replace(digits, "^(00)+(?=[0-7].)|^(FF)+(?=[89A-F].)", "")))


def to_envelopes(rows: DataFrame, name: str, version: int, key_cols: list[str]) -> DataFrame:
    """Self-describing JSON records ``{"schema", "payload"}`` for each row (key columns kept beside).

    Nulls are written explicitly; timestamps as epoch ms, decimals as base64
    two's complement, maps with non-string keys as [key, value] pairs.
    """
    import json

    payload_fields = [f for f in rows.schema.fields if f.name not in key_cols]
    schema_text = json.dumps(envelope_schema(T.StructType(payload_fields), name, version), separators=(",", ":"))
    cols = []
    for f in payload_fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_millis(c)
        elif isinstance(f.dataType, T.DecimalType):
            c = _decimal_base64(c, f.dataType.scale)
        elif isinstance(f.dataType, T.MapType) and not isinstance(f.dataType.keyType, T.StringType):
            # Pairs share one array type: native when key and value types agree, else text.
            if f.dataType.keyType == f.dataType.valueType:
                c = F.transform(F.map_entries(c), lambda e: F.array(e["key"], e["value"]))
            else:
                c = F.transform(F.map_entries(c),
                                lambda e: F.array(e["key"].cast("string"), e["value"].cast("string")))
        cols.append(c.alias(f.name))
    payload = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    value = F.concat(F.lit('{"schema":' + schema_text + ',"payload":'), payload, F.lit("}"))
    return rows.select(*key_cols, value.alias("value"))


def envelope_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-2 enrollment rows written back as self-describing JSON envelopes."""
    rows = schema_evolve(spark, data_dir).drop("schema_version")
    return to_envelopes(rows, "enrollment", 2, ["partition", "offset"])
