"""Project self-described JSON values from the schema each one carries onto a given Spark schema.

A value's schema is data: a JSON object with ``type``, ``optional`` and, by
type, ``fields`` (each with its name in ``field``), ``items``, or ``keys`` and
``values``.  The target is a Spark type.  Both functions walk the target
when the plan is built, and read the value's schema as they go, so any number
of source schemas is projected in one pass of built-in functions.

Rules, at every depth:

* Fields match by name; fields that the target lacks are dropped.
* Numbers may widen along int8, int16, int32, int64, float, double; any other change of type is an error, and
  so is another logical type.
* A field that the source lacks takes the target's default, else null where the target is nullable, else it is an error.
* An optional source fits a required target only if that has a default, which replaces nulls.

A default is given as ``default`` in the metadata of a :class:`StructField`.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.functions.times import epoch_millis_to_ts

WIDENING = ["int8", "int16", "int32", "int64", "float", "double"]
ALIASES = {"float": ["float32"], "double": ["float64"]}
_NAMES = {T.ByteType: "int8", T.ShortType: "int16", T.IntegerType: "int32", T.LongType: "int64", T.FloatType: "float",
          T.DoubleType: "double", T.BooleanType: "boolean", T.StringType: "string", T.BinaryType: "bytes",
          T.TimestampType: "int64", T.StructType: "struct", T.ArrayType: "array", T.MapType: "map"}
TIMESTAMP = "logical.Timestamp"


def _part(node: Column, name: str, kind: str = "variant") -> Column:
    return F.try_variant_get(node, f"$.{name}", kind)


def _field(schema: Column, name: str) -> Column:
    """The schema of a struct's field; null where there is none."""
    return F.get(F.filter(_part(schema, "fields", "array<variant>"), lambda f: _part(f, "field", "string") == name), 0)


def _default(field: T.StructField) -> Column | None:
    if field.metadata.get("default") is None:
        return None
    text = F.lit(json.dumps({"value": field.metadata["default"]}))
    return F.from_json(text, T.StructType([T.StructField("value", field.dataType)]))["value"]


def _fits(source: Column, target: T.DataType) -> Column:
    """Whether the source's own type, leaving its parts aside, can become the target's."""
    name = _NAMES[type(target)]
    allowed = WIDENING[:WIDENING.index(name) + 1] if name in WIDENING and not isinstance(target, T.TimestampType) else [name]
    allowed = [alias for kind in allowed for alias in (kind, *ALIASES.get(kind, ()))]
    logical = _part(source, "name", "string")
    same = F.lit(True) if isinstance(target, T.StructType) else (
        logical.eqNullSafe(F.lit(TIMESTAMP)) if isinstance(target, T.TimestampType) else logical.isNull())
    return F.coalesce(_part(source, "type", "string").isin(allowed) & same, F.lit(False))


def first_mismatch(source: Column, target: T.DataType, required: bool = False, path: str = "") -> Column:
    """The dotted name of the first field of ``target`` that ``source`` cannot be projected onto; null if all can.

    Elements of arrays and maps count as the field that holds them.  Only schemas
    are compared, so a wrong type counts even where the value is null.
    """
    optional = F.coalesce(_part(source, "optional", "boolean"), F.lit(False))
    inner = F.lit(None).cast("string")
    if isinstance(target, T.StructType):
        found = []
        for field in target.fields:
            part, name = _field(source, field.name), f"{path}.{field.name}".lstrip(".")
            filled = field.nullable or _default(field) is not None
            found.append(F.when(part.isNull(), F.lit(None if filled else name))
                         .otherwise(first_mismatch(part, field.dataType, not filled, name)))
        inner = F.coalesce(*found, inner)
    elif isinstance(target, T.ArrayType):
        inner = first_mismatch(_part(source, "items"), target.elementType, not target.containsNull, path)
    elif isinstance(target, T.MapType):
        inner = F.coalesce(first_mismatch(_part(source, "keys"), target.keyType, True, path),
                           first_mismatch(_part(source, "values"), target.valueType, not target.valueContainsNull, path))
    wrong = ~_fits(source, target)
    return F.when(wrong | optional if required else wrong, F.lit(path)).otherwise(inner)


def projected(value: Column, source: Column, target: T.DataType) -> Column:
    """A JSON value of schema ``source``, both as VARIANT, in the target's type; the schema must have no mismatch.

    Maps are read from objects or from arrays of ``[key, value]`` pairs; the last of equal keys counts.
    """
    missing = value.isNull() | (F.schema_of_variant(value) == "VOID")
    if isinstance(target, T.StructType):
        parts = []
        for field in target.fields:
            schema, default = _field(source, field.name), _default(field)
            part = projected(_part(value, field.name), schema, field.dataType)
            if default is not None:
                part = F.when(part.isNull() & (schema.isNull() | F.lit(not field.nullable)), default).otherwise(part)
            parts.append(part.alias(field.name))
        return F.when(~missing, F.struct(*parts))
    if isinstance(target, T.ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"),
                           lambda x: projected(x, _part(source, "items"), target.elementType))
    if isinstance(target, T.MapType):
        def entry(key: Column, item: Column) -> Column:
            return F.struct(key.alias("key"), projected(item, _part(source, "values"), target.valueType).alias("value"))

        pairs = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda p: entry(
            projected(F.try_variant_get(p, "$[0]", "variant"), _part(source, "keys"), target.keyType),
            F.try_variant_get(p, "$[1]", "variant")))
        by_name = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                              lambda e: entry(e["key"].try_cast(target.keyType), e["value"]))
        entries = F.coalesce(pairs, by_name)
        return F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda later: later["key"] == e["key"])))
    if isinstance(target, T.TimestampType):
        return epoch_millis_to_ts(F.try_variant_get(value, "$", "bigint"))
    if isinstance(target, T.BinaryType):
        return F.unbase64(F.try_variant_get(value, "$", "string"))
    return F.try_variant_get(value, "$", target.simpleString())

