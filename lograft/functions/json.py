"""Typed reads from JSON text through Spark's VARIANT type.

``try_parse_json`` gives null for text that is not JSON; field types are read
with ``schema_of_variant`` so a number is not mistaken for a string or the
other way round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lograft.functions.text import col_of, ColumnOrName

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_TYPES = ["FLOAT", "DOUBLE"]


def parse(text: ColumnOrName) -> Column:
    """JSON text as VARIANT; null when the text is null or not JSON."""
    return F.try_parse_json(col_of(text))


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. STRING, BIGINT, DOUBLE, VOID); null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_integer(v: Column, path: str) -> Column:
    return F.coalesce(json_type(v, path).isin(INTEGER_TYPES), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return F.coalesce(t.isin(INTEGER_TYPES + FLOAT_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def get(v: Column, path: str, type_name: str) -> Column:
    """Value at ``path`` cast to ``type_name``; null when absent or not castable."""
    return F.try_variant_get(v, path, type_name)
