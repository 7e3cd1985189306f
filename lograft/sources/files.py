"""Raw file readers: delimited text under a declared schema, key-value lines,
line offsets, and whole files.

Delimited lines are cast field by field with ``try_cast``; a line whose field
count or values do not fit goes to the rejects with a reason instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.functions.text import split_fields
from lograft.operators.stages import evaluate_once


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with the file they came from (``path``, ``value``)."""
    return spark.read.text(path).select(F.input_file_name().alias("path"), "value")


def parse_delimited(lines: DataFrame, schema: T.StructType | str, sep: str = "\t") -> DataFrame:
    """Split ``value`` on ``sep`` (trailing empty fields dropped) and cast by position.

    Adds ``reason``: null when the line has at least as many fields as the
    schema and every non-empty field casts; otherwise why it does not.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    split = lines.select("*", split_fields("value", sep).alias("__f"))
    cols, bad = [], F.lit(False)
    for i, field in enumerate(schema.fields):
        raw = F.get("__f", i)
        typed = raw.try_cast(field.dataType) if field.dataType != T.StringType() else raw
        cols.append(typed.alias(field.name))
        bad = bad | (raw.isNotNull() & (raw != F.lit("")) & typed.isNull())
    reason = (F.when(F.size("__f") < len(schema.fields), F.lit("too_few_fields"))
              .when(bad, F.lit("bad_value")))
    keep = [c for c in lines.columns if c != "value"]
    return evaluate_once(split.select(*keep, "value", *cols, reason.alias("reason")))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t") -> DataFrame:
    """Typed rows of delimited text files; invalid lines carry a ``reason``."""
    return parse_delimited(read_lines(spark, path), schema, sep)


def read_whole_files(spark: SparkSession, directory: str, glob: str = "*") -> DataFrame:
    """One row per file under ``directory`` (recursively) matching ``glob``: path, length, content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(directory))
    return files.select("path", "length", "content")
