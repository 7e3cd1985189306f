"""Text record output: ``[name]: key , value`` lines, or values only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_line(name: str, key: str = "key", value: str = "value") -> Column:
    """``[name]: key , value`` with nulls written as ``null``."""
    return F.format_string("[%s]: %s , %s", F.lit(name), F.coalesce(F.col(key).cast("string"), F.lit("null")),
                           F.coalesce(F.col(value).cast("string"), F.lit("null")))


def write_records_text(df: DataFrame, out_dir: str, name: str | None = None) -> None:
    """Write records as text lines: labelled key and value, or just the values when ``name`` is None."""
    line = record_line(name) if name is not None else F.col("value").cast("string")
    df.select(line.alias("value")).write.mode("errorifexists").text(out_dir)
