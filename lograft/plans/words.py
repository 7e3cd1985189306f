"""Word count over documents: Unicode-aware, case-insensitive tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import words
from lograft.sources.tables import read_spread


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each lower-cased word; partial counts are combined map-side."""
    return (texts.select(F.explode(words(text_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word over all documents."""
    return count_words(read_spread(spark, data_dir, "documents").select("text"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}_]+')) AS word FROM documents
  WHERE text IS NOT NULL) WHERE word <> '' GROUP BY word"""
