"""Archived record logs (topic, partition, offset, ts, key, value) as tables.

A record is identified by (topic, partition, offset); a re-delivered record
appears as an identical row, so readers drop copies on that identity.  The
topic filter is applied before the de-duplication shuffle so Parquet skips
the other topics' row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(log: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per record identity, with ``columns`` (all when None) beside the identity.

    Copies of a record are identical rows, so removing exact duplicates of the
    selected columns (the identity included) keeps each record once.  This
    runs as a hash aggregate with map-side combining, and selecting first lets
    the Parquet scan read only the needed columns.
    """
    cols = list(log.columns) if columns is None else RECORD_ID + [c for c in columns if c not in RECORD_ID]
    return log.select(*cols).distinct()


def topic_records(spark: SparkSession, data_dir: str, topics: str | Iterable[str] | None = None,
                  keyed: bool = False, columns: Iterable[str] | None = None, copies: bool = False) -> DataFrame:
    """Distinct records of ``topics`` (all topics when None) from the ``topic_log`` table.

    ``keyed`` drops records with a null key, as keyed tables and joins require;
    ``columns`` limits the columns read beside the record identity.  ``copies``
    leaves re-delivered copies in, for aggregates that they cannot change.
    """
    log = read_table(spark, data_dir, "topic_log")
    if topics is not None:
        names = [topics] if isinstance(topics, str) else list(topics)
        log = log.where(F.col("topic").isin(names))
    if keyed:
        log = log.where(F.col("key").isNotNull())
    return log if copies else distinct_records(log, columns)
