"""Changelog tables: a stream of upserts per key where a null value deletes the key.

Records are ordered per key by explicit columns (arrival order is not kept by
Spark).  The current table is the last record per key, found with ``max_by``
(partial aggregation keeps hot keys cheap).  Re-grouping emits a retraction
of each key's previous value and an addition of its new one, so group
results stay correct as keys move between groups, and groups that empty stay
listed with zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.operators.scan import previous


def latest(changes: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
           deleted: str = "deleted") -> DataFrame:
    """Current value per key: the last record in ``order``; keys whose last record deletes are left out."""
    last = F.max_by(F.struct(F.col(deleted).alias(deleted), *[F.col(v) for v in values]),
                    F.struct(*[F.col(c) for c in order]))
    snap = changes.groupBy(key).agg(last.alias("__last"))
    return (snap.where(~F.col(f"__last.{deleted}"))
            .select(key, *[F.col(f"__last.{v}").alias(v) for v in values]))


def merge_upserts(stored: DataFrame | None, changes: DataFrame, key: str, order: Sequence[str],
                  values: Sequence[str], deleted: str = "deleted") -> DataFrame:
    """Merge a changelog into a stored table: the last record of each key, deletions included.

    The stored table keeps each record's order columns and its deletion flag, so changes
    merged again, in any order, return the same table.  :func:`live` reads it.
    """
    cols = [*order, deleted, *values]
    incoming = changes.select(key, *cols)
    if stored is not None:
        incoming = stored.select(key, *cols).unionByName(incoming)
    last = F.max_by(F.struct(*cols), F.struct(*order))
    return incoming.groupBy(key).agg(last.alias("__last")).select(key, "__last.*")


def live(stored: DataFrame, deleted: str = "deleted") -> DataFrame:
    """The rows of a stored upsert table that are not deleted."""
    return stored.where(~F.col(deleted)).drop(deleted)


def filtered_values(value: Column, predicate: Column) -> Column:
    """A table filter on a changelog: a failing update becomes a deletion (null)."""
    return F.when(predicate, value)


def regroup_deltas(changes: DataFrame, key: str, order: Sequence[str], bucket: str,
                   group: str, value: str) -> DataFrame:
    """Signed contributions ``(group, sign, value)`` of each record to its old and new group.

    A record first retracts the key's previous (group, value), if it had a
    group, then adds its own when its group is not null.  ``sign`` is -1 or +1.
    """
    cur = changes.withColumn("__gv", F.struct(F.col(group).alias("g"), F.col(value).alias("v")))
    with_prev = previous(cur, [key], order, bucket, "__gv", "__prev")
    out = with_prev.select(*order, key, F.explode(F.array(
        F.struct(F.lit(0).alias("step"), F.col("__prev.g").alias("g"), F.lit(-1).alias("sign"),
                 F.col("__prev.v").alias("v")),
        F.struct(F.lit(1).alias("step"), F.col("__gv.g").alias("g"), F.lit(1).alias("sign"),
                 F.col("__gv.v").alias("v")))).alias("d"))
    key_cols = [] if key == group else [key]
    return (out.where(F.col("d.g").isNotNull())
            .select(*order, *key_cols, "d.step", F.col("d.g").alias(group), "d.sign", F.col("d.v").alias(value)))
