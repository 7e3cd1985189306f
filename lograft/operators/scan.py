"""Ordered scans per key that stay parallel when one key is hot.

A running total or a previous-row lookup over a key's whole history is a
window partitioned by the key, which puts a hot key in a single task.  These
helpers add a bucket column that rises with the order (a time slice or an
offset range): the scan runs per (key, bucket), and each bucket receives the
carry of all earlier buckets from a small per-bucket table.  Results equal
the plain window's exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {
    "sum": (F.sum, lambda prior, inner: F.when(prior.isNull() & inner.isNull(), F.lit(None))
            .otherwise(F.coalesce(prior, F.lit(0)) + F.coalesce(inner, F.lit(0)))),
    "max": (F.max, lambda prior, inner: F.greatest(prior, inner)),
    "min": (F.min, lambda prior, inner: F.least(prior, inner)),
}


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(c) if descending else F.asc(c) for c in cols]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
            outputs: dict[str, tuple[str, str]], descending: bool = False) -> DataFrame:
    """Add inclusive running aggregates per key in ``order``.

    ``outputs`` maps a new column to ``(value column, "sum" | "max" | "min")``.
    ``bucket`` must never decrease along ``order`` (never increase when
    ``descending``).
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, bucket).orderBy(*_order(order, descending)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = df
    for name, (value, how) in outputs.items():
        out = out.withColumn(f"__in_{name}", _COMBINE[how][0](value).over(inner))
    per_bucket = df.groupBy(*keys, bucket).agg(
        *[_COMBINE[how][0](value).alias(f"__b_{name}") for name, (value, how) in outputs.items()])
    before = Window.partitionBy(*keys).orderBy(F.desc(bucket) if descending else F.asc(bucket)).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, bucket, *[
        _COMBINE[how][0](f"__b_{name}").over(before).alias(f"__p_{name}")
        for name, (value, how) in outputs.items()])
    out = out.join(prior, keys + [bucket], "left")
    for name, (value, how) in outputs.items():
        out = out.withColumn(name, _COMBINE[how][1](F.col(f"__p_{name}"), F.col(f"__in_{name}")))
    return out.drop(*[c for c in out.columns if c.startswith("__in_") or c.startswith("__p_")])


def previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
             value: str, alias: str) -> DataFrame:
    """Add ``alias``: ``value`` of the previous row of the same key in ``order`` (null for the first)."""
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*[F.asc(c) for c in order])
    order_struct = F.struct(*[F.col(c) for c in order])
    out = (df.withColumn("__first", F.row_number().over(w) == 1)
           .withColumn("__lag", F.lag(value).over(w)))
    last = df.groupBy(*keys, bucket).agg(F.max_by(F.struct(F.col(value).alias("v")), order_struct).alias("__last"))
    carry = last.select(*keys, bucket, F.lag("__last").over(
        Window.partitionBy(*keys).orderBy(bucket)).alias("__carry"))
    out = out.join(carry, keys + [bucket], "left")
    return (out.withColumn(alias, F.when(F.col("__first"), F.col("__carry")["v"]).otherwise(F.col("__lag")))
            .drop("__first", "__lag", "__carry"))


def last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                  value: str, alias: str) -> DataFrame:
    """Add ``alias``: the last non-null ``value`` of the key at or before each row in ``order``."""
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(*[F.asc(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    order_struct = F.struct(*[F.col(c) for c in order])
    out = df.withColumn("__in", F.last(value, ignorenulls=True).over(w))
    # One row per (key, bucket): its last non-null value (max_by skips null
    # orderings); the carry is the last such value in any earlier bucket.
    last = df.groupBy(*keys, bucket).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_struct)).alias("__blast"))
    carry = last.select(*keys, bucket, F.last("__blast", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
            Window.unboundedPreceding, -1)).alias("__carry"))
    out = out.join(carry, keys + [bucket], "left")
    return out.withColumn(alias, F.coalesce(F.col("__in"), F.col("__carry"))).drop("__in", "__carry")


def row_index(df: DataFrame, order: Sequence[str], bucket: str, alias: str = "position") -> DataFrame:
    """Add a 0-based global position in ``order`` without moving all rows to one task.

    Rows are numbered inside each bucket (``bucket`` must rise with the order);
    each bucket's offset is the row count of all earlier buckets, a running sum
    over the small per-bucket table.
    """
    within = Window.partitionBy(bucket).orderBy(*[F.asc(c) for c in order])
    numbered = df.withColumn("__rn", F.row_number().over(within) - 1)
    sizes = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket, so the unpartitioned running sum stays small.
    starts = sizes.select(bucket, (F.sum("__n").over(Window.orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1))).alias("__start"))
    out = numbered.join(starts, bucket, "left")
    return (out.withColumn(alias, F.coalesce(F.col("__start"), F.lit(0)) + F.col("__rn"))
            .drop("__rn", "__start"))
