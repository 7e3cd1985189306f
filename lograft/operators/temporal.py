"""Time-aware joins that Spark has no single operator for.

* ``as_of_lookup``: each event sees the table value current when it arrived.
* ``interval_join``: equal key and the other side's time within a range.  The
  join key adds a time bucket, so a hot key is split into small (key, bucket)
  groups and no key ever pairs all of its rows with each other.
* ``arrival_left_join`` / ``eager_outer_join``: window joins whose padding
  depends on arrival order, evaluated from explicit arrival columns.

Both sides of these joins grow with the log, so they are always shuffled:
estimates of parsed and exploded rows are far too low, and a side broadcast
by them would pass through the driver whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lograft.operators.scan import last_non_null


def as_of_lookup(events: DataFrame, table: DataFrame, key: str, ts: str, tie: Sequence[str],
                 value_cols: Sequence[str], deleted: str, bucket_seconds: int = 3600,
                 prefix: str = "tb_") -> DataFrame:
    """Attach to each event the table value of its key as of the event's ``ts``.

    ``table`` is a changelog (``key``, ``ts``, ``tie`` columns, ``value_cols``,
    ``deleted``).  Table records at or before the event time count (table
    records win ties on ``ts``); among them the last in (ts, *tie) order
    applies.  A deletion, or no record at all, gives nulls.  Columns come out
    as ``prefix + name``.
    """
    ev_cols = events.columns
    payload = F.struct(F.col(deleted).alias("deleted"), *[F.col(c).alias(c) for c in value_cols])
    tb = table.select(F.col(key).alias("__k"), F.col(ts).alias("__ts"), F.lit(0).alias("__kind"),
                      *[F.col(c).alias(f"__t{i}") for i, c in enumerate(tie)], payload.alias("__tb"))
    ev = events.select(F.col(key).alias("__k"), F.col(ts).alias("__ts"), F.lit(1).alias("__kind"),
                       *[F.col(c).alias(f"__t{i}") for i, c in enumerate(tie)],
                       F.lit(None).cast(tb.schema["__tb"].dataType).alias("__tb"),
                       F.struct(*[F.col(c) for c in ev_cols]).alias("__ev"))
    both = tb.withColumn("__ev", F.lit(None).cast(ev.schema["__ev"].dataType)).unionByName(ev)
    secs = F.unix_seconds("__ts")
    both = both.withColumn("__bucket", secs - F.pmod(secs, F.lit(bucket_seconds)))
    order = ["__ts", "__kind", *[f"__t{i}" for i in range(len(tie))]]
    scanned = last_non_null(both, ["__k"], order, "__bucket", "__tb", "__asof")
    live = F.col("__asof").isNotNull() & ~F.col("__asof.deleted")
    return scanned.where(F.col("__kind") == 1).select(
        "__ev.*", *[F.when(live, F.col(f"__asof.{c}")).alias(prefix + c) for c in value_cols])


def _bucket_of(ms: Column, width: int) -> Column:
    return F.floor(ms / F.lit(width)).cast("bigint")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                  before_ms: int, after_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Pairs with equal key and ``left_ms - before_ms <= right_ms <= left_ms + after_ms``.

    Both sides must have distinct column names apart from ``key``.  Null keys
    and null times never join.
    """
    width = bucket_ms or max(before_ms + after_ms, 1)
    r = (right.where(F.col(key).isNotNull() & F.col(right_ms).isNotNull())
         .withColumn("__b", _bucket_of(F.col(right_ms), width)))
    lo = _bucket_of(F.col(left_ms) - F.lit(before_ms), width)
    hi = _bucket_of(F.col(left_ms) + F.lit(after_ms), width)
    lft = (left.where(F.col(key).isNotNull() & F.col(left_ms).isNotNull())
           .withColumn("__b", F.explode(F.sequence(lo, hi))))
    cond = (F.col(right_ms) >= F.col(left_ms) - F.lit(before_ms)) & (F.col(right_ms) <= F.col(left_ms) + F.lit(after_ms))
    return lft.join(r.hint("merge"), [key, "__b"], "inner").where(cond).drop("__b")


def arrival_left_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                      before_ms: int, after_ms: int, left_arrival: str, right_arrival: str,
                      left_id: Sequence[str]) -> DataFrame:
    """Left window join in arrival order.

    Each left row pairs with right rows of its key, within the time range, that
    arrived before it; a left row with no such partner appears once with null
    right columns.  ``left_id`` identifies left rows.  One left outer join on
    (key, time bucket) produces both: a left row meets its partners in at most
    a few buckets, and a count per left row keeps the matches, or else a
    single padded row.
    """
    width = max(before_ms + after_ms, 1)
    r = (right.where(F.col(key).isNotNull() & F.col(right_ms).isNotNull())
         .withColumn("__b", _bucket_of(F.col(right_ms), width)))
    lo = _bucket_of(F.col(left_ms) - F.lit(before_ms), width)
    hi = _bucket_of(F.col(left_ms) + F.lit(after_ms), width)
    lft = left.withColumn("__b", F.explode(F.sequence(F.coalesce(lo, F.lit(0)), F.coalesce(hi, F.lit(0)))))
    cond = ((lft[key] == r[key]) & (lft["__b"] == r["__b"])
            & (r[right_ms] >= lft[left_ms] - F.lit(before_ms)) & (r[right_ms] <= lft[left_ms] + F.lit(after_ms))
            & (r[right_arrival] < lft[left_arrival]))
    joined = lft.join(r.hint("merge"), cond, "left").select(lft["*"], *[r[c] for c in r.columns if c not in (key, "__b")])
    per_left = Window.partitionBy(*left_id)
    matched = F.col(right_arrival).isNotNull()
    ranked = (joined.withColumn("__hits", F.count_if(matched).over(per_left))
              .withColumn("__first", F.min("__b").over(per_left)))
    keep = matched | ((F.col("__hits") == 0) & (F.col("__b") == F.col("__first")))
    return ranked.where(keep).drop("__b", "__hits", "__first")


def eager_outer_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                     before_ms: int, after_ms: int, left_arrival: str, right_arrival: str,
                     left_id: Sequence[str], right_id: Sequence[str]) -> DataFrame:
    """Outer window join that pads on arrival and never retracts the padding.

    Every matching pair is emitted (when its later side arrives).  A row that
    found no partner among rows that arrived before it is also emitted, padded
    with nulls, even if a partner arrives later.
    """
    pairs = interval_join(left, right, key, left_ms, right_ms, before_ms, after_ms)
    left_hit = pairs.where(F.col(right_arrival) < F.col(left_arrival)).select(*left_id).distinct()
    right_hit = pairs.where(F.col(left_arrival) < F.col(right_arrival)).select(*right_id).distinct()
    left_pad = left.where(F.col(key).isNotNull()).join(left_hit.hint("merge"), list(left_id), "left_anti")
    right_pad = right.where(F.col(key).isNotNull()).join(right_hit.hint("merge"), list(right_id), "left_anti")
    return (pairs.unionByName(left_pad, allowMissingColumns=True)
            .unionByName(right_pad, allowMissingColumns=True))
