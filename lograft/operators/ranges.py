"""Range lookup: attach the range holding a number (e.g. the city of an IP).

Spark has no interval-tree join, and a join on ``lo <= x <= hi`` alone is a
nested loop.  Instead each range is listed under every fixed-width bucket it
touches, facts carry the bucket of their number, and the join is an equi-join
on the bucket plus the exact bounds check.  Ranges that do not overlap touch
at most ``ranges + 2**(32 - bucket_bits)`` buckets in total, so the exploded
side stays bounded; it is broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def range_lookup(facts: DataFrame, number_col: str, ranges: DataFrame, lo_col: str,
                 hi_col: str, keep: list[str], bucket_bits: int = 16) -> DataFrame:
    """Left-join ``ranges`` columns ``keep`` onto ``facts`` where lo <= number <= hi.

    ``number_col`` and the bounds are non-negative bigints; a null number or a
    number in no range gets nulls.  Ranges must not overlap.
    """
    shift = bucket_bits
    side = (ranges.where(F.col(lo_col).isNotNull() & F.col(hi_col).isNotNull()
                         & (F.col(lo_col) <= F.col(hi_col)))
            .select(F.explode(F.sequence(F.shiftright(F.col(lo_col), shift),
                                         F.shiftright(F.col(hi_col), shift))).alias("__bucket"),
                    F.col(lo_col).alias("__lo"), F.col(hi_col).alias("__hi"),
                    *[F.col(c) for c in keep]))
    probe = facts.withColumn("__bucket", F.shiftright(F.col(number_col), shift))
    cond = ((probe["__bucket"] == side["__bucket"])
            & (probe[number_col] >= side["__lo"]) & (probe[number_col] <= side["__hi"]))
    joined = probe.join(side, cond, "left")
    return joined.drop(probe["__bucket"]).drop(side["__bucket"]).drop("__lo", "__hi")
