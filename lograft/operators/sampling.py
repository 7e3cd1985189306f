"""Seeded sampling and approximate membership built from column hashes.

Both decide per row from a hash of the row's identity, so the outcome does
not depend on how the input is split into partitions or files.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_UNIT = 1 << 53


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform double in [0, 1) derived from the seed and the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(_UNIT)).cast("double") / F.lit(float(_UNIT))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, id_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement).

    The draw is a hash of ``seed`` and the row identity ``id_cols``, so the
    same seed and input always give the same rows.
    """
    return df.where(unit_hash(seed, *id_cols) < F.lit(fraction))


def bloom_parameters(expected_items: int, false_positive_rate: float) -> tuple[int, int]:
    """Bit count ``m`` (a multiple of 64) and hash count ``k`` for the target rate."""
    n = max(expected_items, 1)
    m = math.ceil(-n * math.log(false_positive_rate) / (math.log(2) ** 2))
    m = max(64, (m + 63) // 64 * 64)
    k = max(1, round(m / n * math.log(2)))
    return m, k


def _positions(value: Column, m: int, k: int) -> Column:
    # Double hashing; both hashes are reduced mod m first so the sum cannot overflow.
    h1 = F.pmod(F.xxhash64(value), F.lit(m))
    h2 = F.pmod(F.xxhash64(F.lit("bloom-second-hash"), value), F.lit(m))
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.pmod(h1 + i.cast("bigint") * h2, F.lit(m)))


def _bit(pos: str) -> Column:
    """The 64-bit word with only bit ``pos mod 64`` set."""
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(pmod({pos}, 64) AS INT))")


def _bit_of(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(position, F.lit(64)).cast("int"))


def bloom_filter(values: DataFrame, value_col: str, m: int, k: int) -> DataFrame:
    """A Bloom filter over ``value_col`` as a table of 64-bit words ``(word, bits)``.

    Each value sets ``k`` bit positions; bits are OR-ed per word with a
    partial aggregate, so the table never exceeds ``m / 64`` rows.
    """
    pos = values.where(F.col(value_col).isNotNull()).select(
        F.explode(_positions(F.col(value_col), m, k)).alias("pos"))
    return (pos.select((F.col("pos") / 64).cast("bigint").alias("word"), _bit("pos").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")))


#: A filter of up to so many 64-bit words (8 MB) goes to the candidates; larger ones are joined word by word.
SENT_WORDS = 1 << 20


def _in_one_value(words: DataFrame, m: int) -> DataFrame:
    """All ``m / 64`` words of a filter in one array, empty ones included."""
    every = words.sparkSession.range(m // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    pairs = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(F.transform(pairs, lambda pair: pair["bits"]).alias("filter"))


def bloom_probe(candidates: DataFrame, value_col: str, words: DataFrame, m: int, k: int) -> DataFrame:
    """Distinct candidates whose ``k`` bits are all set: every member, plus rare false positives.

    A small filter is one value that is tested beside the scan, so only candidates that pass are shuffled.
    """
    candidates = candidates.where(F.col(value_col).isNotNull())
    if m // 64 <= SENT_WORDS:
        bits, positions = _in_one_value(words, m).scalar(), _positions(F.col(value_col), m, k)
        tests = [F.get(bits, F.shiftright(p, 6).cast("int")).bitwiseAND(_bit_of(p)) != 0
                 for p in (F.get(positions, F.lit(i)) for i in range(k))]
        return candidates.where(reduce(Column.__and__, tests)).select(value_col).distinct()
    probes = candidates.distinct().select(value_col, F.explode(_positions(F.col(value_col), m, k)).alias("pos")).select(
        value_col, (F.col("pos") / 64).cast("bigint").alias("word"), _bit("pos").alias("bit"))
    hits = probes.join(words, "word", "left")
    return (hits.groupBy(value_col)
            .agg(F.bool_and(F.coalesce((F.col("bits").bitwiseAND(F.col("bit"))) != 0,
                                       F.lit(False))).alias("maybe"))
            .where("maybe").select(value_col))
