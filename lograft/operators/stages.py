"""Keep an expensive parse evaluated once per row.

Catalyst pushes filters below projections by substituting each column's
defining expression into the predicate.  For text parsing (splits, regular
expressions, JSON) that copies the whole parse into the filter once per
reference, and the copies run row by row outside code generation.  Emitting
the parsed row through a one-element ``inline`` makes its columns the output
of a generator: later filters stay above it and read the computed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns computed once before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
