"""Splitting delimited text the way line-oriented log tools do.

Java's ``String.split`` drops trailing empty fields, and field-count checks in
log cleaning depend on that; Spark's ``split`` keeps them.  ``split_fields``
trims trailing separators first so counts agree: ``""`` gives ``[""]`` and a
line of separators alone gives ``[]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col_of(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: ColumnOrName, sep: str = "\t") -> Column:
    """Split ``text`` on the literal ``sep``, dropping trailing empty fields."""
    c = col_of(text)
    pattern = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(c, F.lit(sep))
    else:
        stripped = F.regexp_replace(c, f"(?:{pattern})+$", "")
    return (F.when((c != F.lit("")) & (stripped == F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern)))


def field(fields: ColumnOrName, i: int) -> Column:
    """Field ``i`` of an array (negative counts from the end), null when missing."""
    arr = col_of(fields)
    if i >= 0:
        return F.get(arr, i)
    return F.try_element_at(arr, F.lit(i))


def words(text: ColumnOrName) -> Column:
    """Lower-cased tokens split on runs of non-word characters, empties dropped.

    Word characters are Unicode letters, digits and underscore; lower-casing is
    locale independent.
    """
    lowered = F.lower(col_of(text))
    parts = F.split(lowered, r"[^\p{L}\p{Nd}_]+")
    return F.filter(parts, lambda w: w != F.lit(""))


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits."""
    return col_of(c).rlike("^[0-9]+$")


def to_long_if_digits(c: ColumnOrName) -> Column:
    """ASCII digit text as a bigint; null when not digits or out of range."""
    x = col_of(c)
    return F.when(is_digits(x), x.try_cast("bigint"))


def to_int_strict(c: ColumnOrName) -> Column:
    """Optional minus and ASCII digits as an int; null otherwise."""
    x = col_of(c)
    return F.when(x.rlike("^-?[0-9]+$"), x.try_cast("int"))


def to_long_strict(c: ColumnOrName) -> Column:
    """Optional minus and ASCII digits as a bigint; null otherwise."""
    x = col_of(c)
    return F.when(x.rlike("^-?[0-9]+$"), x.try_cast("bigint"))
