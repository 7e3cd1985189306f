"""IPv4 text to numbers, so range tables can be compared numerically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lograft.functions.text import col_of, ColumnOrName

_DOTTED = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def ipv4_to_long(ip: ColumnOrName) -> Column:
    """Dotted IPv4 (four decimal parts 0-255, no spaces) as an unsigned 32-bit number.

    Anything else, null included, gives null.  The text is split once and
    folded octet by octet; an octet above 255 poisons the fold to -1.
    """
    c = col_of(ip)
    folded = F.aggregate(
        F.split(c, r"\."), F.lit(0).cast("bigint"),
        lambda acc, x: F.when((acc < 0) | (x.cast("bigint") > 255), F.lit(-1).cast("bigint"))
        .otherwise(acc * 256 + x.cast("bigint")))
    return F.when(c.rlike(_DOTTED), F.when(folded >= 0, folded))
