"""Time parsing without a session time zone.

Log times are wall-clock text.  Parsing them into ``TIMESTAMP_NTZ`` from their
numeric parts keeps the result independent of ``spark.sql.session.timeZone``
and rejects impossible dates and times instead of rolling them over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lograft.functions.text import col_of, ColumnOrName

LOOSE_DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
STRICT_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
LOOSE_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def _from_parts(c: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(c, pattern, i).try_cast("int") for i in range(1, 7)]
    ok = c.rlike(pattern) & (parts[5] < 60)
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def datetime_from_parts(ok: Column, parts: Column) -> Column:
    """TIMESTAMP_NTZ from six numeric text parts (y, M, d, H, m, s) when ``ok``; null if invalid.

    ``parts`` should be a column (not an expression) so it is split once.
    """
    p = [F.get(parts, i).cast("int") for i in range(6)]
    return F.when(ok & (p[5] < 60), F.try_make_timestamp_ntz(*p))


def datetime_parts(text: Column) -> Column:
    """The six numeric parts of ``y-M-d H:m:s`` text."""
    return F.split(text, "[- :]")


def parse_loose_datetime(text: ColumnOrName) -> Column:
    """``yyyy-M-d H:m:s`` with one- or two-digit parts, as TIMESTAMP_NTZ; null if invalid."""
    return _from_parts(col_of(text), LOOSE_DATETIME)


def parse_strict_datetime(text: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` exactly, as TIMESTAMP_NTZ; null if invalid."""
    return _from_parts(col_of(text), STRICT_DATETIME)


#: Epoch milliseconds of the first and the last instant that a TIMESTAMP can hold, years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def usable_millis(ms: ColumnOrName) -> Column:
    """Epoch milliseconds, or null where no TIMESTAMP can hold them."""
    return F.when(col_of(ms).between(FIRST_MS, LAST_MS), col_of(ms))


def epoch_millis_to_ts(ms: ColumnOrName) -> Column:
    """Epoch milliseconds (bigint) to a TIMESTAMP instant; null where none can hold them."""
    return F.timestamp_millis(usable_millis(ms))


def floor_time(ts: ColumnOrName, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``, as epoch seconds."""
    s = F.unix_seconds(col_of(ts))
    return s - F.pmod(s, F.lit(seconds))
