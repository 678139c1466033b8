"""Expressions on composite keys and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compare_pairs(left: list[Column | str], right: list[Column | str]) -> Column:
    """-1, 0 or 1 as the left composite key sorts before, equal to or after the right.

    Fields compare in order; the first unequal field decides.
    """
    result = F.lit(0)
    for a, b in reversed(list(zip(left, right))):
        a, b = _col(a), _col(b)
        result = F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(result)
    return result


def bucket_of(first: Column | str, n: int) -> Column:
    """File bucket of an integer key: |first * 127| mod n, with first * 127
    wrapped to a signed 32-bit value the way 32-bit integer arithmetic does.

    The product is formed in 64 bits, so it cannot overflow, and then wrapped.
    """
    p = _col(first).cast("bigint") * F.lit(127)
    wrapped = F.pmod(p + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
    return (F.abs(wrapped) % F.lit(n)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    start = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((start / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
