"""Strict text-to-value parsing used when decoding messages and files.

Every parser returns null instead of failing: an empty, malformed or
non-finite field becomes null and the rest of the row survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number with an optional exponent; excludes NaN, Infinity,
#: hexadecimal forms and decimal commas.
DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
#: A whole number.
INTEGER_RE = r"^[+-]?[0-9]+$"
#: Trip time stamps are exactly ``YYYY-MM-DD HH:MM:SS``.
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def to_double(c: Column) -> Column:
    """A finite DOUBLE, or null."""
    v = F.when(c.rlike(DECIMAL_RE), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def to_int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_RE), c.try_cast("int"))


def to_money(c: Column) -> Column:
    """DECIMAL(10,2), rounded half up to cents, or null."""
    return F.when(c.rlike(DECIMAL_RE), c.try_cast("decimal(10,2)"))


def to_timestamp_ntz(c: Column) -> Column:
    return F.when(c.rlike(TIMESTAMP_RE), c.try_cast("timestamp_ntz"))


def utc_text_to_timestamp(c: Column) -> Column:
    """Read wall-clock text such as ``2026-03-01 11:01:07.241000`` as UTC.

    The explicit zone suffix keeps the result independent of the session
    time zone.
    """
    return F.concat(F.trim(c), F.lit("Z")).try_cast("timestamp")


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """``floor(epoch seconds of ts / seconds)`` as BIGINT, in exact integers."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("bigint")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.timestamp_micros(epoch_bucket(ts, seconds) * F.lit(seconds * 1_000_000))
