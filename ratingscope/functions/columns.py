"""Column builders shared by the operators.  All are JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.
RATING_LEVELS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Epoch seconds of 1996-01-01 00:00:00 and 2009-12-31 23:59:59 UTC: the span a
# snapshot rating may carry.
TS_FIRST = 820454400
TS_LAST = 1262303999

SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_rating_level(c: str | Column) -> Column:
    """True when the value is one of the ten rating levels (null and NaN are not)."""
    return F.coalesce(col(c).isin(RATING_LEVELS), F.lit(False))


def is_usable_ts(c: str | Column) -> Column:
    """True when the epoch-seconds value lies inside the snapshot span."""
    return F.coalesce(col(c).between(TS_FIRST, TS_LAST), F.lit(False))


def normalized_op(c: str | Column = "op") -> Column:
    """Feed operation name compared case- and space-insensitively."""
    return F.lower(F.trim(col(c)))


def hex_md5(*parts: str | Column) -> Column:
    """Lowercase hex MD5 of the parts joined by ':' (integers as decimal text)."""
    return F.md5(F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(p) for p in parts]))


def hash_uniform(*parts: str | Column) -> Column:
    """A reproducible number in [0, 1) from the first 8 hex digits of the MD5."""
    digest = hex_md5(*parts)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def date_of_epoch_seconds(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(c) / SECONDS_PER_DAY).cast("int"))


def date_of_timestamp(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / (SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def hour_of_timestamp(c: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hour_us = 3600 * MICROS_PER_SECOND
    return F.timestamp_micros((F.floor(F.unix_micros(col(c)) / hour_us) * hour_us).cast("long"))


def epoch_seconds_of_timestamp(c: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(col(c)) / MICROS_PER_SECOND).cast("long")


def tie_safe(c: str | Column, digits: int = 9) -> Column:
    """A score rounded for ordering, so summation noise does not decide ties."""
    return F.round(col(c), digits)
