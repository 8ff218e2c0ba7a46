"""Timestamp truncation, text rendering and parsing without any time zone.

Spark's ``date_trunc`` and ``date_format`` route through the session time
zone, which shifts wall-clock values that fall in a daylight-saving gap.  The
functions here work on the stored value only: truncation subtracts the
sub-millisecond (or sub-second) part as an interval, and text is assembled
from the zone-free string cast of a ``timestamp_ntz``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _seconds_part(c: Column) -> Column:
    return F.extract(F.lit("SECOND"), c)


def _minus_seconds(c: Column, seconds: Column) -> Column:
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def truncate_to_millis(c: str | Column) -> Column:
    """Cut a timestamp toward the past to the whole millisecond; NULL stays NULL."""
    c = _col(c)
    # exact decimal arithmetic: a double 0.001 would shift whole-second stamps
    return _minus_seconds(c, _seconds_part(c) % F.lit(Decimal("0.001")))


def truncate_to_seconds(c: str | Column) -> Column:
    """Cut a timestamp toward the past to the whole second; NULL stays NULL."""
    c = _col(c)
    return _minus_seconds(c, _seconds_part(c) % F.lit(Decimal(1)))


def format_seconds_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of the stamp truncated to the second."""
    return truncate_to_seconds(F.to_timestamp_ntz(_col(c))).cast("string")


def format_millis_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS``, truncating (never rounding) below the millisecond."""
    c = F.to_timestamp_ntz(_col(c))
    millis = (_seconds_part(c) * 1000).cast("bigint") % 1000
    return F.concat(format_seconds_text(c), F.lit("."), F.lpad(millis.cast("string"), 3, "0"))


def parse_mark_text(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fff]`` text into a ``timestamp_ntz``; NULL stays NULL."""
    return F.to_timestamp_ntz(_col(c))
