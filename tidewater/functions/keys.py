"""Hashed surrogate keys.

A surrogate key is the lower-case hex SHA-256 of the value's text form
(integers in decimal, dates as yyyy-MM-dd).  A composite key concatenates one
hash per part with no separator, so it is NULL as soon as one part is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: str | Column) -> Column:
    """SHA-256 hex digest of the value's string form; NULL stays NULL."""
    return F.sha2(_col(c).cast("string"), 256)


def composite_key(*cols: str | Column) -> Column:
    """One hash per column, concatenated; NULL if any part is NULL."""
    return F.concat(*[surrogate_key(c) for c in cols])
