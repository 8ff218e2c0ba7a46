"""Source-to-landing type mapping.

The source catalog describes each column by a relational type name plus
length, precision and scale.  ``landing_type`` turns that into the Spark type
the landing table declares, as a Column expression so the mapping runs inside
Spark over the catalog table.  Type names match case-insensitively and a
missing length, precision or scale counts as 0.

Mapping (source type -> landing type):
  int, bigint, smallint, tinyint            -> bigint
  decimal, numeric                          -> decimal(p,s)
  float, real                               -> double
  bit                                       -> boolean
  date                                      -> date
  datetime, smalldatetime, datetime2        -> timestamp_ntz (values cut to milliseconds)
  datetimeoffset                            -> timestamp
  time                                      -> string
  varchar, nvarchar, char, nchar            -> varchar(n) when 1 <= n <= 65535, else string
  text, ntext                               -> string
  varbinary, binary                         -> binary
  anything else                             -> string
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["int", "bigint", "smallint", "tinyint"]
DECIMAL_TYPES = ["decimal", "numeric"]
FLOAT_TYPES = ["float", "real"]
DATETIME_TYPES = ["datetime", "smalldatetime", "datetime2"]
CHARACTER_TYPES = ["varchar", "nvarchar", "char", "nchar"]
TEXT_TYPES = ["text", "ntext"]
BINARY_TYPES = ["varbinary", "binary"]
MAX_VARCHAR_LENGTH = 65535


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def landing_type(
    data_type: str | Column,
    length: str | Column,
    precision: str | Column,
    scale: str | Column,
) -> Column:
    """Spark type name (lower case, no spaces) for a source column description."""
    t = F.lower(F.trim(_col(data_type)))
    n = F.coalesce(_col(length), F.lit(0))
    p = F.coalesce(_col(precision), F.lit(0)).cast("string")
    s = F.coalesce(_col(scale), F.lit(0)).cast("string")
    return (
        F.when(t.isin(INTEGER_TYPES), F.lit("bigint"))
        .when(t.isin(DECIMAL_TYPES), F.concat(F.lit("decimal("), p, F.lit(","), s, F.lit(")")))
        .when(t.isin(FLOAT_TYPES), F.lit("double"))
        .when(t == "bit", F.lit("boolean"))
        .when(t == "date", F.lit("date"))
        .when(t.isin(DATETIME_TYPES), F.lit("timestamp_ntz"))
        .when(t == "datetimeoffset", F.lit("timestamp"))
        .when(t == "time", F.lit("string"))
        .when(
            t.isin(CHARACTER_TYPES) & n.between(1, MAX_VARCHAR_LENGTH),
            F.concat(F.lit("varchar("), n.cast("string"), F.lit(")")),
        )
        .when(t.isin(BINARY_TYPES), F.lit("binary"))
        .otherwise(F.lit("string"))
    )


_CHAR_LIKE = re.compile(r"^(var)?char\(\d+\)$")


def read_type(spark_type: str) -> str:
    """Type used to read or cast values: ``varchar(n)`` and ``char(n)`` read as ``string``.

    Spark enforces declared lengths only on table inserts, so DataFrame
    columns carry plain strings and the catalog keeps the declared length.
    """
    return "string" if _CHAR_LIKE.match(spark_type) else spark_type


def is_timestamp(spark_type: str) -> bool:
    return spark_type in ("timestamp_ntz", "timestamp")
