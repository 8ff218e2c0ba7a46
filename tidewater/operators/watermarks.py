"""High-water marks: stored batch cursors of incremental loads.

A mark is the greatest change stamp already loaded.  Filters against it are
strict, so a row stamped exactly at the mark is not read again, and a NULL
stamp never qualifies.  (These marks are unrelated to Spark's streaming
``withWatermark``.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timestamps import truncate_to_seconds

FLOOR_MARK = dt.datetime(1900, 1, 1)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def floor_literal() -> Column:
    return F.lit(FLOOR_MARK).cast("timestamp_ntz")


def target_watermark(target: DataFrame, column: str) -> DataFrame:
    """``COALESCE(MAX(column), 1900-01-01)`` over a table (one row, column ``mark``)."""
    return target.agg(F.coalesce(F.max(_q(column)), floor_literal()).alias("mark"))


def control_watermark(control: DataFrame, specs: DataFrame) -> DataFrame:
    """Each spec's mark from the control table, matched on the upper-cased table name.

    Specs without a control row get the floor mark.  The control table holds
    one row per table, so the join is between two tables of fixed size.
    """
    c = control.select(
        F.col("table_name").alias("__control_name"), F.col("last_updated_date").alias("__mark")
    )
    return specs.join(c, F.upper(specs["table_name"]) == c["__control_name"], "left_outer").select(
        specs["table_name"], F.coalesce(F.col("__mark"), floor_literal()).alias("mark")
    )


def incremental_filter(df: DataFrame, column: str, mark: dt.datetime | None) -> DataFrame:
    """Rows stamped strictly after ``mark``; no filter at all when ``mark`` is None (first build)."""
    if mark is None:
        return df
    return df.where(F.col(_q(column)) > F.lit(mark).cast("timestamp_ntz"))


def control_row(spark: SparkSession, table_name: str, max_stamp: dt.datetime, load_time: dt.datetime) -> DataFrame:
    """A table's row of the control table: its mark cut to the second, and the load time."""
    return spark.createDataFrame(
        [(table_name.upper(), max_stamp, load_time)],
        "table_name string, last_updated_date timestamp_ntz, load_date timestamp_ntz",
    ).select(
        "table_name",
        truncate_to_seconds("last_updated_date").alias("last_updated_date"),
        "load_date",
    )


def advance_control(
    control: DataFrame, table_name: str, max_stamp: dt.datetime, load_time: dt.datetime
) -> DataFrame:
    """Control table with ``table_name``'s row upserted: mark cut to the second, and the load time.

    The control table is small (one row per loaded table); the new row is a
    one-row DataFrame merged by name.
    """
    new = control_row(control.sparkSession, table_name, max_stamp, load_time)
    return control.where(F.col("table_name") != F.lit(table_name.upper())).unionByName(new)
