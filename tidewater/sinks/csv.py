"""Conventional CSV export that reads back without loss.

Spark's CSV writer does not quote values with edge spaces or tabs, and its
reader turns a quoted empty string into NULL.  This exporter renders each
field in Spark itself -- NULL as an empty unquoted field, an empty string as
``""``, and any value holding a comma, quote, tab, line break or edge space
quoted with quotes doubled -- and writes the lines as text.  Rows are spread
over ``files`` output buckets; each bucket gets the header line first, so
every file is a complete CSV document.  No row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_SENTINEL = "\u0001"


def _text_form(c: Column, type_name: str) -> Column:
    if type_name == "timestamp_ntz":
        from tidewater.functions.timestamps import format_millis_text

        return format_millis_text(c)
    return c.cast("string")


def render_field(c: Column) -> Column:
    """CSV text of a string column; NULL stays NULL (written as an empty field)."""
    needs_quotes = c.rlike('[,"\\t\\r\\n]') | c.startswith(" ") | c.endswith(" ") | (c == F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(c)


def render_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: fields in text form joined by commas."""
    types = dict(df.dtypes)
    fields = [F.coalesce(render_field(_text_form(F.col(f"`{c}`"), types[c])), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def export_csv(df: DataFrame, path: str, files: int = 8) -> None:
    """Write ``df`` as CSV files with a header line under ``path`` (``bucket=<n>/`` subfolders)."""
    spark = df.sparkSession
    header = ",".join(df.columns)
    lines = render_lines(df).select(
        "line",
        F.pmod(F.xxhash64("line"), F.lit(files)).cast("int").alias("bucket"),
        F.lit(1).alias("__order"),
    )
    headers = spark.range(files).select(
        F.lit(header).alias("line"), F.col("id").cast("int").alias("bucket"), F.lit(0).alias("__order")
    )
    (
        headers.unionByName(lines)
        .repartition(files, "bucket")
        .sortWithinPartitions("bucket", "__order")
        .drop("__order")
        .write.partitionBy("bucket")
        .mode("errorifexists")
        .text(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported CSV back with every field as a string; empty unquoted fields are NULL."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_SENTINEL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(path)
        .select(*columns)
    )
