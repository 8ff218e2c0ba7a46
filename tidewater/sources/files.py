"""File sources: whole tables from Parquet or CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def full_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None,
              **options) -> DataFrame:
    """All rows and columns of a file table; an explicit schema skips inference."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
