"""The source catalog and the load configuration.

``source_columns`` describes every source column (name, ordinal position,
type name, length, precision, scale and the first run day it exists).  It is
metadata of fixed size, so the loaders read it once into the driver to build
DDL and explicit read schemas; the row data itself never passes the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.types import landing_type, read_type

CATALOG_COLUMNS = [
    "table_name",
    "column_name",
    "ordinal_position",
    "data_type",
    "character_maximum_length",
    "numeric_precision",
    "numeric_scale",
]


@dataclass(frozen=True)
class SourceColumn:
    table_name: str
    name: str
    ordinal: int
    data_type: str
    spark_type: str
    added_on: dt.date

    @property
    def read_type(self) -> str:
        return read_type(self.spark_type)


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    key_column: str
    change_column: str
    load_order: int


def read_load_specs(spark: SparkSession, path: str) -> list[TableSpec]:
    """Tables to load, in load order (a small configuration table)."""
    rows = spark.read.parquet(path).orderBy("load_order", "table_name").collect()
    return [
        TableSpec(r.table_name.lower(), r.key_column.lower(), r.change_column.lower(), r.load_order)
        for r in rows
    ]


def read_source(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """A landed table or an upstream model by its logical name, ``namespace.table``, from the catalog."""
    return spark.table(f"`{namespace}`.`{table}`")


def describe_columns(source_columns: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Each source column with its type description, in ordinal order, as of ``day``."""
    df = source_columns
    if day is not None:
        df = df.where(F.col("added_on") <= F.lit(day))
    return df.select(*CATALOG_COLUMNS).orderBy("table_name", "ordinal_position")


def map_types(source_columns: DataFrame) -> DataFrame:
    """Every source column with the landing type it maps to."""
    return source_columns.select(
        "table_name",
        "column_name",
        landing_type(
            "data_type", "character_maximum_length", "numeric_precision", "numeric_scale"
        ).alias("spark_type"),
    )


class SourceCatalog:
    """Column metadata of the source tables, with the landing type of each column."""

    def __init__(self, source_columns: DataFrame):
        self.frame = source_columns
        rows = (
            source_columns.select(
                F.lower("table_name").alias("table_name"),
                F.lower("column_name").alias("column_name"),
                "ordinal_position",
                "data_type",
                landing_type(
                    "data_type", "character_maximum_length", "numeric_precision", "numeric_scale"
                ).alias("spark_type"),
                "added_on",
            )
            .dropDuplicates(["table_name", "column_name"])
            .collect()
        )
        self._columns = sorted(
            (
                SourceColumn(
                    r.table_name, r.column_name, r.ordinal_position, r.data_type, r.spark_type, r.added_on
                )
                for r in rows
            ),
            key=lambda c: (c.table_name, c.ordinal, c.name),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SourceCatalog":
        return cls(spark.read.parquet(path))

    def columns(self, table: str, day: dt.date | None = None) -> list[SourceColumn]:
        """Columns the source table has on ``day`` (all ever listed when ``day`` is None)."""
        table = table.lower()
        return [
            c
            for c in self._columns
            if c.table_name == table and (day is None or c.added_on <= day)
        ]

    def has_table(self, table: str, day: dt.date | None = None) -> bool:
        return bool(self.columns(table, day))

    def landing_columns(self, table: str, day: dt.date | None = None) -> list[tuple[str, str]]:
        return [(c.name, c.spark_type) for c in self.columns(table, day)]
