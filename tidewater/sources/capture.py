"""Source tables kept as a change capture.

Each source table ``T`` is a capture log ``src_T``: every version of every
physical source row, with four capture columns (``change_seq``, ``src_row``,
``extract_day``, ``is_deleted``) ahead of the business columns.  What a
loader reading ``T`` on run day ``d`` sees is the *snapshot* S(T, d): among
versions with ``extract_day <= d``, the one with the greatest ``change_seq``
per ``src_row``, unless that version is a delete.

Rather than re-deriving the snapshot with a shuffle for every day, the log is
turned once into a *version index*: each distinct version with the first run
day on which a newer version of its row becomes visible (``superseded_on``).
A version belongs to S(T, d) exactly when

    extract_day <= d  and  (superseded_on is NULL or superseded_on > d)
    and not is_deleted

so every snapshot, and every day's delta (snapshot rows stamped after the
mark), becomes a filter that Parquet can push down.  The index is sorted by
change stamp within files, so a delta read skips row groups whose stamps lie
below the mark.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, _parse_datatype_string

from tidewater.functions.timestamps import truncate_to_millis
from tidewater.functions.types import is_timestamp
from tidewater.sources.catalog import SourceCatalog, SourceColumn
from tidewater.workspace import Workspace, path_exists

CAPTURE_FIELDS = [
    StructField("change_seq", LongType(), False),
    StructField("src_row", LongType(), False),
    StructField("extract_day", DateType(), False),
    StructField("is_deleted", BooleanType(), False),
]
CAPTURE_COLUMNS = [f.name for f in CAPTURE_FIELDS]
#: Name of the original change stamp beside landed columns and in the files of a version index.
STAMP = "source_stamp"


def landed_form(df: DataFrame, columns: list[SourceColumn], keep: list[str] = ()) -> DataFrame:
    """Cast each column to its landing type; timestamps are cut to the millisecond.

    Column names are folded to lower case and appear in source ordinal order,
    after any ``keep`` columns, which pass through unchanged.
    """
    out = [F.col(k) for k in keep]
    for c in columns:
        v = F.col(c.name).cast(c.read_type)
        if is_timestamp(c.spark_type):
            v = truncate_to_millis(v)
        out.append(v.alias(c.name.lower()))
    return df.select(*out)


class ChangeCapture:
    """Reads ``src_<table>.parquet`` capture logs from a folder, with explicit schemas."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        catalog: SourceCatalog,
        workspace: Workspace | None = None,
        prefix: str = "src_",
    ):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.catalog = catalog
        self.workspace = workspace
        self.prefix = prefix
        self._index: dict[str, DataFrame] = {}
        self._landed: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}
        self._lock = threading.Lock()

    def path(self, table: str) -> str:
        return f"{self.source_dir}/{self.prefix}{table}.parquet"

    def exists(self, table: str) -> bool:
        return self.catalog.has_table(table) and path_exists(self.spark, self.path(table))

    def schema(self, table: str) -> StructType:
        """Explicit read schema: capture columns, then every business column ever listed."""
        fields = list(CAPTURE_FIELDS)
        for c in self.catalog.columns(table):
            fields.append(StructField(c.name, _parse_datatype_string(c.read_type), True))
        return StructType(fields)

    def history(self, table: str) -> DataFrame:
        """Every captured version, read with the declared schema."""
        return self.spark.read.schema(self.schema(table)).parquet(self.path(table))

    def build_index(self, table: str) -> DataFrame:
        """Distinct versions with the day each one is superseded (lazy plan)."""
        by_row = Window.partitionBy("src_row").orderBy("change_seq")
        later = by_row.rangeBetween(1, Window.unboundedFollowing)
        return (
            self.history(table)
            .repartition("src_row")  # both steps below need a row's versions together: the log is shuffled once
            # rows equal in change_seq are copies made by the capture: keep one
            .dropDuplicates(["src_row", "change_seq"])
            .withColumn("superseded_on", F.min("extract_day").over(later))
        )

    def versions(self, table: str) -> DataFrame:
        """The version index; written once into the workspace when there is one."""
        with self._lock:
            if table in self._index:
                return self._index[table]
            idx = self.build_index(table)
            if self.workspace is not None:
                stamp = self._stamp_column(table)
                loc = self.workspace.path("source_index", table)
                ordered = idx.withColumnRenamed(stamp, STAMP).sortWithinPartitions(STAMP) if stamp else idx
                seen = Observation()
                ordered.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(loc)
                self._rows[table] = seen.get["rows"]
                idx = self.spark.read.schema(ordered.schema).parquet(loc)
                idx = idx.withColumnRenamed(STAMP, stamp) if stamp else idx
            self._index[table] = idx
            return idx

    def most_rows(self, table: str) -> int | None:
        """No read of the table gives more rows than this; None if its versions were not counted yet."""
        return self._rows.get(table)

    def _stamp_column(self, table: str) -> str | None:
        names = [c.name for c in self.catalog.columns(table)]
        return "last_updated_date" if "last_updated_date" in names else None

    @staticmethod
    def current_on(day: dt.date) -> Column:
        d = F.lit(day)
        return (
            (F.col("extract_day") <= d)
            & (F.col("superseded_on").isNull() | (F.col("superseded_on") > d))
            & ~F.col("is_deleted")
        )

    def snapshot_versions(self, table: str, day: dt.date) -> DataFrame:
        """S(T, d) with capture columns kept (for audits that need ``change_seq``)."""
        return self.versions(table).where(self.current_on(day))

    def snapshot(self, table: str, day: dt.date) -> DataFrame:
        """S(T, d): business columns the source has on ``day``, values unchanged."""
        cols = [c.name for c in self.catalog.columns(table, day)]
        return self.snapshot_versions(table, day).select(*cols)

    def landed_snapshot(self, table: str, day: dt.date) -> DataFrame:
        """The landed form of S(T, d)."""
        return landed_form(self.snapshot(table, day), self.catalog.columns(table, day))

    def landing_columns(self, table: str, day: dt.date) -> list[tuple[str, str]]:
        """Columns the source has on ``day``, with their landing types; none if it lacks the table."""
        return self.catalog.landing_columns(table, day) if self.exists(table) else []

    def landed_changes(self, table: str, day: dt.date, stamp_column: str, mark: dt.datetime) -> DataFrame:
        """The landed form of the rows of S(T, d) whose (microsecond) stamp is strictly after ``mark``."""
        on, columns = f"DATE'{day}'", self.landing_columns(table, day)
        changes = self._landed_versions(table, stamp_column).where(
            f"source_stamp > TIMESTAMP_NTZ'{mark}' AND extract_day <= {on} AND (superseded_on IS NULL OR superseded_on > {on}) AND NOT is_deleted")
        return changes.select(*[name for name, _ in columns])

    def _landed_versions(self, table: str, stamp_column: str) -> DataFrame:
        """The version index in landed form, with the original stamp: a view of it that each day filters."""
        versions = self.versions(table).withColumn(STAMP, F.col(stamp_column))
        with self._lock:
            if table not in self._landed:
                own = [STAMP, "extract_day", "superseded_on", "is_deleted"]
                self._landed[table] = landed_form(versions, self.catalog.columns(table), keep=own)
            return self._landed[table]

    def changed_since(self, table: str, day: dt.date, stamp_column: str, mark: dt.datetime) -> DataFrame:
        """Rows of S(T, d) whose (microsecond) stamp is strictly after ``mark``; NULL never qualifies."""
        cols = [c.name for c in self.catalog.columns(table, day)]
        return (
            self.versions(table)
            .where(F.col(stamp_column) > F.lit(mark).cast("timestamp_ntz"))
            .where(self.current_on(day))
            .select(*cols)
        )

    def changed_on(self, table: str, day: dt.date) -> DataFrame:
        """Rows of S(T, d) whose chosen version first appears on ``day``, whatever their stamps."""
        cols = [c.name for c in self.catalog.columns(table, day)]
        return (
            self.versions(table)
            .where(F.col("extract_day") == F.lit(day))
            .where(self.current_on(day))
            .select(*cols)
        )

    def read_as_of(self, table: str, day: dt.date) -> DataFrame:
        """S(T, d) straight from the log, without an index: one aggregation over ``src_row``.

        Used for one-off reads; repeated reads go through :meth:`versions`.
        """
        cols = [c.name for c in self.catalog.columns(table, day)]
        latest = (
            self.history(table)
            .where(F.col("extract_day") <= F.lit(day))
            .groupBy("src_row")
            .agg(F.max_by(F.struct("is_deleted", *cols), "change_seq").alias("v"))
        )
        return latest.where(~F.col("v.is_deleted")).select(*[F.col(f"v.{c}").alias(c) for c in cols])
