"""Everything one load run needs: source catalog, capture, specs, warehouse and control table."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.watermarks import FLOOR_MARK, advance_control, control_row
from tidewater.sources.capture import ChangeCapture
from tidewater.sources.catalog import SourceCatalog, TableSpec, read_load_specs
from tidewater.warehouse import Warehouse
from tidewater.workspace import Workspace

CONTROL_TABLE = "etl_batch_control"
CONTROL_COLUMNS = [
    ("table_name", "string"),
    ("last_updated_date", "timestamp_ntz"),
    ("load_date", "timestamp_ntz"),
]
RUN_HOUR = 2


def run_time(day: dt.date, hour: int = RUN_HOUR) -> dt.datetime:
    """When the daily run of ``day`` starts (02:00)."""
    return dt.datetime.combine(day, dt.time(hour))


class LoadContext:
    """Source side (catalog, capture, specs) and target side (warehouse, control table) of a run."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: SourceCatalog,
        capture: ChangeCapture,
        specs: list[TableSpec],
        warehouse: Warehouse,
        control_path: str | None = None,
        source=None,
        rows_per_partition: int = 50_000_000,
    ):
        self.spark = spark
        self.rows_per_partition = rows_per_partition
        self.catalog = catalog
        self.capture = capture
        self.source = source or capture  # where loads read from: anything with the same three methods
        self.specs = specs
        self.wh = warehouse
        self.control_path = control_path
        self._control_lock = threading.RLock()
        self._control_marks: dict[str, dt.datetime] | None = None
        self._control_repeats = False  # whether a table has several control rows

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        label: str = "run",
        source_columns: str = "source_columns",
        load_specs: str = "load_specs",
        batch_control: str = "batch_control",
        fresh: bool = False,
        store: str | None = None,
    ) -> "LoadContext":
        """Open a run over a folder of capture logs and configuration tables.

        The run goes on from the landing, mart and control tables that the folder
        ``store`` holds, or else the session's catalog; ``fresh`` starts without them.

        The folder holds ``src_<table>.parquet`` capture logs plus the source
        catalog, the load specs and the initial control table, each a Parquet
        table named as given.
        """
        source_dir = source_dir.rstrip("/")
        ws = Workspace.create(spark, label)
        catalog = SourceCatalog.read(spark, f"{source_dir}/{source_columns}.parquet")
        capture = ChangeCapture(spark, source_dir, catalog, workspace=ws)
        specs = read_load_specs(spark, f"{source_dir}/{load_specs}.parquet")
        wh = Warehouse(spark, ws, store, fresh)
        return cls(spark, catalog, capture, specs, wh, f"{source_dir}/{batch_control}.parquet")

    def spec(self, table: str) -> TableSpec:
        return next(s for s in self.specs if s.table_name == table)

    # -- control table -----------------------------------------------------
    def ensure_control(self) -> None:
        """Copy the initial control table into the landing database on first use."""
        with self._control_lock:
            if self.wh.exists(self.wh.raw, CONTROL_TABLE):
                return
            if self.control_path is None:
                self.wh.create_empty(self.wh.raw, CONTROL_TABLE, CONTROL_COLUMNS)
            else:
                initial = self.spark.read.parquet(self.control_path).select(
                    F.upper("table_name").alias("table_name"),
                    F.col("last_updated_date").cast("timestamp_ntz").alias("last_updated_date"),
                    F.col("load_date").cast("timestamp_ntz").alias("load_date"),
                )
                self.wh.replace(self.wh.raw, CONTROL_TABLE, initial, columns=CONTROL_COLUMNS)
            self._control_marks = None

    def control(self) -> DataFrame:
        self.ensure_control()
        return self.wh.read(self.wh.raw, CONTROL_TABLE)

    def control_mark(self, table: str) -> dt.datetime:
        """The table's control mark (matched on the upper-cased name), or the floor."""
        with self._control_lock:
            self.ensure_control()
            if self._control_marks is None:
                # one row per loaded table: a small, fixed-size table
                rows = self.control().collect()
                self._control_marks = {r.table_name: r.last_updated_date for r in rows}
                self._control_repeats = len(rows) > len(self._control_marks)
            m = self._control_marks.get(table.upper())
            return m if m is not None else FLOOR_MARK

    def advance_control(self, table: str, max_stamp: dt.datetime, load_time: dt.datetime) -> None:
        """Write the table's new mark, cut to the second; one row takes the place of all that it had."""
        with self._control_lock:
            self.control_mark(table)  # from here on the control table's rows are known
            if self._control_repeats:
                new = advance_control(self.control(), table, max_stamp, load_time)
                self.wh.replace(self.wh.raw, CONTROL_TABLE, new, columns=CONTROL_COLUMNS)
                self._control_marks = None
            else:
                self.wh.merge(self.wh.raw, CONTROL_TABLE, control_row(self.spark, table, max_stamp, load_time), "table_name", most=1)
                self._control_marks[table.upper()] = max_stamp.replace(microsecond=0)
