"""Landing loads: full (replace or append) and incremental (target or control mode).

A full load replaces or appends every row of each spec table's source.  An
incremental load reads only rows stamped after the table's mark, checks that
the delta holds no key twice, and upserts it into the landing table:

* ``target`` mode takes the mark from the landing table itself (its greatest
  stamp, in milliseconds);
* ``control`` mode takes it from the control table, and after each merged
  table writes that table's new mark there (cut to the second) -- data first,
  mark second, so a crash between the two only replays the delta.

Both modes first add source columns the landing table lacks (metadata only),
also when the delta turns out empty.  A failed table is reported and the
others go on.  Per table, the work is one job that writes the delta beside the
table and checks it while writing; how many of its rows were new is counted when
a report is asked for it, for many runs at once.

Loads read from ``ctx.source``: a folder of change captures, or a database
(:class:`tidewater.sources.jdbc.DatabaseSource`).
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.schema import missing_columns
from tidewater.operators.stats import duplicate_keys
from tidewater.operators.watermarks import FLOOR_MARK
from tidewater.plans.context import LoadContext, run_time
from tidewater.sources.catalog import TableSpec
from tidewater.warehouse import INSERTED, UPDATED, Layout, key_range_layout

log = logging.getLogger(__name__)

LOADED, NO_CHANGE, FAILED, SKIPPED = "loaded", "no_change", "failed", "skipped"

LOAD_REPORT_SCHEMA = (
    "table_name string, status string, rows_extracted bigint, rows_updated bigint, "
    "rows_inserted bigint, columns_added int, mark_before timestamp_ntz, mark_after timestamp_ntz"
)
FULL_REPORT_SCHEMA = "table_name string, status string, rows_loaded bigint"
SYNC_REPORT_SCHEMA = "table_name string, column_name string, spark_type string, position int, action string"
DUPLICATE_AUDIT = "delta_duplicate_keys"


@dataclass(eq=False)
class LoadReport:
    table_name: str
    status: str
    merge: dict | None = None  # what the table's merge reports
    columns_added: int | None = None
    mark_before: dt.datetime | None = None
    mark_after: dt.datetime | None = None
    message: str | None = None  # why the table failed, when an error stopped it

    @property
    def rows_extracted(self) -> int | None:
        return self.merge and self.merge["rows"]

    @property
    def rows_updated(self) -> int | None:
        return self.merge and self.merge[UPDATED]

    @property
    def rows_inserted(self) -> int | None:
        return self.merge and self.merge[INSERTED]

    def row(self) -> tuple:
        return (self.table_name, self.status, self.rows_extracted, self.rows_updated, self.rows_inserted,
                self.columns_added, self.mark_before, self.mark_after)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, LoadReport) and (*self.row(), self.message) == (*other.row(), other.message)


@dataclass
class FullReport:
    table_name: str
    status: str
    rows_loaded: int | None
    message: str | None = None  # why the table failed


@dataclass
class SchemaChange:
    table_name: str
    column_name: str
    spark_type: str
    position: int
    action: str  # 'create' or 'add'


def _map(ctx: LoadContext, fn: Callable, specs: list[TableSpec], parallel: int) -> list:
    """Run ``fn`` per spec, in load order; independent tables may run concurrently."""
    if parallel <= 1 or len(specs) <= 1:
        return [fn(s) for s in specs]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(fn, specs))


# -- schema -------------------------------------------------------------------
def sync_schema(ctx: LoadContext, spec: TableSpec, day: dt.date) -> list[SchemaChange]:
    """Create a missing landing table in source column order, or append the columns it lacks."""
    wh, table = ctx.wh, spec.table_name
    source = ctx.source.landing_columns(table, day)
    if not source:
        return []
    if not wh.exists(wh.raw, table):
        wh.create_empty(wh.raw, table, source)
        return [SchemaChange(table, c, t, i + 1, "create") for i, (c, t) in enumerate(source)]
    have = [c for c, _ in wh.columns(wh.raw, table)]
    new = missing_columns(source, have)
    wh.add_columns(wh.raw, table, new)
    return [SchemaChange(table, c, t, len(have) + i + 1, "add") for i, (c, t) in enumerate(new)]


def sync_landing_schema(ctx: LoadContext, day: dt.date) -> list[SchemaChange]:
    out = []
    for spec in ctx.specs:
        out.extend(sync_schema(ctx, spec, day))
    return out


# -- full loads ---------------------------------------------------------------
def full_load_table(ctx: LoadContext, spec: TableSpec, day: dt.date, mode: str = "replace") -> FullReport:
    table = spec.table_name
    columns = ctx.source.landing_columns(table, day)
    if not columns:
        return FullReport(table, SKIPPED, None)
    rows = ctx.source.landed_snapshot(table, day)
    if mode == "replace":
        layout, n = landing_layout(ctx, spec, rows)
        m = ctx.wh.replace(
            ctx.wh.raw, table, rows, columns=columns, mark_column=spec.change_column, layout=layout, spread=n < LARGE_LOAD)
    elif mode == "append":
        sync_schema(ctx, spec, day)
        m = ctx.wh.append(ctx.wh.raw, table, rows, mark_column=spec.change_column)
    else:
        raise ValueError(f"unknown full load mode {mode!r}")
    return FullReport(table, LOADED, int(m["rows"]))


INTEGRAL_TYPES = {"bigint", "int", "smallint", "tinyint"}
#: From so many rows on, a full load fills files of a fair size without gathering the rows of each partition in a shuffle.
LARGE_LOAD = 5_000_000


def landing_layout(ctx: LoadContext, spec: TableSpec, rows: DataFrame) -> tuple[Layout, int]:
    """Key ranges of about ``ctx.rows_per_partition`` rows each, for a numeric key; and the rows, or 0 if not counted.

    Daily deltas mostly hold new keys and recently created rows, so a merge
    on the key rewrites a few ranges rather than the whole table.  One small
    aggregate (row count and key span) gives how densely keys are used, so a
    small first load does not fix narrow ranges for good.
    """
    types = dict(rows.dtypes)
    if types.get(spec.key_column) not in INTEGRAL_TYPES:
        return Layout(), 0
    r = rows.agg(F.count(F.lit(1)), F.min(spec.key_column), F.max(spec.key_column)).first()
    n, lo, hi = r[0], r[1], r[2]
    if lo is None:
        return key_range_layout(spec.key_column, ctx.rows_per_partition), n
    return key_range_layout(spec.key_column, -(-(hi - lo + 1) * ctx.rows_per_partition // n)), n


def full_load(ctx: LoadContext, day: dt.date, mode: str = "replace", parallel: int = 1) -> list[FullReport]:
    """Load every spec table in full; a table that fails is reported and keeps what it had."""
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown full load mode {mode!r}")

    def load(spec: TableSpec) -> FullReport:
        try:
            return full_load_table(ctx, spec, day, mode)
        except Exception as error:
            log.exception("loading %s failed", spec.table_name)
            return FullReport(spec.table_name, FAILED, None, cause(error))

    return _map(ctx, load, ctx.specs, parallel)


def cause(error: Exception) -> str:
    """The first line that says what went wrong."""
    return next((line for line in str(error).splitlines() if line.strip()), type(error).__name__)


# -- incremental loads --------------------------------------------------------
def extract_delta(ctx: LoadContext, spec: TableSpec, day: dt.date, mark: dt.datetime) -> DataFrame:
    """Landed form of the source's rows on ``day`` whose (microsecond) stamp is after ``mark``."""
    return ctx.source.landed_changes(spec.table_name, day, spec.change_column, mark)


#: Repeated keys are kept per run, so that a run that is repeated replaces what it found before.
AUDIT_LAYOUT = Layout("concat(CAST(run_day AS STRING), '-', table_name)")


def _audit_duplicates(ctx: LoadContext, spec: TableSpec, day: dt.date, delta: DataFrame) -> None:
    """Record the keys that made a run fail, so they can be inspected later."""
    wh = ctx.wh
    rows = duplicate_keys(delta, spec.key_column).select(
        F.lit(day).alias("run_day"),
        F.lit(spec.table_name).alias("table_name"),
        F.col(f"`{spec.key_column}`").cast("bigint").alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )
    with wh._lock:
        if not wh.exists(wh.audit, DUPLICATE_AUDIT):
            wh.create_empty(
                wh.audit, DUPLICATE_AUDIT,
                [("run_day", "date"), ("table_name", "string"), ("key_value", "bigint"), ("occurrences", "bigint")],
                AUDIT_LAYOUT,
            )
        wh.rewrite_partitions(wh.audit, DUPLICATE_AUDIT, [f"{day}-{spec.table_name}"], lambda old: rows)


def incremental_load_table(
    ctx: LoadContext,
    spec: TableSpec,
    day: dt.date,
    mode: str = "target",
    load_time: dt.datetime | None = None,
    on_merged: Callable[[TableSpec], None] | None = None,
) -> LoadReport:
    wh, table = ctx.wh, spec.table_name
    if not ctx.source.landing_columns(table, day):
        return LoadReport(table, SKIPPED)
    added = len(sync_schema(ctx, spec, day))
    mark_before = current_mark(ctx, spec, mode)
    delta = extract_delta(ctx, spec, day, mark_before)
    most = ctx.source.most_rows(table) if ctx.source is ctx.capture else None
    m = wh.merge(wh.raw, table, delta, spec.key_column, spec.change_column, most)
    rep = LoadReport(table, NO_CHANGE, m, added, mark_before, mark_before)
    if m["rows"] == 0:
        return rep
    if m["repeated"]:
        rep.status, rep.message = FAILED, f"{m['repeated']} keys stand in more than one changed row"
        _audit_duplicates(ctx, spec, day, delta)
        return rep
    rep.status = LOADED
    if on_merged is not None:
        on_merged(spec)
    if mode == "control":
        ctx.advance_control(table, m["mark"], load_time or run_time(day))
    rep.mark_after = current_mark(ctx, spec, mode)
    return rep


def current_mark(ctx: LoadContext, spec: TableSpec, mode: str) -> dt.datetime:
    """The table's mark: its greatest landed stamp, or its row in the control table."""
    if mode == "control":
        return ctx.control_mark(spec.table_name)
    return ctx.wh.mark(ctx.wh.raw, spec.table_name, spec.change_column)


def incremental_load(
    ctx: LoadContext,
    day: dt.date,
    mode: str = "target",
    load_time: dt.datetime | None = None,
    on_merged: Callable[[TableSpec], None] | None = None,
    parallel: int = 1,
    specs: list[TableSpec] | None = None,
) -> list[LoadReport]:
    """One incremental run over all specs (or just ``specs``), in load order; a failed table does not stop the others."""
    if mode == "control":
        ctx.ensure_control()
    if mode not in ("target", "control"):
        raise ValueError(f"unknown incremental mode {mode!r}")

    def load(spec: TableSpec) -> LoadReport:
        try:
            return incremental_load_table(ctx, spec, day, mode, load_time, on_merged)
        except Exception as error:
            log.exception("loading %s failed", spec.table_name)
            mark = current_mark(ctx, spec, mode) if ctx.wh.exists(ctx.wh.raw, spec.table_name) else None
            return LoadReport(spec.table_name, FAILED, mark_before=mark, mark_after=mark, message=cause(error))

    return _map(ctx, load, ctx.specs if specs is None else specs, parallel)


def reports_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in reports], LOAD_REPORT_SCHEMA)


def full_reports_frame(spark: SparkSession, reports: list[FullReport]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.status, r.rows_loaded) for r in reports], FULL_REPORT_SCHEMA)


def schema_changes_frame(spark: SparkSession, changes: list[SchemaChange]) -> DataFrame:
    return spark.createDataFrame(
        [(c.table_name, c.column_name, c.spark_type, c.position, c.action) for c in changes],
        SYNC_REPORT_SCHEMA,
    )

