"""The daily job and replays of it.

``refresh_warehouse`` is one day: a target-mode landing load, then, only if
no table failed, the staging views are republished and each mart gets its
incremental build.  A replay runs the first full load and first builds on the
first run day, then one daily run per later day, each on the state the
previous day left -- a backfill of the daily job.  Each day's tables are
written before the next day starts, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.plans import loads
from tidewater.plans.context import LoadContext
from tidewater.plans.models import MART_MODELS, STAGING, MartModel, STAGING_MODELS, materialize_incremental, publish_staging
from tidewater.sources.catalog import TableSpec

MODEL_REPORT_SCHEMA = "model string, kind string, row_count bigint, rows_merged bigint"


@dataclass
class ModelReport:
    model: str
    kind: str  # 'view' or 'table'
    counter: Callable[[], int]  # gives the model's rows on that day
    rows_merged: int | None
    status: str = ""
    mark: dt.datetime | None = None
    landing_mark: dt.datetime | None = None

    @property
    def row_count(self) -> int:
        return self.counter()

    def row(self) -> tuple:
        return (self.model, self.kind, self.row_count, self.rows_merged)


def build_models(ctx: LoadContext, parallel: int = 1, models: list[MartModel] = MART_MODELS) -> list[ModelReport]:
    """Republish the staging views and build each mart (first or incremental build)."""
    wh = ctx.wh
    out = []
    for m in STAGING_MODELS:
        if not wh.exists(wh.raw, m.landing_table):
            continue
        publish_staging(wh, m.name)
        # a staging view is a projection: one row per landed row
        out.append(ModelReport(m.name, "view", wh.row_counter(wh.raw, m.landing_table), None))

    def build(mart):
        r = materialize_incremental(wh, mart)
        landing = STAGING[mart.staging].landing_table
        return ModelReport(
            mart.name, "table", r.counter, r.rows_merged, r.status,
            mark=wh.mark(wh.mart, mart.name, mart.stamp),
            landing_mark=wh.mark(wh.raw, landing, mart.stamp),
        )

    marts = [m for m in models if wh.exists(wh.raw, STAGING[m.staging].landing_table)]
    out.extend(loads._map(ctx, build, marts, parallel))
    return out


def refresh_warehouse(
    ctx: LoadContext, day: dt.date, parallel: int = 1, models: list[MartModel] = MART_MODELS
) -> tuple[list[loads.LoadReport], list[ModelReport]]:
    """Target-mode landing, then views and marts unless a table failed to load."""
    reports = loads.incremental_load(ctx, day, "target", parallel=parallel)
    if any(r.status == loads.FAILED for r in reports):
        return reports, []
    return reports, build_models(ctx, parallel, models)


def first_day(ctx: LoadContext, day: dt.date, with_models: bool, parallel: int = 1, models: list[MartModel] = MART_MODELS) -> None:
    loads.full_load(ctx, day, "replace", parallel=parallel)
    if with_models:
        build_models(ctx, parallel, models)


@dataclass
class Replay:
    """Reports of every daily run after the first day, and the warehouse they left."""

    ctx: LoadContext
    first_day: dt.date
    last_day: dt.date
    mode: str
    loads: list[tuple[dt.date, loads.LoadReport]] = field(default_factory=list)
    models: list[tuple[dt.date, ModelReport]] = field(default_factory=list)
    complete: bool = True  # whether all tables of the load specs took part

    def load_frame(self) -> DataFrame:
        rows = [(d, *r.row()) for d, r in self.loads]
        return self.ctx.spark.createDataFrame(rows, "run_day date, " + loads.LOAD_REPORT_SCHEMA)

    def model_frame(self) -> DataFrame:
        rows = [(d, *r.row()) for d, r in self.models]
        return self.ctx.spark.createDataFrame(rows, "run_day date, " + MODEL_REPORT_SCHEMA)

    def lag_frame(self) -> DataFrame:
        """Per run day and mart: the mart's mark, its landing table's mark and the gap in seconds."""
        rows = [
            (d, r.model, r.mark, r.landing_mark,
             None if r.mark is None or r.landing_mark is None else (r.landing_mark - r.mark).total_seconds())
            for d, r in self.models if r.kind == "table"
        ]
        return self.ctx.spark.createDataFrame(
            rows, "run_day date, model string, mart_mark timestamp_ntz, landing_mark timestamp_ntz, lag_seconds double"
        )

    def build_status_frame(self) -> DataFrame:
        """Per run day and mart: how its incremental build ended ('merged', 'no_change', 'failed')."""
        rows = [(d, r.model, r.status, r.rows_merged) for d, r in self.models if r.kind == "table"]
        return self.ctx.spark.createDataFrame(
            rows, "run_day date, model string, status string, rows_merged bigint"
        )


def run_days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def capture_span(ctx: LoadContext) -> tuple[dt.date, dt.date]:
    """First and last run day the captures cover (least and greatest ``extract_day``)."""
    return span_of(ctx.capture, ctx.specs)


def span_of(capture, specs) -> tuple[dt.date, dt.date]:
    parts = [
        capture.history(s.table_name).select("extract_day")
        for s in specs
        if capture.exists(s.table_name)
    ]
    allday = parts[0]
    for p in parts[1:]:
        allday = allday.unionByName(p)
    r = allday.agg(F.min("extract_day"), F.max("extract_day")).first()
    return r[0], r[1]


def replay(
    ctx: LoadContext,
    start: dt.date | None = None,
    end: dt.date | None = None,
    mode: str = "target",
    with_models: bool = False,
    parallel: int = 4,
    models: list[MartModel] = MART_MODELS,
) -> Replay:
    """Full load on ``start``, then one daily run per day up to ``end``.

    ``mode='target'`` replays target-mode loads (``with_models`` adds the
    views and ``models`` of the daily job); ``mode='control'`` replays
    control-mode loads carrying the control table from day to day.
    """
    if start is None or end is None:
        lo, hi = capture_span(ctx)
        start, end = start or lo, end or hi
    out = Replay(ctx, start, end, mode)
    first_day(ctx, start, with_models, parallel, models)
    if mode == "control":
        ctx.ensure_control()
    days = run_days(start + dt.timedelta(days=1), end)
    if mode == "target" and with_models:
        for day in days:
            reps, built = refresh_warehouse(ctx, day, parallel, models)
            out.models.extend((day, m) for m in built)
            out.loads.extend((day, r) for r in reps)
        return out

    # landing tables do not depend on each other: none waits for another's day to end
    def all_days(spec: TableSpec) -> list[loads.LoadReport]:
        return [loads.incremental_load(ctx, day, mode, specs=[spec])[0] for day in days]

    by_table = loads._map(ctx, all_days, ctx.specs, parallel)
    out.loads.extend((day, reports[i]) for i, day in enumerate(days) for reports in by_table)
    return out


def stored_state(ctx: LoadContext, day: dt.date) -> DataFrame:
    """One row per landing table and mart: its columns, rows and greatest change stamp."""
    wh = ctx.wh
    names = [(wh.raw, s.table_name) for s in ctx.specs] + [(wh.mart, m.name) for m in MART_MODELS]
    rows = [
        (day, f"{db}.{name}", [c for c, _ in wh.columns(db, name)], wh.row_count(db, name), wh.mark(db, name, "last_updated_date", None))
        for db, name in names if wh.exists(db, name)
    ]
    return ctx.spark.createDataFrame(rows, "run_day date, table_name string, column_names array<string>, row_count bigint, mark timestamp_ntz")
