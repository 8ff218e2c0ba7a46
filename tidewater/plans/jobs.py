"""Named jobs of the warehouse runbook.

Each job takes a Spark session and the folder holding the capture logs and
configuration tables, runs the loads and builds it describes in a fresh
workspace, and returns its result as a DataFrame.  Run days are keyword
parameters; the defaults are the days of the runbook's standard scenarios.

Replays run the daily job over the whole capture span.  A job replays only the
tables and marts that its result needs, and goes by an earlier replay of the same
session if that has them.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timestamps import (
    format_millis_text,
    format_seconds_text,
    parse_mark_text,
    truncate_to_millis,
)
from tidewater.operators import checks as chk
from tidewater.operators.stats import approx_distinct_keys as approx_keys
from tidewater.operators.watermarks import control_watermark as control_marks
from tidewater.operators.watermarks import target_watermark as target_mark
from tidewater.plans import daily, loads, reports
from tidewater.plans.context import LoadContext
from tidewater.plans.models import (
    FACT_COLUMNS,
    MARTS,
    SALE_MONTH,
    STAGING_MODELS,
    apply_staging,
    materialize_incremental,
    publish_staging,
    rebuild_full,
)
from tidewater.sinks.csv import export_csv, read_csv_text
from tidewater.sources.capture import ChangeCapture, landed_form
from tidewater.sources.catalog import SourceCatalog, describe_columns, map_types, read_load_specs
from tidewater.streaming.upserts import StreamMerge, run_stream_merge
from tidewater.warehouse import key_range_layout
from tidewater.workspace import file_versions

D = dt.date
DAY0 = D(2025, 8, 14)
DAY1 = D(2025, 8, 15)
LAST_DAY = D(2025, 9, 28)
SCAN_MARK = dt.datetime(2025, 8, 14, 2, 0, 0)
LANDED_TABLES = ["customer", "product", "region", "sales"]
SALES_COLUMNS = ["saleid", "customerid", "productid", "regionid", "saleamount", "saledate", "last_updated_date"]


def _src(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _catalog(spark: SparkSession, source_dir: str) -> SourceCatalog:
    return SourceCatalog.read(spark, _src(source_dir, "source_columns"))


def _new_run(spark: SparkSession, source_dir: str, label: str) -> LoadContext:
    """A run that starts without the tables of earlier jobs."""
    return LoadContext.open(spark, source_dir, label, fresh=True)


def _capture(spark: SparkSession, source_dir: str) -> ChangeCapture:
    return ChangeCapture(spark, source_dir, _catalog(spark, source_dir))


# -- source reads and column functions ------------------------------------------
def read_source_as_of(spark: SparkSession, source_dir: str, day: dt.date = DAY1) -> DataFrame:
    """S(sales, d): the source as a loader sees it on ``day``, read with its declared types."""
    return _capture(spark, source_dir).read_as_of("sales", day)


def incremental_scan(spark: SparkSession, source_dir: str, day: dt.date = DAY1,
                     mark: dt.datetime = SCAN_MARK) -> DataFrame:
    """Source sales rows changed strictly after ``mark``, filtered in the scan of the version index."""
    ctx = _new_run(spark, source_dir, "incremental-scan")
    return ctx.capture.changed_since("sales", day, "last_updated_date", mark)


def conform_sales_types(spark: SparkSession, source_dir: str, day: dt.date = DAY1) -> DataFrame:
    """S(sales, d) cast to the landing types, timestamps cut to the millisecond."""
    cap = _capture(spark, source_dir)
    return landed_form(cap.read_as_of("sales", day), cap.catalog.columns("sales", day))


def _distinct_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _capture(spark, source_dir).history("sales").select("change_seq", "last_updated_date").dropDuplicates(["change_seq"])


def truncate_timestamps_ms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source change stamp next to its millisecond truncation."""
    return _distinct_versions(spark, source_dir).select(
        "change_seq", "last_updated_date", truncate_to_millis("last_updated_date").alias("last_updated_ms")
    )


def format_timestamps_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change stamps as millisecond text and as second-precision text."""
    return _distinct_versions(spark, source_dir).select(
        "change_seq",
        format_millis_text("last_updated_date").alias("mark_text"),
        format_seconds_text("last_updated_date").alias("second_text"),
    )


def parse_watermark_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark text parsed back into timestamps (millisecond and second forms)."""
    text = format_timestamps_text(spark, source_dir)
    return text.select(
        "change_seq",
        parse_mark_text("mark_text").alias("parsed_ms"),
        parse_mark_text("second_text").alias("parsed_s"),
    )


def map_source_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source column with its landing type."""
    return map_types(spark.read.parquet(_src(source_dir, "source_columns")))


def describe_source_columns(spark: SparkSession, source_dir: str, day: dt.date = D(2025, 8, 14)) -> DataFrame:
    """Source columns with type, length, precision and scale, in ordinal order, as of ``day``."""
    return describe_columns(spark.read.parquet(_src(source_dir, "source_columns")), day)


def control_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each spec's mark from the initial control table (floor when it has no row)."""
    return control_marks(
        spark.read.parquet(_src(source_dir, "batch_control")),
        spark.read.parquet(_src(source_dir, "load_specs")).select("table_name"),
    )


# -- single loads ---------------------------------------------------------------
def _landed(ctx: LoadContext, table: str) -> DataFrame:
    return ctx.wh.read(ctx.wh.raw, table)


def full_load_replace(spark: SparkSession, source_dir: str, day: dt.date = DAY1) -> DataFrame:
    """Replace every landing table with the source on ``day``; one report row per spec."""
    ctx = _new_run(spark, source_dir, "full-load-replace")
    return loads.full_reports_frame(spark, loads.full_load(ctx, day, "replace", parallel=4))


def full_load_append(spark: SparkSession, source_dir: str, first: dt.date = DAY0, second: dt.date = DAY1) -> DataFrame:
    """Append-mode full loads on two days into an empty catalog; returns raw.customer."""
    ctx = _new_run(spark, source_dir, "full-load-append")
    for day in (first, second):
        loads.full_load(ctx, day, "append")
    return _landed(ctx, "customer")


def target_watermark(spark: SparkSession, source_dir: str, day: dt.date = DAY1) -> DataFrame:
    """Each landed table's greatest change stamp after a full load (floor when none)."""
    ctx = _new_run(spark, source_dir, "target-watermark")
    loads.full_load(ctx, day, "replace", parallel=4)
    parts = [
        target_mark(_landed(ctx, t), ctx.spec(t).change_column).select(F.lit(t).alias("table_name"), "mark")
        for t in LANDED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _two_day(spark, source_dir, label, mode="target", d0=DAY0, d1=DAY1):
    ctx = _new_run(spark, source_dir, label)
    loads.full_load(ctx, d0, "replace", parallel=4)
    reps = loads.incremental_load(ctx, d1, mode, parallel=1 if mode == "control" else 4)
    return ctx, reps


def incremental_load_target_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load on the first day, one target-mode run on the next; the run's report."""
    _, reps = _two_day(spark, source_dir, "incremental-target")
    return loads.reports_frame(spark, reps)


def incremental_load_control_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load, then one control-mode run with the initial control table; the run's report."""
    _, reps = _two_day(spark, source_dir, "incremental-control", mode="control")
    return loads.reports_frame(spark, reps)


def advance_control_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control table after a control-mode run."""
    ctx, _ = _two_day(spark, source_dir, "advance-control", mode="control")
    return ctx.control()


def landed_sales_target_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx, _ = _two_day(spark, source_dir, "landed-sales-target")
    return _landed(ctx, "sales")


def landed_customer_target_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx, _ = _two_day(spark, source_dir, "landed-customer-target")
    return _landed(ctx, "customer")


def landed_product_target_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx, _ = _two_day(spark, source_dir, "landed-product-target")
    return _landed(ctx, "product")


def landed_sales_control_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx, _ = _two_day(spark, source_dir, "landed-sales-control", mode="control")
    return _landed(ctx, "sales")


def rerun_load_same_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of a second, identical target-mode run on the same day."""
    ctx, _ = _two_day(spark, source_dir, "rerun-same-day")
    return loads.reports_frame(spark, loads.incremental_load(ctx, DAY1, "target", parallel=4))


class _Interrupted(BaseException):
    """Stops a whole run, as a lost process would; table errors are caught and reported."""


def resume_interrupted_load(spark: SparkSession, source_dir: str, table: str = "sales") -> DataFrame:
    """A control-mode run stops after merging ``table`` but before its control row; the day is rerun."""
    ctx = _new_run(spark, source_dir, "resume-interrupted")
    loads.full_load(ctx, DAY0, "replace", parallel=4)
    ctx.ensure_control()

    def stop(spec):
        if spec.table_name == table:
            raise _Interrupted(f"stopped after merging {table}")

    try:
        loads.incremental_load(ctx, DAY1, "control", on_merged=stop)
    except _Interrupted:
        pass
    loads.incremental_load(ctx, DAY1, "control")
    return _landed(ctx, table)


def sync_landing_schema(spark: SparkSession, source_dir: str, skip: str = "product") -> DataFrame:
    """Create missing landing tables and append new columns; one row per column created or added."""
    ctx = _new_run(spark, source_dir, "sync-schema")
    specs = ctx.specs
    ctx.specs = [s for s in specs if s.table_name != skip]
    loads.full_load(ctx, DAY0, "replace", parallel=4)
    ctx.specs = specs
    return loads.schema_changes_frame(spark, loads.sync_landing_schema(ctx, DAY1))


def upsert_by_key(spark: SparkSession, source_dir: str, table: str = "sales") -> DataFrame:
    """Merge the rows whose latest version first appears on the second day, whatever their stamps."""
    ctx = _new_run(spark, source_dir, "upsert-by-key")
    loads.full_load(ctx, DAY0, "replace", parallel=4)
    spec = ctx.spec(table)
    delta = landed_form(ctx.capture.changed_on(table, DAY1), ctx.catalog.columns(table, DAY1))
    loads.sync_schema(ctx, spec, DAY1)
    ctx.wh.merge(ctx.wh.raw, table, delta, spec.key_column, spec.change_column)
    return _landed(ctx, table)


# -- staging, marts and checks --------------------------------------------------
def _staged(spark, source_dir, label, day=LAST_DAY):
    ctx = _new_run(spark, source_dir, label)
    loads.full_load(ctx, day, "replace", parallel=4)
    return ctx


def stg_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_staging(_staged(spark, source_dir, "stg-customer").wh, "stg_customer")


def stg_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_staging(_staged(spark, source_dir, "stg-product").wh, "stg_product")


def stg_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_staging(_staged(spark, source_dir, "stg-region").wh, "stg_region")


def stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_staging(_staged(spark, source_dir, "stg-sales").wh, "stg_sales")


def _two_builds(spark, source_dir, mart, d0=DAY0, d1=DAY1, unique_key=None):
    ctx = _new_run(spark, source_dir, f"two-builds-{mart}")
    m = MARTS[mart]
    loads.full_load(ctx, d0, "replace", parallel=4)
    publish_staging(ctx.wh, m.staging)
    materialize_incremental(ctx.wh, m)
    loads.incremental_load(ctx, d1, "target", parallel=4)
    publish_staging(ctx.wh, m.staging)
    materialize_incremental(ctx.wh, m, unique_key=unique_key)
    return ctx


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _two_builds(spark, source_dir, "dim_customer")
    return ctx.wh.read(ctx.wh.mart, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _two_builds(spark, source_dir, "dim_product")
    return ctx.wh.read(ctx.wh.mart, "dim_product")


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _two_builds(spark, source_dir, "dim_region", D(2025, 7, 20), D(2025, 7, 21))
    return ctx.wh.read(ctx.wh.mart, "dim_region")


def _fact(wh) -> DataFrame:
    """The fact's columns, without the partition column of its layout."""
    return wh.read(wh.mart, "fct_sales").select(*FACT_COLUMNS)


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = _two_builds(spark, source_dir, "fct_sales")
    return _fact(ctx.wh)


def fct_sales_one_row_per_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact with its second build merged on sale_key instead of the composite key."""
    ctx = _two_builds(spark, source_dir, "fct_sales", unique_key="sale_key")
    return _fact(ctx.wh)


def null_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a NULL composite key after the two builds, by which parts are NULL."""
    ctx = _two_builds(spark, source_dir, "fct_sales")
    return reports.null_fact_keys(_fact(ctx.wh))


DECLARED_CHECKS = [
    chk.Check("stg_customer", "customer_id", "unique"),
    chk.Check("stg_customer", "customer_id", "not_null"),
    chk.Check("stg_product", "product_id", "unique"),
    chk.Check("stg_product", "product_id", "not_null"),
    chk.Check("stg_region", "region_id", "unique"),
    chk.Check("stg_region", "region_id", "not_null"),
    chk.Check("stg_sales", "sale_id", "not_null"),
    chk.Check("stg_sales", "customer_id", "not_null"),
    chk.Check("stg_sales", "product_id", "not_null"),
    chk.Check("stg_sales", "sale_date", "not_null"),
    chk.Check("dim_customer", "customer_id", "unique"),
    chk.Check("dim_customer", "customer_id", "not_null"),
    chk.Check("dim_product", "product_id", "unique"),
    chk.Check("dim_product", "product_id", "not_null"),
    chk.Check("dim_region", "region_id", "unique"),
    chk.Check("dim_region", "region_id", "not_null"),
]


def run_data_tests(spark: SparkSession, source_dir: str, day: dt.date = LAST_DAY) -> DataFrame:
    """The sixteen declared checks on the staging views and first-built dimensions."""
    ctx = _staged(spark, source_dir, "data-tests", day)
    models = {m.name: publish_staging(ctx.wh, m.name) for m in STAGING_MODELS}
    for dim in ("dim_customer", "dim_product", "dim_region"):
        materialize_incremental(ctx.wh, MARTS[dim], models[MARTS[dim].staging])
        models[dim] = ctx.wh.read(ctx.wh.mart, dim)
    return chk.run_checks(models, DECLARED_CHECKS)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-NULL landed sale id held by more than one row."""
    return chk.check_unique(_landed(_staged(spark, source_dir, "check-unique"), "sales"), "saleid")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed sales row whose customer id is NULL."""
    return chk.check_not_null(_landed(_staged(spark, source_dir, "check-not-null"), "sales"), "customerid")


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count and estimated distinct key count per landed table."""
    ctx = _staged(spark, source_dir, "approx-keys")
    parts = [
        approx_keys(_landed(ctx, t), ctx.spec(t).key_column).select(
            F.lit(t).alias("table_name"), "row_count", "distinct_keys"
        )
        for t in LANDED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily job on the second day, after a full load and first builds on the first."""
    ctx = _new_run(spark, source_dir, "refresh-warehouse")
    daily.first_day(ctx, DAY0, with_models=True, parallel=4)
    _, models = daily.refresh_warehouse(ctx, DAY1, parallel=4)
    return spark.createDataFrame([m.row() for m in models], daily.MODEL_REPORT_SCHEMA)


def export_table_csv(spark: SparkSession, source_dir: str, table: str = "customer", day: dt.date = DAY1) -> DataFrame:
    """Export the landed table to CSV and read the files back, every field as text."""
    ctx = _new_run(spark, source_dir, "export-csv")
    landed = ctx.capture.landed_snapshot(table, day)
    path = ctx.wh.workspace.path("export", table)
    export_csv(landed, path)
    return read_csv_text(spark, path, landed.columns)


# -- replays ----------------------------------------------------------------------
_REPLAYS: dict[tuple, list[daily.Replay]] = {}
_REPLAY_LOCK = threading.Lock()


def shared_replay(spark: SparkSession, source_dir: str, mode: str = "target", tables: list[str] | None = None,
                  marts: list[str] = ()) -> daily.Replay:
    """The daily job replayed over the capture span, for ``tables`` (None: all) and ``marts``.

    Landing tables do not depend on each other, and a mart only on its own table.
    Within a session a replay is used again as long as the source files stay the
    same; its tables are registered again then, as other jobs use the same names.
    """
    key = (spark.sparkContext.applicationId, mode, source_dir.rstrip("/"), file_versions(spark, source_dir))
    with _REPLAY_LOCK:
        for done in _REPLAYS.setdefault(key, []):
            held = {s.table_name for s in done.ctx.specs}
            if (done.complete if tables is None else held >= set(tables)) and set(marts) <= set(done.ctx.wh.tables("mart")):
                done.ctx.wh.register()
                return done
        specs = read_load_specs(spark, _src(source_dir, "load_specs"))
        first, last = daily.span_of(_capture(spark, source_dir), specs)
        ctx = _new_run(spark, source_dir, f"replay-{mode}")
        ctx.specs = [s for s in specs if tables is None or s.table_name in tables]
        models = [MARTS[m] for m in marts]
        done = daily.replay(ctx, first, last, mode=mode, with_models=bool(models), parallel=4, models=models)
        done.complete = tables is None
        _REPLAYS[key].append(done)
        return done


ALL_MARTS = list(MARTS)


def daily_load_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_replay(spark, source_dir).load_frame()


def daily_load_replay_control_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_replay(spark, source_dir, "control").load_frame()


def warehouse_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_replay(spark, source_dir, marts=ALL_MARTS).model_frame()


def mart_build_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each mart's incremental build ended on each day of the replay.

    A mart whose delta holds a key twice fails and keeps its mark, so the
    same delta fails again every later day; this shows such frozen marts.
    """
    return shared_replay(spark, source_dir, marts=ALL_MARTS).build_status_frame()


def mart_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each mart's mark trails its landing table's mark after each day of the replay.

    A mart that keeps failing its build (see :func:`mart_build_status`) falls
    further behind every day while its landing table moves on.
    """
    return shared_replay(spark, source_dir, marts=ALL_MARTS).lag_frame()


def control_table_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The control table after the control-mode replay: one mark per loaded table."""
    return shared_replay(spark, source_dir, "control").ctx.control()


def landed_sales_control_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """raw.sales after the control-mode replay, to set against the target-mode landing."""
    wh = shared_replay(spark, source_dir, "control", ["sales"]).ctx.wh
    return wh.read(wh.raw, "sales")


def _replayed(spark, source_dir, table: str) -> DataFrame:
    wh = shared_replay(spark, source_dir, tables=[table]).ctx.wh
    return wh.read(wh.raw, table)


def landed_sales_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replayed(spark, source_dir, "sales")


def landed_customer_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replayed(spark, source_dir, "customer")


def landed_region_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _replayed(spark, source_dir, "region")


def fct_sales_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(shared_replay(spark, source_dir, tables=["sales"], marts=["fct_sales"]).ctx.wh)


def dim_customer_after_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = shared_replay(spark, source_dir, tables=["customer"], marts=["dim_customer"]).ctx.wh
    return wh.read(wh.mart, "dim_customer")


def fact_double_counted_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.double_counted_sales(fct_sales_after_replay(spark, source_dir))


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = shared_replay(spark, source_dir, marts=ALL_MARTS).ctx.wh
    dims = {
        "customer": (wh.read(wh.mart, "dim_customer"), "customer_key"),
        "product": (wh.read(wh.mart, "dim_product"), "product_key"),
        "region": (wh.read(wh.mart, "dim_region"), "region_key"),
    }
    return reports.orphan_keys(wh.read(wh.mart, "fct_sales"), dims)


def reconcile_fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = shared_replay(spark, source_dir, tables=["sales"], marts=["fct_sales"]).ctx.wh
    return reports.reconcile_totals_by_date(wh.read(wh.raw, "sales"), wh.read(wh.mart, "fct_sales"))


def reconcile_landing_to_source(spark: SparkSession, source_dir: str) -> DataFrame:
    rp = shared_replay(spark, source_dir, tables=["sales"])
    landed = rp.ctx.wh.read(rp.ctx.wh.raw, "sales")
    source = rp.ctx.capture.landed_snapshot("sales", rp.last_day)
    return reports.reconcile_multisets(landed, source, SALES_COLUMNS)


def rebuild_fct_sales_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the fact and rebuild it from the replayed landing as a first build."""
    landed = _replayed(spark, source_dir, "sales")
    wh = _new_run(spark, source_dir, "rebuild-fct").wh
    rebuild_full(wh, MARTS["fct_sales"], apply_staging(spark, "stg_sales", landed))
    return _fact(wh)


def late_change_versions(spark: SparkSession, source_dir: str, table: str = "sales") -> DataFrame:
    """Source changes each daily run left out: NULL-stamped, not after the mark, or the run failed."""
    rp = shared_replay(spark, source_dir, tables=[table])
    spec = rp.ctx.spec(table)
    runs = [(d, r.status, r.mark_before) for d, r in rp.loads if r.table_name == table]
    runs_df = spark.createDataFrame(runs, "run_day date, status string, mark_before timestamp_ntz")
    return reports.late_changes(rp.ctx.capture.versions(table), runs_df, spec.key_column, spec.change_column)


def delta_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys held more than once in a daily delta (each made that table's run fail)."""
    wh = shared_replay(spark, source_dir).ctx.wh
    if wh.exists(wh.audit, loads.DUPLICATE_AUDIT):
        return wh.read(wh.audit, loads.DUPLICATE_AUDIT)
    return spark.createDataFrame([], "run_day date, table_name string, key_value bigint, occurrences bigint")


# -- streams ------------------------------------------------------------------------
def _stream_into(spark, source_dir, label, table, key, shape, columns, layout, db="raw"):
    ctx = _new_run(spark, source_dir, label)
    cap, wh = ctx.capture, ctx.wh
    merge = StreamMerge(wh, getattr(wh, db), table, key, shape, columns, layout)
    # a one-file glob: the stream source lists it relative to the folder
    run_stream_merge(spark, cap.path("sales")[:-1] + "[t]", cap.source_dir, cap.schema("sales"), merge,
                     wh.workspace.path("streams", table, "checkpoint"))
    return wh.read(getattr(wh, db), table)


def stream_upsert_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream captured sales changes into raw.sales, upserting each on saleid as it arrives."""
    cat = _catalog(spark, source_dir)
    cols = cat.columns("sales")

    def shape(batch: DataFrame) -> DataFrame:
        return landed_form(batch, cols, keep=["change_seq"])

    return _stream_into(spark, source_dir, "stream-upsert", "sales", "saleid", shape,
                        cat.landing_columns("sales"), key_range_layout("saleid", 50_000_000))


def stream_fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream captured sales changes straight into mart.fct_sales, merging on the composite key."""
    cat = _catalog(spark, source_dir)
    cols = cat.columns("sales")

    def shape(batch: DataFrame) -> DataFrame:
        staged = apply_staging(spark, "stg_sales", landed_form(batch, cols, keep=["change_seq"]), keep=["change_seq"])
        return staged.select("change_seq", *FACT_COLUMNS)

    return _stream_into(spark, source_dir, "stream-fct", "fct_sales", "fact_sales_key", shape,
                        FACT_TYPES, SALE_MONTH, db="mart")


FACT_TYPES = [
    ("fact_sales_key", "string"), ("sale_key", "string"), ("customer_key", "string"),
    ("product_key", "string"), ("region_key", "string"), ("sale_date_key", "string"),
    ("sale_date", "date"), ("sale_amount", "decimal(12,2)"), ("last_updated_date", "timestamp_ntz"),
]
