"""Physical plan checks: marks reach the Parquet scan, the target is not shuffled, no Python runs per row."""

import datetime as dt
import os

import pytest

from tidewater.operators.upsert import upsert
from tidewater.operators.watermarks import incremental_filter
from tidewater.plans import loads
from tidewater.plans.context import LoadContext
from tidewater.plans.models import publish_staging


def plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def ctx(spark, data_dir):
    c = LoadContext.open(spark, os.path.join(data_dir, "sf0.001"), "plans-test", fresh=True)
    loads.full_load(c, dt.date(2025, 8, 14))
    return c


def test_delta_filters_are_pushed_to_the_scan(ctx):
    spec = ctx.spec("sales")
    mark = ctx.wh.mark("raw", "sales", "last_updated_date")
    p = plan(loads.extract_delta(ctx, spec, dt.date(2025, 8, 15), mark))
    assert "GreaterThan(source_stamp" in p and "LessThanOrEqual(extract_day" in p
    assert "Exchange" not in p and "PythonUDF" not in p and "BatchEvalPython" not in p


def test_merge_reads_only_the_partitions_concerned(ctx):
    spec = ctx.spec("sales")
    delta = loads.extract_delta(ctx, spec, dt.date(2025, 8, 15), ctx.wh.mark("raw", "sales", "last_updated_date"))
    p = plan(upsert(ctx.wh.read("raw", "sales", ["0"]), delta, "saleid"))
    assert "PartitionFilters: [isnotnull(__part" in p or "PartitionFilters: [(__part" in p
    # NULL keys are spread over tasks
    assert "__salt" in p and "FullOuter" in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_mart_delta_filter_reaches_landing_scan(ctx):
    view = publish_staging(ctx.wh, "stg_sales")
    mark = dt.datetime(2025, 8, 14)
    p = plan(incremental_filter(view.select("fact_sales_key", "last_updated_date"), "last_updated_date", mark))
    assert "GreaterThan(last_updated_date" in p
    read_schema = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("saleamount" not in line for line in read_schema)


def test_read_source_by_logical_name(ctx, spark):
    from tidewater.sources import read_source

    assert read_source(spark, "raw", "sales").count() == ctx.wh.row_count("raw", "sales")


def test_staging_models_are_views(ctx, spark):
    view = publish_staging(ctx.wh, "stg_customer")
    assert spark.catalog.getTable("staging.stg_customer").tableType == "VIEW"
    assert view.count() == ctx.wh.row_count("raw", "customer")


def test_version_index_shuffles_the_log_once(ctx):
    p = plan(ctx.capture.build_index("sales"))
    exchanges = {line.strip() for line in p.splitlines() if line.startswith("(") and ") Exchange" in line}
    assert len(exchanges) == 1


def test_first_fact_build_shuffles_rows_without_hashed_keys(ctx):
    from tidewater.plans.models import MARTS, dealt_staging

    p = plan(dealt_staging(ctx.wh, MARTS["fct_sales"]))
    shuffled = p.split(") Exchange\n")[1].splitlines()[0]
    assert "saleid" in shuffled and "_key" not in shuffled


def test_changes_are_read_from_the_version_index_itself(ctx):
    delta = loads.extract_delta(ctx, ctx.spec("sales"), dt.date(2025, 8, 15), dt.datetime(2025, 8, 14))
    assert all("/source_index/" in f for f in delta.inputFiles())


def test_large_full_loads_do_not_shuffle_the_rows(ctx, monkeypatch):
    spread, replace = [], ctx.wh.replace
    monkeypatch.setattr(ctx.wh, "replace", lambda *a, **k: spread.append(k["spread"]) or replace(*a, **k))
    for least in (10**9, 1):
        monkeypatch.setattr(loads, "LARGE_LOAD", least)
        loads.full_load_table(ctx, ctx.spec("product"), dt.date(2025, 8, 14))
    assert spread == [True, False]
