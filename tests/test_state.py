"""Runs that know only what the catalog holds, against one run that does everything."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import ts, write_source_folder
from tests.test_loads import CATALOG, CONTROL, ITEM, ROWS, SPECS, D, rows
from tidewater.plans import loads
from tidewater.plans.context import LoadContext
from tidewater.plans.models import MartModel, materialize_incremental
from tidewater.warehouse import Layout

MODEL = MartModel("dim_item", "stg_item", "itemid", ("itemid", "name", "last_updated_date"),
                  layout=Layout("coalesce(CAST(itemid % 2 AS STRING), 'none')", ("itemid",)))


@pytest.fixture
def folder(tmp_path):
    return write_source_folder(tmp_path / "src", {"item": (ITEM, ROWS)}, CATALOG, SPECS, CONTROL)


@pytest.mark.parametrize(("mode", "width"), [("target", 2), ("control", 50_000_000)])
def test_each_day_in_a_new_run(spark, folder, mode, width):
    def days(new_run_each_day):
        ctx, seen = None, []
        for day in (1, 2, 3, 4):
            if ctx is None or new_run_each_day:
                ctx = LoadContext.open(spark, folder, "state", fresh=day == 1)
                ctx.rows_per_partition = width
            done = loads.full_load(ctx, D(2025, 7, 1)) if day == 1 else loads.incremental_load(ctx, D(2025, 7, day), mode)
            built = materialize_incremental(ctx.wh, MODEL, spark.table("raw.item"))
            seen += [done, built, rows(spark.table("raw.item")), rows(spark.table("mart.dim_item")), rows(ctx.control())]
        return seen

    assert days(True) == days(False)
    assert spark.table("raw.item").columns == ["itemid", "name", "last_updated_date", "color"]
    assert spark.table("mart.dim_item").columns == list(MODEL.columns)


def test_full_load_over_a_table_of_another_program(spark, folder):
    LoadContext.open(spark, folder, "clean", fresh=True).wh.drop("raw", "item")
    spark.range(3).write.saveAsTable("raw.item")
    loads.full_load(LoadContext.open(spark, folder, "over"), D(2025, 7, 1))
    assert spark.table("raw.item").columns == ["itemid", "name", "last_updated_date"]
    kept = [t.name for t in spark.catalog.listTables("raw") if t.name.startswith("item_replaced_")]
    assert [spark.table(f"raw.{t}").count() for t in kept] == [3]


def test_a_mark_never_goes_back(spark, folder):
    wh = LoadContext.open(spark, folder, "marks", fresh=True).wh
    layout = Layout("CAST(id AS STRING)", ("id",))
    frame = lambda *r: spark.createDataFrame(r, "id int, at timestamp_ntz")
    wh.replace("raw", "marked", frame((1, ts("2025-01-08")), (2, ts("2025-01-01")), (3, ts("2025-01-02"))), mark_column="at", layout=layout)
    wh.merge("raw", "marked", frame((2, ts("2025-01-03"))), "id", mark_column="at")
    wh.merge("raw", "marked", frame((3, ts("2025-01-06"))), "id", mark_column="at")
    assert wh.mark("raw", "marked", "at") == ts("2025-01-08") == wh.read("raw", "marked").agg(F.max("at")).first()[0]


def test_control_rows_are_merged_unless_a_table_has_several(spark, tmp_path):
    for n, more in enumerate(([], [dict(CONTROL[0], table_name="item")])):
        ctx = LoadContext.open(spark, write_source_folder(tmp_path / str(n), {"item": (ITEM, ROWS)}, CATALOG, SPECS, CONTROL + more), "control", fresh=True)
        ctx.ensure_control()
        written = ctx.wh.state("raw", "etl_batch_control").location
        ctx.advance_control("item", ts("2025-07-01 13:00:00.5"), ts("2025-07-02 02:00:00"))
        assert rows(ctx.control()) == [("ITEM", ts("2025-07-01 13:00:00"), ts("2025-07-02 02:00:00"))]
        assert ctx.control_mark("item") == ts("2025-07-01 13:00:00")
        assert (ctx.wh.state("raw", "etl_batch_control").location == written) == (not more)
