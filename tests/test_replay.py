"""The daily replay against a brute-force day-by-day simulation in DuckDB."""

import datetime as dt
import os

import duckdb
import pytest

from tidewater.plans import daily
from tidewater.plans.context import LoadContext
from tidewater.plans.oracles import FLOOR, SALES_COLS, landed, merge, source_as_of

START, END = dt.date(2025, 7, 1), dt.date(2025, 7, 12)


def simulate(folder: str, mode: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW src_sales AS SELECT * FROM read_parquet('{folder}/src_sales.parquet')")
    con.execute(f"CREATE VIEW batch_control AS SELECT * FROM read_parquet('{folder}/batch_control.parquet')")
    con.execute(f"CREATE TABLE l AS SELECT * FROM {landed(source_as_of('sales', SALES_COLS, str(START)), SALES_COLS)}")
    if mode == "target":
        mark = con.execute(f"SELECT coalesce(max(last_updated_date), {FLOOR}) FROM l").fetchall()[0][0]
    else:
        got = con.execute("SELECT last_updated_date FROM batch_control WHERE table_name = 'SALES'").fetchall()
        mark = got[0][0] if got else dt.datetime(1900, 1, 1)
    reports = []
    day = START + dt.timedelta(days=1)
    while day <= END:
        snapshot = source_as_of("sales", SALES_COLS, str(day))
        changed = f"(SELECT * FROM {snapshot} WHERE last_updated_date > ?)"
        con.execute(f"CREATE OR REPLACE TABLE d AS SELECT * FROM {landed(changed, SALES_COLS)}", [mark])
        n = con.execute("SELECT count(*) FROM d").fetchall()[0][0]
        dups = con.execute("SELECT count(*) FROM (SELECT saleid FROM d WHERE saleid IS NOT NULL GROUP BY saleid HAVING count(*) > 1)").fetchall()[0][0]
        before = mark
        if n == 0:
            reports.append((day, "no_change", 0, 0, 0, before, before))
        elif dups:
            reports.append((day, "failed", n, 0, 0, before, before))
        else:
            upd = con.execute("SELECT count(*) FROM l JOIN d ON l.saleid = d.saleid").fetchall()[0][0]
            ins = con.execute("SELECT count(*) FROM d WHERE saleid IS NULL OR saleid NOT IN (SELECT saleid FROM l WHERE saleid IS NOT NULL)").fetchall()[0][0]
            con.execute(f"CREATE OR REPLACE TABLE l2 AS SELECT * FROM {merge('l', 'd', 'saleid', SALES_COLS)}")
            con.execute("DROP TABLE l")
            con.execute("ALTER TABLE l2 RENAME TO l")
            if mode == "target":
                mark = con.execute("SELECT max(last_updated_date) FROM l").fetchall()[0][0]
            else:
                mark = con.execute("SELECT date_trunc('second', max(last_updated_date)) FROM d").fetchall()[0][0]
            reports.append((day, "loaded", n, upd, ins, before, mark))
        day += dt.timedelta(days=1)
    final = sorted(con.execute(f"SELECT {SALES_COLS} FROM l").fetchall(), key=repr)
    return reports, final


@pytest.mark.parametrize("mode", ["target", "control"])
def test_replay_matches_simulation(spark, data_dir, mode):
    folder = os.path.join(data_dir, "sf0.001")
    ctx = LoadContext.open(spark, folder, f"replay-test-{mode}", fresh=True)
    rp = daily.replay(ctx, START, END, mode=mode, with_models=False, parallel=4)
    got = [
        (d, r.status, r.rows_extracted, r.rows_updated, r.rows_inserted, r.mark_before, r.mark_after)
        for d, r in rp.loads if r.table_name == "sales"
    ]
    want, final = simulate(folder, mode)
    assert got == want
    landed_rows = sorted((tuple(r) for r in ctx.wh.read("raw", "sales").collect()), key=repr)
    assert landed_rows == final
    assert all(a[6] >= a[5] for a in got)  # marks never go backwards
    if mode == "control":
        control = {r.table_name: r.last_updated_date for r in ctx.control().collect()}
        assert control["SALES"] == want[-1][6]


def test_mart_lag_reads_the_marks_of_the_tables(spark, data_dir):
    from pyspark.sql import functions as F

    folder = os.path.join(data_dir, "sf0.001")
    ctx = LoadContext.open(spark, folder, "replay-lag-test", fresh=True)
    rp = daily.replay(ctx, START, dt.date(2025, 7, 4), with_models=True, parallel=4)
    last = {r.model: r for r in rp.lag_frame().where(F.col("run_day") == dt.date(2025, 7, 4)).collect()}
    landing = {"dim_customer": "customer", "dim_product": "product", "dim_region": "region", "fct_sales": "sales"}
    for mart, table in landing.items():
        mart_max = ctx.wh.read("mart", mart).agg(F.max("last_updated_date")).first()[0]
        raw_max = ctx.wh.read("raw", table).agg(F.max("last_updated_date")).first()[0]
        row = last[mart]
        assert (row.mart_mark, row.landing_mark) == (mart_max, raw_max)
        assert row.lag_seconds == (raw_max - mart_max).total_seconds()


def test_registering_again_restores_the_catalog(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = LoadContext.open(spark, folder, "register-first", fresh=True)
    daily.replay(first, START, dt.date(2025, 7, 3), with_models=True, parallel=4)
    rows = spark.table("raw.sales").count(), spark.table("mart.fct_sales").count()
    second = LoadContext.open(spark, folder, "register-second", fresh=True)
    daily.first_day(second, START, with_models=False, parallel=4)
    first.wh.register()
    assert (spark.table("raw.sales").count(), spark.table("mart.fct_sales").count()) == rows


def landed_sql_for_end() -> str:
    return landed(source_as_of("sales", SALES_COLS, str(END)), SALES_COLS)


def simulate_warehouse(folder: str, end: dt.date):
    from tidewater.plans.oracles import (
        CUSTOMER_COLS, FACT_COLUMN_LIST, FACT_OF, PRODUCT_COLS, REGION_COLS, STG_CUSTOMER_OF, STG_PRODUCT_OF,
        STG_REGION_OF,
    )

    specs = {
        "customer": (CUSTOMER_COLS, "customerid"), "product": (PRODUCT_COLS, "productid"),
        "region": (REGION_COLS, "regionid"), "sales": (SALES_COLS, "saleid"),
    }
    marts = {
        "dim_customer": ("customer", STG_CUSTOMER_OF, "customer_key, customer_id, customer_name, last_updated_date", "customer_key"),
        "dim_product": ("product", STG_PRODUCT_OF, "product_key, product_id, product_name, last_updated_date", "product_key"),
        "dim_region": ("region", STG_REGION_OF, "region_key, region_id, region_name, last_updated_date", "region_key"),
        "fct_sales": ("sales", FACT_OF, FACT_COLUMN_LIST, "fact_sales_key"),
    }
    con = duckdb.connect()
    for t in specs:
        con.execute(f"CREATE VIEW src_{t} AS SELECT * FROM read_parquet('{folder}/src_{t}.parquet')")

    def count(sql):
        return con.execute(sql).fetchall()[0][0]

    def replace(table, sql):
        con.execute(f"CREATE OR REPLACE TABLE {table}_next AS {sql}")
        con.execute(f"DROP TABLE IF EXISTS {table}")
        con.execute(f"ALTER TABLE {table}_next RENAME TO {table}")

    for t, (cols, _) in specs.items():
        con.execute(f"CREATE TABLE l_{t} AS SELECT * FROM {landed(source_as_of(t, cols, str(START)), cols)}")
    for m, (t, stg, mcols, _) in marts.items():
        con.execute(f"CREATE TABLE {m} AS SELECT {mcols} FROM ({stg.replace('{src}', 'l_' + t)})")
    reports = []
    day = START + dt.timedelta(days=1)
    while day <= end:
        failed = False
        for t, (cols, key) in specs.items():
            mark = count(f"SELECT coalesce(max(last_updated_date), {FLOOR}) FROM l_{t}")
            snapshot = source_as_of(t, cols, str(day))
            con.execute(f"CREATE OR REPLACE TABLE d AS SELECT * FROM {landed(f'(SELECT * FROM {snapshot} WHERE last_updated_date > ?)', cols)}", [mark])
            if count(f"SELECT count(*) FROM (SELECT {key} FROM d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"):
                failed = True
            elif count("SELECT count(*) FROM d"):
                replace(f"l_{t}", f"SELECT * FROM {merge(f'l_{t}', 'd', key, cols)}")
        if not failed:
            for m, (t, stg, mcols, key) in marts.items():
                mark = count(f"SELECT coalesce(max(last_updated_date), {FLOOR}) FROM {m}")
                con.execute(f"CREATE OR REPLACE TABLE md AS SELECT {mcols} FROM ({stg.replace('{src}', 'l_' + t)}) WHERE last_updated_date > ?", [mark])
                n = count("SELECT count(*) FROM md")
                dups = count(f"SELECT count(*) FROM (SELECT {key} FROM md WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
                merged = 0
                if n and not dups:
                    replace(m, f"SELECT * FROM {merge(m, 'md', key, mcols)}")
                    merged = n
                reports.append((day, m, count(f"SELECT count(*) FROM {m}"), merged))
        day += dt.timedelta(days=1)
    finals = {m: sorted(con.execute(f"SELECT * FROM {m}").fetchall(), key=repr) for m in marts}
    return sorted(reports, key=repr), finals


def test_warehouse_replay_matches_simulation(spark, data_dir):
    from tidewater.plans.models import FACT_COLUMNS

    folder = os.path.join(data_dir, "sf0.001")
    end = dt.date(2025, 7, 6)
    ctx = LoadContext.open(spark, folder, "warehouse-sim-test", fresh=True)
    rp = daily.replay(ctx, START, end, with_models=True, parallel=4)
    got = sorted(((d, r.model, r.row_count, r.rows_merged) for d, r in rp.models if r.kind == "table"), key=repr)
    want, finals = simulate_warehouse(folder, end)
    assert got == want
    for mart, rows in finals.items():
        df = ctx.wh.read("mart", mart)
        if mart == "fct_sales":
            df = df.select(*FACT_COLUMNS)
        assert sorted((tuple(r) for r in df.collect()), key=repr) == rows
