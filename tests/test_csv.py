import datetime as dt

from tidewater.sinks.csv import export_csv, read_csv_text


def test_csv_round_trip(spark, tmp_path):
    # made-up values for the test: edge spaces, tabs, quotes, commas, line breaks, empty and NULL
    rows = [(1, " lead", dt.datetime(2025, 7, 1, 10, 0, 0, 123000)), (2, "trail ", None), (3, "a\tb", None),
            (4, 'q"uote', None), (5, "c,omma", None), (6, "line\nbreak", None), (7, "", None), (8, None, None),
            (9, "plain", None), (10, "ü é 中", None), (None, "x", None)]
    df = spark.createDataFrame(rows, "id bigint, name string, t timestamp_ntz")
    path = str(tmp_path / "out")
    export_csv(df, path, files=3)
    back = read_csv_text(spark, path, ["id", "name", "t"])
    want = sorted([(None if i is None else str(i), n, None if t is None else "2025-07-01 10:00:00.123") for i, n, t in rows], key=repr)
    assert sorted([tuple(r) for r in back.collect()], key=repr) == want
    text = "".join(p.read_text() for p in (tmp_path / "out").rglob("*.txt"))
    assert '" lead"' in text and '"trail "' in text and '"a\tb"' in text and '"q""uote"' in text
    assert text.count("id,name,t\n") == len(list((tmp_path / "out").rglob("*.txt")))


def test_export_job_reads_back_every_customer_exactly(spark, data_dir):
    import os

    import duckdb

    from tidewater.plans import jobs
    from tidewater.plans.oracles import landed, source_as_of

    folder = os.path.join(data_dir, "sf0.001")
    got = sorted((tuple(r) for r in jobs.export_table_csv(spark, folder).collect()), key=repr)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW src_customer AS SELECT * FROM read_parquet('{folder}/src_customer.parquet')")
    cols = "customerid, customername, last_updated_date, segment"
    rows = con.execute(f"SELECT * FROM {landed(source_as_of('customer', cols, '2025-08-15'), cols)}").fetchall()
    want = [
        (
            None if i is None else str(i),
            name,
            None if t is None else t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}",
            seg,
        )
        for i, name, t, seg in rows
    ]
    assert got == sorted(want, key=repr)
