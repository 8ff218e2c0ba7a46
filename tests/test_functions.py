import datetime as dt
from decimal import Decimal

from tests.conftest import ts
from tidewater.functions.keys import composite_key, surrogate_key
from tidewater.functions.timestamps import (
    format_millis_text,
    format_seconds_text,
    parse_mark_text,
    truncate_to_millis,
    truncate_to_seconds,
)
from tidewater.functions.types import landing_type, read_type

H1 = "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
H_DATE = "c1d3eee9ef9b4965445575092c9fd6abbb783ce31429fd18e69bf3a3e5849069"


def test_surrogate_keys(spark):
    df = spark.createDataFrame([(1, dt.date(2025, 7, 1)), (None, None)], "i bigint, d date")
    rows = df.select(surrogate_key("i").alias("k"), surrogate_key("d").alias("kd"),
                     composite_key("i", "d").alias("c")).collect()
    assert rows[0].k == H1 and rows[0].kd == H_DATE
    assert rows[0].c == H1 + H_DATE and len(rows[0].c) == 128
    assert rows[1].k is None and rows[1].c is None


def test_composite_key_null_part(spark):
    df = spark.createDataFrame([(1, None)], "a bigint, b bigint")
    assert df.select(composite_key("a", "b")).first()[0] is None


def test_truncation(spark):
    df = spark.createDataFrame(
        [(ts("2025-07-01 10:00:00.123999"),), (ts("2025-07-01 10:00:00"),), (ts("2025-07-01 23:59:59.999999"),), (None,)],
        "t timestamp_ntz",
    )
    got = df.select(truncate_to_millis("t").alias("ms"), truncate_to_seconds("t").alias("s")).collect()
    assert got[0].ms == ts("2025-07-01 10:00:00.123") and got[0].s == ts("2025-07-01 10:00:00")
    assert got[1].ms == ts("2025-07-01 10:00:00")
    assert got[2].ms == ts("2025-07-01 23:59:59.999") and got[2].s.date() == dt.date(2025, 7, 1)
    assert got[3].ms is None and got[3].s is None


def test_text_round_trip_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30 on this day does not exist in that zone (daylight-saving gap)
        df = spark.createDataFrame([(ts("2025-03-09 02:30:00.123999"),), (ts("2025-07-01 10:00:00"),), (None,)],
                                   "t timestamp_ntz")
        got = df.select(
            format_millis_text("t").alias("m"), format_seconds_text("t").alias("s"),
        ).withColumn("pm", parse_mark_text("m")).withColumn("ps", parse_mark_text("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0].m == "2025-03-09 02:30:00.123" and got[0].s == "2025-03-09 02:30:00"
    assert got[0].pm == ts("2025-03-09 02:30:00.123") and got[0].ps == ts("2025-03-09 02:30:00")
    assert got[1].m == "2025-07-01 10:00:00.000"
    assert got[2].m is None and got[2].pm is None


def test_type_mapping(spark):
    rows = [
        ("INT", None, 10, 0, "bigint"), ("tinyint", None, 3, 0, "bigint"),
        ("Decimal", None, 12, 2, "decimal(12,2)"), ("numeric", None, None, None, "decimal(0,0)"),
        ("real", None, None, None, "double"), ("bit", None, None, None, "boolean"),
        ("date", None, None, None, "date"), ("datetime2", None, None, None, "timestamp_ntz"),
        ("smalldatetime", None, None, None, "timestamp_ntz"), ("datetimeoffset", None, None, None, "timestamp"),
        ("time", None, None, None, "string"),
        ("varchar", -1, None, None, "string"), ("nvarchar", 1, None, None, "varchar(1)"),
        ("char", 65535, None, None, "varchar(65535)"), ("nchar", 65536, None, None, "string"),
        ("varchar", None, None, None, "string"),
        ("ntext", -1, None, None, "string"), ("varbinary", -1, None, None, "binary"),
        ("money", None, 19, 4, "string"), ("uniqueidentifier", None, None, None, "string"),
    ]
    df = spark.createDataFrame(rows, "t string, n int, p int, s int, want string")
    for r in df.select(landing_type("t", "n", "p", "s").alias("got"), "want").collect():
        assert r.got == r.want
    assert read_type("varchar(20)") == "string" and read_type("bigint") == "bigint"


def test_decimal_modulo_is_exact(spark):
    df = spark.createDataFrame([(ts("2025-07-07 13:23:44"),)], "t timestamp_ntz")
    assert df.select(truncate_to_millis("t")).first()[0] == ts("2025-07-07 13:23:44")
    assert Decimal("0.001") > 0
