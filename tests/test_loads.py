import datetime as dt

import pyarrow as pa
import pytest

from tests.conftest import ts, write_source_folder
from tidewater.plans import loads
from tidewater.plans.context import LoadContext

D = dt.date
ITEM = pa.schema([
    ("change_seq", pa.int64()), ("src_row", pa.int64()), ("extract_day", pa.date32()), ("is_deleted", pa.bool_()),
    ("itemid", pa.int64()), ("name", pa.string()), ("last_updated_date", pa.timestamp("us")), ("color", pa.string()),
])


def v(seq, row, day, deleted, itemid, name, stamp, color=None):
    return dict(change_seq=seq, src_row=row, extract_day=day, is_deleted=deleted, itemid=itemid, name=name,
                last_updated_date=ts(stamp) if stamp else None, color=color)


# Made-up capture for the tests: updates, a capture copy, a NULL key, a NULL stamp,
# a delete, a late stamp, a column that appears on day 3, and a key held twice on day 3.
ROWS = [
    v(1, 1, D(2025, 7, 1), False, 1, "a", "2025-06-30 10:00:00.250500"),
    v(2, 2, D(2025, 7, 1), False, 2, "b", "2025-06-30 11:00:00"),
    v(2, 2, D(2025, 7, 1), False, 2, "b", "2025-06-30 11:00:00"),
    v(3, 3, D(2025, 7, 1), False, None, "n", "2025-06-30 09:00:00"),
    v(4, 4, D(2025, 7, 1), False, 4, "late", None),
    v(5, 1, D(2025, 7, 2), False, 1, "a2", "2025-07-01 12:00:00.000100"),
    v(6, 5, D(2025, 7, 2), False, 5, "e", "2025-07-01 13:00:00.000500"),
    v(7, 2, D(2025, 7, 2), True, 2, "b", "2025-06-30 11:00:00"),
    v(8, 6, D(2025, 7, 2), False, 6, "old", "2025-06-01 00:00:00"),
    v(9, 1, D(2025, 7, 3), False, 1, "a3", "2025-07-02 08:00:00", "red"),
    v(10, 7, D(2025, 7, 3), False, 7, "x", "2025-07-02 09:00:00", "blue"),
    v(11, 8, D(2025, 7, 3), False, 7, "x-dup", "2025-07-02 09:30:00", "blue"),
    v(12, 8, D(2025, 7, 4), True, 7, "x-dup", "2025-07-02 09:30:00", "blue"),
]
CATALOG = [
    dict(table_name="item", column_name="itemid", ordinal_position=1, data_type="bigint",
         character_maximum_length=None, numeric_precision=19, numeric_scale=0, added_on=D(2025, 7, 1)),
    dict(table_name="item", column_name="name", ordinal_position=2, data_type="nvarchar",
         character_maximum_length=-1, numeric_precision=None, numeric_scale=None, added_on=D(2025, 7, 1)),
    dict(table_name="item", column_name="last_updated_date", ordinal_position=3, data_type="datetime2",
         character_maximum_length=None, numeric_precision=None, numeric_scale=None, added_on=D(2025, 7, 1)),
    dict(table_name="item", column_name="color", ordinal_position=4, data_type="varchar",
         character_maximum_length=10, numeric_precision=None, numeric_scale=None, added_on=D(2025, 7, 3)),
]
SPECS = [dict(table_name="item", key_column="itemid", change_column="last_updated_date", load_order=1),
         dict(table_name="ghost", key_column="ghostid", change_column="last_updated_date", load_order=2)]
CONTROL = [dict(table_name="ITEM", last_updated_date=ts("2025-06-30 10:00:00"), load_date=ts("2025-06-30 02:00:00"))]


@pytest.fixture(params=[50_000_000, 2], ids=["one-range", "key-ranges-of-2"])
def ctx(spark, tmp_path, request):
    folder = write_source_folder(tmp_path / "src", {"item": (ITEM, ROWS)}, CATALOG, SPECS, CONTROL)
    c = LoadContext.open(spark, folder, "test", fresh=True)
    c.rows_per_partition = request.param
    return c


def rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


def test_snapshot_index_matches_direct_read(ctx):
    for day in [D(2025, 7, 1), D(2025, 7, 2), D(2025, 7, 3), D(2025, 7, 4)]:
        assert rows(ctx.capture.snapshot("item", day)) == rows(ctx.capture.read_as_of("item", day))
    assert ctx.capture.snapshot("item", D(2025, 7, 1)).count() == 4  # the capture copy counts once


def test_target_mode_days(ctx):
    full = loads.full_load(ctx, D(2025, 7, 1))
    assert [(r.table_name, r.status, r.rows_loaded) for r in full] == [("item", "loaded", 4), ("ghost", "skipped", None)]
    assert ctx.wh.mark("raw", "item", "last_updated_date") == ts("2025-06-30 11:00:00")

    day2 = loads.incremental_load(ctx, D(2025, 7, 2))
    r = day2[0]
    assert (r.status, r.rows_extracted, r.rows_updated, r.rows_inserted, r.columns_added) == ("loaded", 2, 1, 1, 0)
    assert r.mark_after == ts("2025-07-01 13:00:00")  # landed stamps are cut to the millisecond
    assert day2[1].status == "skipped"

    day3 = loads.incremental_load(ctx, D(2025, 7, 3))[0]
    # key 7 twice in the delta: the run fails, but the new column is still added
    assert (day3.status, day3.columns_added, day3.rows_updated) == ("failed", 1, 0)
    audit = [tuple(r) for r in ctx.wh.read("audit", loads.DUPLICATE_AUDIT).collect()]
    assert audit == [(D(2025, 7, 3), "item", 7, 2)]
    assert day3.mark_after == day3.mark_before
    assert [c for c, _ in ctx.wh.columns("raw", "item")] == ["itemid", "name", "last_updated_date", "color"]

    day4 = loads.incremental_load(ctx, D(2025, 7, 4))[0]
    # e is read again: its microsecond stamp lies after the millisecond mark
    assert (day4.status, day4.rows_extracted, day4.rows_updated, day4.rows_inserted) == ("loaded", 3, 2, 1)
    assert rows(ctx.wh.read("raw", "item")) == rows(ctx.spark.createDataFrame([
        (1, "a3", ts("2025-07-02 08:00:00"), "red"),
        (2, "b", ts("2025-06-30 11:00:00"), None),      # the source delete never arrives
        (None, "n", ts("2025-06-30 09:00:00"), None),
        (4, "late", None, None),
        (5, "e", ts("2025-07-01 13:00:00"), None),
        (7, "x", ts("2025-07-02 09:00:00"), "blue"),
    ], "itemid bigint, name string, last_updated_date timestamp_ntz, color string"))


def test_rerun_same_day_reads_sub_millisecond_rows_again(ctx):
    loads.full_load(ctx, D(2025, 7, 1))
    loads.incremental_load(ctx, D(2025, 7, 2))
    again = loads.incremental_load(ctx, D(2025, 7, 2))[0]
    assert (again.status, again.rows_extracted, again.rows_updated, again.rows_inserted) == ("loaded", 1, 1, 0)
    assert again.mark_after == again.mark_before


def test_control_mode_advances_mark_to_the_second(ctx):
    loads.full_load(ctx, D(2025, 7, 1))
    rep = loads.incremental_load(ctx, D(2025, 7, 2), "control")[0]
    assert rep.mark_before == ts("2025-06-30 10:00:00")
    # a (10:00:00.2505) and e are after the control mark; b was deleted
    assert (rep.status, rep.rows_extracted, rep.rows_updated, rep.rows_inserted) == ("loaded", 2, 1, 1)
    assert rep.mark_after == ts("2025-07-01 13:00:00")
    ctl = {r.table_name: (r.last_updated_date, r.load_date) for r in ctx.control().collect()}
    assert ctl == {"ITEM": (ts("2025-07-01 13:00:00"), ts("2025-07-02 02:00:00"))}


def test_full_load_append_extends_schema_and_duplicates(ctx):
    loads.full_load(ctx, D(2025, 7, 2), "append")
    loads.full_load(ctx, D(2025, 7, 3), "append")
    df = ctx.wh.read("raw", "item")
    assert df.columns == ["itemid", "name", "last_updated_date", "color"]
    assert df.count() == 5 + 7  # both rows holding key 7 are in the source on day 3
    assert df.where("color IS NOT NULL").count() == 3


def test_sync_schema_creates_then_adds(ctx):
    spec = ctx.spec("item")
    created = loads.sync_schema(ctx, spec, D(2025, 7, 1))
    assert [(c.column_name, c.position, c.action) for c in created] == [
        ("itemid", 1, "create"), ("name", 2, "create"), ("last_updated_date", 3, "create")]
    added = loads.sync_schema(ctx, spec, D(2025, 7, 3))
    assert [(c.column_name, c.spark_type, c.position, c.action) for c in added] == [("color", "varchar(10)", 4, "add")]
    assert ctx.wh.read("raw", "item").count() == 0


def test_resumed_control_run_appends_null_keys_once_more(spark, tmp_path):
    early = [dict(table_name="ITEM", last_updated_date=ts("2025-06-30 08:00:00"), load_date=ts("2025-06-30 02:00:00"))]

    def run(interrupt: bool) -> int:
        folder = write_source_folder(tmp_path / f"src-{interrupt}", {"item": (ITEM, ROWS)}, CATALOG, SPECS, early)
        c = LoadContext.open(spark, folder, "resume-test", fresh=True)
        loads.full_load(c, D(2025, 7, 1))
        c.ensure_control()
        if interrupt:
            class Stop(BaseException):  # as when the process is lost; table errors are only reported
                pass

            def stop(spec):
                raise Stop()

            with pytest.raises(Stop):
                loads.incremental_load(c, D(2025, 7, 2), "control", on_merged=stop)
            # the control row was not written, so the rerun reads the same delta again
            assert c.control_mark("item") == ts("2025-06-30 08:00:00")
        rep = loads.incremental_load(c, D(2025, 7, 2), "control")[0]
        assert rep.status == "loaded" and rep.mark_after == ts("2025-07-01 13:00:00")
        return c.wh.read("raw", "item").count()

    # the delta holds a2, e and the NULL-key row n: the rerun appends n once more
    assert run(False) == 6
    assert run(True) == 7


def test_full_load_replace_twice_gives_the_same_tables(ctx):
    first = [(r.table_name, r.status, r.rows_loaded) for r in loads.full_load(ctx, D(2025, 7, 3))]
    rows_first = rows(ctx.wh.read("raw", "item"))
    second = [(r.table_name, r.status, r.rows_loaded) for r in loads.full_load(ctx, D(2025, 7, 3))]
    assert first == second == [("item", "loaded", 7), ("ghost", "skipped", None)]
    assert rows(ctx.wh.read("raw", "item")) == rows_first
    assert [c for c, _ in ctx.wh.columns("raw", "item")] == ["itemid", "name", "last_updated_date", "color"]


def test_an_unreadable_source_stops_only_its_own_table(spark, tmp_path):
    specs = [dict(table_name="torn", key_column="itemid", change_column="last_updated_date", load_order=0), SPECS[0]]
    torn = [dict(c, table_name="torn") for c in CATALOG]
    folder = write_source_folder(tmp_path / "src", {"item": (ITEM, ROWS)}, CATALOG + torn, specs, CONTROL)
    (tmp_path / "src" / "src_torn.parquet").write_bytes(b"made up for the test: not a Parquet file")
    broken, item = loads.incremental_load(LoadContext.open(spark, folder, "torn", fresh=True), D(2025, 7, 1))
    assert (broken.status, item.status) == ("failed", "loaded") and broken.message
