"""Merges store only what they change; readers, repairs and later processes see the whole table."""

from pyspark.sql import functions as F

from tests.conftest import ts
from tidewater.warehouse import MERGES_KEPT, Warehouse, key_range_layout
from tidewater.workspace import Workspace

TYPES = "id bigint, name string, at timestamp_ntz"


def seen(df):
    return sorted(((r.id, r.name) for r in df.collect()), key=repr)


def stored_files(wh):
    return set(wh._stored(wh.state("raw", "merged")).inputFiles())


def test_merges_leave_the_stored_rows_alone(spark):
    ws = Workspace.create(spark, "merges")
    wh = Warehouse(spark, ws, fresh=True)
    frame = lambda day, *rows: spark.createDataFrame([(i, n, ts(f"2025-01-{day:02}")) for i, n in rows], TYPES)
    # key 1 stands twice in the table: a merge updates both rows
    base = frame(1, (1, "a"), (1, "b"), (2, "c"), (None, "n"), *[(i, "kept") for i in range(10, 30)])
    wh.replace("raw", "merged", base, mark_column="at", layout=key_range_layout("id", 10))
    files, kept = stored_files(wh), [(i, "kept") for i in range(10, 30)]

    one = wh.merge("raw", "merged", frame(2, (1, "x"), (3, "new"), (None, "m")), "id", mark_column="at")
    two = wh.merge("raw", "merged", frame(3, (1, "y"), (3, "newer")), "id", mark_column="at")
    assert [(m["updated"], m["inserted"]) for m in (one, two)] == [(2, 2), (3, 0)]
    want = sorted([(1, "y"), (1, "y"), (2, "c"), (3, "newer"), (None, "n"), (None, "m"), *kept], key=repr)
    assert stored_files(wh) == files  # the merges wrote no stored row again
    assert seen(wh.read("raw", "merged")) == seen(spark.table("raw.merged")) == want
    assert wh.row_count("raw", "merged") == len(want) and wh.mark("raw", "merged", "at") == ts("2025-01-03")

    later = Warehouse(spark, ws, wh.store)  # as another process finds it
    assert seen(later.read("raw", "merged")) == seen(spark.table("raw.merged")) == want
    later.add_columns("raw", "merged", [("color", "string")])
    assert seen(spark.table("raw.merged").where("color IS NULL")) == want
    later.rewrite_partitions("raw", "merged", ["0"], lambda rows: rows.withColumn("name", F.upper("name")))
    assert seen(spark.table("raw.merged")) == sorted([(i, n.upper() if i in (1, 2, 3) else n) for i, n in want], key=repr)


def test_many_merges_are_taken_into_the_table(spark, monkeypatch):
    monkeypatch.setattr("tidewater.warehouse.MERGES_KEPT", 2)
    wh = Warehouse(spark, Workspace.create(spark, "merges"), fresh=True)
    frame = lambda *rows: spark.createDataFrame([(i, n, ts("2025-01-01")) for i, n in rows], TYPES)
    wh.replace("raw", "merged", frame(*[(i, "old") for i in range(20)]), mark_column="at", layout=key_range_layout("id", 10))
    for n in range(5):
        wh.merge("raw", "merged", frame((n, "new")), "id", mark_column="at")
    assert wh.state("raw", "merged").merges <= 2 < MERGES_KEPT
    assert seen(wh.read("raw", "merged")) == seen(spark.table("raw.merged")) == sorted([(i, "new" if i < 5 else "old") for i in range(20)], key=repr)


def test_a_merge_that_repeats_a_key_changes_nothing(spark):
    wh = Warehouse(spark, Workspace.create(spark, "merges"), fresh=True)
    frame = lambda *rows: spark.createDataFrame([(i, n, ts("2025-01-01")) for i, n in rows], TYPES)
    wh.replace("raw", "merged", frame((1, "a"), (2, "b"), (None, "n")), mark_column="at", layout=key_range_layout("id", 10))
    repeating = frame((1, "x"), (1, "y"), (3, "c"), (None, "m"), (None, "m"))
    for most in (None, 5):  # checked before the rows are written, and by the job that writes them
        found = wh.merge("raw", "merged", repeating, "id", mark_column="at", most=most)
        assert (found["rows"], found["repeated"]) == (5, 1)
    assert seen(wh.read("raw", "merged")) == seen(spark.table("raw.merged")) == [(1, "a"), (2, "b"), (None, "n")]
    # the next merge takes the place of the refused one
    wh.merge("raw", "merged", frame((1, "z"), (None, "m"), (None, "m")), "id", mark_column="at")
    assert seen(wh.read("raw", "merged")) == seen(spark.table("raw.merged")) == sorted([(1, "z"), (2, "b"), *[(None, x) for x in "mmn"]], key=repr)


def test_a_merge_on_any_key_leaves_the_stored_rows_alone(spark):
    wh = Warehouse(spark, Workspace.create(spark, "merges"), fresh=True)
    frame = lambda *rows: spark.createDataFrame([(i, n, ts("2025-01-01")) for i, n in rows], TYPES)
    wh.replace("raw", "merged", frame(*[(i, f"n{i}") for i in range(20)]), mark_column="at", layout=key_range_layout("id", 10))
    files = stored_files(wh)
    wh.merge("raw", "merged", frame((15, "n2")), "name", mark_column="at")  # the row moves to another range of ids
    assert stored_files(wh) == files
    assert seen(wh.read("raw", "merged")) == sorted([(15 if i == 2 else i, f"n{i}") for i in range(20)], key=repr)


def test_changed_rows_leave_out_those_that_a_later_merge_replaced(spark):
    wh = Warehouse(spark, Workspace.create(spark, "merges"), fresh=True)
    frame = lambda day, *rows: spark.createDataFrame([(i, n, ts(f"2025-01-{day:02}")) for i, n in rows], TYPES)
    wh.replace("raw", "merged", frame(5, (1, "a"), (2, "b"), (None, "n")), mark_column="at", layout=key_range_layout("id", 10))
    wh.merge("raw", "merged", frame(6, (1, "x"), (3, "c")), "id", mark_column="at")
    wh.merge("raw", "merged", frame(2, (3, "late")), "id", mark_column="at")
    assert seen(wh.changed_since("raw", "merged", "at", ts("2025-01-04"))) == sorted([(1, "x"), (2, "b"), (None, "n")], key=repr)


def test_merges_do_not_read_the_table_and_are_counted_together(spark, monkeypatch):
    wh = Warehouse(spark, Workspace.create(spark, "merges"), fresh=True)
    frame = lambda *rows: spark.createDataFrame([(i, n, ts("2025-01-01")) for i, n in rows], TYPES)
    wh.replace("raw", "merged", frame((1, "a"), (1, "b"), (2, "c")), mark_column="at", layout=key_range_layout("id", 10))
    merge = lambda *rows: wh.merge("raw", "merged", frame(*rows), "id", mark_column="at", most=5)
    done, reads, stored = [merge((1, "x"), (3, "c"))], [], wh._stored
    monkeypatch.setattr(wh, "_stored", lambda st: reads.append(st) or stored(st))
    done += [merge((1, "y"), (2, "z"), (None, "m")), merge((3, "d"), (4, "e"))]
    assert reads == []
    assert [(m["updated"], m["inserted"]) for m in done] == [(2, 1), (3, 1), (1, 1)]
    assert len(reads) == 1 and wh.row_count("raw", "merged") == 6
    assert seen(wh.read("raw", "merged")) == sorted([(1, "y"), (1, "y"), (2, "z"), (None, "m"), (3, "d"), (4, "e")], key=repr)
