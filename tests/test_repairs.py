"""Repairs of stored tables and merges inside a database, on small made-up rows."""

import uuid

import pytest

from tests.conftest import ts
from tidewater.warehouse import Warehouse, key_range_layout
from tidewater.workspace import Workspace

COLUMNS = "id bigint, name string, last_updated_date timestamp_ntz, color string"
ROWS = [(1, "a", ts("2025-01-01"), None), (1, "b", ts("2025-01-02"), "red"), (2, "c", None, None), (5, "d", ts("2025-01-03"), "old"),
        (7, "e", ts("2025-01-04"), "kept"), (None, "f", ts("2025-01-05"), "kept")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def wh(spark):
    made = Warehouse(spark, Workspace.create(spark, "repairs"), fresh=True)
    made.replace("raw", "thing", spark.createDataFrame(ROWS, COLUMNS), mark_column="last_updated_date", layout=key_range_layout("id", 2))
    return made


def test_a_store_outlives_its_warehouse(spark, wh):
    later = Warehouse(spark, Workspace.create(spark, "later"), store=wh.store)
    assert rows(later.read("raw", "thing")) == rows(wh.read("raw", "thing")) and later.columns("raw", "thing") == wh.columns("raw", "thing")
    later.merge("raw", "thing", spark.createDataFrame([(1, "new", ts("2025-01-06"))], "id bigint, name string, last_updated_date timestamp_ntz"), "id", mark_column="last_updated_date")
    third = Warehouse(spark, Workspace.create(spark, "third"), store=wh.store)
    assert third.mark("raw", "thing", "last_updated_date") == ts("2025-01-06") and third.row_count("raw", "thing") == len(ROWS)
    assert not third.exists("raw", "other")
