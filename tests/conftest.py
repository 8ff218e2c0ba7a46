import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tidewater-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tidewater-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


CATALOG_TYPES = pa.schema(
    [
        ("table_name", pa.string()),
        ("column_name", pa.string()),
        ("ordinal_position", pa.int32()),
        ("data_type", pa.string()),
        ("character_maximum_length", pa.int32()),
        ("numeric_precision", pa.int32()),
        ("numeric_scale", pa.int32()),
        ("added_on", pa.date32()),
    ]
)


def write_source_folder(folder, tables: dict, catalog: list, specs: list, control: list | None = None):
    """Write a small source folder: capture logs, source catalog, load specs, control table."""
    os.makedirs(folder, exist_ok=True)
    for name, (schema, rows) in tables.items():
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"src_{name}.parquet"))
    pq.write_table(pa.Table.from_pylist(catalog, schema=CATALOG_TYPES), os.path.join(folder, "source_columns.parquet"))
    spec_schema = pa.schema(
        [("table_name", pa.string()), ("key_column", pa.string()), ("change_column", pa.string()), ("load_order", pa.int32())]
    )
    pq.write_table(pa.Table.from_pylist(specs, schema=spec_schema), os.path.join(folder, "load_specs.parquet"))
    ctl_schema = pa.schema(
        [("table_name", pa.string()), ("last_updated_date", pa.timestamp("us")), ("load_date", pa.timestamp("us"))]
    )
    pq.write_table(pa.Table.from_pylist(control or [], schema=ctl_schema), os.path.join(folder, "batch_control.parquet"))
    return str(folder)
