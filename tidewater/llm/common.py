"""Small helpers shared by the text operators."""

from __future__ import annotations

import io

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tidewater.workspace import Workspace


class Scratch:
    """Intermediate tables of one operator run, written under the shared checkpoint folder.

    Reading a written table back cuts the lineage, so a lost executor costs a
    task and not the steps before it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.space = Workspace.create(spark, label)
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = self.folder("table")
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out.scratch_path = path
        return out

    def drop(self, df: DataFrame) -> None:
        """Delete a table that keep() wrote, once nothing reads it any more."""
        self.space.remove(df.scratch_path)

    def folder(self, name: str) -> str:
        self.count += 1
        return self.space.path(f"{name}-{self.count}")


class BoundedCache(dict):
    """A dict that computes missing values and starts afresh when it is full."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class WorkerState:
    """An object that each Python worker builds once from bounded data and keeps over its tasks."""

    def __init__(self, spark: SparkSession, build, data):
        self.build, self.shared = build, spark.sparkContext.broadcast({"data": data})

    def get(self):
        held = self.shared.value
        if "built" not in held:
            held["built"] = self.build(held["data"])
        return held["built"]


def write_file(uri: str, data: bytes | memoryview | io.BytesIO) -> None:
    """Write a file whole or not at all, so that a task that runs twice leaves one good copy."""
    import uuid

    fs, path = pafs.FileSystem.from_uri(uri)
    part = f"{path}.{uuid.uuid4().hex}"
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(part, compression=None) as out:
        out.write(data.getbuffer() if isinstance(data, io.BytesIO) else data)
    fs.move(part, path)


def read_file(uri: str) -> bytes:
    fs, path = pafs.FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None) as f:
        return f.read()


def as_uri(spark: SparkSession, path: str) -> str:
    """A path as the URI that file functions in tasks need; without a scheme it lies on Hadoop's default file system."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(there).toString()
    return "file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri
