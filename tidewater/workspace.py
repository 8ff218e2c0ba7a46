"""Run workspaces: one fresh folder per job run under the cluster's shared checkpoint folder.

The folder comes from ``spark.checkpoint.dir`` as the session sees it, so the
same code runs on a laptop and on a cluster whose executors share storage.
All file operations go through Hadoop's FileSystem API, so the folder may be
on HDFS or an object store as well as on local disk.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh folder of its own (the only
    executor is the driver); on a cluster the setting must name shared storage.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_SETTING, None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set(CHECKPOINT_SETTING, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A folder owned by one job run; everything the run writes lives below it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class, self._context_class = self._hadoop.Path, self._hadoop.FileContext
        self._mkdirs(self.root)

    @classmethod
    def create(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        root = f"{shared_folder(spark)}/tidewater/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
        return cls(spark, root)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def owns(self, path: str) -> bool:
        return path.rstrip("/").startswith(self.root + "/")

    def _fs_path(self, path: str):
        p = self._path_class(path)
        return p.getFileSystem(self._conf), p

    def _mkdirs(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.mkdirs(p)

    def mkdirs(self, path: str) -> None:
        if not self.exists(path):
            self._made.add(path)
        self._mkdirs(path)

    def folders(self, path: str) -> list[str]:
        """The folders directly below a folder."""
        fs, p = self._fs_path(path)
        return [str(f.getPath().toString()) for f in fs.listStatus(p) if f.isDirectory()]

    def read_text(self, path: str) -> str:
        fs, p = self._fs_path(path)
        stream = fs.open(p)
        try:
            return bytes(stream.readNBytes(2**31 - 1)).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file; readers see the old text or the new one."""
        if not self.exists(path):
            self._made.add(path)
        fs, new = self._fs_path(f"{path}.{uuid.uuid4().hex[:8]}")
        stream = fs.create(new, True)
        stream.write(text.encode())
        stream.close()
        rename = self._hadoop.Options.Rename
        overwrite = self.spark.sparkContext._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        self._context_class.getFileContext(fs.getUri(), self._conf).rename(new, self._fs_path(path)[1], overwrite)

    def remove_made(self, path: str) -> None:
        """Delete a file or folder if this run made it; leave it otherwise."""
        if path in self._made:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
            self._made.discard(path)

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def remove(self, path: str) -> None:
        """Delete a folder this workspace made; anything outside it is refused."""
        if not self.owns(path):
            raise ValueError(f"refusing to delete {path}: not inside workspace {self.root}")
        fs, p = self._fs_path(path)
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def file_versions(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file below a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
