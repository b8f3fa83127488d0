"""Storage for intermediates: the session's shared checkpoint folder, and a folder for each run in it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder the session already has, or the one named by ``spark.checkpoint.dir``. Only when neither
    is set does it fall back to a folder inside the catalog's warehouse. On a cluster the warehouse must then
    be shared storage: a local folder is an error, as executors would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not on_one_machine(sc.master) and _scheme(spark, warehouse) == "file":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def on_one_machine(master: str) -> bool:
    """Whether a master runs all tasks in the driver's own process."""
    return master == "local" or master.startswith("local[")


def _scheme(spark: SparkSession, path: str) -> str:
    fs, _ = _hadoop_path(spark, path)
    return fs.getUri().getScheme()


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path that nothing used before, under the current run's folder or the shared checkpoint folder."""
    root = _run_folder.get() or checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def run_storage(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Keep every intermediate that is stored inside the block in one new folder, and remove it at the end.

    Frames that read an intermediate end with the block, so results must be written to a table inside it.
    The folder also goes when the block fails. Inner blocks have a folder inside that of the outer one.
    """
    folder = new_run_folder(spark, purpose)
    outer = _run_folder.set(folder)
    try:
        yield folder
    finally:
        _run_folder.reset(outer)
        if path_exists(spark, folder):
            remove_run_folder(spark, folder)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created itself (a staging area), on any Hadoop file system."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def new_token() -> str:
    return uuid.uuid4().hex[:12]
