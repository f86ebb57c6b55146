"""Where jobs write: a fresh folder under the cluster's shared checkpoint dir.

Jobs that write tables take an explicit output path. When a caller does
not give one, ``fresh_dir`` makes a new, uniquely named folder under the
folder named by ``spark.checkpoint.dir`` (a location every executor can
reach). Only when the session names none does it fall back to a new
temporary folder and register it as the checkpoint dir, which is what a
single-machine session needs; on a cluster it raises an error instead,
because executors cannot see each other's temporary folders.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir) and makes
    sure ``DataFrame.checkpoint`` writes there too; only when neither is set
    does it take a new temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cadastra-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of job ``name``; nothing is created."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but the copy is columnar, so later
    readers fetch only the columns they use.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_path(spark: SparkSession, path: str) -> bool:
    """Delete a folder this run created itself (never an input path)."""
    p, fs = _fs(spark, path)
    return bool(fs.delete(p, True))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    """Create an empty folder."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename within one file system (an atomic commit on HDFS)."""
    p, fs = _fs(spark, src)
    q, _ = _fs(spark, dst)
    fs.mkdirs(q.getParent())
    return bool(fs.rename(p, q))
