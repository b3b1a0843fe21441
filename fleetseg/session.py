"""Where jobs keep intermediate and output data.

Everything that must survive the loss of an executor is written below the
shared folder that the cluster names in ``spark.checkpoint.dir``.  The setting
is read from the session; only a local-mode session without one gets a fresh
temporary folder (as tests and single-machine runs do).
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set on the context too)."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        # The setting is fixed once the session runs; the context's folder is not.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetseg-checkpoints-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path, unique to this call, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetseg/{purpose}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder, without checksums; none if it doesn't exist."""
    hpath, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if not s.getPath().getName().endswith(".crc")) if fs.exists(hpath) else []


def claim_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it was there already, so only one caller can succeed."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath.getParent())
    return bool(fs.createNewFile(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text to a new file."""
    hpath, fs = _hadoop_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a short file."""
    hpath, fs = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder that this library wrote to a path that isn't in use."""
    hpath, fs = _hadoop_path(spark, source)
    target_path, _ = _hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(hpath, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def materialize(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh Parquet folder and read it back.

    Used before iterative work (k-means passes) so every pass scans a compact
    columnar copy instead of recomputing the preparation, and so a lost
    executor costs a re-read, not a recomputation.  Returns the frame and its
    folder, which the caller removes with :func:`remove_own_folder`.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder), folder


@contextmanager
def materialized(df: DataFrame, purpose: str):
    """Context manager around :func:`materialize` that removes the copy afterwards."""
    frame, folder = materialize(df, purpose)
    try:
        yield frame
    finally:
        remove_own_folder(frame.sparkSession, folder)
