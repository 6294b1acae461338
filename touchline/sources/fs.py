"""Small file-system steps through Hadoop's FileSystem, so they work on any storage Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist, its parent folders are made."""
    fs, s = _fs_and_path(spark, source)
    _, t = _fs_and_path(spark, target)
    fs.mkdirs(t.getParent())
    if fs.exists(t) or not fs.rename(s, t):
        raise OSError(f"{source} could not be moved to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all."""
    folder, name = path.rsplit("/", 1)
    part = f"{folder}/_{uuid.uuid4().hex}"
    fs, p = _fs_and_path(spark, part)
    out = fs.create(p)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, part, f"{folder}/{name}")
