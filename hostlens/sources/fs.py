"""Small file-system calls through Hadoop's FileSystem API.

Paths may live on HDFS, an object store or local disk; going through the
session's Hadoop configuration keeps the jobs independent of where that is.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively.  Only for folders the caller created itself."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (scheme and authority filled in)."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toUri().toString())
