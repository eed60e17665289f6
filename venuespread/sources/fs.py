"""Small file-system steps on the cluster's file system (any Hadoop-compatible store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file or folder within one file system; the parent folder of ``target`` is made if need be."""
    p, fs = _path(spark, target)
    fs.mkdirs(p.getParent())
    return bool(fs.rename(_path(spark, source)[0], p))


def delete_own_file(spark: SparkSession, path: str) -> bool:
    """Delete one file that the calling job itself wrote earlier in the same run."""
    p, fs = _path(spark, path)
    return bool(fs.delete(p, False))


def delete_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder, with all in it, that the calling job itself made in the same run."""
    p, fs = _path(spark, path)
    return bool(fs.delete(p, True))


def read_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that a job may not have written a row of yet: then it is empty."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
