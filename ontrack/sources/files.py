"""Small file-system helpers on the Hadoop FileSystem API, so they work on
any storage the cluster mounts (HDFS, object stores, local disk)."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (fails if it exists)."""
    fs, hpath = filesystem(spark, path)
    fs.create(hpath, False).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def version_tag(spark: SparkSession, path: str) -> str:
    """A short tag that changes when ``path`` is replaced or modified.  Some
    stores keep no times of folders, so the files in it count too."""
    fs, hpath = filesystem(spark, path)
    files = [f"{s.getPath().getName()}|{s.getLen()}|{s.getModificationTime()}"
             for s in fs.listStatus(hpath)]
    qualified = fs.makeQualified(hpath).toString()
    return hashlib.sha1("\n".join([qualified, *sorted(files)]).encode()).hexdigest()[:16]


def location_tag(spark: SparkSession, path: str) -> str:
    """A short tag of where ``path`` lies, whatever it holds."""
    fs, hpath = filesystem(spark, path)
    return hashlib.sha1(fs.makeQualified(hpath).toString().encode()).hexdigest()[:16]
