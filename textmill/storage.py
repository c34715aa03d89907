"""Single files on shared storage (local mounts, HDFS, S3), opened from Spark tasks."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its storage scheme, so that every task opens the same place."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/(?!/)", "file:///", full))


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that ``qualified`` made, and the path there."""
    return fs.FileSystem.from_uri(path)
