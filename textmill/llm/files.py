"""Binary files that tasks write to shared storage and publish by renaming."""

from __future__ import annotations

import re
import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its storage scheme, so that every task opens the same place."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/(?!/)", "file:///", full))


def read_binary(path: str) -> BinaryIO:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_stream(name, compression=None)


class Published:
    """A new file that gets its name once it is complete.

    Attempts of a task write the same bytes to different temporary names, so
    whichever renames last changes nothing.
    """

    def __init__(self, folder: str, name: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder)
        self.name = name
        self.temporary = f"{self.folder}/.{name}.{uuid.uuid4().hex}.tmp"
        self.stream = self.store.open_output_stream(self.temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def publish(self) -> None:
        self.stream.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
