"""WARC archive files as a Spark data source (format ``warc``).

A web archive is a gzip file made of one gzip member per record; each
record is a header block (``WARC/1.x``, ``Name: value`` lines, a blank line)
followed by ``Content-Length`` bytes of payload.  The source makes one input
partition per file and streams it: one record is held in memory at a time,
so archive size does not matter.  A file that ends inside a record (a
truncated download) stops cleanly there: the records before it are
returned, the cut record and anything after it are not.  ``read_archive_ends``
tells how each file ended.  A record with an unreadable header is passed over;
errors of the storage fail the task.

    spark.dataSource.register(WarcDataSource)
    spark.read.format("warc").load(root)

``root`` is a folder; every ``*.warc.gz`` (or ``*.warc``) file below it is
read, and ``archive_path`` is the file's path relative to ``root``.

A filter on the record type (``warc_type = …`` or ``warc_type IN (…)``) is
taken over by the reader when the session enables Python filter pushdown
(``spark.sql.python.filterPushdown.enabled``): payloads of other records
are then skipped in the stream instead of being loaded and sent to Spark.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from textmill.storage import opened, qualified

WARC_SCHEMA = (
    "archive_path string, record_seq bigint, record_id string, warc_type string, target_uri string, "
    "warc_date timestamp, content_length bigint, payload binary"
)


END_SCHEMA = (
    "archive_path string, n_complete bigint, ended_early boolean, cut_record_id string, "
    "declared_bytes bigint, present_bytes bigint"
)
CUT_FILE = (EOFError, gzip.BadGzipFile, zlib.error)


class ArchiveFile(InputPartition):
    """An archive below the folder that is read; ``rel`` is its path there."""

    def __init__(self, path: str, rel: str):
        super().__init__(rel)
        self.path = path
        self.rel = rel


def _parse_date(value: str | None) -> dt.datetime | None:
    """The time of a header, null if it can't be read."""
    try:
        return dt.datetime.fromisoformat(value.strip()) if value else None
    except ValueError:
        return None


# Payloads are read in pieces of at most this size.
CHUNK = 1 << 20


def _payload(stream, length: int, keep: bool) -> tuple[bytes, int]:
    """The next ``length`` bytes (empty unless ``keep``) and how many of them the file holds."""
    pieces, got = [], 0
    try:
        while got < length and (piece := stream.read1(min(CHUNK, length - got))):
            got += len(piece)
            if keep:
                pieces.append(piece)
    except CUT_FILE:
        pass
    return b"".join(pieces), got


def _headers(stream) -> tuple[dict[str, str] | None, bool]:
    """The header fields of the next record and whether they are complete; None at the end of the file."""
    headers: dict[str, str] = {}
    started = False
    try:
        while line := stream.readline():
            if not started:
                started = line.startswith(b"WARC/")
            elif line in (b"\r\n", b"\n"):
                return headers, True
            else:
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
    except CUT_FILE:
        return headers, False
    return (headers, False) if started else (None, True)


def iter_records(stream, rel: str, types: frozenset[str] | None = None, end: list | None = None) -> Iterator[tuple]:
    """Records of one decompressed WARC stream, stopping at a truncated record.

    With ``types``, records of other types are skipped without keeping
    their payload (they still count in ``record_seq``).  ``end`` receives how
    the stream ended: complete records, whether it was cut, and the cut
    record's id, declared and present bytes.
    """
    seq, ending = 0, None
    while ending is None:
        headers, complete = _headers(stream)
        if headers is None:
            ending = (False, None, None, None)
            break
        declared = headers.get("content-length", "0")
        length = int(declared) if declared.isascii() and declared.isdigit() else None
        if not complete:
            ending = (True, headers.get("warc-record-id"), length if "content-length" in headers else None, 0)
        elif length is not None:
            wanted = types is None or headers.get("warc-type") in types
            payload, got = _payload(stream, length, wanted)
            if got < length:
                ending = (True, headers.get("warc-record-id"), length, got)
                break
            if wanted:
                yield (
                    rel, seq, headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"),
                    _parse_date(headers.get("warc-date")), length, payload,
                )
            seq += 1
    if end is not None:
        end.append((seq, *ending))


def archive_stream(root: str, path: str) -> io.BufferedIOBase:
    """The decompressed content of an archive; ``root`` names its storage."""
    raw = opened(root)[0].open_input_stream(path, compression=None)
    return gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)


class ArchiveReader(DataSourceReader):
    """One partition per archive below ``root``, or per one of the archives ``names``."""

    def __init__(self, root: str, names: list[str] | None = None):
        self.root = root
        self.names = names
        self.types: frozenset[str] | None = None

    def partitions(self) -> list[InputPartition]:
        store, folder = opened(self.root)
        if self.names is not None:
            return [ArchiveFile(f"{folder}/{name}", name) for name in self.names] or [ArchiveFile("", "")]
        files = store.get_file_info(fs.FileSelector(folder, recursive=True))
        found = [ArchiveFile(f.path, f.path[len(folder) + 1 :]) for f in files
                 if f.is_file and f.base_name.endswith((".warc.gz", ".warc")) and not f.base_name.startswith((".", "_"))]
        return sorted(found, key=lambda f: f.rel) or [ArchiveFile("", "")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.path:
            with archive_stream(self.root, partition.path) as raw:
                yield from iter_records(raw, partition.rel, self.types)


class _EndReader(ArchiveReader):
    """Reader of one row per archive that says how the file ended."""

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.path:
            end: list[tuple] = []
            with archive_stream(self.root, partition.path) as raw:
                for _ in iter_records(raw, partition.rel, frozenset(), end):
                    pass
            yield (partition.rel, *end[0])


class _FilteringReader(ArchiveReader):
    """Reader that also takes over record-type filters (Spark only accepts a
    reader with ``pushFilters`` when Python filter pushdown is enabled)."""

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Take over equality and IN filters on ``warc_type``; leave the rest to Spark."""
        rest = []
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute == ("warc_type",):
                allowed = frozenset([f.value])
            elif isinstance(f, In) and f.attribute == ("warc_type",):
                allowed = frozenset(f.value)
            else:
                rest.append(f)
                continue
            self.types = allowed if self.types is None else self.types & allowed
        return rest


class WarcDataSource(DataSource):
    """Batch source ``warc``: one row per complete record of every archive below a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str | StructType:
        return END_SCHEMA if self.options.get("rows") == "ends" else WARC_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        kind = ArchiveReader
        if self.options.get("rows") == "ends":
            kind = _EndReader
        elif self.options.get("pushdown", "false").lower() == "true":
            kind = _FilteringReader
        return kind(self.options["path"], json.loads(self.options.get("names", "null")))


def read_warc(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """All complete records of the archives below ``root``, or of the archives ``names`` there."""
    spark.dataSource.register(WarcDataSource)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    return spark.read.format("warc").options(pushdown=pushdown, names=json.dumps(names)).load(qualified(spark, root))


def read_archive_ends(spark: SparkSession, root: str) -> DataFrame:
    """How each archive below ``root`` ended: complete records, and the record that the file was cut in, if any."""
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("rows", "ends").load(qualified(spark, root))
