"""Where each record lies in its archive, and reading records from their own bytes.

Archives hold one gzip member per record.  ``index_archives`` passes over each
file once and notes where its records begin.  With that index a single capture
is read without the rest of its file, and a large archive is read by many
tasks at once.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader
from pyspark.sql.types import BinaryType, StructField, StructType

from textmill.sources.warc import ArchiveFile, ArchiveReader, iter_records
from textmill.storage import opened, qualified

# Compressed bytes that are unpacked at a time, and those fetched from the storage at a time.
PIECE_BYTES, FETCH_BYTES = 1 << 15, 1 << 20
# Bytes of an archive that one task reads.
SPLIT_BYTES = 64 << 20
INDEX_SCHEMA = (
    "archive_path string, record_seq bigint, record_id string, warc_type string, target_uri string, "
    "warc_date timestamp, member_offset bigint, member_bytes bigint"
)


class Member(io.RawIOBase):
    """The content of one gzip member of a file that is open at its start.

    ``size`` counts the member's bytes read so far, ``rest`` holds what was
    read beyond its end.
    """

    def __init__(self, file, rest: bytes = b""):
        super().__init__()
        self.file, self.rest, self.size = file, rest, 0
        self.unpacking = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.unpacking.eof:
            data = self.rest or self.file.read(PIECE_BYTES)
            content = self.unpacking.decompress(data, len(buffer))
            self.rest = self.unpacking.unused_data if self.unpacking.eof else self.unpacking.unconsumed_tail
            self.size += len(data) - len(self.rest)
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not data:
                raise EOFError("the file ends inside a gzip member")
        return 0


def placed_records(file, path: str) -> Iterator[tuple]:
    """The rows of the index for one archive file, up to its end or the record it is cut in."""
    at, seq, rest = 0, 0, b""
    while rest := rest or file.read(PIECE_BYTES):
        member, end = Member(file, rest), []
        found = [record[2:6] for record in iter_records(io.BufferedReader(member, PIECE_BYTES), path, end=end)]
        if len(found) > 1:
            raise ValueError(f"{path}: the gzip member at byte {at} holds several records, so they can't be read one by one")
        for record_id, warc_type, target_uri, warc_date in found:
            yield path, seq, record_id, warc_type, target_uri, warc_date, at, member.size
            seq += 1
        if end[0][1]:
            return
        at, rest = at + member.size, member.rest


class IndexReader(ArchiveReader):
    """One partition per archive file, one row per record."""

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition.path.endswith(".gz"):
            with opened(self.root)[0].open_input_stream(partition.path, compression=None, buffer_size=FETCH_BYTES) as file:
                yield from placed_records(file, partition.rel)


class ArchiveIndex(DataSource):
    """Batch source ``warc_index``: the place of every complete record in the archives below a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc_index"

    def schema(self) -> str:
        return INDEX_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return IndexReader(self.options["path"])


def index_archives(spark: SparkSession, root: str) -> DataFrame:
    """One row per record that ``read_warc`` reads from the gzip archives below ``root``, with its place in the file.

    Write the result as a table before use: making it reads every archive once.
    """
    spark.dataSource.register(ArchiveIndex)
    return spark.read.format("warc_index").load(qualified(spark, root))


def read_captures(index: DataFrame, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The rows of ``index`` with the ``payload`` of each, read from the record's own bytes only.

    ``index`` is a stored table of ``index_archives``, or some of its rows.
    Neighbouring records are read by one task, up to about ``split_bytes`` of an archive.
    """
    top = qualified(index.sparkSession, root).rstrip("/")
    # The rows are small but stand for much to read, so the number of tasks is set by what they stand for.
    part = [F.col("archive_path"), F.floor(F.col("member_offset") / split_bytes)]
    n_parts = index.select(*part).distinct().count()
    dealt = index.repartition(max(1, n_parts), *part).sortWithinPartitions("archive_path", "member_offset")

    def payload(file: pa.NativeFile, path: str, offset: int, size: int) -> bytes:
        member = io.BytesIO(file.read_at(size, offset))
        for record in iter_records(io.BufferedReader(Member(member)), path):
            return record[-1]
        raise ValueError(f"{path}: no record lies at byte {offset}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = opened(top)
        for batch in batches:
            places = zip(*(batch[c].to_pylist() for c in ("archive_path", "member_offset", "member_bytes")))
            first, payloads, held = 0, [], 0
            for path, mine in groupby(places, key=lambda place: place[0]):
                with store.open_input_file(f"{folder}/{path}") as file:
                    for _, offset, size in mine:
                        payloads.append(payload(file, path, offset, size))
                        held += len(payloads[-1])
                        if held > FETCH_BYTES:
                            yield with_payloads(batch.slice(first, len(payloads)), payloads)
                            first, payloads, held = first + len(payloads), [], 0
            yield with_payloads(batch.slice(first), payloads)

    def with_payloads(rows: pa.RecordBatch, payloads: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(payloads, pa.binary())], names=[*rows.schema.names, "payload"])

    return dealt.mapInArrow(read, StructType([*index.schema, StructField("payload", BinaryType())]))
