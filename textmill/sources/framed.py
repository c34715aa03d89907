"""Reader of length-framed text files.

A record is a decimal byte length, a tab, that many bytes of UTF-8 text and a
line feed.  Only the lengths say where records end, so a large file is first
passed over from frame to frame to find where it can be split; then tasks read
the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import materialize
from textmill.storage import opened, qualified

# Files are split into parts of about this size.
PART_BYTES = 64 << 20
READ_BYTES = 1 << 20


class DamagedFrame(ValueError):
    """A record's length can't be read, or its text ends early."""


def frames(stream: pa.NativeFile, path: str, at: int, end: int, keep: bool = True) -> Iterator[tuple[int, bytes | int]]:
    """Where each record between two offsets starts, and its text (its length unless ``keep``)."""
    buffer, start = b"", 0  # what is read but not used yet starts at ``start``

    def need(n: int) -> None:
        nonlocal buffer, start
        while len(buffer) - start < n:
            more = stream.read(max(READ_BYTES, n - len(buffer) + start))
            if not more:
                raise DamagedFrame(f"{path}: the record at byte {at} is cut")
            buffer, start = buffer[start:] + more, 0

    while at < end:
        size = 1
        need(1)
        while (tab := buffer.find(b"\t", start, start + size)) < 0:
            size += 1
            if size > 20:
                raise DamagedFrame(f"{path}: no record starts at byte {at}")
            need(size)
        digits = buffer[start:tab]
        if not digits.isdigit():
            raise DamagedFrame(f"{path}: no record starts at byte {at}")
        length, head = int(digits), len(digits) + 1
        need(head + length + 1)
        text = buffer[start + head : start + head + length] if keep else length
        start += head + length + 1
        if buffer[start - 1 : start] != b"\n":
            raise DamagedFrame(f"{path}: no line feed ends the record at byte {at}")
        yield at, text
        at += head + length + 1


def _batch(file: str, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    texts = pa.array([text for _, text in rows], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([file] * len(rows), pa.string()), pa.array([n for n, _ in rows], pa.int64()), pa.array([len(t) for _, t in rows], pa.int64()),
         texts.cast(pa.string())], names=["file", "record_no", "n_bytes", "content"])


def read_framed(spark: SparkSession, root: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The records of every file below ``root``: ``file``, ``record_no`` (from 0 in each file), ``n_bytes``, ``content``.

    ``file`` is the file's path below ``root``.  Hidden files are left out,
    empty files have no records, damaged ones fail the job.
    """
    top = qualified(spark, root).rstrip("/")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # Only names and sizes are read here.
    below = F.substring_index("path", opened(top)[1] + "/", -1)
    files = listed.select(below.alias("file"), F.col("length").alias("size")).where("size > 0")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size in zip(batch["file"].to_pylist(), batch["size"].to_pylist()):
                cuts = [(0, 0)]
                if size > part_bytes:
                    store, folder = opened(top)
                    with store.open_input_stream(f"{folder}/{file}", compression=None) as stream:
                        for number, (at, _) in enumerate(frames(stream, file, 0, size, keep=False)):
                            if at >= cuts[-1][0] + part_bytes:
                                cuts.append((at, number))
                ends = [at for at, _ in cuts[1:]] + [size]
                yield pa.RecordBatch.from_pydict(
                    {"file": [file] * len(cuts), "start": [c[0] for c in cuts], "first": [c[1] for c in cuts], "stop": ends})

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, folder = opened(top)
                with store.open_input_file(f"{folder}/{part['file']}") as stream:
                    stream.seek(part["start"])
                    rows, held = [], 0
                    for number, (_, text) in enumerate(frames(stream, part["file"], part["start"], part["stop"]), part["first"]):
                        rows.append((number, text))
                        held += len(text)
                        if held > READ_BYTES:
                            yield _batch(part["file"], rows)
                            rows, held = [], 0
                    yield _batch(part["file"], rows)

    found = materialize(files.mapInArrow(parts, "file string, start long, first long, stop long"))
    # One task for each part: its row is small, but not what it stands for.
    return found.repartition(max(1, found.count()), "file", "start").mapInArrow(texts, "file string, record_no long, n_bytes long, content string")
