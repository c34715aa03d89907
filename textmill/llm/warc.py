"""Deterministic web archives: sorted, deduplicated, cut by compressed size.

Pages are sorted by id within ranges of about equal size.  One task writes a
range record by record, rolls to a new file when the compressed size reaches
its limit, and makes all headers and digests anew.  A payload that an earlier
page already has becomes a revisit record.  Files appear under their names
only when complete, and the returned manifest lists them.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.files import Published, qualified, read_binary
from textmill.llm.ranges import in_ranges
from textmill.llm.store import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMES = uuid.UUID("5d3e8c36-6a0e-4d0b-9d57-0c2a4c1f9a10")
# Characters that a URI may hold as they are; others are percent-encoded.
URI_CHARACTERS = "%:/?#[]@!$&'()*+,;=-._~"
MANIFEST = "file string, range long, n_records long, n_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMES, str(page))}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own: a response, or a revisit of page ``refers_to``."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Source-Row": "" if page is None else page,
        "Payload-Length": len(payload),
    }
    if url:
        head["WARC-Target-URI"] = quote(url, safe=URI_CHARACTERS)
    if refers_to is None:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        block = http.encode() + payload
        head["Content-Type"] = "application/http;msgtype=response"
    else:
        block = b""
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to), "Refers-To-Row": refers_to}
    head["WARC-Block-Digest"] = "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()
    head["Content-Length"] = len(block)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(pages: DataFrame, folder: str, range_bytes: int = 128 << 20, file_bytes: int = 32 << 20,
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row below ``folder`` and return the manifest of the files.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is a response and the others revisit it.  A null payload is
    empty.  Rows with a null id come first; they revisit a page with an id or
    stay responses.  Rows that repeat the smallest id are all responses.  An
    empty table writes no files.  A single record may exceed ``file_bytes``.
    The same pages give the same files, byte for byte.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    contents = stored(
        rows.select("id", F.octet_length("payload").cast("long").alias("size"),
                    F.unhex(F.sha1("payload")).alias("digest"), F.unhex(F.sha2("payload", 256)).alias("content")),
        "archive-contents",
    )
    firsts = stored(
        contents.where(F.col("size") >= min_revisit_bytes).groupBy("content")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"),
        "archive-firsts",
    )
    revisits = contents.join(firsts, "content").where(~F.col("id").eqNullSafe(F.col("first")))
    # A page's revisit marks are sorted before it, so the page itself moves only once.
    marks = revisits.select("id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
                            F.col("digest").alias("payload"), F.col("first").alias("refers_to")).distinct()
    both = marks.union(rows.select("id", F.lit(1), "url", "payload", F.lit(None).cast("long")))
    # Where a page id is divided, its marks go where their payloads go.
    digest = F.when(F.col("kind") == 0, F.col("payload")).otherwise(F.unhex(F.sha1("payload")))
    sizes = contents.withColumnRenamed("digest", "tie")
    ordered = in_ranges(both, sizes, "id", "size", range_bytes, digest, ("id", "kind", "url", "payload"))
    target = qualified(pages.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        file, at, n, n_files = None, None, 0, 0
        page, first_of = None, {}

        def close() -> None:
            file.publish()
            done.append((f"{target}/{file.name}", at, n, file.size))

        for batch in batches:
            for number, i, kind, url, payload, refers_to in zip(*(batch[c] for c in ("range", "id", "kind", "url", "payload", "refers_to"))):
                i, payload = i.as_py(), payload.as_py()
                if number.as_py() != at:
                    if file:
                        close()
                    file, at, n_files, first_of = None, number.as_py(), 0, {}
                if i != page:
                    page, first_of = i, {}
                if not kind.as_py():
                    first_of[payload] = refers_to.as_py()
                    continue
                data = record(i, url.as_py(), payload, first_of.get(hashlib.sha1(payload).digest()), date)
                if file and file.size + len(data) > file_bytes:
                    close()
                    file = None
                if not file:
                    file, n = Published(target, f"pages-{at:07d}-{n_files:05d}.warc.gz"), 0
                    n_files += 1
                file.write(data)
                n += 1
        if file:
            close()
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "range", "n_records", "n_bytes"), d)) for d in done],
                                         schema=pa.schema([("file", pa.string()), ("range", pa.int64()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]))

    return stored(ordered.mapInArrow(write, MANIFEST), "archive-manifest")


def records_of(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an archive file."""
    with gzip.GzipFile(fileobj=stream) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no record where one must start: {version[:40]!r}")
            head = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                head[name] = value
            size = int(head["Content-Length"])
            block = file.read(size)
            if len(block) < size or file.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {head.get('WARC-Record-ID')} is cut short")
            yield head, block


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the files in ``manifest``, with the payload's size and digest.

    The digest of a response is computed from what was read and must agree
    with its header; a damaged file fails the task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                out = []
                for head, block in records_of(read_binary(path)):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    n_bytes = int(head["Payload-Length"])
                    if head["WARC-Type"] == "response":
                        payload = block[block.index(b"\r\n\r\n") + 4:]
                        if (len(payload), b32encode(hashlib.sha1(payload).digest()).decode()) != (n_bytes, digest):
                            raise ValueError(f"record {head['WARC-Record-ID']} doesn't have its payload")
                    out.append((int(head["Source-Row"]) if head["Source-Row"] else None, n_bytes, digest, head["WARC-Type"],
                                int(head["Refers-To-Row"]) if "Refers-To-Row" in head else None))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(read, RECORDS)
