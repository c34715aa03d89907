"""Write the record table back out as gzip WARC files, one file per archive.

Records are hash-partitioned by archive and sorted by position, then each
task streams its rows (Arrow batches) into ``<root>/<archive_path>``, one
gzip member per record.  A file is written under a temporary name and
renamed when its last record is in, so a lost task never leaves a partial
archive under the final name, and a retried task simply rewrites it.  A
record whose payload is shorter than its declared length is written as it is
and ends its file, the way an interrupted download ends.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.storage import opened, qualified


def _record_bytes(row) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {row.warc_type}", f"WARC-Record-ID: {row.record_id}"]
    if row.warc_date is not None and not pd.isna(row.warc_date):
        ts = pd.Timestamp(int(row.warc_date), unit="us")
        lines.append(f"WARC-Date: {ts.strftime('%Y-%m-%dT%H:%M:%S.%f')}Z")
    if row.target_uri is not None and not pd.isna(row.target_uri):
        lines.append(f"WARC-Target-URI: {row.target_uri}")
    lines.append(f"Content-Length: {int(row.content_length)}")
    head = ("\r\n".join(lines) + "\r\n\r\n").encode("utf-8")
    payload = bytes(row.payload)
    # A record that was cut short has no end mark, so readers see that it is incomplete.
    return head + payload + (b"\r\n\r\n" if len(payload) >= int(row.content_length) else b"")


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = opened(root)
        current, fh, tmp, n, stopped = None, None, None, 0, False
        done = []

        def finish():
            nonlocal fh
            if fh is not None:
                fh.close()
                store.move(tmp, f"{folder}/{current}")
                done.append((current, n))
                fh = None

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.archive_path != current:
                    finish()
                    current, n, stopped = row.archive_path, 0, False
                    tmp = f"{folder}/{current}.{uuid.uuid4().hex}.inprogress"
                    store.create_dir(tmp.rpartition("/")[0])
                    fh = store.open_output_stream(tmp, compression=None)
                if stopped:
                    continue
                fh.write(gzip.compress(_record_bytes(row)))
                n += 1
                if len(row.payload) < row.content_length:
                    stopped = True
        finish()
        yield pd.DataFrame(done, columns=["archive_path", "n_written"])

    return write


def write_warc_files(records: DataFrame, root: str) -> DataFrame:
    """Write one gzip WARC file per archive below ``root``; returns per-archive counts.

    The returned frame is computed by the write job, so the files exist once
    it has been evaluated (for example with ``.collect()`` or ``.count()``).
    """
    cols = ["archive_path", "record_pos", "record_id", "warc_type", "target_uri", "warc_date",
            "content_length", "payload"]
    # Microseconds since 1970 are the same in every session time zone.
    rows = records.withColumn("warc_date", F.unix_micros("warc_date")).select(*cols)
    ordered = rows.repartition("archive_path").sortWithinPartitions("archive_path", "record_pos")
    return ordered.mapInPandas(_writer(qualified(records.sparkSession, root)), "archive_path string, n_written long").where(
        F.col("archive_path").isNotNull())
