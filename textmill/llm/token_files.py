"""Token ids on disk in word-aligned Simple-8b code.

A 64-bit word holds a selector in its top four bits and, below, as many ids
as fit at the selector's width.  Ids too large for the widest slot leave an
escape there and follow as plain integers.  Ids are coded in blocks; the
footer has every block's offsets and every document's length, so that blocks
are decoded on their own with array operations.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.files import Published, qualified, read_binary
from textmill.llm.pieces import encoder
from textmill.llm.ranges import in_ranges
from textmill.llm.store import stored

# (ids per word, bits per id), from the widest slots to the narrowest.
SELECTORS = ((4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
ESCAPE = (1 << 15) - 1
BLOCK_IDS = 1 << 16
COUNTS = np.array([count for count, _ in SELECTORS] + [0] * 5)


def encode_block(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words and the escaped ids of a block of unsigned ids."""
    n = len(ids)
    escaped = ids[ids >= ESCAPE].astype("<u4")
    values = np.zeros(n + 60, np.uint64)
    values[:n] = np.minimum(ids, ESCAPE)
    choice = np.zeros(n, np.uint8)
    for k, (count, bits) in enumerate(SELECTORS[1:], 1):
        small = np.concatenate(([0], np.cumsum(values < 1 << bits, dtype=np.int32)))
        fits = small[count : n + count] - small[:n] == count
        if not fits.any():
            break  # narrower slots ask for more and smaller ids
        choice[fits] = k
    steps, starts, at = COUNTS[choice].astype(np.uint8).tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = choice[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k in np.unique(chosen):
        count, bits = SELECTORS[k]
        mine = np.flatnonzero(chosen == k)
        for j in range(count):
            words[mine] |= values[starts[mine] + j] << np.uint64(j * bits)
    return words, escaped


def decode_block(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32)
    for k in np.unique(chosen):
        count, bits = SELECTORS[k]
        mine = np.flatnonzero(chosen == k)
        for j in range(count):
            out[ends[mine] - count + j] = words[mine] >> np.uint64(j * bits) & np.uint64((1 << bits) - 1)
    out = out[:n]
    out[out == ESCAPE] = escaped
    return out


class TokenWriter:
    """Writes documents' ids to one file: blocks, footer, length of the footer."""

    def __init__(self, file: Published):
        self.file, self.blocks, self.docs, self.waiting, self.n_waiting = file, [], [], [], 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self.flush(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def flush(self, upto: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for at in range(0, upto, BLOCK_IDS):
            part = ids[at : min(at + BLOCK_IDS, upto)]
            words, escaped = encode_block(part)
            self.blocks.append((self.file.size, len(words), len(escaped), len(part)))
            self.file.write(words.astype("<u8").tobytes() + escaped.tobytes())
        self.waiting, self.n_waiting = [ids[upto:]], len(ids) - upto

    def close(self) -> int:
        """Finish the file; returns how many ids it has."""
        self.flush(self.n_waiting)
        footer = zlib.compress(json.dumps({"blocks": self.blocks, "docs": self.docs}).encode())
        self.file.write(footer + struct.pack("<Q", len(footer)))
        self.file.publish()
        return sum(n for _, n in self.docs)


def read_tokens(path: str) -> Iterator[tuple[int | None, int, int]]:
    """Id, number of tokens and CRC-32 of the tokens of each document of a file."""
    data = read_binary(path).read()
    (length,) = struct.unpack("<Q", data[-8:])
    footer = json.loads(zlib.decompress(data[-8 - length : -8]))

    def blocks() -> Iterator[np.ndarray]:
        for offset, n_words, n_escaped, n in footer["blocks"]:
            words = np.frombuffer(data, "<u8", n_words, offset)
            yield decode_block(words, np.frombuffer(data, "<u4", n_escaped, offset + 8 * n_words), n)

    source, block, at = blocks(), np.zeros(0, np.uint32), 0
    for doc, n in footer["docs"]:
        crc, left = 0, n
        while left:
            if at == len(block):
                block, at = next(source).astype("<u4"), 0
            part = block[at : at + left]
            crc = zlib.crc32(part, crc)
            at += len(part)
            left -= len(part)
        yield doc, n, crc


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, range_bytes: int = 64 << 20,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts in order of the documents' ids; returns the manifest.

    Each text is encoded whole, without added special tokens, and ``end_id``
    follows it.  Null counts as empty: such a document has the end id only.
    Documents with a null id come first, rows that repeat an id in order of
    their texts.  One file holds a range of ids; ``start`` in the manifest
    counts the ids of all files before it.  An empty table writes no files.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    sizes = rows.select("id", F.octet_length("text").cast("long").alias("size"), F.col("text").alias("tie"))
    ordered = in_ranges(rows, sizes, "id", "size", range_bytes, F.col("text"), ("id", "text"))
    target = qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], np.uint32)
        files, at, out = [], None, None
        for batch in batches:
            for number, doc, ids in zip(batch["range"].to_pylist(), batch["id"].to_pylist(), encode.encode_all(batch["text"])):
                if number != at:
                    if out:
                        files.append((f"{target}/{out.file.name}", at, out.close()))
                    at, out = number, TokenWriter(Published(target, f"tokens-{number:07d}.s8b"))
                out.add(doc, np.concatenate((ids, end), dtype=np.uint32))
        if out:
            files.append((f"{target}/{out.file.name}", at, out.close()))
        yield pa.RecordBatch.from_pylist([dict(zip(("file", "range", "n_ids"), f)) for f in files],
                                         schema=pa.schema([("file", pa.string()), ("range", pa.int64()), ("n_ids", pa.int64())]))

    manifest = stored(ordered.mapInArrow(write, "file string, range long, n_ids long"), "token-manifest")
    before = F.sum("n_ids").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    return manifest.withColumn("start", F.coalesce(before, F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in ``manifest``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                doc, n, crc = zip(*read_tokens(path))
                starts = start + np.cumsum(n) - np.array(n)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (doc, starts, n, crc)], names=names)

    return manifest.select("file", "start").repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
