"""Packing documents into fixed-length sequences with a controlled mixture.

Each source has a queue of documents.  For every sequence a source earns
credit in proportion to its target; the source with the most credit is served
next.  Credit that is left over, or overdrawn, carries on to the next sequence
and from one partition to the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.pieces import encoder
from textmill.llm.store import stored

PIECES = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def served(left: np.ndarray, credit: np.ndarray, share: np.ndarray, length: int, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Whom each sequence serves: (sequence, offset, source, tokens) until all queues are empty.

    ``left`` has the tokens of each source's queue and ``credit`` what it is
    owed from before.  A source gets at least ``least`` tokens at a time, so
    that small credits save up over several sequences.
    """
    left, credit, sequence = left.copy(), credit.astype(float), 0
    while left.any():
        credit += share * length
        offset = 0
        while offset < length and left.any():
            k = int(np.where(left > 0, credit, -np.inf).argmax())
            n = int(min(length - offset, left[k], max(least, credit[k])))
            yield sequence, offset, k, n
            left[k] -= n
            credit[k] -= n
            offset += n
        sequence += 1


def packed(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, least: int = 128, part_tokens: int = 4 << 20, seed: int = 17,
           id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The pieces of all documents in sequences of at most ``length`` tokens.

    Every document is encoded whole and ends with ``end_id``; each of its
    tokens lies in one piece.  The target of a source is its share of all
    tokens, so that all queues run dry together.  Returns one row a piece: the
    id, ``start`` in the document, ``length``, ``ids_crc32`` of the piece's
    ids, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Only
    the last sequence of a partition of ``part_tokens`` can be short.  Null
    texts are empty and have the end id only; a null source has a queue of its
    own.  Rows that repeat an id are packed each.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in batches:
            ids = [ids.tobytes() + end for ids in encode.encode_all(batch["text"])]
            sizes = [len(i) // encode.dtype.itemsize for i in ids]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["source"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                                             names=["id", "source", "n", "ids"])

    tokens = stored(rows.mapInArrow(encoded, f"id {kind}, source string, n long, ids binary"), "pack-tokens", batch_bytes=16 << 20)
    total = tokens.agg(F.sum("n")).first()[0] or 0
    mix = F.xxhash64(F.lit(seed), "id", "ids")
    tokens = tokens.withColumn("mix", mix).withColumn("part", F.pmod("mix", F.lit(1 + total // part_tokens)))

    # What each partition starts with: its first sequence, and the credit that those before it leave.
    by_source = tokens.groupBy("part", "source").agg(F.sum("n").alias("n"))
    parts = by_source.groupBy("part").agg(F.sum("n").alias("part_n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part", F.coalesce(F.sum(F.ceil(F.col("part_n") / length)).over(order), F.lit(0)).alias("first"),
        F.coalesce(F.sum("part_n").over(order), F.lit(0)).alias("before"),
    )
    own = Window.partitionBy("source")
    credit = (
        by_source.join(parts, "part")
        .withColumn("share", F.sum("n").over(own) / F.lit(float(max(total, 1))))
        .withColumn("taken", F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .groupBy("part").agg(F.first("first").alias("first"), F.collect_list(
            F.struct("source", "share", (F.col("share") * F.col("before") - F.col("taken")).alias("credit"))).alias("queues"))
    )
    credit = stored(credit, "pack-credit")
    item = np.dtype(np.uint16)

    def pack(key: tuple, table: pa.Table, starts: pa.Table) -> pa.Table:
        first, queues = starts["first"][0].as_py(), sorted(starts["queues"][0].as_py(), key=lambda q: (q["source"] is None, q["source"] or ""))
        number = {q["source"]: k for k, q in enumerate(queues)}
        source = np.array([number[s] for s in table["source"].to_pylist()])
        n, mixes, ids = table["n"].to_numpy(), table["mix"].to_numpy(), table["ids"]
        width = len(ids[0].as_py()) // int(n[0])
        order = np.lexsort((mixes, source))
        cuts = np.searchsorted(source[order], np.arange(len(queues) + 1))
        waiting = [order[a:b].tolist()[::-1] for a, b in zip(cuts, cuts[1:])]
        left = np.bincount(source, n, len(queues)).astype(np.int64)
        share, owed = (np.array([q[c] for q in queues]) for c in ("share", "credit"))
        at, data, done, out = [0] * len(queues), [b""] * len(queues), [0] * len(queues), []
        for sequence, offset, k, size in served(left, owed, share, length, least):
            while size:
                doc = waiting[k][-1]
                if not done[k]:
                    data[k] = np.frombuffer(ids[doc].as_py(), item if width == 2 else np.uint32).astype("<u4")
                part = data[k][done[k] : done[k] + size]
                out.append((doc, done[k], len(part), zlib.crc32(part), n[doc], first + sequence, offset))
                offset += len(part)
                size -= len(part)
                done[k] += len(part)
                if done[k] == n[doc]:
                    waiting[k].pop()
                    done[k] = 0
        doc, *columns = (np.array(c, np.int64) for c in zip(*out))
        return pa.table({id_col: table["id"].take(pa.array(doc)), **{name: pa.array(c) for name, c in zip(PIECES, columns)}})

    schema = f"`{id_col}` {kind}, " + ", ".join(f"{name} long" for name in PIECES)
    return tokens.groupBy("part").cogroup(credit.groupBy("part")).applyInArrow(pack, schema)
