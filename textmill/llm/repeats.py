"""Removing passages that repeat across a corpus.

A passage repeats when its first ``window`` words also start earlier.  No
suffix tree is built, so longest repeats are not reported: suffixes are
compared by their first ``window`` words only.  The first words of a suffix
decide its group, and large groups are split by fingerprint, so that a group
fits in memory.  A range of documents sends every suffix once to
its group, as the fingerprint of its first ``window`` words; the group answers
which of them an earlier range has too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.ranges import with_ranges
from textmill.llm.words import FOLD, mixed_bits, word_hashes

# A suffix's prefix code: four bits for each of its prefixes of these many words.
PREFIX_WORDS = (1, 2, 4, 8)
PREFIX_CODES = 16 ** len(PREFIX_WORDS)


def suffixes(texts: list[bytes], window: int) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Word counts of the texts, and of each window its first word, prefix code and fingerprint."""
    hashes = [word_hashes(text.split()) for text in texts]
    counts = [len(h) for h in hashes]
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    n = max(0, len(words) - window + 1)
    ends = np.repeat(np.cumsum(counts), counts)[:n]
    start = np.flatnonzero(np.arange(n) + window <= ends)
    print_, code = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for k in range(window):
        print_ *= FOLD
        print_ += words[k : k + n]
        if k + 1 in PREFIX_WORDS:
            code = code << 4 | (mixed_bits(print_) >> np.uint64(60)).astype(np.int64)
    return counts, start, code[start], mixed_bits(print_[start])


class Groups:
    """Which group each suffix belongs to: neighbouring prefix codes up to a group's size."""

    def __init__(self, per_code: np.ndarray, group_suffixes: int):
        before = np.cumsum(per_code) - per_code
        self.of_code = before // group_suffixes
        # A prefix that is still too large is split by the fingerprints of whole windows.
        self.splits = np.uint64(max(1, -(-int(per_code.max(initial=0)) // group_suffixes)))

    def of(self, code: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return self.of_code[code] * int(self.splits) + (prints % self.splits).astype(np.int64)


def sent(texts: list[bytes], window: int, groups: Groups) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a range of documents sends: every distinct suffix, by group and fingerprint.

    Also returns the word counts, the windows' first words and, for each
    window, the position of its suffix among those sent and whether an
    earlier window of the range has it.
    """
    counts, start, code, prints = suffixes(texts, window)
    group = groups.of(code, prints)
    order = np.lexsort((prints, group))
    ordered, of = prints[order], group[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (of[1:] != of[:-1])
    suffix = np.empty(len(order), np.int64)
    suffix[order] = np.cumsum(new) - 1
    later = np.empty(len(order), bool)
    later[order] = ~new  # the sort is stable: the first of equals is the earliest
    return counts, start, np.stack((suffix, later)), of[new], ordered[new]


def planes(prints: np.ndarray) -> bytes:
    """Fingerprints byte by byte: sorted, their leading bytes repeat and compress away."""
    return np.ascontiguousarray(prints.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def seen_before(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """For each block of distinct fingerprints, which of them a block before it has."""
    every = np.concatenate(blocks)
    order = np.argsort(every, kind="stable")
    again = np.zeros(len(every), bool)
    again[order[1:]] = every[order[1:]] == every[order[:-1]]
    return np.split(again, np.cumsum([len(b) for b in blocks])[:-1])


def without_repeats(docs: DataFrame, window: int = 20, range_bytes: int = 8 << 20, group_suffixes: int = 1 << 21,
                    id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Every text without the words that an earlier passage has already.

    A word goes when it lies in a run of ``window`` words that also starts
    earlier, in a document with a smaller id or before it in the same one.
    Returns the id, ``n_words``, ``n_removed`` and ``kept_sha256`` of the kept
    words joined by blanks; ``with_text`` adds them as ``kept_text``.  Texts
    that are null, blank or shorter than a window lose nothing.  Null ids come
    first; rows that repeat an id count in the order of their texts.  Runs are
    compared by 64-bit fingerprints within their group, which 16 more bits of
    their first words decide.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))

    def per_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PREFIX_CODES, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                total += np.bincount(suffixes(batch["text"].slice(at, 512).to_pylist(), window)[2], minlength=PREFIX_CODES)
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(total[code])], names=["code", "n"])

    counted = rows.select("text").mapInArrow(per_code, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(PREFIX_CODES, np.int64)
    totals[counted["code"]] = counted["n"]
    groups = Groups(totals, group_suffixes)

    sizes = rows.select("id", F.octet_length("text").cast("long").alias("size"), F.col("text").alias("tie"))
    ranged = with_ranges(rows, sizes, "id", "size", range_bytes, F.col("text"))[0].select("range", "id", "text")

    def in_order(docs_of_range: pa.Table) -> pa.Table:
        return docs_of_range.sort_by([("id", "ascending"), ("text", "ascending")]) if docs_of_range.num_rows else docs_of_range

    def send(key: tuple, table: pa.Table) -> pa.Table:
        *_, of, prints = sent(in_order(table)["text"].to_pylist(), window, groups)
        cuts = np.flatnonzero(np.diff(of)) + 1
        blocks = np.split(prints, cuts) if len(prints) else []
        firsts = of[np.concatenate(([0], cuts))] if len(prints) else of
        return pa.table({"range": pa.array([key[0].as_py()] * len(blocks), pa.int64()), "group": pa.array(firsts, pa.int64()),
                         "prints": pa.array([planes(b) for b in blocks], pa.binary())})

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("range")
        seen = seen_before([from_planes(b) for b in table["prints"].to_pylist()])
        return pa.table({"range": table["range"], "group": table["group"], "seen": pa.array([np.packbits(s).tobytes() for s in seen], pa.binary())})

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        texts = table["text"].to_pylist()
        counts, start, (suffix, later), of, _ = sent(texts, window, groups)
        seen = np.zeros(len(of), bool)
        if len(of):
            sizes_of = np.diff(np.concatenate(([0], np.flatnonzero(np.diff(of)) + 1, [len(of)])))
            bits = answers.sort_by("group")["seen"].to_pylist()
            seen = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(bits, sizes_of, strict=True)]).astype(bool)
        edge = np.zeros(sum(counts) + 1, np.int64)
        repeated = start[later.astype(bool) | seen[suffix]]
        np.add.at(edge, repeated, 1)
        np.add.at(edge, repeated + window, -1)
        kept = np.cumsum(edge)[:-1] == 0
        out, at = [], 0
        for text, n in zip(texts, counts):
            mine = kept[at : at + n]
            at += n
            words = text.split()
            left = b" ".join(words if mine.all() else compress(words, mine.tolist()))
            out.append((n, n - int(mine.sum()), hashlib.sha256(left).hexdigest(), left.decode() if with_text else None))
        n_words, n_removed, digest, text = zip(*out) if out else ((),) * 4
        columns = {id_col: table["id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                   "kept_sha256": pa.array(digest, pa.string())}
        return pa.table(columns | ({"kept_text": pa.array(text, pa.string())} if with_text else {}))

    answers = (
        ranged.groupBy("range").applyInArrow(send, "range long, group long, prints binary")
        .groupBy("group").applyInArrow(answer, "range long, group long, seen binary")
    )
    schema = f"`{id_col}` long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return ranged.groupBy("range").cogroup(answers.groupBy("range")).applyInArrow(remove, schema)
