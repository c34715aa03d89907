"""Repeated passages and quality measures against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from textmill.llm import quality, repeats
from textmill.llm.store import stored
from textmill.session import BATCH_BYTES_CONF

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_repeats(rows, window):
    seen, out = set(), set()
    for row in sorted(rows, key=lambda r: r.doc_id):
        words = WORD.findall(row.text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.add((row.doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_repeated_passages(docs):
    want = expected_repeats(docs.collect(), 20)
    assert {tuple(r) for r in repeats.without_repeats(docs).collect()} == want


def test_repeated_passages_over_many_ranges_and_groups(docs):
    want = expected_repeats(docs.collect(), 20)
    assert sum(r[2] for r in want)
    assert {tuple(r) for r in repeats.without_repeats(docs, range_bytes=20_000, group_suffixes=500).collect()} == want


def test_kept_text(spark):
    words = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"a {words}"), (2, f"b\n{words}  c")], "doc_id long, text string")
    got = repeats.without_repeats(docs, with_text=True).orderBy("doc_id").collect()
    assert [r.kept_text for r in got] == [f"a {words}", "b c"]


def expected_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_measures(docs):
    want = {(r.doc_id, *expected_measures(r.text)) for r in docs.collect()}
    got = quality.quality(docs).collect()
    assert {tuple(r)[:6] for r in got} == want
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_poor_rows_take_no_good_ones_along(spark):
    """Made-up good and poor texts that share a null or a repeated id."""
    good = [" ".join(f"word{i}{k}" for k in "abcdefghijklmnopqrstuvwxyz" * 3) + f" {i}" for i in range(2)]
    good = [" ".join(dict.fromkeys(text.split())) + " " + " ".join(f"other{k}x" for k in "abcdefghijklmnopqrstuvwxyz") for text in good]
    docs = spark.createDataFrame([(i, t) for i in (None, 7) for t in (*good, "poor", None)], "doc_id long, text string")
    assert sorted(map(str, quality.drop_poor(docs).collect())) == sorted(map(str, docs.where("length(text) > 4").collect()))


def test_votes_find_the_reliable_rules():
    """Votes made up from known accuracies: the estimate must beat the majority."""
    draw = np.random.default_rng(1)
    good = draw.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.9, 0.6, 0.55])
    votes = np.where(draw.random((len(good), 5)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[draw.random(votes.shape) < 0.2] = 0
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    judged = quality.estimated(patterns, counts)[of.reshape(-1)] >= 0.5
    majority = votes.sum(axis=1) >= 0
    assert (judged == good).mean() > max(0.96, (majority == good).mean())


def test_empty_and_null_rows(no_docs, null_rows):
    assert repeats.without_repeats(no_docs).count() == quality.quality(no_docs).count() == 0
    assert {r.n_words for r in repeats.without_repeats(null_rows).collect()} == {0}
    assert [r.kept for r in quality.quality(null_rows).collect()] == [False] * 3
    assert quality.drop_poor(no_docs).columns == no_docs.columns


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(64, numPartitions=1).selectExpr("repeat('long text ', 1000) AS text")
    rows = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [batch.num_rows]}) for batch in batches), "n long")
    before = spark.conf.get(BATCH_BYTES_CONF)
    sizes = [r.n for r in stored(rows, "batches", batch_bytes=40_000).collect()]
    assert sum(sizes) == 64 and max(sizes) <= 5
    assert spark.conf.get(BATCH_BYTES_CONF) == before
