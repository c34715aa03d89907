"""Shards, archives, source mixtures and the pipeline."""

from __future__ import annotations

import glob
import os
import zlib
from base64 import b32encode
from collections import Counter, defaultdict
from hashlib import sha1

import pytest

import corpus_pipeline
from textmill.llm import mixing, queries, sharding, warc
from textmill.session import read_table


def test_shards_are_even_and_random(docs, tmp_path):
    def places(name, **options):
        out = sharding.write_shards(docs, str(tmp_path / name), n_shards=7, **options).collect()
        return {r.doc_id: (r.text, r.shard, r.slot) for r in out}

    got = places("a", bucket_bytes=30_000)
    assert {d: t for d, (t, _, _) in got.items()} == {r.doc_id: r.text for r in docs.collect()}
    slots = defaultdict(list)
    for _, shard, slot in got.values():
        slots[shard].append(slot)
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert places("b", bucket_bytes=30_000) == got != places("c", bucket_bytes=30_000, seed=3)


def test_sizes_and_checksums_of_shards(spark, table_docs):
    texts = {r.doc_id: (r.text or "").encode() for r in table_docs.collect()}
    rows = queries.shuffled_shards(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()}


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://x.org/é {i}\r\n", ["<p>a</p>", None, "", "é" * i, "z" * 40_000][i % 5]) for i in range(60)]
    pages = spark.createDataFrame([*rows, (None, None, "<p>a</p>")], "page_id long, url string, html string")
    files = {}
    for name in "ab":
        manifest = warc.write_archives(pages.repartition(3), str(tmp_path / name), range_bytes=100_000, file_bytes=2_000)
        files[name] = {os.path.basename(f): open(f, "rb").read() for f in glob.glob(str(tmp_path / name / "*"))}
    assert files["a"] == files["b"] and len(files["a"]) == manifest.count() > 3
    first, want = {}, set()
    for i, _, html in rows:
        payload = (html or "").encode()
        to = first.setdefault(payload, i)
        want.add((i, len(payload), b32encode(sha1(payload).digest()).decode(), "response" if to == i else "revisit", None if to == i else to))
    want.add((None, 8, b32encode(sha1(b"<p>a</p>").digest()).decode(), "revisit", 0))
    assert {tuple(r) for r in warc.read_archives(manifest).collect()} == want


def test_small_payloads_are_not_revisited(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab")], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3)).collect()
    assert [r.record_type for r in got] == ["response"] * 2


def shared_out(sizes, weights, total, most):
    """Targets by handing out the excess again until none is above its limit."""
    target, open_, left = {}, set(sizes), total
    while True:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / weight for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full


def test_mixture(docs):
    rows = docs.collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len((r.text or "").encode().split())
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = shared_out(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
    got = mixing.repeats(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.repeats(docs).collect()))
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        rate = r.target / r.source_size
        assert r.copies in (int(rate + 1e-9), int(rate + 1e-9) + 1) and r.taken == r.copies * r["size"] <= 2 * r["size"]
    again = Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert again == Counter({r.doc_id: r.copies for r in got if r.copies})


def test_mixture_of_many_documents(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "'a b c' as text", "if(id % 10 = 0, 'small', 'large') as source")
    for r in mixing.repeats(docs).groupBy("source").agg({"taken": "sum", "target": "first"}).collect():
        assert r["sum(taken)"] == pytest.approx(r["first(target)"], rel=0.03)


def test_mixture_of_documents_without_ids(spark):
    docs = spark.range(40_000).selectExpr("if(id % 2 = 0, null, 1L) as doc_id", "concat('a b ', id) as text", "if(id % 10 < 2, 'small', 'large') as source")
    got = mixing.repeats(docs)
    for r in got.groupBy("source").agg({"taken": "sum", "target": "first"}).collect():
        assert r["sum(taken)"] == pytest.approx(r["first(target)"], rel=0.03)
    assert mixing.mixed(docs).count() == got.agg({"copies": "sum"}).first()[0]


def test_empty_and_null_rows(spark, no_docs, null_rows, tmp_path):
    assert mixing.repeats(no_docs).count() == sharding.write_shards(no_docs, str(tmp_path / "a")).count() == 0
    assert {r.taken for r in mixing.repeats(null_rows).collect()} == {0}
    assert sorted(r.slot for r in sharding.write_shards(null_rows, str(tmp_path / "b"), n_shards=1).collect()) == [0, 1, 2]
    no_pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(no_pages, str(tmp_path / "c"))).count() == 0


def test_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        if name != "source mixing":
            assert 0.6 * before < kept.count() <= before
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() and {"doc_id", "sequence_id", "offset"} <= set(pieces.columns)
