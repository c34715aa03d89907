"""Exact and near duplicates against plain comparisons of all pairs."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from textmill.llm import exact_dedup, near_dedup, quality, queries
from textmill.llm.graph import components

BLANKS = re.compile(r"[\x20\x09-\x0D]")


def expected_exact(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[BLANKS.sub("", row.text or "")].append(row)
    out = set()
    for content, group in groups.items():
        keep = min(group, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        out |= {(r.doc_id, keep, len(group), r.doc_id == keep, hashlib.sha256(content.encode()).hexdigest()) for r in group}
    return out


def test_exact_groups(docs):
    assert {tuple(r) for r in exact_dedup.exact_groups(docs).collect()} == expected_exact(docs.collect())


def test_colliding_hashes_join_nothing(odd_docs):
    """With a hash of only four values the bytes alone tell texts apart."""
    weak = lambda value: F.pmod(F.crc32(value), F.lit(4))
    assert {tuple(r) for r in exact_dedup.exact_groups(odd_docs, content_hash=weak).collect()} == expected_exact(odd_docs.collect())


def test_exact_sql(spark, table_docs):
    documents = table_docs.select("doc_id", "text").toArrow()
    want = duckdb.connect().register("documents", documents).sql(queries.EXACT_COPIES_SQL).fetchall()
    assert {tuple(r) for r in exact_dedup.exact_groups(table_docs).collect()} == set(want)


def test_drop_copies_keeps_columns(odd_docs):
    left = exact_dedup.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d, _, _, kept, _ in expected_exact(odd_docs.collect()) if kept)


def test_one_row_of_each_group_stays(spark):
    """Made-up copies under null and repeated ids, beside other texts with the same ids."""
    rows = [(None, "a b", 1), (None, "ab", 2), (None, "a b", 3), (None, "c", 4), (5, "d", 5), (5, "d", 6), (5, "e", 7), (6, "e", 8), (6, "f", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    assert sorted(r.n for r in exact_dedup.drop_copies(docs).collect()) == [1, 4, 5, 7, 9]


def test_one_document_of_each_component_stays(spark):
    """Made-up near copies under null and repeated ids, beside other texts with the same ids."""
    text = lambda name, end="": " ".join(f"{name}{i}" for i in range(60)) + end
    rows = [(None, text("a"), 1), (None, text("a", " x"), 2), (None, text("b"), 3), (5, text("b", " x"), 4), (5, text("c"), 5),
            (5, text("c"), 6), (4, text("c", " x"), 7), (5, text("d"), 8), (None, text("e"), 9), (None, text("e"), 10)]
    left = sorted(r.n for r in near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, n long")).collect())
    assert left in [[a, 4, 7, 8, e] for a in (1, 2) for e in (9, 10)]


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected_near(rows, size):
    sets = {r.doc_id: shingle_set(r.text, size) for r in rows}
    component = {d: d for d in sets}

    def root(d):
        while component[d] != d:
            d = component[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {(d, len(s), root(d), root(d) == d) for d, s in sets.items()}


@pytest.mark.parametrize("size", [2, 5])
def test_near_components(docs, size):
    assert {tuple(r) for r in near_dedup.near_components(docs, words=size).collect()} == expected_near(docs.collect(), size)


def test_near_components_of_large_families(odd_docs, monkeypatch):
    """With tiny limits every bucket is compared in several blocks."""
    for name, value in (("FEW", 2), ("ASKERS", 2), ("MEMBERS", 3)):
        monkeypatch.setattr(near_dedup, name, value)
    assert {tuple(r) for r in near_dedup.near_components(odd_docs, words=2).collect()} == expected_near(odd_docs.collect(), 2)


def test_near_links_that_only_a_third_document_makes(spark):
    """A chain in which each text differs a little more from the first."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[4 * i :] + [f"x{i}-{k}" for k in range(4 * i)])) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_dedup.near_components(docs, words=2).collect()} == expected_near(docs.collect(), 2)


def test_sketch_estimates(spark):
    """Register agreement follows the similarity, and likelihood never drops a similar pair."""
    draw = np.random.default_rng(3)
    for share, fits in ((0.95, True), (0.82, True), (0.3, False)):
        n = 2000
        common = draw.integers(0, 1 << 63, int(2 * n * share / (1 + share)), dtype=np.uint64)
        sides = [np.concatenate((common, draw.integers(0, 1 << 63, n - len(common), dtype=np.uint64))) for _ in "ab"]
        left, right = near_dedup.sketch(sides)
        assert abs((left == right).mean() - share) < 0.12
        size = np.array([n])
        assert near_dedup.plausible(left[None], right[None], size, size, 0.8)[0] == fits


@pytest.mark.parametrize("common, own", [(4, 1), (8, 2), (9, 1), (8, 1), (4, 0)])
def test_small_sets_meet_in_a_band(common, own):
    """Pairs that share ``common`` shingles, of which one set has ``own`` more."""
    draw = np.random.default_rng(common * 10 + own)
    n, size = 20_000, near_dedup.BAND_REGISTERS
    sets = draw.integers(0, 1 << 63, (n, common + own), dtype=np.uint64)
    met = np.zeros(n, bool)
    for at in range(0, n, 2000):
        left, right = (near_dedup.sketch(list(part)) for part in (sets[at : at + 2000], sets[at : at + 2000, :common]))
        equal = (left == right)[:, : near_dedup.BANDS * size].reshape(-1, near_dedup.BANDS, size)
        met[at : at + 2000] = equal.all(axis=2).any(axis=1)
    assert met.sum() >= n - 1


def test_columns_with_the_names_of_keys(spark):
    rows = [(1, "a b c d e f", "x", 0), (1, "a b c d e f", "x", 0), (2, "a b c d e f g", "y", 1), (None, "other words", "z", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, key int")
    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies, quality.drop_poor):
        assert drop(docs).columns == docs.columns
    assert sorted(r.row_key for r in exact_dedup.drop_copies(docs).collect()) == ["x", "y", "z"]


def test_no_texts_are_joined(spark):
    """Also where the keys of dropped rows are too many to send to every task."""
    docs = spark.createDataFrame([(i, f"{i % 7} " * 30) for i in range(60)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [drop(docs)._jdf.queryExecution().executedPlan().toString() for drop in (quality.drop_poor, exact_dedup.drop_copies)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [0, 1]
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_copies_that_differ_in_other_columns(spark):
    """Of rows equal in id and text, the first in order of the others stays."""
    rows = [(1, "a b", "y"), (1, "a b", "x"), (1, "ab", "w"), (2, None, "v"), (2, "", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.source for r in exact_dedup.drop_copies(docs).collect()) == ["v", "x"]


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}


def test_empty_and_null_rows(no_docs, null_rows):
    assert exact_dedup.exact_groups(no_docs).count() == near_dedup.near_components(no_docs).count() == 0
    assert sorted((r.doc_id is None, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(null_rows).collect()) == [
        (False, 3, 3, True), (True, 3, 3, False), (True, 3, 3, False)]
    assert all(r.kept and not r.n_shingles for r in near_dedup.near_components(null_rows).collect())
