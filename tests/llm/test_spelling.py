"""Spelling variants, against brute force on words made up for the tests."""

from __future__ import annotations

import random

import pytest

from textmill.llm import spelling


def _one_change(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + x + word[k:] for x in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + x + word[k + 1 :] for x in letters)


def _variants(counts):
    letters = set("".join(counts))
    near = {w: {v for v in _one_change(w, letters) if v != w and v in counts} for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("subtree", [spelling.SUBTREE, 20])
def test_variants_are_those_of_all_changes(spark, monkeypatch, subtree):
    monkeypatch.setattr(spelling, "SUBTREE", subtree)
    rng = random.Random(3)
    words = {"".join(rng.choices("aeént", k=rng.randint(1, 8))) for _ in range(800)} | {"a" * n for n in (24, 25, 26, 60, 61, 3000, 3001)} | {
        "a" * 30 + "b" + "a" * 30, "a" * 30 + "ba" + "a" * 30, "b" + "a" * 60}
    counts = {w: 10 ** rng.randint(0, 5) + rng.randint(0, 3) for w in sorted(words)}
    df = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long").repartition(3)
    got = {tuple(r) for r in spelling.variants(df).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == _variants(counts)
    assert spelling.variants(df.limit(0)).count() == 0


def test_words_of_documents(spark):
    rows = [(1, "Énormous ENORMOUS, tiny\u0000enormous1enormou5", "x"), (2, None, "y"), (3, "", "z"), (4, "straße" * 4000, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    words = spelling.document_words(docs, min_length=7)
    assert sorted(r.word for r in words.where("doc_id = 1").collect()) == ["enormou", "enormous", "enormous", "Énormous"]
    assert {(r.doc_id, len(r.word)) for r in words.where("doc_id > 1").collect()} == {(4, 24000)}
    assert [tuple(r) for r in spelling.word_counts(words, 2).collect()] == [("enormous", 2)]
