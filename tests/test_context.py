"""Context revision: hand-worked pages, and random ones against the rules applied to strings."""

from __future__ import annotations

import random
import re

import pytest

from textmill.operators.context import revise
from textmill.operators.ordered import PART, in_parts

CODE = {"g": "good", "b": "bad", "s": "short", "n": "neargood"}

# context-free classes, heading flags, byte lengths -> final classes (distance 200)
VECTORS = [
    ("gsg", "000", [300, 20, 300], "ggg"),
    ("bsb", "000", [9, 9, 9], "bbb"),
    ("s", "0", [5], "b"),
    ("ns", "00", [90, 10], "bb"),
    ("gsb", "000", [300, 10, 90], "gbb"),
    ("bnsg", "0000", [90, 90, 10, 300], "bggg"),
    ("gsnb", "0000", [300, 10, 90, 90], "gggb"),
    ("bnnb", "0000", [90, 90, 90, 90], "bbbb"),
    ("bnng", "0000", [90, 90, 90, 300], "bggg"),
    ("sg", "10", [20, 300], "gg"),
    ("sbg", "100", [20, 200, 300], "gbg"),
    ("sbg", "100", [20, 201, 300], "bbg"),
    ("sbng", "1000", [20, 90, 90, 300], "gbgg"),
]


def nearest(before: str, classes: str) -> str:
    """The last letter of ``before`` that is one of ``classes``; bad past the page end."""
    return re.sub(f"[^{classes}]", "", "b" + before)[-1]


def revised(page: str) -> str:
    """Final classes of a page without headings, from the rules for runs and neighbours."""
    def short(m):
        sides = page[: m.start()], page[: m.start() : -1]
        around = {nearest(side, "gb"): side for side in sides}
        if len(around) == 1:
            return next(iter(around))
        return "g" if nearest(around["b"], "gbn") == "n" else "b"

    settled = re.sub("s", short, page)

    def run(m):
        ends = nearest(settled[: m.start()], "gb") + nearest(settled[: m.end() - 1 : -1], "gb")
        return ("b" if ends == "bb" else "g") * len(m[0])

    return re.sub("n+", run, settled)


def _frame(spark, pages):
    rows = []
    for pid, (classes, headings, lengths) in enumerate(pages):
        for i, (c, h, ln) in enumerate(zip(classes, headings, lengths)):
            rows.append((pid, i, c, h, ln))
    return spark.createDataFrame(rows, "page_id long, para_idx int, cfclass string, heading boolean, length long")


def _final(df):
    out = {}
    for r in df.orderBy("page_id", "para_idx").collect():
        out.setdefault(r.page_id, []).append(r.finalclass)
    return out


def test_vectors(spark):
    pages = [([CODE[c] for c in cf], [h == "1" for h in heads], lengths) for cf, heads, lengths, _ in VECTORS]
    got = _final(revise(_frame(spark, pages), ["page_id"], "para_idx"))
    for pid, (_, _, _, final) in enumerate(VECTORS):
        assert got[pid] == [CODE[c] for c in final], VECTORS[pid]


@pytest.mark.parametrize("n_parts", [None, 7])
def test_random_pages_without_headings(spark, n_parts):
    rnd = random.Random(7)
    pages = ["".join(rnd.choices("gbsn", k=rnd.randint(1, 12))) for _ in range(400)]
    df = _frame(spark, [([CODE[c] for c in page], [False] * len(page), [50] * len(page)) for page in pages])
    if n_parts:
        df = in_parts(df, ["page_id"], ["para_idx"], n_parts)
    got = _final(revise(df, ["page_id"], "para_idx", part=n_parts and PART))
    for pid, page in enumerate(pages):
        assert got[pid] == [CODE[c] for c in revised(page)], page


@pytest.mark.parametrize("heading", [None, "heading"])
def test_a_group_in_many_parts_gives_the_same_classes(spark, heading):
    rnd = random.Random(11)
    # Keys far apart, as hashed ids are.
    places = sorted(rnd.sample(range(1 << 31), 600))
    rows = [(i % 2, at, rnd.choice(["good", "bad", "short", "neargood"]), rnd.random() < 0.3, rnd.randint(0, 150)) for i, at in enumerate(places)]
    df = spark.createDataFrame(rows, "page_id long, para_idx int, cfclass string, heading boolean, length long")
    parts = in_parts(df, ["page_id"], ["para_idx"], 16)
    assert parts.groupBy(PART).count().agg({"count": "max"}).first()[0] < 100
    cols = ["page_id", "para_idx", "finalclass"]
    whole = revise(df, ["page_id"], "para_idx", heading=heading)
    cut = revise(parts, ["page_id"], "para_idx", heading=heading, part=PART)
    assert sorted(whole.select(*cols).collect()) == sorted(cut.select(*cols).collect())
