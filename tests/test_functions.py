"""Column functions checked against plain-Python statements of the same rules."""

from __future__ import annotations

import html
import random
import re

import pytest
from pyspark.sql import functions as F

from textmill.functions.entities import decode_html_references, decode_references
from textmill.functions.http import sniff_charset
from textmill.functions.text import WS_CHARS, framed_line, piece_count, trim_both, trim_both_punct, trim_right, trim_text
from textmill.operators.classify import density, piece_count as regex_piece_count, stopword_hits

WS_SPLIT = re.compile("[" + "".join(sorted(WS_CHARS)) + "]")


def _unescape_reference(text: str) -> str:
    # Python's unescape follows the standard but drops control and
    # non-character code points; the standard keeps them.
    return html.unescape(text)


@pytest.mark.parametrize("text", [
    "a &amp; b", "&copy 2024", "&mdash without semicolon", "&mdash;", "&notit;", "&ampx", "&AMP;",
    "&#169;", "&#xA9", "&#x110000;", "&#0;", "&#128;", "&#xD800;", "&#150", "& alone", "&#x;", "&;",
    "&lt;p&gt;", "&quot;q&quot;", "&nbsp;&nbsp", "&Eacute;t&eacute;", "x&y=1&z",
])
def test_decode_matches_the_standard(text):
    assert decode_references(text) == _unescape_reference(text)


def test_decode_keeps_control_references():
    assert decode_references("a&#1;b") == "a\x01b"


def test_decode_column(spark):
    df = spark.createDataFrame([(1, "x &amp; y"), (2, None), (3, "no refs")], "id long, t string")
    got = {r.id: r.d for r in df.select("id", decode_html_references("t").alias("d")).collect()}
    assert got == {1: "x & y", 2: None, 3: "no refs"}


def test_pieces_and_stop_hits_match_python(spark):
    rnd = random.Random(3)
    words = ["the", "The", "of,", "a", "über", "x.y", "tab\t"]
    vocab = words + ["cat", "dog", "thee", "he", "", "ü"]
    seps = [" ", "  ", "\t", "\n", " ", "　", " ", "\r\n"]
    texts = []
    for _ in range(300):
        n = rnd.randint(0, 12)
        texts.append("".join(rnd.choice(vocab) + rnd.choice(seps) for _ in range(n)) + rnd.choice(vocab))
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    t = F.col("text")
    hits = stopword_hits(t, sorted(set(words)))
    rows = df.select("id", piece_count(t).alias("n1"), regex_piece_count(t).alias("n2"), hits.alias("h"),
                     density(hits, piece_count(t)).alias("d")).collect()
    listed = set(words)
    for r in rows:
        pieces = WS_SPLIT.split(texts[r.id])
        assert r.n1 == r.n2 == len(pieces)
        assert r.h == sum(p in listed for p in pieces)


def test_trim_sides(spark):
    df = spark.createDataFrame([("  .,hi there!? \t", )], "t string")
    row = df.select(
        trim_text("t", "l").alias("l"), trim_text("t", "r").alias("r"), trim_text("t", "b").alias("b"),
        trim_text("t", "b", punctuation=True).alias("p")).first()
    assert (row.l, row.r, row.b, row.p) == (".,hi there!? \t", "  .,hi there!?", ".,hi there!?", "hi there")


def test_framed_line_counts_bytes(spark):
    row = spark.createDataFrame([("é\tx\n",)], "t string").select(framed_line("t").alias("l")).first()
    assert row.l == "5\té\tx\n\n"


@pytest.mark.parametrize("body,charset", [
    ('<meta http-equiv="Content-Type" content="text/html; charset=ISO-8859-1">', "ISO-8859-1"),
    ("<META content='text/html; charset=windows-1250' http-equiv='content-type'>", "windows-1250"),
    ('<meta http-equiv="charset" content="koi8-r">', "koi8-r"),
    ('<meta charset="UTF-8">', "UTF-8"),
    ("<meta charset=utf-8>", "utf-8>"),
    ("<p>no declaration</p>", ""),
])
def test_charset_patterns(spark, body, charset):
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(sniff_charset(F.col("b")).alias("c")).first().c == charset


def test_join_fallback_counts_like_the_inline_set(spark):
    from tests.conftest import SMALL
    from textmill.operators.classify import stop_list_words, stopword_hits_by_join

    docs = spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "text")
    stops = spark.read.parquet(f"{SMALL}/stop_words.parquet")
    inline = docs.select("doc_id", stopword_hits(F.col("text"), stop_list_words(stops)).alias("n"))
    joined = stopword_hits_by_join(docs, ["doc_id"], stops).select("doc_id", F.col("stopword_count").alias("n"))
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, joined.collect()))


def test_very_long_decimal_reference():
    assert decode_references("a&#" + "9" * 5000 + ";b&#" + "0" * 5000 + "65;") == "a\ufffdbA"


def test_trims_skip_long_inner_blanks(spark):
    """A million blanks inside a text take no time to speak of."""
    text = "a" + " " * 1_000_000 + "b"
    row = spark.createDataFrame([(f" {text} ",)], "t string").select(trim_both("t"), trim_right("t"), trim_both_punct("t")).first()
    assert tuple(row) == (text, f" {text}", text)
