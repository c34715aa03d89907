"""Paragraph segmentation: hand vectors derived from the tree walk's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textmill.operators.segment import NAMED_WALK, SHIPPED_WALK, paragraphs, text_node_paths
from textmill.operators.tokens import html_tokens, tag_balance

# body content -> [(text, linked bytes, tag count, first tag, flush path)]
VECTORS = {
    1: ('<p>Hello <a href="x">link</a> tail</p>', [("Hello link tail", 4, 1, "p", "body.p")]),
    2: ("<p>One<br>two<br><br>three</p>", [("One\ntwo", 0, 1, "p", "body.p.br"), ("\nthree", 0, 0, "br", "body.p")]),
    3: ("lead<div>x</div>tail", [("lead", 0, 1, "body", "body.div"), ("x", 0, 0, "div", "body.div")]),
    4: ("<p>a<br></p><p>b</p>", [("a", 0, 1, "p", "body.p.br"), ("\nb", 0, 0, "p", "body.p")]),
    5: ('<p><img src="u"></p>', [("<IMAGE>u</IMAGE>", 0, 1, "p", "body.p.img")]),
    6: ("<p>a<b>b</b></p><p>é</p>", [("ab", 0, 1, "p", "body.p.b"), ("é", 0, 0, "p", "body.p")]),
    7: ("<pre>a<b> </b>b</pre>", [("a b", 0, 1, "pre", "body.pre")]),
    8: ("<p>x</p> <p> </p><ul><li>y</li></ul>", [("x", 0, 0, "p", "body.p"), ("y", 0, 0, "li", "body.ul.li")]),
    9: ("<p>a<br> b<br> <i>c</i></p>", [("a\n b\nc", 0, 3, "p", "body.p.i")]),
    10: ("<div>text<h1>T</h1></div>", [("text", 0, 0, "div", "body.div.h1"), ("T", 0, 0, "h1", "body.div.h1")]),
    11: ('<p><a href="x">a<br>b</a>c</p>', [("a\nbc", 3, 2, "p", "body.p")]),
    12: ("<br><p>q<br>r</p>", [("\nq\nr", 0, 1, "p", "body.p")]),
}


@pytest.fixture(scope="module")
def vector_paragraphs(spark):
    rows = [(k, f"<html><body>{body}</body></html>") for k, (body, _) in VECTORS.items()]
    df = spark.createDataFrame(rows, "page_id long, html string")
    out = {}
    for r in paragraphs(df).orderBy("page_id", "para_idx").collect():
        out.setdefault(r.page_id, []).append(
            (r.text, r.linked_char_count, r.tag_count, r.first_tag, r.dom_path))
    return out


@pytest.mark.parametrize("vid", sorted(VECTORS))
def test_vector(vector_paragraphs, vid):
    assert vector_paragraphs.get(vid, []) == VECTORS[vid][1]


def test_unclosed_paragraphs_are_closed_by_the_next_block(spark):
    html = "<html><body><p>one<p>two<h2>head</h2><p>tail</body></html>"
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = [(r.text, r.dom_path) for r in paragraphs(df).orderBy("para_idx").collect()]
    assert got == [("one", "body.p"), ("two", "body.p"), ("head", "body.h2"), ("tail", "body.p")]


# A page body with end tags left out, and the same body with every element closed.
OPEN_AND_CLOSED = {
    "option": ("<select><option>A<option>B</select><p>text</p>",
               "<select><option>A</option><option>B</option></select><p>text</p>"),
    "li": ("<ul><li>A<li>B</ul><footer>foot</footer>", "<ul><li>A</li><li>B</li></ul><footer>foot</footer>"),
    "nested li": ("<ul><li>A<ul><li>B<li>C</ul><li>D</ul>tail<p>x",
                  "<ul><li>A<ul><li>B</li><li>C</li></ul></li><li>D</li></ul>tail<p>x</p>"),
    "a": ('<p><a name="t">Title</p><p>one</p>', '<p><a name="t">Title</a></p><p>one</p>'),
    "a in a": ('<p><a href="x">one<a href="y">two</a>three</p>', '<p><a href="x">one</a><a href="y">two</a>three</p>'),
    "td and tr": ("<table><tr><td>1<td><a>2<tr><th>3<td>4</table><p>x</p>",
                  "<table><tr><td>1</td><td><a>2</a></td></tr><tr><th>3</th><td>4</td></tr></table><p>x</p>"),
    "dd": ("<dl><dt>t<dd>d<dt>u<dd>e</dl>rest<p>x</p>", "<dl><dt>t</dt><dd>d</dd><dt>u</dt><dd>e</dd></dl>rest<p>x</p>"),
    "hr": ("<p>one<hr>two<p>x", "<p>one</p><hr>two<p>x</p>"),
    "stray end tags": ("<div>a</b></li>b</div></p></td><p>x</p>", "<div>ab</div><p>x</p>"),
    "end tag in a cell": ("<div><table><tr><td>1</div>2</td></tr></table>3</div>",
                          "<div><table><tr><td>12</td></tr></table>3</div>"),
}


def test_unclosed_elements_read_like_closed_ones(spark):
    rows = [(name, k, f"<html><body>{body}</body></html>") for name, pair in OPEN_AND_CLOSED.items()
            for k, body in enumerate(pair)]
    df = spark.createDataFrame(rows, "example string, side int, html string")
    got = {}
    for r in paragraphs(df, ("example", "side")).orderBy("para_idx").collect():
        got.setdefault((r.example, r.side), []).append(
            (r.text, r.linked_char_count, r.tag_count, r.first_tag, r.dom_path))
    for name in OPEN_AND_CLOSED:
        assert got[name, 0] == got[name, 1], name
    assert [p[0] for p in got["li", 0]] == ["A", "B"]
    assert got["option", 0][-1] == ("text", 0, 0, "p", "body.p")
    assert [p[1] for p in got["a", 0]] == [5, 0]


def test_text_after_last_block_is_lost(spark):
    html = "<html><body><p>kept</p><footer>lost footer</footer></body></html>"
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.text for r in paragraphs(df).collect()] == ["kept"]


def test_head_script_and_comments_are_skipped(spark):
    html = ('<html><head><title>t</title></head><body><script>var s="</p>";</script>'
            "<!-- note --><p>body text</p></body></html>")
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.text for r in paragraphs(df).collect()] == ["body text"]


def test_character_references_decoded_in_text_and_src(spark):
    html = '<html><body><p>a &amp; b &copy; c</p><p><img src="x?a=1&amp;b=2"></p></body></html>'
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.text for r in paragraphs(df).orderBy("para_idx").collect()] == [
        "a & b © c", "<IMAGE>x?a=1&b=2</IMAGE>"]


def test_media_sources_only_in_named_walk(spark):
    html = ('<html><body><p><video src="v0"><source src="v1"><source src="v2"></video>'
            '<audio><source src="a1"></audio></p></body></html>')
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    named = [r.text for r in paragraphs(df, options=NAMED_WALK).collect()]
    shipped = [r.text for r in paragraphs(df, options=SHIPPED_WALK).collect()]
    assert named == ["<VIDEO>v1</VIDEO><VIDEO>v2</VIDEO><AUDIO>a1</AUDIO>"]
    assert shipped == []


def test_media_marks_take_the_innermost_open_element(spark):
    html = ('<html><body><p><video><audio><source src="a"></audio><source src="v"></video>'
            '<source src="none"></p></body></html>')
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.text for r in paragraphs(df, options=NAMED_WALK).collect()] == ["<AUDIO>a</AUDIO><VIDEO>v</VIDEO>"]


def test_pseudo_heading_in_named_walk(spark):
    html = "<html><body><p><b>Bold title<br> </b>Body text follows here</p></body></html>"
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    rows = paragraphs(df, options=NAMED_WALK).orderBy("para_idx").collect()
    assert rows[0].text == "Bold title" and rows[0].pseudo_heading
    assert not any(r.pseudo_heading for r in paragraphs(df, options=SHIPPED_WALK).collect())


def test_text_node_paths(spark):
    html = "<html><body><div><p>a<b>b</b></p></div></body></html>"
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = [(r.text, r.dom_path) for r in text_node_paths(df).orderBy("seq").collect()]
    assert got == [("a", "body.div.p"), ("b", "body.div.p.b")]


def test_tokens_rebuild_the_page(spark):
    html = ('<!DOCTYPE html><HTML><head><title>x</title></head><body><P class="a">x &amp y</P>'
            "<!-- c --><br/>a < b<script>s</script></body></html>")
    df = spark.createDataFrame([(1, html)], "page_id long, html string")
    toks = html_tokens(df).orderBy("seq").collect()
    assert "".join(t.token for t in toks) == (
        '<!DOCTYPE html><HTML><body><P class="a">x &amp y</P><!-- c --><br/>a < b</body></html>')
    kinds = {(t.kind, t.name) for t in toks}
    assert ("decl", None) in kinds and ("open", "p") in kinds and ("close", "p") in kinds
    bal = {(r.name, r.n_open, r.n_close) for r in tag_balance(html_tokens(df)).collect()}
    assert ("p", 1, 1) in bal and ("br", 1, 0) in bal


def test_paragraphs_independent_of_partitioning(spark):
    from tests.conftest import SMALL
    pages = spark.read.parquet(f"{SMALL}/pages.parquet")
    cols = ["page_id", "para_idx", "text", "dom_path", "linked_char_count", "tag_count", "first_tag"]
    a = paragraphs(pages).select(*cols)
    b = paragraphs(pages.repartition(3)).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("text") == "").count() == 0


# A page whose markup is easily misread -> its paragraphs and their paths.
MARKUP = {
    "head left open": ("<head><title>T</title><body><p>x</p>", [("x", "body.p")]),
    "head and body left open": ("<html><head><title>T</title><style>p{}</style><p>x<p>y", [("x", "body.p"), ("y", "body.p")]),
    "no head at all": ("<title>T</title><meta name=a><div>x</div>", [("x", "body.div")]),
    "head only": ("<html><head><title>T</title></head></html>", []),
    "script in a comment": ("<body><p>a</p><!-- <script> --><p>good</p><script>x</script><p>b</p>",
                            [("a", "body.p"), ("good", "body.p"), ("b", "body.p")]),
    "comment left open": ("<body><p>a</p><!-- <p>b</p>", [("a", "body.p")]),
    "empty comment": ("<body><!--><p>a</p><!---><p>b</p>", [("a", "body.p"), ("b", "body.p")]),
    "tags in a script": ("<body><script>'</p><p>no</p>'</script ><p>a</p><SCRIPT src='x>y'>no</scriptx></SCRIPT>", [("a", "body.p")]),
    "> in double quotes": ('<body><p title="a>b">q</p>', [("q", "body.p")]),
    "> in single quotes": ("<body><p title = 'a>\"b'>q</p>", [("q", "body.p")]),
    "quotes in names and values": ("<body><p don't>a</p><p title=it's>b</p><p a=b='c>d</p>", [("a", "body.p"), ("b", "body.p"), ("d", "body.p")]),
    "quotes left open": ('<body><p title="a>b</p><p>c</p>', [("b", "body.p"), ("c", "body.p")]),
    "text that looks like tags": ("<body><p>1 < 2 <3 </p><textarea>a<b>c</b> &amp;</textarea>", [("1 < 2 <3 ", "body.p"), ("a<b>c</b> &", "body.textarea")]),
    "tag left open": ("<body><p>a</p><p>b</p><a href=x", [("a", "body.p"), ("b", "body.p")]),
    "second body": ("<body><div>a<body><b>b</b></div>", [("ab", "body.div.b")]),
    "text after the body": ("<body><p>a</p></body></html><p>b</p>", [("a", "body.p"), ("b", "body.p")]),
    "declarations": ("<!DOCTYPE html><?xml version='1.0'?><body><p>a</p><![CDATA[x]]></>", [("a", "body.p")]),
    "empty": ("", []),
    "many open elements": ("<body>" + "<i>" * 20000 + "x<p>y</p>", [("x", "body" + ".i" * 20000 + ".p"), ("y", "body" + ".i" * 20000 + ".p")]),
}


def test_markup_is_cut_by_the_rules_of_html(spark):
    df = spark.createDataFrame([*((name, html) for name, (html, _) in MARKUP.items()), ("null", None)], "page string, html string")
    got = {name: [] for name in MARKUP}
    for r in paragraphs(df, ("page",)).orderBy("para_idx").collect():
        got[r.page].append((r.text, r.dom_path))
    assert got == {name: want for name, (_, want) in MARKUP.items()}
