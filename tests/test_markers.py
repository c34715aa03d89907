"""Image and media marks and reference decoding, checked against Python's HTML parser."""

from __future__ import annotations

import html
import os
import re
from html.parser import HTMLParser
from itertools import accumulate, dropwhile

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, ODD, SMALL
from textmill.functions.entities import decode_references
from textmill.functions.text import WS_CHARS
from textmill.operators.tokens import DROPPED_ELEMENTS_RX, has_src, src_value
from textmill.plans.pages import entity_decode
from textmill.plans.records import http_body_split, image_markers, media_markers_named

FOLDERS = [d for d in (SMALL, ODD, MEDIUM) if os.path.isdir(d)]
DROPPED = re.compile(DROPPED_ELEMENTS_RX.replace("(?is)", ""), re.I | re.S)


class _Marks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.images, self.media, self.opened, self.tick = [], [], {}, 0

    def handle_starttag(self, tag, attrs):
        self.tick += 1
        src = next((v if v is not None else "" for k, v in attrs if k == "src"), None)
        if tag == "img" and src is not None:
            self.images.append(src)
        if tag in ("video", "audio"):
            self.opened[tag] = self.tick
        if tag == "source" and src is not None and self.opened:
            self.media.append((max(self.opened, key=self.opened.get), src))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.opened.pop(tag, None)


def _parsed(body: str) -> _Marks:
    p = _Marks()
    p.feed(DROPPED.sub("", body))
    p.close()
    return p


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_image_and_media_marks(spark, folder):
    bodies = {(r.archive_path, r.record_pos): r.body for r in http_body_split(spark, folder).collect()}
    images, media = {}, {}
    for r in image_markers(spark, folder).collect():
        images.setdefault((r.archive_path, r.record_pos), []).append((r.img_idx, r.src, r.marker))
    for r in media_markers_named(spark, folder).collect():
        media.setdefault((r.archive_path, r.record_pos), []).append((r.media_idx, r.kind, r.src, r.marker))
    for key, body in bodies.items():
        p = _parsed(body)
        want_img = [(i, s, f"<IMAGE>{s}</IMAGE>") for i, s in enumerate(p.images)]
        assert sorted(images.get(key, [])) == want_img, key
        want_media = [(i, k, s, f"<{k.upper()}>{s}</{k.upper()}>") for i, (k, s) in enumerate(p.media)]
        assert sorted(media.get(key, [])) == want_media, key
    assert set(images) <= set(bodies) and set(media) <= set(bodies)


def test_first_src_attribute(spark):
    tags = {
        '<img alt="use src=x.png here" src="real.png">': "real.png",
        '<img alt="a"src="b.png">': "b.png",
        "<img src=>": "",
        "<IMG data-src=no SRC = 'yes' src=later>": "yes",
        "<img src alt=x src=b>": "b",
        "<img/src=a/b.png/>": "a/b.png/",
        "<img data-src=no alt='src=no'>": None,
        "<img " + "a=1 " * 5000 + "src=far>": "far",
    }
    df = spark.createDataFrame([(t,) for t in tags], "tag string")
    got = df.select("tag", F.when(has_src(F.col("tag")), src_value(F.col("tag"))).alias("src")).collect()
    assert {r.tag: r.src for r in got} == tags


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_entity_decode_of_pages(spark, folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = {r.page_id: r.decoded for r in entity_decode(spark, folder).collect()}
    assert got.keys() == pages.keys()
    for pid, text in pages.items():
        assert got[pid] == (None if text is None else html.unescape(text)), pid
        assert got[pid] == decode_references(text)


class _Chunks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.chunks, self.style, self.video = [], False, False

    def handle_starttag(self, tag, attrs):
        src = next((v if v is not None else "" for k, v in attrs if k == "src"), None)
        if tag == "style":
            self.style = True
        elif tag == "video":
            self.video = True
        elif tag == "img" and src is not None:
            self.chunks.append(("img", src))
        elif tag == "source" and src is not None and self.video:
            self.chunks.append(("video", src))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "style":
            self.style = False
        elif tag == "video":
            self.video = False

    def handle_data(self, data):
        text = data.strip(WHITE_SPACE)
        if text and not self.style:
            self.chunks.append(("text", text))


WHITE_SPACE = "".join(sorted(WS_CHARS))


def _threshold_extract(chunks):
    """The threshold is the longest length that half of all bytes lie before, at least 100."""
    lengths = sorted((len(v.encode()) for k, v in chunks if k == "text"), reverse=True)
    total = sum(lengths)
    before = accumulate(lengths, initial=0)
    half = next((n for n, longer in zip(lengths, before) if 2 * longer >= total), min(lengths, default=0))
    threshold = max(half, 100) if total > 1 else total
    marked = {"text": "{}", "img": "<IMAGE>{}</IMAGE>", "video": "<VIDEO>{}</VIDEO>"}
    chosen = [(k, v) for k, v in chunks if k != "text" or len(v.encode()) >= threshold]
    from_first_text = dropwhile(lambda chunk: chunk[0] != "text", chosen)
    return len(lengths), total, threshold, "".join(f" {marked[k].format(v)} " for k, v in from_first_text)


def test_page_threshold_extract_matches_parser_model(spark):
    from textmill.operators.threshold import page_threshold_extract

    pages = spark.read.parquet(f"{SMALL}/pages.parquet").select("page_id", "html")
    made_up = spark.createDataFrame([
        (-1, '<html><body><p>short</p><img src="a.png"><p>' + "long text " * 20 + "</p>"
             '<video><source src="v.mp4"></video><style>p{}</style><p>tail</p></body></html>'),
        (-2, "<html><body><img src=x></body></html>"),
    ], "page_id long, html string")
    rows = pages.unionByName(made_up)
    html_of = {r.page_id: r.html for r in rows.collect()}
    got = {r.page_id: (r.n_chunks, r.total_bytes, r.threshold, r.extract)
           for r in page_threshold_extract(rows).collect()}
    assert got.keys() == html_of.keys()
    for pid, text in html_of.items():
        p = _Chunks()
        p.feed(DROPPED.sub("", text))
        p.close()
        assert got[pid] == _threshold_extract(p.chunks), pid


class _Root(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = False

    def handle_starttag(self, tag, attrs):
        self.root = True

    def handle_startendtag(self, tag, attrs):
        self.root = True

    def handle_data(self, data):
        if data.strip("\t\n\f\r "):
            self.root = True


@pytest.mark.parametrize("folder", FOLDERS, ids=os.path.basename)
def test_rootless_bodies(spark, folder):
    from textmill.plans.records import rootless_bodies

    bodies = {(r.archive_path, r.record_pos): r.body for r in http_body_split(spark, folder).collect()}
    got = {(r.archive_path, r.record_pos) for r in rootless_bodies(spark, folder).collect()}
    want = set()
    for key, body in bodies.items():
        p = _Root()
        p.feed(body)
        p.close()
        if not p.root:
            want.add(key)
    assert got == want


def test_link_density_and_path_flags(spark):
    from textmill.plans.pages import paragraph_flags, paragraph_link_density

    for r in paragraph_link_density(spark, SMALL).collect():
        assert r.length > 0
        assert abs(r.link_density - r.linked_char_count / r.length) < 1e-6
    for r in paragraph_flags(spark, SMALL).collect():
        heading = re.search(r"(^h\d|\.h\d)", r.dom_path) is not None
        assert r.heading_named == heading
        assert r.bullet_named == (not heading and re.search(r"(^li|\.li)", r.dom_path) is not None)
        assert r.select_named == (re.search(r"(^select|\.select)", r.dom_path) is not None)
        assert not (r.heading_as_shipped or r.bullet_as_shipped or r.select_as_shipped)
