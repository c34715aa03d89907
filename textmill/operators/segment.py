"""Paragraph segmentation: the nodes of a page cut into paragraphs.

A paragraph ends at the start and at the end of each of 31 block elements and
at a second ``<br>`` in a row.  Pages are read where they lie, a batch of them
at a time, and only their paragraphs leave the Python step; no page's HTML is
shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmill.functions.markup import END, START, TEXT, Node, Place, page_nodes, without_layout_blanks
from textmill.functions.text import WS_CHARS

# Elements whose start and end both end the current paragraph.
BLOCK_TAGS = frozenset(
    "blockquote caption center col colgroup dd div dl dt fieldset form legend "
    "optgroup option p pre table td textarea tfoot th thead tr ul li "
    "h1 h2 h3 h4 h5 h6".split()
)
MEDIA_TAGS = ("video", "audio")
_WHITE_SPACE = re.compile(f"[{''.join(sorted(WS_CHARS))}]+")
_TABS_AND_SPACES = re.compile(r"[ \t]+")


@dataclass(frozen=True)
class WalkOptions:
    """Switches of the paragraph walk that differ between presets.

    ``collapse_space`` replaces runs of white space in text by one space
    (``[ \\t]+`` inside ``pre``); ``media_sources`` emits one mark per
    ``<source src>`` inside ``video``/``audio``; ``pseudo_headings`` flags a
    paragraph made of one bold run closed by ``<br>`` as a heading.
    """

    collapse_space: bool = False
    media_sources: bool = False
    pseudo_headings: bool = False


SHIPPED_WALK = WalkOptions()
NAMED_WALK = WalkOptions(collapse_space=True, media_sources=True, pseudo_headings=True)


@dataclass
class Segment:
    """What lies between two cuts of a page."""

    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    tags: int = 0
    first_tag: str = ""

    def text(self, node: Node, options: WalkOptions) -> str:
        if not options.collapse_space:
            return node.value
        return (_TABS_AND_SPACES if self.first_tag == "pre" else _WHITE_SPACE).sub(" ", node.value)


def enclosing(place: Place | None, names: tuple[str, ...]) -> str | None:
    while place is not None and place.name not in names:
        place = place.parent
    return place and place.name


def _mark(node: Node, options: WalkOptions) -> str | None:
    """The piece that an image, or a source of a video or audio element, adds to a paragraph."""
    if node.value is None:
        return None
    if node.place.name == "img":
        return f"<IMAGE>{node.value}</IMAGE>"
    media = options.media_sources and enclosing(node.place, MEDIA_TAGS)
    return f"<{media.upper()}>{node.value}</{media.upper()}>" if media else None


def page_paragraphs(html: str, options: WalkOptions) -> Iterator[dict]:
    """The paragraphs of a page; text after its last cut belongs to none.

    A line break shows as a line feed before the next text.  ``dom_path`` is
    the path of the last element or text before the cut, or of the element
    that makes the cut by its start.
    """
    here, after_break, in_link, last = Segment(), False, False, None
    last_started = None

    def cut(path: Place | None, tags: int = 0, heading: bool = False) -> Iterator[dict]:
        if here.pieces:
            yield {"text": "".join(here.pieces), "dom_path": path.path() if path else "", "linked_char_count": here.linked,
                   "tag_count": here.tags + tags, "first_tag": here.first_tag, "pseudo_heading": heading}

    for node in without_layout_blanks(page_nodes(html)):
        name = node.place.name if node.place else None
        if node.kind == END:
            in_link = in_link and name != "a"
            if name in BLOCK_TAGS:
                yield from cut(last)
                here = Segment()
            continue
        last = node.place
        if node.kind == START:
            last_started = name
            if name in BLOCK_TAGS or (name == "br" and after_break):
                yield from cut(last, tags=-(name == "br"))
                here = Segment()
            else:
                after_break, in_link = name == "br", in_link or name == "a"
                here.tags += 1
            here.first_tag = here.first_tag or name
            mark = _mark(node, options)
            if mark is not None:
                here.pieces.append(mark)
        elif not node.blank:
            piece = "\n" * after_break + here.text(node, options)
            here.pieces.append(piece)
            here.linked += len(piece.encode()) * in_link
            after_break = False
        elif not after_break:
            here.pieces += [" "] * (here.first_tag == "pre")
        elif options.pseudo_headings and len(here.pieces) == 1 and last_started == "br" and enclosing(last, ("b",)):
            yield from cut(last, heading=True)
            here = Segment()
        elif here.pieces:
            here.pieces.append("\n")


PARAGRAPH = "text string, dom_path string, linked_char_count long, tag_count long, first_tag string, pseudo_heading boolean"


def rows_of_pages(pages: DataFrame, keys: Sequence[str], html: str, rows: Callable[[str], Iterable[dict]], schema: str) -> DataFrame:
    """The rows that ``rows`` gives for each page: ``keys…, position`` (from 0 in each page) and the columns of ``schema``.

    Pages with null HTML have none.
    """
    keys = list(keys)
    pages = pages.select(*keys, F.col(html).alias("_html")).where(F.col("_html").isNotNull())
    fields = StructType.fromDDL(f"position int, {schema}")
    out = StructType([*pages.schema[: len(keys)], *fields])
    arrow = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    types = pa.schema([(f.name, arrow[f.dataType.simpleString()]) for f in fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few pages at a time, so that a batch of long pages is never held as rows as a whole.
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found, position, page = [], [], []
                for k, html in enumerate(part["_html"]):
                    found += rows(html.as_py())
                    n_rows = len(found) - len(page)
                    position += range(n_rows)
                    page += [k] * n_rows
                columns = {"position": position} | {name: [row[name] for row in found] for name in types.names[1:]}
                made = pa.RecordBatch.from_pydict(columns, types)
                yield pa.RecordBatch.from_arrays([*(part[k].take(pa.array(page, pa.int64())) for k in keys), *made.columns], names=out.names)

    return pages.mapInArrow(read, out)


def paragraphs(pages: DataFrame, keys: Sequence[str] = ("page_id",), options: WalkOptions = SHIPPED_WALK,
               html: str = "html") -> DataFrame:
    """One row per paragraph: ``keys…, para_idx, text, dom_path, linked_char_count,
    tag_count, first_tag, word_count_shipped, pseudo_heading``."""
    found = rows_of_pages(pages, keys, html, lambda page: page_paragraphs(page, options), PARAGRAPH)
    return found.select(
        *keys, F.col("position").alias("para_idx"), "text", "dom_path", "linked_char_count", "tag_count", "first_tag",
        (F.length("text") + 2).cast("long").alias("word_count_shipped"), "pseudo_heading")


def _page_texts(html: str) -> Iterator[dict]:
    for node in without_layout_blanks(page_nodes(html)):
        if node.kind == TEXT:
            path = node.place.path() if node.place else ""
            yield {"depth": path.count(".") + 2, "text": node.value, "dom_path": path}


def text_node_paths(pages: DataFrame, keys: Sequence[str] = ("page_id",), html: str = "html") -> DataFrame:
    """Dotted path of enclosing elements (root excluded) of every text node the walk visits; ``seq`` numbers them."""
    found = rows_of_pages(pages, keys, html, _page_texts, "depth int, text string, dom_path string")
    return found.withColumnRenamed("position", "seq")
