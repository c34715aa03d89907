"""The nodes of an HTML page in document order, as its element tree holds them.

``page_nodes`` cuts a page by HTML's own rules: a ``>`` inside a quoted
attribute value doesn't end a tag, a tag inside a comment is no tag, and the
content of ``script``, ``style``, ``title`` and ``textarea`` is plain text.
What belongs to the head is left out, also where its tags are missing, and
every element is closed exactly once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from textmill.functions.elements import INLINE_TAGS, ended_by_end_tag, ended_by_start
from textmill.functions.entities import decode_references
from textmill.functions.text import WS_CHARS

START, END, TEXT = "start", "end", "text"

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base basefont br col embed frame hr img input isindex keygen link "
    "meta param source track wbr".split()
)
# Elements that belong to the head as long as no other one has started.
HEAD_TAGS = frozenset("base basefont bgsound link meta noscript script style template title".split())
# Elements whose content holds no tags.
PLAIN_CONTENT = frozenset("script style textarea title".split())

_BLANKS = r"[\t\n\f\r ]*+"
_VALUE = rf"""={_BLANKS}(?:"[^"]*+"|'[^']*+'|[^\t\n\f\r >"'][^\t\n\f\r >]*+)?+"""
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<end>/?)(?P<name>[A-Za-z][^\t\n\f\r />]*+)(?:[^>=]++|{_VALUE})*+>"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|<[A-Za-z][^>]*+\Z"
    r"|(?P<text>(?:[^<]++|<(?![A-Za-z!?/]))++)",
    re.DOTALL,
)
# The first attribute named src that has a value.
SRC = re.compile(
    r"<[a-z][^\t\n\f\r />]*+"
    rf"(?:[\t\n\f\r /]++|(?!src{_BLANKS}=)[^\t\n\f\r />][^\t\n\f\r />=]*+(?:{_BLANKS}{_VALUE})?+)*+"
    rf"""src{_BLANKS}={_BLANKS}(?:"([^"]*)"|'([^']*)'|([^\t\n\f\r >]*))""",
    re.IGNORECASE,
)
_WHITE_SPACE = "".join(sorted(WS_CHARS))


def is_blank(text: str) -> bool:
    return not text.strip(_WHITE_SPACE)


class Place(NamedTuple):
    """An element with the element around it; None is the page's root."""

    parent: "Place | None"
    name: str

    def path(self) -> str:
        """The names from the root's child down to this element, joined by dots."""
        names, at = [], self
        while at is not None:
            names.append(at.name)
            at = at.parent
        return ".".join(reversed(names))


class Node(NamedTuple):
    """A start or end of an element, or a text.

    ``place`` is the element itself, for a text the one around it.  ``value``
    is a text's content, and the ``src`` of an ``img`` or ``source`` or None.
    """

    kind: str
    place: Place | None
    value: str | None = None

    @property
    def blank(self) -> bool:
        return is_blank(self.value)


def source(tag: str) -> str | None:
    """The value of a tag's first ``src`` attribute with one, references decoded."""
    found = SRC.match(tag)
    return found and decode_references(found[found.lastindex])


def _content_end(html: str, name: str, start: int) -> int:
    """Where the plain content of an element ends: at its end tag, or with the page."""
    end = re.compile(rf"</{name}(?=[\t\n\f\r />])", re.IGNORECASE).search(html, start)
    return end.start() if end else len(html)


def page_nodes(html: str) -> Iterator[Node]:
    """The nodes of a page's body; ``html``, ``head`` and ``script`` elements are left out.

    Left-out tags are made up for: the body starts with the first tag or text
    that can't be in the head, and elements end where their parent does or
    where a following element ends them.
    """
    names, places, n_open, at = [], [None], Counter(), 0

    def ended(stay: int) -> list[Node]:
        if stay == len(names):
            return []
        nodes = [Node(END, place) for place in places[:stay:-1]]
        for name in names[stay:]:
            n_open[name] -= 1
            if not n_open[name]:
                del n_open[name]
        del names[stay:], places[stay + 1 :]
        return nodes

    def started(name: str, value: str | None = None) -> Node:
        names.append(name)
        places.append(Place(places[-1], name))
        n_open[name] += 1
        return Node(START, places[-1], value)

    while token := TOKEN.match(html, at):
        at, name, text = token.end(), token["name"], token["text"]
        if text is not None:
            if n_open["body"] or not is_blank(text):
                if not n_open["body"]:
                    yield started("body")
                yield Node(TEXT, places[-1], decode_references(text))
            continue
        name = name and name.lower()
        if name in (None, "html", "head") or (name == "body" and not token["end"] and n_open["body"]):
            continue
        if token["end"]:
            yield from ended(ended_by_end_tag(name, names, n_open))
            continue
        plain = name in PLAIN_CONTENT and not token[0].endswith("/>")
        if plain:
            start, at = at, _content_end(html, name, at)
        if name == "script" or (name in HEAD_TAGS and not n_open["body"]):
            continue
        if name != "body" and not n_open["body"]:
            yield started("body")
        yield from ended(ended_by_start(name, names, n_open))
        yield started(name, source(token[0]) if name in ("img", "source") else None)
        if plain and name != "style" and at > start:
            yield Node(TEXT, places[-1], decode_references(html[start:at]))
        if name in VOID_TAGS or token[0].endswith("/>"):
            yield from ended(len(names) - 1)
    yield from ended(0)


def without_layout_blanks(nodes: Iterable[Node]) -> Iterator[Node]:
    """``nodes`` without the blank texts between tags that aren't part of running text."""

    def in_text(node: Node | None) -> bool:
        return node is not None and (node.kind == TEXT or node.place.name in INLINE_TAGS)

    before, held = None, None
    for node in nodes:
        if held and (in_text(before) or in_text(node)):
            yield held
            before = held
        held = None
        if node.kind == TEXT and node.blank:
            held = node
        else:
            yield node
            before = node
    if held and in_text(before):
        yield held
