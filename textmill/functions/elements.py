"""Where the elements of a page end.

HTML leaves out many end tags, and authors forget more.  These rules say which
of the open elements end at a tag.
"""

from __future__ import annotations

from collections import Counter

# Phrasing elements.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdo big br button cite code del dfn em font i img input "
    "ins kbd label map object q s samp select small span strike strong sub sup "
    "textarea tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Start tags that end an open p element.
P_CLOSERS = frozenset(
    "address blockquote caption center col colgroup dd dir div dl dt fieldset "
    "form h1 h2 h3 h4 h5 h6 hr li listing menu ol p pre table tbody td tfoot "
    "th thead tr ul xmp".split()
)
# Start tags that end other text-level elements, if only such elements were opened since.
TEXT_ENDS = {"a": {"a"}, "center": {"b"}, "fieldset": {"a"} | HEADINGS, "form": HEADINGS, "li": HEADINGS,
             "p": {"b"} | HEADINGS, "table": {"a"} | HEADINGS, "td": {"a", "b"}, "th": {"a", "b"}}
# For each start tag, all text-level elements that it ends.
ENDED_BY = {name: frozenset(TEXT_ENDS.get(name, set()) | ({"p"} if name in P_CLOSERS else set())) for name in P_CLOSERS | TEXT_ENDS.keys()}
# Start tags that end an earlier item of the same list or table: (items ended, element that holds the items).
ITEM_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"optgroup", "select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"tr"}),
    "th": ({"td", "th"}, {"tr"}),
    "tr": ({"tr"}, set()),
    "thead": ({"caption", "colgroup", "tr", "thead", "tbody", "tfoot"}, set()),
    "tbody": ({"caption", "colgroup", "tr", "thead", "tbody", "tfoot"}, set()),
    "tfoot": ({"caption", "colgroup", "tr", "thead", "tbody", "tfoot"}, set()),
}
# An end tag passes over open elements of its own rank or lower; other elements rank 0, their end tags 1.
RANK = {"td": 2, "th": 2, "tr": 3, "thead": 4, "tbody": 4, "tfoot": 4, "table": 5, "body": 6}


def ended_by_start(name: str, stack: list[str], n_open: Counter) -> int:
    """How many elements of ``stack`` stay open when ``name`` starts; ``n_open`` counts them by name, without zeros."""
    stay = len(stack)
    ended = ENDED_BY.get(name)
    if ended and not n_open.keys().isdisjoint(ended):
        for k in range(len(stack) - 1, -1, -1):
            if stack[k] in ended:
                stay = k
            elif stack[k] not in INLINE_TAGS:
                break
    items, holders = ITEM_ENDS.get(name, (None, None))
    if items and not n_open.keys().isdisjoint(items):
        for k in range(len(stack) - 1, -1, -1):
            if stack[k] in items:
                stay = min(stay, k)
            elif stack[k] in holders or stack[k] == "table":
                break
    return stay


def ended_by_end_tag(name: str, stack: list[str], n_open: Counter) -> int:
    """How many elements of ``stack`` stay open after ``</name>``; a stray end tag ends nothing."""
    if n_open[name]:
        rank = RANK.get(name, 1)
        for k in range(len(stack) - 1, -1, -1):
            if stack[k] == name:
                return k
            if RANK.get(stack[k], 0) > rank or (stack[k] == "div" and name in INLINE_TAGS):
                break
    return len(stack)
