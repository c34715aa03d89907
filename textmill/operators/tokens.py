"""HTML → ordered token table.

A page is exploded into one row per tag, comment, declaration or text run
with two built-in regex functions (``regexp_replace`` to drop ``head`` and
``script`` elements, ``regexp_extract_all`` + ``posexplode`` to cut the rest),
so the explode runs inside whole-stage code generation and a page never
leaves its partition.  The joined tokens give back the page exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements removed together with everything inside them before cutting.
DROPPED_ELEMENTS_RX = r"(?is)<head\b[^>]*>.*?</head\s*>|<script\b[^>]*>.*?</script\s*>"
# Comment, tag, text run, lone '<' — tried in this order at each position.
TOKEN_RX = r"(?s)<!--.*?-->|<[/!?]?[A-Za-z][^<>]*>|[^<]+|<"
NAME_RX = r"^</?([A-Za-z][A-Za-z0-9:-]*)"

KIND_COMMENT = "comment"
KIND_CLOSE = "close"
KIND_DECL = "decl"
KIND_OPEN = "open"
KIND_TEXT = "text"


def strip_dropped_elements(html: F.Column) -> F.Column:
    return F.regexp_replace(html, DROPPED_ELEMENTS_RX, "")


def token_kind(tok: F.Column) -> F.Column:
    return (
        F.when(tok.startswith("<!--"), F.lit(KIND_COMMENT))
        .when(tok.rlike(r"^</[A-Za-z]"), F.lit(KIND_CLOSE))
        .when(tok.rlike(r"^<[!?][A-Za-z]"), F.lit(KIND_DECL))
        .when(tok.rlike(r"^<[A-Za-z]"), F.lit(KIND_OPEN))
        .otherwise(F.lit(KIND_TEXT))
    )


def html_tokens(pages: DataFrame, keys: Sequence[str] = ("page_id",), html: str = "html") -> DataFrame:
    """One row per token: ``keys…, seq, kind, name, token``.

    ``kind`` is comment / close / decl / open / text; ``name`` is the
    lower-cased tag name of open and close tags.  Pages with null html give
    no rows.
    """
    keys = list(keys)
    cut = F.regexp_extract_all(strip_dropped_elements(F.col(html)), F.lit(TOKEN_RX), 0)
    exploded = pages.select(*keys, F.posexplode(cut).alias("seq", "token"))
    kind = token_kind(F.col("token"))
    name = F.when(
        kind.isin(KIND_OPEN, KIND_CLOSE), F.lower(F.regexp_extract("token", NAME_RX, 1))
    )
    return exploded.select(*keys, F.col("seq").cast("int").alias("seq"), kind.alias("kind"), name.alias("name"), "token")


def tag_balance(tokens: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Per page and tag name: opening and closing tag counts and their difference."""
    keys = list(keys)
    tags = tokens.where(F.col("kind").isin(KIND_OPEN, KIND_CLOSE))
    return (
        tags.groupBy(*keys, "name")
        .agg(
            F.count(F.when(F.col("kind") == KIND_OPEN, 1)).alias("n_open"),
            F.count(F.when(F.col("kind") == KIND_CLOSE, 1)).alias("n_close"),
        )
        .withColumn("unclosed", F.col("n_open") - F.col("n_close"))
    )


# The first attribute named src that has a value: the tag's name, any other
# attributes one after another, then src, '=' and a double-quoted,
# single-quoted or unquoted value.
_BLANKS = r"[\t\n\f\r ]*+"
SRC_ATTR_RX = (
    r"(?i)^<[a-z][^\t\n\f\r />]*+"
    rf"""(?:[\t\n\f\r /]++|(?!src{_BLANKS}=)[^\t\n\f\r />][^\t\n\f\r />=]*+(?:{_BLANKS}={_BLANKS}(?:"[^"]*+"|'[^']*+'|[^\t\n\f\r >]*+))?+)*+"""
    rf"""src{_BLANKS}={_BLANKS}(?:"([^"]*)"|'([^']*)'|([^\t\n\f\r >]*))"""
)


def has_src(tok: F.Column) -> F.Column:
    return tok.rlike(SRC_ATTR_RX)


def src_value(tok: F.Column) -> F.Column:
    """Raw value of the first src attribute of a tag ('' groups that did not take part)."""
    return F.concat(
        F.regexp_extract(tok, SRC_ATTR_RX, 1),
        F.regexp_extract(tok, SRC_ATTR_RX, 2),
        F.regexp_extract(tok, SRC_ATTR_RX, 3),
    )


def enclosing_media(kind: F.Column, name: F.Column, before) -> F.Column:
    """'video' or 'audio' when a row lies inside such an element, else null.

    An element lasts from its start tag to the next end tag of the same name;
    when a video and an audio element are both open, the one opened last
    encloses the row. ``before`` is the page's window of the rows before.
    """
    def opened_at(media: str) -> F.Column:
        state = F.last(
            F.when((kind == KIND_OPEN) & (name == media), F.col("seq"))
            .when((kind == KIND_CLOSE) & (name == media), F.lit(-1)),
            ignorenulls=True,
        ).over(before)
        return F.when(state >= 0, state)

    video, audio = opened_at("video"), opened_at("audio")
    return (
        F.when(video.isNotNull() & (audio.isNull() | (video > audio)), F.lit("video"))
        .when(audio.isNotNull(), F.lit("audio"))
    )
