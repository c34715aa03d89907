"""Page content: paragraphs → classes → the concatenated good text of each page.

``extract_pages`` composes the whole per-page pipeline: paragraph
segmentation, features and context-free class, context revision, and the
ordered concatenation of good paragraphs (each followed by one space).  The
paragraphs are partitioned by page once, and all further page work keeps that
partitioning; with ``all_pages`` the page keys are then joined with the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.operators.classify import GOOD, Preset, classify_paragraphs, output_label
from textmill.operators.context import revise
from textmill.operators.segment import paragraphs
from textmill.sources.stopwords import DEFAULT_LANG


def ordered_concat(order: Column | str, text: Column | str, suffix: str = " ") -> Column:
    """Concatenation of ``text + suffix`` over a group, in ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    text = F.col(text) if isinstance(text, str) else text
    items = F.array_sort(F.collect_list(F.struct(order.alias("o"), text.alias("t"))))
    return F.array_join(F.transform(items, lambda x: F.concat(x["t"], F.lit(suffix))), "")


def classified_paragraphs(pages: DataFrame, stop_words: DataFrame, preset: Preset,
                          keys: Sequence[str] = ("page_id",), html: str = "html",
                          lang: str | None = DEFAULT_LANG) -> DataFrame:
    """Paragraphs with features, ``cfclass``, ``finalclass`` and output ``label``."""
    keys = list(keys)
    paras = paragraphs(pages, keys, preset.walk, html)
    classed = classify_paragraphs(paras, stop_words, preset, lang, keys)
    # Sorting compares the hash first; keys such as paths often start alike.
    hashed = classed.withColumn("_page", F.xxhash64(*keys))
    revised = revise(hashed, ["_page", *keys], "para_idx", heading="heading", length="length",
                     max_heading_distance=preset.max_heading_distance).drop("_page")
    return revised.withColumn(
        "label", F.when(F.col("finalclass") == GOOD, output_label(F.col("heading"), F.col("bullet")))
    )


def page_contents(classified: DataFrame, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Per page with at least one good paragraph: ``n_bytes`` and ``content``."""
    keys = list(keys)
    good = classified.where(F.col("finalclass") == GOOD)
    return (
        good.groupBy(*keys).agg(ordered_concat("para_idx", "text").alias("content"))
        .withColumn("n_bytes", F.octet_length("content").cast("long"))
    )


def extract_pages(pages: DataFrame, stop_words: DataFrame, preset: Preset,
                  keys: Sequence[str] = ("page_id",), html: str = "html",
                  lang: str = DEFAULT_LANG, all_pages: bool = True) -> DataFrame:
    """Main text of every page: ``keys…, <other columns of pages>, n_bytes, content``.

    With ``all_pages`` every input page gets a row (``''`` when no paragraph
    is good), which takes one join of the page keys (and any carried
    columns, the HTML dropped) with the per-page results. Without it only
    pages with a non-empty text are returned, straight from the paragraph
    aggregation, and the input is read once.
    """
    keys = list(keys)
    contents = page_contents(
        classified_paragraphs(pages.select(*keys, html), stop_words, preset, keys, html, lang), keys)
    if not all_pages:
        return contents.select(*keys, "n_bytes", "content")
    base = pages.drop(html)
    carried = [c for c in base.columns if c not in keys]
    return base.join(contents, keys, "left").select(
        *keys, *carried,
        F.coalesce(F.col("n_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.col("content"), F.lit("")).alias("content"),
    )


def extract_responses(responses: DataFrame, stop_words: DataFrame, preset: Preset,
                      keys: Sequence[str] = ("page_id",), response: str = "response",
                      lang: str = DEFAULT_LANG) -> DataFrame:
    """Main text of HTTP responses given as strings.

    The header is cut at the first CR LF CR LF (status, content type and
    encodings are not examined); a response without one is rejected.
    """
    keys = list(keys)
    r = F.col(response)
    bodies = responses.where(F.instr(r, "\r\n\r\n") > 0).select(
        *keys, F.split(r, "\r\n\r\n", 2).getItem(1).alias("_body"))
    return extract_pages(bodies, stop_words, preset, keys, "_body", lang)
