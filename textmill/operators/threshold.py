"""Alternative extractor: keep the text chunks at least as long as a per-page threshold.

A page is a sequence of chunks in document order: trimmed, non-blank text,
image sources and video sources. The threshold comes from the lengths of
the text chunks (UTF-8 bytes): sorted in descending order, it is the first
length whose predecessors make up at least half of all text bytes (or the
last length), raised to at least 100; a page with under 2 text bytes uses
its total. The extract keeps, in order, every text chunk at least that
long as `` text ``, and image and video marks once some text has been kept.

All of it is window work per page: a running sum over the descending
lengths, a minimum over the qualifying ranks, a running count of kept
texts, and one ordered concatenation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.markup import START, TEXT, page_nodes
from textmill.functions.text import WS_CHARS
from textmill.operators.segment import enclosing, rows_of_pages

IMAGE, VIDEO = "img", "video"
_WHITE_SPACE = "".join(WS_CHARS)
# Share of all text bytes that the chunks longer than the threshold hold.
HALF = 0.5
MIN_THRESHOLD = 100


def threshold_extract(chunks: DataFrame, keys: Sequence[str], order: str = "pos") -> DataFrame:
    """Per group of ``keys``: ``n_chunks``, ``total_bytes``, ``threshold``, ``extract``.

    ``chunks`` has the key columns, ``order`` (position in the page),
    ``kind`` (text / img / video, or null for a group with no chunk) and
    ``value``.
    """
    keys = list(keys)
    kind, value = F.col("kind"), F.col("value")
    is_text = kind == TEXT
    per = Window.partitionBy(*keys)
    by_len = Window.partitionBy(*keys).orderBy(F.col("_len").desc_nulls_last(), F.col(order))
    df = chunks.withColumn("_len", F.when(is_text, F.octet_length(value)))
    df = df.select(
        "*",
        F.coalesce(F.sum("_len").over(per), F.lit(0)).alias("_total"),
        F.count("_len").over(per).alias("_n"),
        F.row_number().over(by_len).alias("_rank"),
        F.coalesce(F.sum("_len").over(by_len.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    ratio = F.try_divide(F.col("_before").cast("float"), F.col("_total").cast("float")).cast("float")
    qualifies = is_text & ((ratio >= F.lit(HALF).cast("float")) | (F.col("_rank") == F.col("_n")))
    df = df.withColumn("_pick", F.min(F.when(qualifies, F.struct(F.col("_rank"), F.col("_len")))).over(per))
    threshold = F.when(F.col("_total") < 2, F.col("_total")).otherwise(
        F.greatest(F.col("_pick._len"), F.lit(MIN_THRESHOLD)))
    df = df.withColumn("threshold", threshold.cast("long"))
    kept = is_text & (F.col("_len") >= F.col("threshold"))
    in_order = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_kept", kept).withColumn(
        "_texts_before", F.coalesce(F.sum(F.col("_kept").cast("int")).over(in_order), F.lit(0)))
    gate = F.col("_texts_before") > 0
    piece = (
        F.when(F.col("_kept"), F.concat(F.lit(" "), value, F.lit(" ")))
        .when((kind == IMAGE) & gate, F.concat(F.lit(" <IMAGE>"), value, F.lit("</IMAGE> ")))
        .when((kind == VIDEO) & gate, F.concat(F.lit(" <VIDEO>"), value, F.lit("</VIDEO> ")))
    )
    item = F.when(piece.isNotNull(), F.struct(F.col(order).alias("o"), piece.alias("t")))
    return df.groupBy(*keys).agg(
        F.first("_n").cast("int").alias("n_chunks"),
        F.first("_total").cast("long").alias("total_bytes"),
        F.first("threshold").alias("threshold"),
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["t"]), "").alias("extract"),
    )


def _chunks(html: str) -> Iterator[dict]:
    for node in page_nodes(html):
        if node.kind == TEXT:
            text = node.value.strip(_WHITE_SPACE)
            if text:
                yield {"kind": TEXT, "value": text}
        elif node.kind == START and node.value is not None:
            if node.place.name == "img":
                yield {"kind": IMAGE, "value": node.value}
            elif enclosing(node.place, (VIDEO,)):
                yield {"kind": VIDEO, "value": node.value}


def _chunks_or_none(html: str) -> Iterable[dict]:
    return list(_chunks(html)) or [{"kind": None, "value": None}]


def page_chunks(pages: DataFrame, keys: Sequence[str] = ("page_id",), html: str = "html") -> DataFrame:
    """Chunks of each page in document order: text, image and video sources.

    Text is each text node of the body outside ``style``, references decoded,
    trimmed of white space, blank ones dropped; an ``img`` with a ``src``
    gives an image chunk and a ``source`` with a ``src`` inside ``video`` a
    video chunk. A page without chunks has one row with a null kind, so that
    it is reported.
    """
    return rows_of_pages(pages, keys, html, _chunks_or_none, "kind string, value string").withColumnRenamed("position", "pos")


def page_threshold_extract(pages: DataFrame, keys: Sequence[str] = ("page_id",), html: str = "html") -> DataFrame:
    """The length-threshold extract of every page with HTML."""
    return threshold_extract(page_chunks(pages, keys, html), keys)
