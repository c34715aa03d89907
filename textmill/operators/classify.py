"""Paragraph features and the context-free class.

Each paragraph gets its byte length, its white-space pieces, the number of
pieces found in the stop-word list, the stop-word density and link density
(32-bit floats, compared with 32-bit thresholds) and path flags, and then
one class from a fixed decision list: good, bad, short or neargood.

Two presets exist.  ``AS_SHIPPED`` keeps every threshold at zero and the
path patterns with doubled backslashes (they need a literal backslash, so
they never match a tag path); ``NAMED`` uses the named thresholds 0.2, 70,
200, 0.30, 0.32, heading distance 200 and the patterns as intended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.text import WS, byte_length, pieces
from textmill.operators.segment import NAMED_WALK, SHIPPED_WALK, WalkOptions
from textmill.session import shuffle_partitions
from textmill.sources.stopwords import DEFAULT_LANG

GOOD, BAD, SHORT, NEARGOOD = "good", "bad", "short", "neargood"


@dataclass(frozen=True)
class Preset:
    """Classifier thresholds, path patterns and walk switches."""

    name: str
    max_link_density: float
    length_low: int
    length_high: int
    stopwords_low: float
    stopwords_high: float
    no_headings: bool
    max_heading_distance: int
    heading_rx: str
    bullet_rx: str
    select_rx: str
    walk: WalkOptions


# Path patterns exactly as written in the shipped classifier (doubled
# backslashes: a literal backslash is required), and as they are meant.
SHIPPED_HEADING_RX = r"(^h\\d|\\.h\\d)"
SHIPPED_BULLET_RX = r"(^li|\\.li)"
SHIPPED_SELECT_RX = r"(^select|\\.select)"
HEADING_RX = r"(^h\d|\.h\d)"
BULLET_RX = r"(^li|\.li)"
SELECT_RX = r"(^select|\.select)"

AS_SHIPPED = Preset("as_shipped", 0.0, 0, 0, 0.0, 0.0, False, 200,
                    SHIPPED_HEADING_RX, SHIPPED_BULLET_RX, SHIPPED_SELECT_RX, SHIPPED_WALK)
NAMED = Preset("named", 0.2, 70, 200, 0.30, 0.32, False, 200,
               HEADING_RX, BULLET_RX, SELECT_RX, NAMED_WALK)
PRESETS = {p.name: p for p in (AS_SHIPPED, NAMED)}


def f32(x: float) -> Column:
    return F.lit(x).cast("float")


# Lists up to this many distinct words are matched as an inline set; longer
# lists are matched with an explode and a join instead.
MAX_INLINE_WORDS = 20_000


def stop_list_words(stop_words: DataFrame, lang: str = DEFAULT_LANG, limit: int = MAX_INLINE_WORDS) -> list[str] | None:
    """Distinct words of one list, or None when it has more than ``limit`` words.

    At most ``limit + 1`` rows are fetched, so the driver never holds more
    than that bound.
    """
    words = stop_words.where(F.col("lang") == lang).select("word").distinct().limit(limit + 1).collect()
    if len(words) > limit:
        return None
    return sorted(r.word for r in words)


def stopword_hits(text: Column, words: list[str]) -> Column:
    """Pieces (single white-space splits) equal to a listed word, repeats counted.

    The list becomes a hash set inside the expression, so each piece costs
    one lookup; a word holding white space can never equal a piece, and the
    empty word matches the empty pieces between adjacent separators.
    """
    return listed_pieces(pieces(text), words)


def listed_pieces(found: Column, words: list[str]) -> Column:
    """How many of the pieces ``found`` are listed."""
    hits = F.size(F.filter(found, lambda p: p.isin(*words))) if words else F.lit(0)
    return F.when(found.isNotNull(), hits.cast("long"))


def piece_count(text: Column) -> Column:
    """Number of white-space pieces: white-space characters + 1."""
    return (F.regexp_count(text, F.lit(WS)) + 1).cast("long")


def stopword_hits_by_join(df: DataFrame, keys: list[str], stop_words: DataFrame,
                          lang: str = DEFAULT_LANG, text: str = "text") -> DataFrame:
    """``df`` with a ``stopword_count`` column, for lists too long to inline as a set.

    Pieces are exploded, joined with the list (Spark picks a broadcast or a
    shuffle join from its size) and counted per key; the counts are joined
    back on the keys.
    """
    words = stop_words.where(F.col("lang") == lang).select(F.col("word").alias("_w")).distinct()
    ex = df.select(*keys, F.explode(pieces(F.col(text))).alias("_w"))
    counts = ex.join(words, "_w", "inner").groupBy(*keys).agg(F.count(F.lit(1)).alias("stopword_count"))
    return df.join(counts, keys, "left").withColumn(
        "stopword_count", F.when(F.col(text).isNotNull(), F.coalesce(F.col("stopword_count"), F.lit(0)).cast("long")))


def with_stopword_counts(df: DataFrame, keys: list[str], stop_words: DataFrame,
                         lang: str = DEFAULT_LANG, text: str = "text") -> DataFrame:
    """Add ``n_pieces`` and ``stopword_count`` of ``text`` against one stop list."""
    return with_list_hits(df, keys, stop_words, {lang: "stopword_count"}, text)


def with_list_hits(df: DataFrame, keys: list[str], stop_words: DataFrame, counts: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``n_pieces`` of ``text`` and its hits in several stop lists, in the columns that ``counts`` names; texts are split once."""
    lists = {lang: stop_list_words(stop_words, lang) for lang in counts}
    found = F.col("_pieces")
    hits = {counts[lang]: listed_pieces(found, words) for lang, words in lists.items() if words is not None}
    df = df.withColumn("_pieces", pieces(text)).withColumns(
        {"n_pieces": F.when(found.isNotNull(), F.size(found).cast("long"))} | hits).drop("_pieces")
    for lang, words in lists.items():
        if words is None:
            df = stopword_hits_by_join(df, keys, stop_words, lang, text).withColumnRenamed("stopword_count", counts[lang])
    return df


def whole_pages(paras: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``paras`` with all paragraphs of a page in one partition.

    Windows over pages sort the texts several times and hold them in memory
    meanwhile, so partitions are not merged by their small size in the shuffle.
    """
    return paras.repartition(shuffle_partitions(paras.sparkSession), *keys)


def with_best_fitting_list(paras: DataFrame, stop_words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``lang``, the stop list with the most hits in all paragraphs of a page, and ``n_pieces`` and ``stopword_count`` against it.

    Ties go to the smallest name.  Hits are counted for all lists in one pass
    over the paragraphs; only the counts are summed up over a page.
    """
    langs = [r["lang"] for r in stop_words.select("lang").distinct().collect()]  # one row per list
    if not langs:
        return paras.withColumns({"lang": F.lit(None).cast("string"), "n_pieces": piece_count(F.col("text")), "stopword_count": F.lit(0).cast("long")})
    paras = with_list_hits(paras, [*keys, "para_idx"], stop_words, {lang: f"_hits{k}" for k, lang in enumerate(langs)})
    paras = whole_pages(paras, keys)
    page = Window.partitionBy(*keys)
    fits = [F.struct((-F.sum(f"_hits{k}").over(page)).alias("order"), F.lit(lang).alias("lang"), F.col(f"_hits{k}").alias("hits"))
            for k, lang in enumerate(langs)]
    best = paras.withColumn("_best", F.array_min(F.array(*fits)))
    return best.withColumns({"lang": F.col("_best.lang"), "stopword_count": F.col("_best.hits")}).drop("_best", *(f"_hits{k}" for k in range(len(langs))))


def density(hits: Column, n_pieces: Column) -> Column:
    """hits / pieces as a 32-bit float (the double quotient rounds to the float one)."""
    return (hits.cast("float") / n_pieces.cast("float")).cast("float")


def has_copyright(text: Column) -> Column:
    return text.contains("©") | text.contains("&copy")


def context_free_class(preset: Preset, length: Column, dens: Column, link_density: Column,
                       linked: Column, copyright: Column, in_select: Column) -> Column:
    """The decision list, first match wins."""
    return (
        F.when(link_density > f32(preset.max_link_density), F.lit(BAD))
        .when(copyright, F.lit(BAD))
        .when(in_select, F.lit(BAD))
        .when(length < preset.length_low, F.when(linked > 0, F.lit(BAD)).otherwise(F.lit(SHORT)))
        .when(dens >= f32(preset.stopwords_high),
              F.when(length > preset.length_high, F.lit(GOOD)).otherwise(F.lit(NEARGOOD)))
        .when(dens >= f32(preset.stopwords_low), F.lit(NEARGOOD))
        .otherwise(F.lit(BAD))
    )


def classify_paragraphs(paras: DataFrame, stop_words: DataFrame, preset: Preset,
                        lang: str | None = DEFAULT_LANG, keys: Sequence[str] = ("page_id",)) -> DataFrame:
    """Add length, pieces, stop-word counts, densities, flags and ``cfclass``.

    Without a ``lang``, each page is judged with the list that fits it best,
    and a column ``lang`` names it.
    """
    if lang is None:
        df = with_best_fitting_list(paras, stop_words, keys)
    else:
        df = whole_pages(with_stopword_counts(paras, [*keys, "para_idx"], stop_words, lang), keys)
    text = F.col("text")
    df = df.withColumn("length", byte_length(text))
    df = df.withColumn("stopword_density", density(F.col("stopword_count"), F.col("n_pieces")))
    df = df.withColumn(
        "link_density",
        F.try_divide(F.col("linked_char_count").cast("float"), F.col("length").cast("float")).cast("float"),
    )
    heading = F.col("dom_path").rlike(preset.heading_rx)
    if preset.walk.pseudo_headings:
        heading = heading | F.col("pseudo_heading")
    heading = F.lit(not preset.no_headings) & heading
    df = df.withColumn("heading", heading)
    df = df.withColumn("bullet", ~F.col("heading") & F.col("dom_path").rlike(preset.bullet_rx))
    df = df.withColumn("in_select", F.col("dom_path").rlike(preset.select_rx))
    return df.withColumn(
        "cfclass",
        context_free_class(preset, F.col("length"), F.col("stopword_density"), F.col("link_density"),
                           F.col("linked_char_count"), has_copyright(text), F.col("in_select")),
    )


def output_label(heading: Column, bullet: Column) -> Column:
    """Tag of a good paragraph in tagged output: h (heading), l (list item), p."""
    return F.when(heading, F.lit("h")).when(bullet, F.lit("l")).otherwise(F.lit("p"))
