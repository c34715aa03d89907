"""Jobs over the ``pages`` table (page_id, url, html): tokens, paragraphs, classes, text.

``*_SQL`` constants are the same results in plain SQL over tables of the
same names, used by the tests as a reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions.entities import decode_html_references
from textmill.operators.classify import AS_SHIPPED, NAMED, PRESETS, Preset
from textmill.operators.extract import classified_paragraphs, extract_pages
from textmill.operators.segment import NAMED_WALK, SHIPPED_WALK, paragraphs, text_node_paths
from textmill.operators.tokens import DROPPED_ELEMENTS_RX, NAME_RX, TOKEN_RX, html_tokens as _html_tokens, tag_balance
from textmill.operators.threshold import page_threshold_extract as _page_threshold_extract
from textmill.session import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages")


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


_TOKENS = f"""stripped AS (
  SELECT page_id, regexp_replace(html, '{DROPPED_ELEMENTS_RX}', '', 'g') AS h FROM pages WHERE html IS NOT NULL
), cut AS (
  SELECT page_id, regexp_extract_all(h, '{TOKEN_RX}') AS toks FROM stripped
), tok AS (
  SELECT page_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS seq, unnest(toks) AS token FROM cut
), kinds AS (
  SELECT page_id, seq, token,
    CASE WHEN starts_with(token, '<!--') THEN 'comment'
         WHEN regexp_matches(token, '^</[A-Za-z]') THEN 'close'
         WHEN regexp_matches(token, '^<[!?][A-Za-z]') THEN 'decl'
         WHEN regexp_matches(token, '^<[A-Za-z]') THEN 'open' ELSE 'text' END AS kind FROM tok
), tokens AS (
  SELECT page_id, seq, kind,
         CASE WHEN kind IN ('open', 'close') THEN lower(regexp_extract(token, '{NAME_RX}', 1)) END AS name, token
  FROM kinds
)"""

HTML_TOKENS_SQL = f"WITH {_TOKENS} SELECT page_id, seq, kind, name, token FROM tokens"


def html_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered token table of each page (head and script elements removed)."""
    return _html_tokens(_pages(spark, data_dir))


TAG_BALANCE_REPORT_SQL = f"""WITH {_TOKENS}
SELECT page_id, name, count(*) FILTER (WHERE kind = 'open') AS n_open, count(*) FILTER (WHERE kind = 'close') AS n_close,
       count(*) FILTER (WHERE kind = 'open') - count(*) FILTER (WHERE kind = 'close') AS unclosed
FROM tokens WHERE kind IN ('open', 'close') GROUP BY page_id, name"""


def tag_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening vs closing tag counts per page and tag name."""
    return tag_balance(_html_tokens(_pages(spark, data_dir)))


def entity_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page HTML with every character reference decoded."""
    return _pages(spark, data_dir).select("page_id", decode_html_references(F.col("html")).alias("decoded"))


def dom_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dotted element path of every text node the paragraph walk visits."""
    return text_node_paths(_pages(spark, data_dir)).select("page_id", "seq", "depth", "dom_path", "text")


def paragraph_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs of each page as shipped: text, linked bytes, tag count, first tag, path."""
    return paragraphs(_pages(spark, data_dir), options=SHIPPED_WALK).select(
        "page_id", "para_idx", "text", "linked_char_count", "tag_count", "first_tag", "dom_path",
        "word_count_shipped")


def paragraph_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading, bullet and select flags of each paragraph's path in both presets."""
    p = paragraphs(_pages(spark, data_dir), options=SHIPPED_WALK)
    path = F.col("dom_path")

    def flags(preset: Preset) -> list[F.Column]:
        heading = F.lit(not preset.no_headings) & path.rlike(preset.heading_rx)
        return [
            heading.alias(f"heading_{preset.name}"),
            (~heading & path.rlike(preset.bullet_rx)).alias(f"bullet_{preset.name}"),
            path.rlike(preset.select_rx).alias(f"select_{preset.name}"),
        ]

    return p.select("page_id", "para_idx", "dom_path", *flags(AS_SHIPPED), *flags(NAMED))


def pseudo_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs of one bold run closed by a line break (named preset)."""
    p = paragraphs(_pages(spark, data_dir), options=NAMED_WALK)
    return p.where(F.col("pseudo_heading")).select("page_id", "para_idx", "text", "dom_path")


def paragraph_link_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each paragraph's bytes inside links (32-bit float)."""
    p = paragraphs(_pages(spark, data_dir), options=SHIPPED_WALK)
    length = F.octet_length("text").cast("long")
    return p.select(
        "page_id", "para_idx", length.alias("length"), "linked_char_count",
        F.try_divide(F.col("linked_char_count").cast("float"), length.cast("float")).cast("float").alias("link_density"),
    )


def _classified(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    return classified_paragraphs(_pages(spark, data_dir), _stops(spark, data_dir), preset)


def good_paragraph_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label h / l / p of every paragraph finally classed good, in both presets.

    As shipped the path patterns never match, so every label is p; the named
    preset labels headings h and list items l.
    """
    labelled = [
        _classified(spark, data_dir, preset).where(F.col("label").isNotNull()).select(
            F.lit(preset.name).alias("preset"), "page_id", "para_idx", "label", "text")
        for preset in (AS_SHIPPED, NAMED)
    ]
    return labelled[0].unionByName(labelled[1])


def heading_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading paragraphs with their context-free and final class (named preset)."""
    c = _classified(spark, data_dir, NAMED)
    return c.where(F.col("heading")).select(
        "page_id", "para_idx", "text", "length", "cfclass", "finalclass",
        ((F.col("cfclass") != "good") & (F.col("finalclass") == "good")).alias("promoted"),
    )


def paragraph_classes(spark: SparkSession, data_dir: str, preset: str = "named") -> DataFrame:
    """Every paragraph with features, context-free and final class."""
    c = _classified(spark, data_dir, PRESETS[preset])
    return c.select("page_id", "para_idx", "text", "dom_path", "length", "stopword_count", "stopword_density",
                    "link_density", "heading", "bullet", "cfclass", "finalclass")


def _page_text(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    pages = _pages(spark, data_dir).select("page_id", "url", "html")
    return extract_pages(pages, _stops(spark, data_dir), preset)


def page_text_extract_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with the thresholds as shipped."""
    return _page_text(spark, data_dir, AS_SHIPPED)


def page_text_extract_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with the named thresholds and intended patterns."""
    return _page_text(spark, data_dir, NAMED)



def page_threshold_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative extractor on pages: text chunks at least as long as the page's length threshold."""
    pages = _pages(spark, data_dir).select("page_id", "html")
    return _page_threshold_extract(pages).select("page_id", "n_chunks", "total_bytes", "threshold", "extract")
