"""Classifier measures over plain texts (one text = one link-free paragraph).

These run the paragraph features, the context-free class, the context
revision and the page concatenation on a table of documents, which lets the
classifier be checked and tuned on labelled corpora: a document is one
paragraph, and the documents of one ``source`` in ``doc_id`` order stand for
the paragraphs of one page.

A source may hold a large share of all documents, so nothing here puts a
whole source into one task: positions, neighbour lookups and concatenations
work per bucket of ``doc_id`` with small per-bucket summaries carried across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.text import WS_RUN, byte_length, code_points_plus_two, framed_line, pieces, trim_both
from textmill.functions.text import trim_both_punct, trim_left, trim_right, words
from textmill.operators.classify import (
    AS_SHIPPED, BAD, GOOD, NAMED, context_free_class, density, f32, has_copyright, with_stopword_counts,
)
from textmill.operators.context import revise
from textmill.operators.extract import ordered_concat
from textmill.operators.ordered import PART, in_parts, running_sum
from textmill.operators.threshold import TEXT, threshold_extract
from textmill.sources.stopwords import DEFAULT_LANG, MAX_BROADCAST_WORDS
from textmill.session import bounded_broadcast, materialize


def _null_if_no_text(text: Column, value: Column) -> Column:
    return F.when(text.isNotNull(), value)


def text_features(docs: DataFrame) -> DataFrame:
    """Bytes, white-space pieces and the shipped word count of each text."""
    t = F.col("text")
    return docs.select(
        "doc_id",
        _null_if_no_text(t, byte_length(t)).alias("n_bytes"),
        _null_if_no_text(t, F.size(pieces(t)).cast("long")).alias("n_pieces"),
        _null_if_no_text(t, code_points_plus_two(t)).alias("word_count_shipped"),
    )


def trims(docs: DataFrame) -> DataFrame:
    """Left, right, both-ends and both-ends-with-punctuation trims of each text."""
    t = F.col("text")
    return docs.select(
        "doc_id",
        trim_left(t).alias("trim_left"),
        trim_right(t).alias("trim_right"),
        trim_both(t).alias("trim_both"),
        trim_both_punct(t).alias("trim_both_punct"),
    )


def framed_lines(docs: DataFrame) -> DataFrame:
    """Length-framed line of every non-empty text."""
    t = F.col("text")
    return docs.where(t.isNotNull() & (t != "")).select(
        "doc_id", byte_length(t).alias("n_bytes"), framed_line(t).alias("line")
    )


def stopword_density(docs: DataFrame, stop_words: DataFrame, lang: str = DEFAULT_LANG,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Pieces, stop-word hits and density (32-bit float) of each text."""
    df = with_stopword_counts(docs.select("doc_id", "text", *extra), ["doc_id"], stop_words, lang)
    df = df.withColumnRenamed("stopword_count", "hits")
    return df.withColumn("density", density(F.col("hits"), F.col("n_pieces")))


def document_classes(docs: DataFrame, stop_words: DataFrame, lang: str = DEFAULT_LANG,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Context-free class of each text as one link-free paragraph, in both presets."""
    t = F.col("text")
    df = stopword_density(docs, stop_words, lang, extra).withColumn("length", _null_if_no_text(t, byte_length(t)))
    zero = f32(0.0)
    args = (F.col("length"), F.col("density"), zero, F.lit(0), has_copyright(t), F.lit(False))
    return df.select(
        "doc_id", *extra, "text", "length", "density",
        _null_if_no_text(t, context_free_class(NAMED, *args)).alias("class_named"),
        _null_if_no_text(t, context_free_class(AS_SHIPPED, *args)).alias("class_shipped"),
    )


def density_by_language(docs: DataFrame, stop_words: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Distribution of one list's stop-word density per document language."""
    d = stopword_density(docs, stop_words, lang, extra=("lang",)).where(F.col("text").isNotNull())
    return d.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg(F.col("density").cast("double")).alias("mean_density"),
        F.count(F.when(F.col("density") >= f32(0.30), 1)).alias("n_at_least_030"),
        F.count(F.when(F.col("density") >= f32(0.32), 1)).alias("n_at_least_032"),
    )


def class_vs_quality(docs: DataFrame, stop_words: DataFrame, labels: DataFrame) -> DataFrame:
    """How named context-free classes line up with quality labels."""
    classes = document_classes(docs, stop_words).select("doc_id", "class_named")
    return (
        classes.join(labels.select("doc_id", "quality"), "doc_id", "inner")
        .groupBy("quality", "class_named").agg(F.count(F.lit(1)).alias("n_docs"))
    )


def stopword_hit_counts(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """How often each listed word occurs as an exact piece, and in how many texts.

    Pieces are matched against the distinct words of all lists (a small,
    size-checked broadcast), counted per (text, word) and then per word; both
    aggregations combine map-side, so a very common word is no hot spot.
    """
    listed = stop_words.select("lang", "word").distinct()
    vocab = bounded_broadcast(listed.select("word").distinct(), MAX_BROADCAST_WORDS)
    exploded = docs.select("doc_id", F.explode(pieces(F.col("text"))).alias("word"))
    hits = exploded.join(vocab, "word", "inner")
    per_doc = hits.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_doc.groupBy("word").agg(
        F.sum("n").cast("long").alias("n_hits"), F.count(F.lit(1)).alias("n_docs")
    )
    return listed.join(per_word, "word", "left").select(
        "lang", "word",
        F.coalesce(F.col("n_hits"), F.lit(0)).cast("long").alias("n_hits"),
        F.coalesce(F.col("n_docs"), F.lit(0)).cast("long").alias("n_docs"),
    )


def derive_stop_lists(docs: DataFrame, top_n: int = 100, n_buckets: int = 64) -> DataFrame:
    """The ``top_n`` most frequent pieces per language, ranked (ties by word).

    Top-k in two rounds: the best ``top_n`` of each (lang, hash bucket of the
    word) first, then the best of those per language.  Exact, because a word
    in the language's top list is in its bucket's top list, and no task ever
    sorts a language's whole vocabulary.
    """
    d = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = (
        d.select("lang", F.explode(words(F.col("text"))).alias("word"))
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_b", F.pmod(F.xxhash64("word"), F.lit(n_buckets)))
    )
    by_bucket = Window.partitionBy("lang", "_b").orderBy(F.col("n").desc(), F.col("word").asc())
    cand = counts.withColumn("_r", F.row_number().over(by_bucket)).where(F.col("_r") <= top_n)
    by_lang = Window.partitionBy("lang").orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        cand.withColumn("rank", F.row_number().over(by_lang).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("lang", "rank", "word", F.col("n").cast("long").alias("n"))
    )


def revised_documents(docs: DataFrame, stop_words: DataFrame, with_text: bool = True) -> DataFrame:
    """Documents of each source as paragraphs of one page: context-free and final classes, and the 0-based ``position``.

    The context-free classes, the costly step, are computed once.  Neighbours
    are looked up without the texts, which ``with_text`` joins back.
    """
    d = docs.where(F.col("source").isNotNull())
    classes = document_classes(d, stop_words, extra=("source",)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", *(["text"] if with_text else []),
        F.coalesce(F.col("class_named"), F.lit(BAD)).alias("class_cf"),
    )
    classes = materialize(classes)
    parts = in_parts(classes.drop("text"), ["source"], ["doc_id", "row"])
    ranked = running_sum(parts, ["source"], ["doc_id", "row"], F.lit(1), "position", PART)
    ranked = ranked.withColumn("position", (F.col("position") - 1).cast("int"))
    revised = revise(ranked, ["source"], "position", cls="class_cf", heading=None, part=PART).withColumnRenamed("finalclass", "class_final")
    return revised.join(classes.select("row", "text"), "row") if with_text else revised


def source_good_text(revised: DataFrame) -> DataFrame:
    """Per source with a good document: the good texts in doc_id order, each + one space.

    Concatenated per part first, then the parts in order, so the work of a
    large source is spread over many tasks.
    """
    good = revised.where(F.col("class_final") == GOOD)
    parts = good.groupBy("source", PART).agg(ordered_concat("position", "text").alias("joined"))
    return (
        parts.groupBy("source").agg(ordered_concat(PART, "joined", "").alias("content"))
        .select("source", F.octet_length("content").cast("long").alias("n_bytes"), "content")
    )


def alt_threshold_extract(docs: DataFrame) -> DataFrame:
    """Length-threshold extractor on texts: a text's chunks are its trimmed, non-blank lines.

    See ``textmill.operators.threshold``; a text without chunks (null, or
    only blank lines) gets 0 chunks, threshold 0 and an empty extract.
    """
    d = docs.select("doc_id", "text").repartition("doc_id")
    ex = d.select("doc_id", F.posexplode_outer(F.split(F.col("text"), "\n", -1)).alias("pos", "raw"))
    chunk = F.regexp_replace(F.col("raw"), f"^{WS_RUN}|{WS_RUN}\\z", "")
    is_chunk = chunk.isNotNull() & (chunk != "")
    chunks = ex.select(
        "doc_id", "pos", F.when(is_chunk, F.lit(TEXT)).alias("kind"), F.when(is_chunk, chunk).alias("value"))
    return threshold_extract(chunks, ["doc_id"])
