"""Mixing sources to target weights by repeating their documents.

The sizes of the documents are added up per source, each source's target
gives its repetition rate, and every document is emitted floor(rate) times
plus one more time with a probability equal to the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.store import stored


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """The target of each source: ``source``, ``source_size``, ``target``, ``rate``.

    ``sizes`` has ``source`` and ``size``.  The weights go round the sources in
    order of their names' code points, null last.  The targets add up to
    ``total_share`` of all sizes.  None is above ``max_repeats`` times its
    source's size; what is cut off is shared by weight among the others.

    The sharing has a closed form: with the sources in order of the level at
    which each fills up (its limit by its weight), all sources before some
    point are full and the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("nth", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("nth") % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "nth")
    everything = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", left / rest)
    # From the first source that the shared level does not fill, that level holds for all.
    shared = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "nth", "level"))).over(everything)
    target = F.least("limit", F.coalesce(shared["level"] * F.col("weight"), F.col("limit")))
    return levels.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"),
    )


def repeats(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeats: float = 2,
            id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """How often the mix takes each document: one row per input row.

    Returns the id, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` and ``taken`` (size times copies).  The draw for
    the fraction hashes the seed, the id and the text, so a rerun takes the
    same copies, and different texts are drawn apart where ids are null or
    repeat.  A null source is a source of its own.  Texts without words have size 0 and follow their source's rate.
    ``max_repeats`` should be whole: then no document goes over it.
    """
    sizes, targets = measured(docs, weights, total_share, max_repeats, id_col, text_col, source_col, draw(F.col(id_col), F.col(text_col), seed).alias("draw"))
    return sizes.join(targets, sizes["source"].eqNullSafe(targets["of_source"])).withColumn("copies", copies(F.col("draw"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
    )


def measured(docs: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float,
             id_col: str, text_col: str, source_col: str, *more: Column) -> tuple[DataFrame, DataFrame]:
    """The size of each document with the columns ``more``, and the targets of the sources."""
    sizes = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), *more),
        "mix-sizes",
    )
    targets = stored(source_targets(sizes, weights, total_share, max_repeats), "mix-targets")
    return sizes, targets.withColumnRenamed("source", "of_source")


def draw(id_: Column, text: Column, seed: int) -> Column:
    """A document's random number from 0 up to 1, without 1."""
    # 52 bits of the hash.
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_, text), 12) / F.lit(float(1 << 52))


def copies(drawn: Column) -> Column:
    """How often a document with this random number is taken at its source's ``rate``."""
    whole = F.floor("rate")
    return (whole + F.when(drawn < F.col("rate") - whole, 1).otherwise(0)).cast("long")


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, max_repeats: float = 2,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it.

    Only the table of sources is joined, so the texts stay where they are read.
    """
    _, targets = measured(docs, weights, total_share, max_repeats, id_col, text_col, source_col)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (
        rows.join(targets, F.col("row")[source_col].eqNullSafe(F.col("of_source")))
        .withColumn("copies", copies(draw(F.col("row")[id_col], F.col("row")[text_col], seed))).where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
    )
