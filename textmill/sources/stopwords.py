"""Stop-word lists.

A list is a text file with one word per line; matching is exact and
case-sensitive, so words are kept as written (no folding, no trimming).
The lists are small and of fixed size, which is what lets the classifier
broadcast them (behind a row-count check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import bounded_broadcast

# Upper bound on the number of distinct (lang, word) rows that is broadcast.
MAX_BROADCAST_WORDS = 200_000

DEFAULT_LANG = "English"


def read_stop_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<Language>.txt`` files into ``(lang, word)`` rows, one per line."""
    raw = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/*.txt")
    return raw.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.txt)?$", 1).alias("lang"),
        F.col("value").alias("word"),
    )


def stop_word_sets(stop_words: DataFrame) -> DataFrame:
    """One row per distinct (lang, word), exactly as stored."""
    return stop_words.select("lang", "word").distinct()


def stop_set(stop_words: DataFrame, lang: str = DEFAULT_LANG) -> DataFrame:
    """Distinct words of one list as a ``word`` column, broadcast when small."""
    words = stop_words.where(F.col("lang") == lang).select("word").distinct()
    return bounded_broadcast(words, MAX_BROADCAST_WORDS)
