"""Quality filtering by rules that vote.

No rule decides alone: each votes for or against a document or abstains.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how far each rule can be trusted, and with that the probability that a
document is of good quality (Dawid and Skene, 1979).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from textmill.llm.store import stored
from textmill.llm.words import PART_BYTES, run_hashes, word_hashes

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
REPEAT_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_digits")

# Name, value, good up to, bad from; between the two a rule abstains.
RULES = (
    ("length", "-n_words", -50, -20),
    ("long_words", "word_chars / n_words", 12, 20),
    ("short_words", "-word_chars / n_words", -3, -2),
    ("symbols", "n_symbols / n_words", 0.05, 0.1),
    ("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.3),
    ("repeated_words", "n_repeat_words / n_words", 0.1, 0.3),
    ("digits", "n_digits / word_chars", 0.1, 0.3),
)
GOOD_SHARE, TRUST, STEPS = 0.9, 0.8, 200


def measures(texts: list[str]) -> np.ndarray:
    """The MEASURES of each text, one row a text."""
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    runs, owner, first = [], [], []
    for i, text in enumerate(texts):
        data = text.encode()
        words = data.split()
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        without = lambda drop: len(data) - len(data.translate(None, drop))
        out[i] = (len(words), len(text) - without(WHITE_SPACE), without(SYMBOLS), len(lines) - len(set(lines)), 0, len(lines), without(DIGITS))
        runs.append(run_hashes(word_hashes(words), REPEAT_WORDS))
    counts = np.array([len(r) for r in runs], np.int64)
    every, owner = np.concatenate(runs) if runs else np.zeros(0, np.uint64), np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((every, owner))
    same = (every[order[1:]] == every[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    twice = np.zeros(len(every), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    # Words covered by a repeated run, with each text's runs laid out by its words.
    n_words = out[:, 0]
    place = np.arange(len(every)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(np.cumsum(n_words) - n_words, counts)
    edge = np.zeros(int(n_words.sum()) + 1, np.int64)
    np.add.at(edge, place[twice], 1)
    np.add.at(edge, place[twice] + REPEAT_WORDS, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge)[:-1] > 0)))
    ends = np.cumsum(n_words)
    out[:, 4] = covered[ends] - covered[ends - n_words]
    return out


def estimated(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of good quality for each vote pattern (1 for, -1 against, 0 abstains).

    A rule is trusted separately in its votes on good and on bad documents,
    and never taken to be worse than chance.
    """
    right = np.full((2, votes.shape[1]), TRUST)
    good_share = GOOD_SHARE
    for _ in range(STEPS):
        log = np.stack([
            np.where(votes == 0, 0, np.log(np.where(votes == sign, trust, 1 - trust))).sum(axis=1) for sign, trust in zip((1, -1), right)
        ])
        odds = np.clip(log[0] - log[1] + np.log(good_share / (1 - good_share)), -500, 500)
        good = 1 / (1 + np.exp(-odds))
        for k, (sign, share) in enumerate(((1, good), (-1, 1 - good))):
            weight = (counts * share)[:, None]
            # As if two more votes had been seen, one of them wrong for every four right.
            right[k] = np.clip((((votes == sign) * weight).sum(axis=0) + 2 * TRUST) / (((votes != 0) * weight).sum(axis=0) + 2), 0.5, 0.999)
        good_share = float(np.clip((counts * good).sum() / counts.sum(), 0.5, 0.999))
    return good


def base_failed() -> Column:
    """Too short, or mostly repeated runs of words: dropped whatever the rules say."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of every document, its probability of good quality and whether it stays.

    Returns the id, the MEASURES, ``base_failed``, ``good`` and ``kept``.
    Null, empty and blank texts have no words and fail the base rule.  Ids may
    be null or repeat; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                values = measures(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["id"], *(pa.array(c) for c in values.T.copy())], names=["id", *MEASURES])

    schema = StructType([rows.schema["id"], *(StructField(m, LongType()) for m in MEASURES)])
    table = stored(rows.mapInArrow(measured, schema), "quality-measures", batch_bytes=PART_BYTES)

    def vote(value: str, good: float, bad: float) -> Column:
        # A text without words or lines has no such value, and the rule abstains.
        number = F.try_divide(*map(F.expr, value.split(" / "))) if " / " in value else F.expr(value)
        return F.coalesce(F.when(number <= good, 1).when(number > bad, -1), F.lit(0))

    names = [name for name, *_ in RULES]
    votes = table.withColumns({name: vote(*rule) for name, *rule in RULES})
    # At most three to the power of the number of rules.
    patterns = votes.groupBy(*names).count().collect()
    if not patterns:
        return votes.select(F.col("id").alias(id_col), *MEASURES, base_failed().alias("base_failed"), F.lit(0.0).alias("good"), F.lit(False).alias("kept"))
    good = estimated(np.array([p[:-1] for p in patterns]), np.array([p[-1] for p in patterns], float))
    judged = docs.sparkSession.createDataFrame([(*p[:-1], float(g)) for p, g in zip(patterns, good)], ", ".join(f"{n} int" for n in names) + ", good double")
    return votes.join(F.broadcast(judged), names).select(
        F.col("id").alias(id_col), *MEASURES, base_failed().alias("base_failed"), "good",
        (~base_failed() & (F.col("good") >= 0.5)).alias("kept"),
    )


def drop_poor(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents of poor quality, all columns kept.

    Whole rows are stored beside their measures, so no text is shuffled.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"))
    return quality(rows, "row", "text").where("kept").select("row.*")
