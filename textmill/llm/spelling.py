"""Spelling variants: words that differ by one letter from a much more frequent one.

A word is described by how often it holds the letters of each group.  One
inserted, deleted or replaced letter changes these counts by a surplus of at
most one and a deficit of at most one.  The counts, one group after another,
are the branches of a trie; a word searches it with that budget, and only the
words at the leaves it reaches are compared letter by letter.

The upper levels of the trie deal the words out: each subtree is a group of
its own, and a word visits the subtrees that its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.store import stored
from textmill.llm.words import mixed_bits

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The letter groups, by their first letters: a letter belongs to the group that its code point modulo 26 names.
GROUPS = "entaiorhsludcmpgbfvwykxjqz"
# Counts from here on are taken as equal, which loses no word: the budget still covers the difference.
MOST = 7
# In the upper levels already from here on, so these have at most 4**8 branches.
TOP_MOST, TOP_LEVELS = 3, 8
# Words that a subtree is meant to hold; larger ones are divided.
SUBTREE = 8192
# Words at a node from which on it isn't divided further.
LEAF = 6
# Letters from either end of a word that are compared as numbers; longer words are compared as they are.
WIDE = 24
# Words that search a subtree at the same time.
AT_ONCE = 2048


def runs_of_letters(text: Column, min_length: int) -> Column:
    """The maximal runs of at least ``min_length`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{min_length},}}"), 0)
    return F.transform(runs, lambda run: F.translate(run, UPPER, UPPER.lower()))


def tallies(words: list[str]) -> np.ndarray:
    """How many letters of each group each word holds, up to ``MOST``."""
    places = np.zeros(26, np.int64)
    places[[ord(g) % 26 for g in GROUPS]] = np.arange(26)
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4") % 26
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.minimum(np.bincount(owner * 26 + places[letters], minlength=26 * len(words)), MOST).reshape(-1, 26)


def near(a: str, b: str) -> bool:
    """Whether ``a`` becomes ``b`` by exactly one inserted, deleted or replaced letter."""
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:])


class Trie:
    """The words of a subtree by their letter counts."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        rows = counts[self.order]
        new, node = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
        new[:1] = True
        # Per level: the child of a node by its count (-1: none), and each child's first word and number of words.
        self.levels = []
        for level in range(rows.shape[1]):
            new[1:] |= rows[1:, level] != rows[:-1, level]
            start = np.flatnonzero(new)
            table = np.full(((node[-1] + 1 if len(node) else 1), MOST + 3), -1, np.int64)
            table[node[start], rows[start, level] + 1] = np.arange(len(start))
            self.levels.append((table, start, np.diff(np.append(start, len(rows)))))
            node = np.cumsum(new) - 1

    def reached(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``counts``, word) whose counts differ by a surplus and a deficit of at most one each."""
        # What a word has left of its budget are the last two bits of its number: 1 for a surplus, 2 for a deficit.
        asks, node = np.arange(3, 4 * len(counts) + 3, 4), np.zeros(len(counts), np.int64)
        found = []
        for level, (table, start, size) in enumerate(self.levels):
            branch = node * table.shape[1] + counts[:, level].take(asks >> 2) + 1
            same, more, fewer = (table.ravel().take(branch + step) for step in (0, 1, -1))
            same_, more_, fewer_ = same >= 0, (more >= 0) & (asks & 1 > 0), (fewer >= 0) & (asks & 2 > 0)
            node = np.concatenate([same[same_], more[more_], fewer[fewer_]])
            asks = np.concatenate([asks[same_], asks[more_] - 1, asks[fewer_] - 2])
            leaf = size.take(node) <= (LEAF if level < len(self.levels) - 1 else len(self.order))
            at, n = node[leaf], size.take(node[leaf])
            word = np.repeat(start.take(at) - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append((np.repeat(asks[leaf] >> 2, n), self.order.take(word)))
            asks, node = asks[~leaf], node[~leaf]
        return np.concatenate([a for a, _ in found]), np.concatenate([w for _, w in found])


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The first ``WIDE`` letters of each word, and its last ones from the end, as numbers; 0 where it is shorter."""
    flat = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    length = np.array([len(w) for w in words])
    start, column = np.cumsum(length) - length, np.arange(WIDE)
    inside = column < length[:, None]
    first = np.where(inside, start[:, None] + column, 0)
    last = np.where(inside, (start + length - 1)[:, None] - column, 0)
    return flat[first] * inside, flat[last] * inside


def half_hashes(side: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of as many letters as half of each word's length, and half of the next length."""
    sums = np.zeros((len(side), WIDE + 1), np.uint64)
    np.cumsum(side * mixed_bits(np.arange(1, WIDE + 1, dtype=np.uint64)), axis=1, out=sums[:, 1:])
    return np.stack([sums[np.arange(len(side)), np.minimum(n // 2, WIDE)] for n in (length, length + 1)], axis=1)


def near_pairs(words: list[str], home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) of near words: each word ``a`` with each word ``b`` that is at ``home`` in the subtree."""
    counts, (first, last) = tallies(words), letters(words)
    length = np.array([len(w) for w in words])
    front, back = half_hashes(first, length), half_hashes(last, length)
    there = np.flatnonzero(home)
    trie = Trie(counts[there])
    for at in range(0, len(words), AT_ONCE):
        a, b = trie.reached(counts[at : at + AT_ONCE])
        a, b = a + at, there[b]
        # One change leaves the first or the last half of the longer word's letters as they are.
        gap = length[b] - length[a]
        of_a, of_b = 2 * a + (gap > 0), 2 * b + (gap < 0)
        fits = (front.take(of_a) == front.take(of_b)) | (back.take(of_a) == back.take(of_b))
        fits &= (np.abs(gap) <= 1) & (a != b)
        a, b = a[fits], b[fits]
        # All other letters are equal from the front up to the change and from the back down to it.
        longer = np.maximum(length[a], length[b])
        equal = sum(np.minimum((side[a] == side[b]).cumprod(axis=1, dtype=np.int8).sum(axis=1), longer) for side in (first, last))
        true = equal >= longer - 1
        for k in np.flatnonzero(longer > WIDE):
            true[k] = near(words[a[k]], words[b[k]])
        yield a[true], b[true]


def in_subtrees(words: DataFrame, levels: int) -> DataFrame:
    """``word`` and ``n`` at home in their ``subtree``, and again in each later one that they visit."""
    budget = [s for s in product((-1, 0, 1), repeat=levels) if s.count(1) <= 1 and s.count(-1) <= 1]
    steps = np.array(budget, np.int64).reshape(len(budget), levels)
    unit = (TOP_MOST + 1) ** np.arange(levels)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = np.minimum(tallies(batch["word"].to_pylist())[:, :levels], TOP_MOST)
            home, goes = top @ unit, np.zeros((len(top), len(steps)), bool)
            goes[:] = home[:, None] + steps @ unit >= home[:, None]
            for level in range(levels):
                branch = top[:, level][:, None] + steps[:, level]
                goes &= (branch >= 0) & (branch <= TOP_MOST)
            row, step = np.nonzero(goes)
            subtree = home[row] + (steps @ unit)[step]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in ("word", "n")), pa.array(subtree), pa.array(subtree == home[row])], names=["word", "n", "subtree", "home"])

    return words.select("word", "n").mapInArrow(dealt, "word string, n long, subtree long, home boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, its number of near words (``n_near``) and the most frequent of these (``best``: n, word), of words that have any.

    ``words`` holds distinct words and their frequencies ``n``.
    """
    total, levels = words.count(), 0
    while levels < TOP_LEVELS and total > SUBTREE * 2**levels:
        levels += 1
    placed = stored(in_subtrees(words, levels), "word-subtrees")
    # At most 4**8 rows.
    sizes = placed.where("home").groupBy("subtree").agg(F.ceil(F.count(F.lit(1)) / (2 * SUBTREE)).alias("parts"))
    placed = placed.join(F.broadcast(sizes), "subtree")
    # A large subtree's words are dealt over parts; all that are in it search every part.
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    own = F.pmod(F.xxhash64("word"), "parts")
    placed = placed.select("subtree", part, own.alias("own"), "word", "n", "home")

    def search(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        visits = ~table["home"].to_numpy()
        here = ~visits & (table["own"].to_numpy() == key[1].as_py())
        pairs = list(near_pairs(words, here))
        a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
        # A visitor isn't searched for where it is at home, so its pairs count for both.
        both = visits[a]
        a, b = np.concatenate([a, b[both]]), np.concatenate([b, a[both]])
        by_best = np.lexsort((b, -n[b], a))
        a, b = a[by_best], b[by_best]
        word, first, count = np.unique(a, return_index=True, return_counts=True)
        best = b[first]
        return pa.table({"word": table["word"].take(pa.array(word)), "n_near": count, "best_n": n[best], "best_word": table["word"].take(pa.array(best))})

    found = placed.groupBy("subtree", "part").applyInArrow(search, "word string, n_near long, best_n long, best_word string")
    best = F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best_word"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), F.col("best.best_word").alias("word")).alias("best"))


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The ``form`` that each word is a variant of, with ``form_n``, and the ``root`` at the end of the forms.

    ``words`` holds distinct words and their frequencies ``n``.  A word's form
    is its most frequent near word (of equally frequent ones the first), if it
    is at least ``times`` (more than 1) as frequent; else it has none and is its own root.
    ``n_near`` counts its near words.  Null words are left out.
    """
    words = stored(words.where("word is not null").select("word", "n"), "words")
    near_ = stored(near_words(words), "near-words")
    named = words.join(near_, "word", "left")
    is_form = F.col("best.n") >= times * F.col("n")
    named = stored(named.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")), "word-forms")
    # Each round doubles the steps taken; forms grow by a factor, so chains are short.
    chains = stored(named.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        chains = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return named.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(words: DataFrame, min_n: int) -> DataFrame:
    """``word`` and its frequency ``n`` of the words that occur at least ``min_n`` times."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_n)


def document_words(docs: DataFrame, min_length: int = 7, text_col: str = "text") -> DataFrame:
    """A row with each ``word`` of each document, with the document's other columns; null texts have none."""
    others = [c for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*others, F.explode(runs_of_letters(F.col(text_col), min_length)).alias("word"))
