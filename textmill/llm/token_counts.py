"""Exact token counts of every prefix of a text.

In byte-pair encoding the tokens of a prefix are the tokens of a shorter
prefix and one more.  Going through a text once, the last token of each
prefix is found from those before it, and with it the prefix's count.  The
stored counts answer how many tokens a cut text has and where a budget ends
without encoding anything again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.pieces import PieceEncoder, UnsafeCut, byte_alphabet

NEVER = 1 << 60
REMEMBERED = 1 << 18
# White space as split patterns know it: without the separators U+001C to U+001F, which Python strips too.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
final = itemgetter(-1)


class PrefixCounter(PieceEncoder):
    """Maps a piece of text to its token counts after each byte.

    For byte-level vocabularies whose ids rise in the order of the merges.
    """

    def __init__(self, path: str):
        super().__init__(path)
        if not self.keeps_space:
            raise ValueError("prefix counts need a byte-level tokenizer that keeps white space")
        spec = self.spec["model"]
        vocab = spec["vocab"]
        endings = ahocorasick.Automaton()
        for letters, token in vocab.items():
            if letters not in self.special:
                endings.add_word(letters, (token, len(letters)))
        endings.make_automaton()
        self.endings = endings.iter
        self.parts: dict[int, tuple[int, int]] = {}
        self.merge: dict[tuple[int, int], int] = {}
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in spec["merges"]):
            pair = vocab[left], vocab[right]
            self.merge[pair] = made = vocab[left + right]
            self.parts[made] = pair
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes | array] = {}

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay two, as no merge across their border came first.

        Merges are undone from the last to the first.  At each moment the
        pieces that touch the border must not have a merge that was due
        before the later of them was taken up by its token.
        """
        until_left = until_right = NEVER
        while True:
            due = self.merge.get((left, right), NEVER)
            # On a tie the leftmost merge runs first, so one that takes up the left piece yields to none.
            if due < until_left and due <= until_right and due < NEVER:
                return False
            made_left, made_right = (t if t in self.parts else -1 for t in (left, right))
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until_left, left = left, self.parts[left][1]
            else:
                until_right, right = right, self.parts[right][0]

    def word(self, text: str) -> bytes | array:
        """Counts after each byte of a text that the split pattern leaves whole."""
        known = self.words.get(text)
        if known is not None:
            return known
        letters = text.encode().decode("latin-1").translate(self.letters)
        pairs, last, counts, done = self.pairs, [], [], -1
        # At each end the tokens that end there come longest first.
        for end, (token, size) in self.endings(letters):
            if end == done:
                continue
            start = end - size
            if start < 0:
                last.append(token)
                counts.append(1)
                done = end
                continue
            pair = last[start], token
            fits = pairs.get(pair)
            if fits is None:
                if len(pairs) >= REMEMBERED:
                    pairs.clear()
                fits = pairs[pair] = self.apart(*pair)
            if fits:
                last.append(token)
                counts.append(counts[start] + 1)
                done = end
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        known = self.words[text] = packed(counts)
        return known

    def merged(self, text: str) -> bytes | array:
        """Counts after each byte of a text that is complete in itself."""
        if not any(token in text for token in self.special):
            return self.ordinary(text)
        # Every second part is a special string.
        parts, counts, total = re.split(f"({'|'.join(map(re.escape, self.special))})", text), [], 0
        for before, token in zip(parts[::2], parts[1::2]):
            # Inside the special string a prefix is ordinary text.
            counts += [total + n for n in self.ordinary(before + token[:-1])]
            total += (self.ordinary(before)[-1] if before else 0) + 1
            counts.append(total)
        return packed(counts + [total + n for n in (self.ordinary(parts[-1]) if parts[-1] else ())])

    def ordinary(self, text: str) -> bytes | array:
        """Counts after each byte of a text without special strings."""
        words = self.split(text)
        if len(words) == 1 and text[0] != "'":
            return self.word(text)
        counts: list[int] = []
        base = run_base = 0
        run = ""
        for word in words:
            own = self.word(word)
            ends = [base + n for n in own]
            blanks = len(word) - len(word.lstrip(BLANKS))
            if run and blanks:
                # A prefix that ends in white space has the whole run as one word.
                ends_of_run = self.word(run + word[:blanks])[len(run.encode()):]
                ends[: len(ends_of_run)] = [run_base + n for n in ends_of_run]
            elif word[0] == "'" and len(word) == 3 and word.isascii() and word[1:].isalpha():
                # Cut short, a contraction is an apostrophe and a letter.
                ends[1] = base + 2
            if blanks == len(word):
                if not run:
                    run_base = base
                run += word
            else:
                run = ""
            counts += ends
            base += own[-1]
        return packed([*counts[:-1], base] if not run else counts)

    def counts(self, text: bytes) -> list[bytes | array]:
        """The counts of ``text``, cut into pieces that each start from 0."""
        if not text:
            return []
        first, *rest = text.split(b" ")
        if rest and first and not first[-1:].isspace():
            try:
                return [self.merged(first.decode()), *map(self.__getitem__, rest)]
            except UnsafeCut:
                pass
        return list(map(self.merged, self.safe_parts(text.decode())))


def packed(counts: list[int]) -> bytes | array:
    return bytes(counts) if max(counts) < 256 else array("I", counts)


def prefix_within(pieces: list[bytes | array], budget: int) -> int:
    """Bytes of the longest prefix with at most ``budget`` tokens."""
    n_bytes = base = best = 0
    for piece in pieces:
        if base > budget + 1:
            break  # counts before a piece only grow; one less at most is won inside it
        for n, count in enumerate(piece, 1):
            if base + count <= budget:
                best = n_bytes + n
        n_bytes += len(piece)
        base += piece[-1]
    return best


@lru_cache(maxsize=1)
def counter(path: str) -> PrefixCounter:
    """The counter of a Python worker, kept from task to task."""
    return PrefixCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text",
                 with_prefixes: bool = False) -> DataFrame:
    """Token counts of whole texts and where each text reaches ``limit`` tokens.

    Returns one row per input row: the id, ``n_bytes``, ``n_tokens``,
    ``over_limit`` and ``limit_bytes``, the length of the longest prefix
    within the limit.  ``with_prefixes`` adds ``prefix_tokens``, the count
    after every byte (it matters only where a character ends).  Null and
    empty texts have 0 tokens.  Ids may be null or repeat; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    schema = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean, limit_bytes long"
    names = [id_col, "n_bytes", "n_tokens", "over_limit", "limit_bytes"]
    if with_prefixes:
        schema, names = f"{schema}, prefix_tokens array<int>", [*names, "prefix_tokens"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer).counts
        for batch in batches:
            n_bytes, n_tokens, fit, prefixes = [], [], [], []
            for value in batch["text"]:
                text = value.as_py()
                pieces = count(text)
                n_bytes.append(len(text))
                n_tokens.append(sum(map(final, pieces)))
                fit.append(len(text) if n_tokens[-1] <= limit else prefix_within(pieces, limit))
                if with_prefixes:
                    starts = accumulate(map(final, pieces), initial=0)
                    prefixes.append([start + n for start, piece in zip(starts, pieces) for n in piece])
            columns = [batch["id"], pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                       pa.array([n > limit for n in n_tokens], pa.bool_()), pa.array(fit, pa.int64())]
            if with_prefixes:
                columns.append(pa.array(prefixes, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(counted, schema)
