"""Token ids of whole texts from the ``tokenizers`` library, piece by piece.

Byte-pair merges never cross the pieces that a tokenizer's split pattern cuts
a text into, so a text's ids are its pieces' ids in a row.  Texts repeat
their words: each piece is merged once by the library's model and remembered,
and a text is the join of remembered byte strings.  The result is the same as
that of encoding the text in one call.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# The split pattern built into byte-level pre-tokenizers whose file names none.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# How many pieces a worker remembers before it lets go of those not used lately, and how many words inside pieces.
PIECES_REMEMBERED, WORDS_REMEMBERED = 1 << 18, 1 << 18
# How many different pieces are split into words at a time, and how many bytes of texts are looked through for pieces.
PIECES_AT_ONCE, TEXTS_AT_ONCE = 20_000, 64 << 20
LONGEST = 200
LAST_LATIN = "\u024f"
NOT_LATIN = f"[^\0-{LAST_LATIN}]"


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Bytes that print stand for themselves, the others follow from U+0100 on.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printed)]
    return {b: chr(b) for b in printed} | {b: chr(0x100 + n) for n, b in enumerate(others)}


def latin_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for Latin text only, with its character classes written out, which ``re`` finds faster than ``regex`` finds classes."""
    latin = "".join(map(chr, range(ord(LAST_LATIN) + 1)))
    # Some of the lower-case forms lie further on.
    latin = sorted({*latin, *latin.lower()})
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = "".join(f"\\u{ord(c):04x}" for c in latin if regex.match(name, c))
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


def listed(values: pa.Array) -> list:
    """Strings or bytes as a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class UnsafeCut(Exception):
    """White space beside the cut: the pieces depend on each other."""


class PieceEncoder(dict):
    """Maps a piece (UTF-8 bytes between cuts) to its ids as packed unsigned integers.

    A byte-level tokenizer keeps white space: its texts are cut at single
    blanks, and every piece but the first gets its blank back.  A tokenizer
    that drops white space is cut at all ASCII white space.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            self.spec = spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token["content"] for token in spec["added_tokens"]]
        splitter = spec["pre_tokenizer"]
        self.keeps_space = splitter["type"] == "ByteLevel"
        pattern = BYTE_LEVEL_PATTERN if self.keeps_space else splitter["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern)
        # Stands before each piece where many are split at once; the pattern of a tokenizer that drops white space must find it too.
        self.mark = " " if self.keeps_space else "\n"
        self.marked_pattern = None if self.keeps_space else latin_pattern(f"{pattern}|\n")
        self.letters = str.maketrans(byte_alphabet())
        self.tokenize = self.tokenizer.model.tokenize
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.code)
        self.older: dict[bytes, bytes] = {}
        self.word_ids: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def split(self, text: str) -> list[str]:
        """``text`` cut by the split pattern."""
        # Beyond Latin letters, character classes differ between pattern libraries.
        if text.isascii() or max(text) <= LAST_LATIN:
            return self.pattern.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def merged(self, text: str) -> bytes:
        """The ids of a text that is complete in itself."""
        if len(text) > LONGEST:
            return self.whole(text)
        for token in self.special:
            if token in text:
                return self.whole(text)
        if not self.keeps_space:
            # Latin letters are in composed form already.
            text = text.lower() if text.isascii() or max(text) <= LAST_LATIN else self.tokenizer.normalizer.normalize_str(text)
        return b"".join([self.word_ids.get(word) or self.new_word(word) for word in self.split(text)])

    def new_word(self, word: str) -> bytes:
        """The ids of a word that the split pattern leaves whole, remembered from now on."""
        if len(self.word_ids) >= WORDS_REMEMBERED:
            self.word_ids.clear()
        tokens = self.tokenize(word.encode().decode("latin-1").translate(self.letters))
        ids = self.word_ids[word] = array(self.code, [t.id for t in tokens]).tobytes()
        return ids

    def __missing__(self, piece: bytes) -> bytes:
        value = self.older.get(piece)
        if value is None:
            text = piece.decode()
            if self.keeps_space:
                if not text or text[0].isspace() or text[-1].isspace():
                    raise UnsafeCut
                text = " " + text
            value = self.merged(text)
        if len(self) >= PIECES_REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text``, without added special tokens."""
        if not self.keeps_space:
            return b"".join(map(self.__getitem__, text.split()))
        first, *rest = text.split(b" ")
        if not rest or first[-1:].isspace() or not first:
            return self.at_safe_cuts(text.decode())
        try:
            return self.merged(first.decode()) + b"".join(map(self.__getitem__, rest))
        except UnsafeCut:
            return self.at_safe_cuts(text.decode())

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each of the binary ``texts``, which must not be null.

        A piece that many of the texts have is encoded once.
        """
        together = self.encode_together if self.keeps_space else self.encode_words_together
        part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXTS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield from together(texts.slice(start, end - start))

    def encode_words_together(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """As ``encode_together``, for a tokenizer that drops white space: no piece depends on its neighbours."""
        cut = pc.ascii_split_whitespace(texts.cast(pa.string()))
        pieces = cut.flatten().dictionary_encode()
        is_alone = pc.match_substring_regex(pieces.dictionary, NOT_LATIN)
        for token in self.special:
            is_alone = pc.or_(is_alone, pc.match_substring(pieces.dictionary, token))
        known = self.ids_of_pieces(listed(pc.if_else(is_alone, "", pieces.dictionary)))
        alone = np.flatnonzero(is_alone.to_numpy(zero_copy_only=False))
        places = np.arange(len(known))
        places[alone] = len(known) + np.arange(len(alone))
        others = [np.frombuffer(self.merged(piece), self.dtype) for piece in pieces.dictionary.take(pa.array(alone)).to_pylist()]
        known = pa.concat_arrays([known, pa.array(others, known.type)])
        found = known.take(pa.array(places[pieces.indices.to_numpy()]))
        ids, ends = found.flatten().to_numpy(), found.offsets.to_numpy()
        firsts = ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()].tolist()
        yield from (ids[first:after] for first, after in zip(firsts, firsts[1:]))

    def encode_together(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, taken from those of the different pieces of all ``texts``."""
        cut = pc.split_pattern(texts, b" ")
        pieces = cut.flatten().dictionary_encode()
        different = pieces.dictionary.cast(pa.string())
        is_unsafe = pc.or_(pc.equal(different, ""), pc.not_equal(pc.utf8_trim_whitespace(different), different))
        for token in self.special:
            is_unsafe = pc.or_(is_unsafe, pc.match_substring(different, token))
        different = listed(pc.if_else(is_unsafe, "-", different))
        unsafe, known = is_unsafe.to_numpy(zero_copy_only=False), self.ids_of_pieces(different)
        places = pieces.indices.to_numpy()
        found = known.take(pieces.indices)
        ids, ends = found.flatten().to_numpy(), found.offsets.to_numpy()
        n_unsafe = np.concatenate(([0], np.cumsum(unsafe[places])))
        firsts = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        for text, first, after in zip(texts, firsts.tolist(), firsts[1:].tolist()):
            if n_unsafe[after] > n_unsafe[first]:
                yield np.frombuffer(self.encode(text.as_py()), self.dtype)
            else:
                # No blank stands before a text's first piece.
                start = np.frombuffer(self.merged(different[places[first]]), self.dtype)
                yield np.concatenate((start, ids[ends[first + 1] : ends[after]]))

    def ids_of_pieces(self, pieces: list[str]) -> pa.ListArray:
        """The ids of each piece; the pieces have no blanks and neither start nor end in white space.

        A tokenizer that keeps white space takes each with a blank before it.
        For one that drops it, pieces have no white space and are Latin.
        """
        lots = [pa.array(self.split_marked(pieces[at : at + PIECES_AT_ONCE]), pa.string()) for at in range(0, len(pieces), PIECES_AT_ONCE)]
        words = pa.chunked_array(lots, pa.string()).combine_chunks().dictionary_encode()
        different = listed(words.dictionary.cast(pa.binary()))
        # The byte between the words is in no UTF-8 text.
        letters = b"\xff".join(different).decode("latin-1").translate(self.letters).split(self.letters[0xFF])
        ids, ends = array(self.code), [0]
        dropped = None if self.keeps_space else self.mark.translate(self.letters)
        for word in letters:
            if word != dropped:
                ids.extend([token.id for token in self.tokenize(word)])
            ends.append(len(ids))
        known = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, self.dtype)))
        found = known.take(words.indices)
        starts = np.array([word[0] == ord(self.mark) for word in different], bool)[words.indices.to_numpy()]
        offsets = found.offsets.to_numpy()[np.append(np.flatnonzero(starts), len(found))]
        return pa.ListArray.from_arrays(pa.array(offsets), found.values)

    def split_marked(self, pieces: list[str]) -> list[str]:
        """All ``pieces`` cut by the split pattern, the first word of each with the mark before it or as a word of its own."""
        text = self.mark + self.mark.join(pieces)
        return self.split(text) if self.keeps_space else self.marked_pattern.findall(text.lower())

    def at_safe_cuts(self, text: str) -> bytes:
        return b"".join(map(self.merged, self.safe_parts(text)))

    @staticmethod
    def safe_parts(text: str) -> list[str]:
        """``text`` cut before each single blank that stands between other characters."""
        return regex.split(r"(?<=[^\s\x1c-\x1f])(?= [^\s\x1c-\x1f])", text)


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a Python worker, kept from task to task."""
    return PieceEncoder(path)
