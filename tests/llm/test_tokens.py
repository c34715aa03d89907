"""Token counts, token files and packing against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from textmill.llm import packing, pieces, token_counts, token_files
from textmill.llm.pieces import PieceEncoder

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
PARTS = st.sampled_from([" ", "  ", "\n", "\t", " ", "'ll", "'", "s", "The", "house", "é", "12", "!?", "<|endoftext|>", "ß", "\x1c", "Σ", "漢字"])


@pytest.fixture(scope="module", params=[BYTES, WORDS])
def encoder(request):
    return PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.one_of(PARTS, st.text(max_size=5)), max_size=12))
def test_pieces_encode_like_whole_texts(encoder, parts):
    text = "".join(parts)
    assert encoder.encode(text.encode()) == encoder.whole(text)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.one_of(PARTS, st.text(max_size=5)), max_size=12).map("".join), max_size=6), bytes_at_once=st.integers(1, 60))
def test_texts_encoded_together(encoder, texts, bytes_at_once):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pieces, "TEXTS_AT_ONCE", bytes_at_once)
        patch.setattr(pieces, "PIECES_AT_ONCE", 3)
        got = [ids.tobytes() for ids in encoder.encode_all(pa.array([text.encode() for text in texts], pa.binary()))]
    assert got == [encoder.whole(text) for text in texts]


def test_shared_pieces_are_encoded_once():
    encoder, given_pieces = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], BYTES)), []
    encode_pieces = encoder.ids_of_pieces
    encoder.ids_of_pieces = lambda found: given_pieces.extend(found) or encode_pieces(found)
    texts = [f"text {k % 7} of the same words" for k in range(500)]
    assert [ids.tobytes() for ids in encoder.encode_all(pa.array([text.encode() for text in texts]))] == list(map(encoder.whole, texts))
    assert sorted(given_pieces) == sorted({piece for text in texts for piece in text.split()})


def test_shared_words_are_encoded_once():
    encoder, encoded = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], WORDS)), []
    tokenize = encoder.tokenize
    encoder.tokenize = lambda word: encoded.append(word) or tokenize(word)
    texts = [f"Text, text {'abcdefg'[k % 7]} of the same words." for k in range(500)]
    assert [ids.tobytes() for ids in encoder.encode_all(pa.array([text.encode() for text in texts]))] == list(map(encoder.whole, texts))
    assert sorted(encoded) == sorted({*"abcdefg,.", "text", "of", "the", "same", "words"})
    # A worker that goes on to other work holds no words.
    assert not encoder and not encoder.older and not encoder.word_ids


def test_every_latin_character(encoder):
    texts = [text for c in map(chr, range(0x260)) for text in (c, f"a{c}b {c}{c} 1{c}'S")]
    assert [ids.tobytes() for ids in encoder.encode_all(pa.array([text.encode() for text in texts]))] == list(map(encoder.whole, texts))


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], BYTES))


@settings(max_examples=200, deadline=None)
@given(parts=st.lists(st.one_of(PARTS, st.text("abcde ,.\n", max_size=9)), max_size=12))
@example(parts=[" ", "\xa0", "\x1c"])
def test_counts_of_every_prefix(counter, parts):
    text, counts, base = "".join(parts), [0], 0
    for piece in counter.counts(text.encode()):
        counts += [base + n for n in piece]
        base = counts[-1]
    for end in range(len(text) + 1):
        want = len(counter.tokenizer.encode(text[:end], add_special_tokens=False).ids)
        assert counts[len(text[:end].encode())] == want, text[:end]


def ids_of(docs, name, end):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {r.doc_id: np.array(library.encode(r.text or "", add_special_tokens=False).ids + end, "<u4") for r in docs.collect()}


def test_token_counts(docs, tokenizer_dir):
    ids = ids_of(docs, BYTES, [])
    got = token_counts.token_counts(docs, os.path.join(tokenizer_dir, BYTES), with_prefixes=True).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {d: len(i) for d, i in ids.items()}
    for r in got:
        assert r.over_limit == (r.n_tokens > 1024) and len(r.prefix_tokens) == r.n_bytes
        within = [n for n, count in enumerate([0, *r.prefix_tokens]) if count <= 1024]
        assert r.limit_bytes == within[-1]


def test_many_special_strings(counter):
    """Each is one token; the library counts them the same way."""
    text = "<|endoftext|>\na" * 50_000 + "<|endoftext|>" * 50_000 + "<|endoftext"
    pieces = counter.counts(text.encode())
    assert sum(p[-1] for p in pieces) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    assert sum(map(len, pieces)) == len(text)


def test_token_files_round_trip(docs, tokenizer_dir, tmp_path):
    ids, start, want = ids_of(docs, BYTES, [2]), 0, []
    for doc in sorted(ids):
        want.append((doc, start, len(ids[doc]), zlib.crc32(ids[doc])))
        start += len(ids[doc])
    manifest = token_files.write_tokens(docs, str(tmp_path), os.path.join(tokenizer_dir, BYTES), 2, range_bytes=100_000)
    assert manifest.count() > 1
    assert sorted(tuple(r) for r in token_files.read_token_files(manifest).collect()) == want


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.one_of(st.integers(0, 3), st.integers(0, 5000), st.integers(0, 2**32 - 1)), max_size=300))
def test_block_code(ids):
    ids = np.array(ids, np.uint32)
    words, escaped = token_files.encode_block(ids)
    assert (token_files.decode_block(words, escaped, len(ids)) == ids).all()


def test_block_code_packs_small_ids():
    assert len(token_files.encode_block(np.zeros(600, np.uint32))[0]) == 10


def test_packing(docs, tokenizer_dir):
    ids = ids_of(docs, WORDS, [1])
    got = packing.packed(docs, os.path.join(tokenizer_dir, WORDS), 1, part_tokens=60_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for key, parts, total in [(d, p, len(ids[d])) for d, p in pieces.items()] + [(s, p, None) for s, p in sequences.items()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0, key
            at += length
        assert at == total if total else at <= 2048
    short = [s for s, parts in sequences.items() if sum(n for _, n in parts) < 2048]
    assert len(short) <= 1 + sum(map(len, ids.values())) // 60_000


def test_each_sequence_has_the_target_mixture():
    left = np.array([700_000, 250_000, 50_000])
    share = left / left.sum()
    taken = Counter()
    for sequence, _, source, n in packing.served(left, np.zeros(3), share, 2048, 128):
        taken[source] += n
        if sequence < 480:
            assert abs(taken[source] - share[source] * 2048 * (sequence + 1)) <= 2048 * share[source] + 256


def test_empty_and_null_rows(no_docs, null_rows, tokenizer_dir, tmp_path):
    files = [os.path.join(tokenizer_dir, n) for n in (BYTES, WORDS)]
    assert token_counts.token_counts(no_docs, files[0]).count() == packing.packed(no_docs, files[1], 1).count() == 0
    assert token_files.read_token_files(token_files.write_tokens(no_docs, str(tmp_path / "a"), files[0], 2)).count() == 0
    assert {r.n_tokens for r in token_counts.token_counts(null_rows, files[0]).collect()} == {0}
    assert sorted(r.length for r in packing.packed(null_rows, files[1], 1).collect()) == [1, 1, 1]
    got = token_files.read_token_files(token_files.write_tokens(null_rows, str(tmp_path / "b"), files[0], 2))
    assert sorted((r.start, r.doc_id) for r in got.collect()) == [(0, None), (1, None), (2, 3)]
