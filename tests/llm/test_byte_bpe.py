"""Tests that byte-level BPE encoding matches tiktoken and decodes back to the original bytes."""

import base64
import os
from collections import Counter
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldclock.llm import queries
from fieldclock.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    outcome,
    generate_text,
    sha256,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text() | st.text("'strevmld'  \n\xa0\x1f1é!"), min_size=1))
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_letters_and_digits_match_tiktoken(vocabulary, expected_ids):
    # After a letter or digit, "'s" is a single pre-token. After a symbol, the apostrophe is grouped with the symbol.
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = ["'s\n".join([*batch, ""]) for batch in batched(characters, 500)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=2, max_size=4), unique=True), st.randoms())
def test_rank_ties_merge_leftmost_pair(tokens, rng):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    texts = [
        "".join(rng.choices("aab", k=length)) for length in [8] * 14 + [3, 16, 17, 40]
    ]
    assert Vocabulary(ranks, r"\S+").encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks, r"\S+"), texts)
    )


def test_edge_case_documents_round_trip(spark, vocabulary, expected_ids):
    rows = [
        *make_edge_case_documents(),
        (7, "<|endoftext|> \U0001f600\x00"),
        (8, generate_text(1, 8_000).replace(" ", "")),
    ]
    expected = [
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    result = decode(encode(documents(spark, rows), vocabulary), vocabulary)
    assert outcome(result, "doc_id", "token_ids", "decoded") == Counter(expected)
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark):
    cases = {
        (104, 105): b"hi",
        (): b"",
        None: None,
        (104, None): None,
        (-1,): None,
        (256,): None,
        (999,): None,
    }
    df = documents(spark, [(ids,) for ids in cases], "token_ids array<int>")
    assert outcome(
        decode(df, Vocabulary(BYTE_RANKS | {b"xy": 257})), "token_ids", "decoded"
    ) == Counter(cases.items())


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_corpus_round_trips(spark, small_corpus, small_texts, expected_ids):
    encoded = [(doc_id, text, expected_ids(text)) for doc_id, text in small_texts]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(queries.token_round_trip(spark, small_corpus).collect()) == sorted(
        expected
    )
