"""Tests for the backtracking BPE encoder, using tiktoken's merge loop as the reference."""

from __future__ import annotations

import random
import sys
import unicodedata
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXT_STRATEGY,
    to_multiset,
    documents,
    make_edge_case_documents,
)
from tidemark.llm import byte_bpe
from tidemark.llm.tokenizing import vocabulary_path
from tidemark.llm.word_memo import BYTE_LEVEL_PATTERN

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def both(
    ranks: dict[bytes, int], pattern: str
) -> tuple[byte_bpe.Codec, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return byte_bpe.Codec(ranks, pattern), reference


@cache
def public(name: str) -> tuple[byte_bpe.Codec, tiktoken.Encoding]:
    return both(byte_bpe.read_ranks(vocabulary_path(name)), BYTE_LEVEL_PATTERN)


def assert_codec_matches_reference(
    codec: byte_bpe.Codec, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text() | st.text("aeinst") | st.text("-=. 0"),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken(name, texts):
    assert_codec_matches_reference(*public(name), texts)


def test_matches_tiktoken_across_unicode_scripts():
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in "Cn Cs Co"
    ]
    assert_codec_matches_reference(
        *public(DEFAULT_RANKS_FILE),
        [
            f"a{char}'s {char} 1"
            for char in assigned_chars[:2000] + assigned_chars[2000::23]
        ],
    )


def test_long_pretokens_match_tiktoken():
    letters = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    assert_codec_matches_reference(
        *public(DEFAULT_RANKS_FILE), [letters, "a" * 30_001, "-" * 10_003, " " * 10_000]
    )


@pytest.mark.parametrize("seed", range(20))
def test_small_vocabularies_with_overlapping_merges(seed):
    rng = random.Random(seed)
    ranks = dict(SINGLE_BYTE_RANKS)
    while len(ranks) < 280:
        reference = tiktoken.Encoding(
            "", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        tokens = reference.decode_tokens_bytes(
            reference.encode_ordinary("".join(rng.choices("aab", k=30)))
        )
        pos = rng.randrange(len(tokens) - 1)
        ranks.setdefault(tokens[pos] + tokens[pos + 1], len(ranks))
    assert_codec_matches_reference(
        *both(ranks, ".+"),
        ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(200)],
    )


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError):
        byte_bpe.Codec(SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError):
        byte_bpe.Codec({b"a": 0})


def test_edge_case_documents_round_trip(spark):
    path = vocabulary_path(DEFAULT_RANKS_FILE)
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    docs = documents(spark, make_edge_case_documents()).coalesce(1)
    actual = [
        (row.doc_id, bytes(row.decoded), *row.ids)
        for row in byte_bpe.round_trip(docs, path).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (i, text.encode(), *public(DEFAULT_RANKS_FILE)[1].encode_ordinary(text))
        for i, text in rows
    )
    assert to_multiset(
        byte_bpe.decode(byte_bpe.encode(docs, path), path).selectExpr(
            "doc_id", "string(decoded)"
        )
    ) == to_multiset(rows)


def test_invalid_token_ids_decode_to_null():
    ids = pa.array(
        [[64], None, [64, None], [-1], [50_256], [], [65]], pa.list_(pa.int32())
    )
    assert public(DEFAULT_RANKS_FILE)[0].decode(ids[1:]).to_pylist() == [
        None,
        None,
        None,
        None,
        b"",
        b"b",
    ]


def test_empty_input_returns_no_rows(spark):
    assert byte_bpe.round_trip(
        documents(spark, []), vocabulary_path(DEFAULT_RANKS_FILE)
    ).isEmpty()
