"""Test that word-by-word encoding produces the same token IDs as encoding the full text."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    reference_token_ids,
    generate_text,
)
from tidemark.llm.tokenizing import DocumentEncoder, vocabulary_path
from tidemark.llm.word_memo import CachedWordEncoder

get_cached_encoder = cache(DocumentEncoder)


def encode_texts(vocab_path: str, texts: list[str]) -> list[list[int]]:
    ids, offsets = get_cached_encoder(vocab_path).encode(
        pa.array(texts, pa.string()), 7
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_token_ids_match_reference_tokenizer(name, texts):
    vocab_path = vocabulary_path(name)
    assert encode_texts(vocab_path, texts) == [
        reference_token_ids(vocab_path, text, 7) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(vocab_path := str(tmp_path / "spaced.json"))
    texts = ["one, two\nthree", ""]
    assert encode_texts(vocab_path, texts) == [
        reference_token_ids(vocab_path, text, 7) for text in texts
    ]


def test_word_cache_respects_max_size():
    encoder = CachedWordEncoder(
        lambda words: ([len(word)] for word in words), max_words=20
    )
    for seed in range(5):
        assert encoder.encode(pa.array([generate_text(seed, 200)]))[0].sum() == len(
            generate_text(seed, 200)
        )
        assert 0 < len(encoder._known) <= 20
