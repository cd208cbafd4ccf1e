"""Cache token IDs per word to avoid re-encoding repeated words.

A BPE tokenizer pre-tokenizes its input with a regex and never merges across the resulting boundaries. Text can thus be
split at any guaranteed boundary and the segments encoded independently. Most segments are previously seen words.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import unflatten_strings, flatten_strings

# Pre-tokenization patterns of the two public tokenizer families for which `find_word_offsets` is safe.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Each cache entry uses about 150 bytes, and every Python worker has its own cache.
MAX_WORDS = 500_000
MAX_WORD_BYTES = 48


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _byte_mask(string.punctuation.encode())
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE = _byte_mask(b"\xc2\x80\x81\x9a\xa0")


def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 texts can be safely split.

    Splits occur at text boundaries, before whitespace, between a letter and punctuation, and after a single newline.
    """
    is_letter = _LETTER.take(data)
    ends_non_space = data > 0x20
    ends_non_space[1:] &= (data[1:] < 0x80) | ~_WIDE_SPACE.take(data[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[1:-1] |= is_letter[:-1] & _PUNCTUATION.take(data[1:])
    is_boundary[2:-1] |= ends_non_space[:-2] & (data[1:-1] == 0x0A) & is_letter[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachedWordEncoder:
    """Encodes texts word by word, passing only cache misses to `encode_words`."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        max_words: int = MAX_WORDS,
    ):
        self._encode_words = encode_words
        self._max_words = max_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets."""
        data, text_offsets = flatten_strings(texts)
        word_offsets = find_word_offsets(data, text_offsets)
        words = unflatten_strings(data, word_offsets).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_bytes, byte_offsets = flatten_strings(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            token_bytes.view(np.uint32),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, token_ids in enumerate(encoded) if token_ids is None]
        self._make_room(len(cache_misses))
        for i, token_ids in zip(
            cache_misses,
            self._encode_words(
                [words[i].decode(errors="replace") for i in cache_misses]
            ),
        ):
            encoded[i] = array("I", token_ids).tobytes()
            if len(words[i]) <= MAX_WORD_BYTES and len(self._known) < self._max_words:
                self._known[words[i]] = encoded[i]
        return encoded

    def _make_room(self, num_new_words: int) -> None:
        """Shrink the cache to at most 75% of capacity if the new words would overflow it.

        The newest entries are evicted, since frequent words tend to be cached early.
        """
        if len(self._known) + num_new_words > self._max_words:
            self._known = dict(islice(self._known.items(), self._max_words * 3 // 4))
