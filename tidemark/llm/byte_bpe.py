"""Backtracking byte-level BPE that produces the same token ids as the classic merge loop without running it.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes in isolation yields the same two tokens. The encoder greedily takes the longest Aho-Corasick
match at each position, then tries shorter tokens or backtracks until the pair is compatible. Only one compatible
sequence ends at any position, so no position is entered twice and the running time is linear in the input length.
"""

from __future__ import annotations

import base64
import math
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tidemark.llm.batches import Columns, map_slices
from tidemark.llm.corpus import select_texts
from tidemark.llm.word_memo import BYTE_LEVEL_PATTERN, CachedWordEncoder

_PAIR_CACHE_SIZE = 300_000
_WORD_CACHE_SIZE = 340_000


def encode(
    docs: DataFrame, ranks_path: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Return `doc_id` and token `ids` per row, encoding each match of `pattern` separately, without special tokens.

    Empty or null text yields an empty array. Null and duplicate doc ids are passed through. The ranks file must be in
    tiktoken format and available at the same path on every node.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], load_codec(ranks_path, pattern).encode(batch["text"])

    return map_slices(select_texts(docs), encode_batch, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id` and `decoded` bytes per row. `decoded` is null if `ids` is null or has a null or unknown id."""

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], load_codec(ranks_path, BYTE_LEVEL_PATTERN).decode(
            batch["ids"]
        )

    return map_slices(
        encoded.select("doc_id", "ids"), decode_batch, "doc_id bigint, decoded binary"
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = BYTE_LEVEL_PATTERN
) -> DataFrame:
    """Encode and decode each document in a single pass, returning `doc_id`, `ids` and `decoded`."""

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        codec = load_codec(ranks_path, pattern)
        ids = codec.encode(batch["text"])
        return batch["doc_id"], ids, codec.decode(ids)

    return map_slices(
        select_texts(docs),
        round_trip_batch,
        "doc_id bigint, ids array<int>, decoded binary",
    )


def read_ranks(path: str) -> dict[bytes, int]:
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


@lru_cache(maxsize=1)
def load_codec(ranks_path: str, pattern: str) -> Codec:
    """Return the per-process codec, so that its caches are reused across tasks."""
    return Codec(read_ranks(ranks_path), pattern)


class Codec:
    """Byte-level BPE encoder and decoder.

    `ranks` must include every single byte and rank each merged token after its two parts, as BPE training does.
    """

    def __init__(
        self, ranks: dict[bytes, int], pattern: str = BYTE_LEVEL_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        # The automaton operates on strings, and Latin-1 maps each byte to the code point with the same value.
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._size = max(ranks.values()) + 1
        self._split = regex.compile(pattern).finditer
        self._lengths = [0] * self._size
        self._parts: list[tuple[int, int] | None] = [None] * self._size
        self._shorter: list[int | None] = [None] * self._size
        self._automaton = ahocorasick.Automaton()
        self._index_tokens()
        self._compatible: dict[int, bool] = {}
        cached_encoder = CachedWordEncoder(
            lambda words: map(self.encode_text, words), _WORD_CACHE_SIZE
        )
        self._memo = cached_encoder if pattern == BYTE_LEVEL_PATTERN else None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._memo is None:
            return pa.array(
                map(self.encode_text, texts.to_pylist()), pa.list_(pa.int32())
            )
        ids, offsets = self._memo.encode(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def decode(self, ids: pa.Array) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, self._size)
        )
        tokens = self._token_bytes.take(pc.if_else(in_range, ids.values, None))
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), b"")
        return pc.if_else(ids.is_valid(), decoded, None)

    def encode_text(self, text: str) -> list[int]:
        ids: list[int] = []
        for match in self._split(text):
            piece = match[0].encode().decode("latin-1")
            ids += (
                [self._ranks[piece]]
                if piece in self._ranks
                else self._encode_piece(piece)
            )
        return ids

    @cached_property
    def _token_bytes(self) -> pa.Array:
        bytes_by_rank = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        return pa.array(map(bytes_by_rank.get, range(self._size)), pa.binary())

    def _index_tokens(self) -> None:
        """Add all tokens reachable by merging to the automaton and link each to its longest reachable proper prefix."""
        for token, rank in self._ranks.items():
            self._lengths[rank], self._parts[rank] = len(token), self._last_merge(token)
            if len(token) == 1 or self._parts[rank]:
                self._automaton.add_word(token, rank)
        for token, rank in self._ranks.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(
                (
                    self._ranks[prefix]
                    for prefix in prefixes
                    if prefix in self._automaton
                ),
                None,
            )
        self._automaton.make_automaton()

    def _last_merge(self, token: str) -> tuple[int, int] | None:
        """Return the pair of token ids whose merge produces `token`, or None if no merge produces it."""
        parts = list(token)
        while len(parts) > 2:
            rank, pos = min(
                (self._ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return None
            if rank > self._ranks[token]:
                raise ValueError(
                    f"token {self._ranks[token]} is ranked before one of its parts"
                )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return (
            (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        )

    @cached_property
    def _merges(self) -> dict[tuple[int, int], int]:
        return {parts: rank for rank, parts in enumerate(self._parts) if parts}

    def _encode_piece(self, piece: str) -> list[int]:
        lengths = self._lengths
        next_prefix = self._shorter
        pair_cache = self._compatible
        vocab_size = self._size
        longest_match: list[int | None] = [None] * (len(piece) + 1)
        for end_index, token in self._automaton.iter(piece):
            longest_match[end_index + 1 - lengths[token]] = token

        ids: list[int] = []
        pos, token = 0, longest_match[0]
        while pos < len(piece):
            if token is None:
                last_token = ids.pop()
                pos = pos - lengths[last_token]
                token = next_prefix[last_token]
                continue
            is_compatible = not ids or pair_cache.get(ids[-1] * vocab_size + token)
            if is_compatible is None:
                if len(pair_cache) >= _PAIR_CACHE_SIZE:
                    pair_cache.clear()
                is_compatible = pair_cache[ids[-1] * vocab_size + token] = (
                    self._stay_apart(ids[-1], token)
                )
            if is_compatible:
                ids.append(token)
                pos += lengths[token]
            token = longest_match[pos] if is_compatible else next_prefix[token]
        return ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undo the merges on both sides in reverse order, checking that no merge across the boundary would apply first.
        """
        parts = self._parts
        merges = self._merges
        rank_limit = math.inf
        while merges.get((left, right), math.inf) >= rank_limit:
            if parts[left] and (left > right or not parts[right]):
                rank_limit, left = left, parts[left][1]
            elif parts[right]:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False
