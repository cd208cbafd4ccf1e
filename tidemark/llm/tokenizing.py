"""Tokenize text with the `tokenizers` library. The tokenizer file must exist at the same path on every node."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.batches import lengths_to_offsets
from tidemark.llm.word_memo import WORD_LEVEL_PATTERN, CachedWordEncoder

_TEXTS_PER_CALL = 1024

_WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_LEVEL_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _get_pipeline_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return component.get(steps_key, [component]) if component else []


def _supports_word_cache(config: dict[str, Any]) -> bool:
    """Return whether `CachedWordEncoder` is known to produce the same token IDs as this tokenizer."""
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    if (
        not pre_tokenizers
        or config["model"].get("dropout")
        or any(step.get("add_prefix_space") for step in pre_tokenizers)
    ):
        return False
    first_step, *remaining_steps = pre_tokenizers
    is_byte_level = first_step["type"] == "ByteLevel" and first_step["use_regex"]
    return (
        (is_byte_level or first_step == _WORD_LEVEL_SPLIT)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _PER_WORD_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and all(token["special"] for token in config["added_tokens"])
    )


class DocumentEncoder:
    """Encodes full documents without special tokens. Special-token strings in the input are treated as plain text."""

    def __init__(self, path: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._memo = (
            CachedWordEncoder(self._encode_each)
            if _supports_word_cache(json.loads(self._tokenizer.to_str()))
            else None
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, with `eos_id` appended to each text."""
        token_ids, offsets = (
            self._memo.encode(texts) if self._memo else self._encode_whole(texts)
        )
        return np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(token_ids, np.uint32)
            for token_ids in self._encode_each(texts.to_pylist())
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(token_ids) for token_ids in encoded])
        )

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


@lru_cache(maxsize=1)
def document_encoder(path: str) -> DocumentEncoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return DocumentEncoder(path)
