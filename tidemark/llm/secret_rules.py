"""Detect secrets with regex rules, and extract candidate spans for the model to classify."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from tidemark.llm.char_cnn import CHARS_AFTER, CHARS_BEFORE, Excerpt

_TOKEN_CHAR_CLASS = r"[A-Za-z0-9+/_.=-]"
_KEY_CHAR_CLASS = r"[A-Za-z0-9+/_.-]"

# Maps each kind to (pattern, minimum secret length). The full match is the span, and group 1 captures the secret.
RULES = {
    "assign": (
        re.compile(
            rf"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?({_TOKEN_CHAR_CLASS}+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

_CANDIDATE_PATTERNS = (
    # Assignment values and passwords embedded in URLs.
    re.compile(r"""[:=] *["']?([^\s"'`,;:=<>|/][^\s"'`,;<>|]{5,})"""),
    re.compile(r"://[^\s:/@]*:([^\s/@]{6,})@"),
    # Long runs of key characters. Require a digit or uppercase letter after the first character to skip plain words.
    re.compile(
        rf"(?<!{_KEY_CHAR_CLASS})(?={_KEY_CHAR_CLASS}{{16}})(.[a-z+/_.-]*+[A-Z0-9]{_KEY_CHAR_CLASS}*=*)(?<!\.)"
    ),
)


class Span(NamedTuple):
    """The code point range [`start`, `end`). `kind` is the matching rule's name, or None for a candidate span.

    `secret_start` is the offset of the secret value, which in an assignment follows the name and the operator.
    """

    start: int
    end: int
    kind: str | None
    secret_start: int

    def excerpt(self, text: str) -> Excerpt:
        start, end = self.secret_start, self.end
        return (
            text[max(start - CHARS_BEFORE, 0) : start],
            text[start:end],
            text[end : end + CHARS_AFTER],
        )


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches, skipping secrets below the rule's minimum length."""
    for kind, (pattern, min_len) in RULES.items():
        matches = (
            match for match in pattern.finditer(text) if len(match[1]) >= min_len
        )
        yield from (Span(*match.span(), kind, match.start(1)) for match in matches)


def find_all_spans(text: str) -> list[Span]:
    """Return rule matches plus candidates not fully covered by their secrets, sorted by start, then rule order."""
    spans = list(find_rule_spans(text))
    covered = bytearray(len(text))
    for _, end, _, start in spans:
        covered[start:end] = b"\1" * (end - start)
    candidates = sorted(
        {
            match.span(1)
            for pattern in _CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        }
    )
    spans += [
        Span(start, end, None, start)
        for start, end in candidates
        if 0 in covered[start:end]
    ]
    return sorted(spans, key=lambda span: span.start)
