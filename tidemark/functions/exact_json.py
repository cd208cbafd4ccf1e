"""A strict fallback JSON parser with no size or depth limits, for the few payloads that Spark rejects or alters.

Spark fails beyond about 1,000 levels of nesting, 1,000 digits or 50,000 characters in a key, and on duplicate keys
inside a variant. It also reformats numbers such as 1.50 or 1e3 when reading them as strings. Python's built-in parser
is recursive and has similar limits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        | (?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
        | (?P<mark>.|\Z))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}


@dataclass
class _Container:
    """A partially parsed object or array, holding its serialized members by key or index."""

    end: str
    members: dict[str | int, str] = field(default_factory=dict)
    key: str | None = None

    def text(self) -> str:
        if self.end == "]":
            return f"[{','.join(self.members.values())}]"
        return (
            "{"
            + ",".join(
                f"{_quote_json_string(key)}:{value}"
                for key, value in sorted(self.members.items())
            )
            + "}"
        )


def _quote_json_string(text: str) -> str:
    return json.dumps(text, ensure_ascii=False).encode(errors="replace").decode()


def read_fields(payload: str, field_names: Sequence[str]) -> dict[str, str] | None:
    """Extract the named fields as compact, key-sorted JSON, preserving the original number formatting.

    Return None unless the payload is exactly one valid JSON object.
    """
    stack: list[_Container] = []
    expected_tokens, fields = {"{"}, None
    for token in _TOKEN_PATTERN.finditer(payload):
        text = token[token.lastgroup]
        kind = text if token.lastgroup == "mark" else token.lastgroup
        if kind not in expected_tokens:
            return None
        if kind == "":
            break
        if kind in "{[":
            stack.append(_Container("}" if kind == "{" else "]"))
            expected_tokens = (
                {"string", "}"} if kind == "{" else _VALUE_START_TOKENS | {"]"}
            )
        elif kind in ":,":
            expected_tokens = (
                {"string"}
                if kind == "," and stack[-1].end == "}"
                else _VALUE_START_TOKENS
            )
        elif kind == "string" and "scalar" not in expected_tokens:
            stack[-1].key, expected_tokens = json.loads(text), {":"}
        elif kind == "}" and len(stack) == 1:
            fields = {
                name: value
                for name, value in stack[0].members.items()
                if name in field_names
            }
            expected_tokens = {""}
        else:
            container = stack.pop() if kind in "}]" else None
            if stack[0].key in field_names:
                text = (
                    container.text()
                    if container
                    else (
                        _quote_json_string(json.loads(text))
                        if kind == "string"
                        else text
                    )
                )
            parent = stack[-1]
            parent.members[parent.key if parent.end == "}" else len(parent.members)] = (
                text
            )
            expected_tokens = {",", parent.end}
    return fields


def parse_exact_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Apply `read_fields` as an Arrow UDF and return a struct of the named fields.

    Each non-null field has a `json` and a `text` representation; strings are unquoted in `text`.
    Null payloads add almost no overhead, so pass null for rows that do not need the fallback parser.
    """
    field_type = pa.struct({"json": pa.string(), "text": pa.string()})

    def parse_payload(payload_bytes: bytes) -> dict[str, tuple[str, str]] | None:
        if (
            fields := read_fields(payload_bytes.decode(errors="replace"), field_names)
        ) is None:
            return None
        return {
            name: (raw, json.loads(raw) if raw[0] == '"' else raw)
            for name, raw in fields.items()
            if raw != "null"
        }

    def parse_batch(payloads: pa.Array) -> pa.Array:
        distinct_payloads = payloads.drop_null().unique()
        fields = list(map(parse_payload, distinct_payloads.cast("binary").to_pylist()))
        return pa.array(fields, pa.struct(dict.fromkeys(field_names, field_type))).take(
            pc.index_in(payloads, distinct_payloads)
        )

    return F.arrow_udf(
        parse_batch,
        ", ".join(f"{name} struct<json: string, text: string>" for name in field_names),
    )(payload)
