"""Strict JSON parsing and canonical JSON serialization with Spark's built-in functions.

Text fields are parsed as strings. This is fast, but also coerces values such as 7 and {"id": 7} to strings; `is_nested`
and `string_or_null` check the original type. Fields whose JSON type matters are parsed as variants, which preserve it.

Payloads that exceed Spark's parser limits appear malformed here. `exact_json` is the fallback for ambiguous payloads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_DECIMAL_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
# Matches strings that Spark can produce when coercing a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = r'\A([{\["]|(true|false|[-+.\dE]+)\z)'
# Matches strings that Spark can produce when reformatting a numeric literal.
_MAYBE_REFORMATTED_PATTERN = r'\A(0|-?\d+\.\d+(E-?\d+)?|"-?Infinity")\z'


def _parse_object(text: Column, object_type: str) -> Column:
    """Parse text that is exactly one JSON object; return null otherwise.

    Spark stops after the first value and ignores trailing content. To detect it, the text is wrapped in an array whose
    second element is a sentinel holding the text's hash. The sentinel only matches if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"body":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        envelope, f"body array<{object_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def unwrap(parsed_envelope: Column) -> Column:
        sentinel_matches = (
            F.get(parsed_envelope["body"], 1)["_seal"].cast("string") == sentinel
        )
        return F.when(
            parsed_envelope["corrupt"].isNull() & sentinel_matches,
            F.get(parsed_envelope["body"], 0),
        )

    # Bind the envelope to a lambda variable so it is parsed once, regardless of how many fields are accessed.
    return F.get(F.transform(F.array(parsed), unwrap), 0)


def parse_fields(text: Column, schema: str) -> Column:
    """Parse the string or variant fields in `schema` into a struct; null unless the text is one strict JSON object."""
    return _parse_object(text, f"struct<{schema}, _seal string>")


def parse_entries(text: Column) -> Column:
    """Parse a strict JSON object into a map of variants; return null for any other input."""
    return _parse_object(text, "map<string,variant>")


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value of any type."""
    wrapped_json = F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.array_size(
        F.map_keys(_parse_object(wrapped_json, "map<string,string>"))
    ).eqNullSafe(1)


def _scalar_type(value: Column, target_type: str) -> Column:
    """Return a variant's type if it can be cast to `target_type`. `schema_of_variant` fails on some valid objects."""
    return F.when(value.try_cast(target_type).isNotNull(), F.schema_of_variant(value))


def _is_string_field(payload: Column, field_name: str) -> Column:
    """Return whether a field is a JSON string. Reparses the payload, so use only when the type is ambiguous."""
    return F.substring(
        F.to_json(F.from_json(payload, f"`{field_name}` variant")[field_name]), 1, 1
    ).eqNullSafe('"')


def is_nested(payload: Column, field_name: str, text: Column) -> Column:
    """Return whether the field, already parsed as `text`, is a JSON object or array."""
    return F.when(
        text.startswith("{") | text.startswith("["),
        ~_is_string_field(payload, field_name),
    ).otherwise(False)


def string_or_null(payload: Column, field_name: str, text: Column) -> Column:
    """Return the field's parsed `text` if the field is a JSON string, otherwise null."""
    return F.when(~text.rlike(_MAYBE_NON_STRING_PATTERN), text).when(
        text.isNotNull() & _is_string_field(payload, field_name), text
    )


def looks_like_object(text: Column) -> Column:
    return text.rlike(r"(?s)\A\s*\{.*\}\s*\z")


def may_be_reformatted(text: Column) -> Column:
    return text.rlike(_MAYBE_REFORMATTED_PATTERN)


def may_be_long_integer(value: Column) -> Column:
    """Return whether a variant is too large for its type to show if the original literal was an integer."""
    return F.abs(value.try_cast("double")) >= float(2**63)


def try_parse_int32(text: Column) -> Column:
    """Parse a decimal number, truncating toward zero; return null for non-numeric text or 32-bit overflow."""
    return F.when(
        text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double").try_cast("int")
    )


def integer_or_null(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return F.when(_scalar_type(value, "bigint") == "BIGINT", value.try_cast("bigint"))


def number_or_null(value: Column) -> Column:
    return F.when(
        _scalar_type(value, "double").rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def canonical_json(value: Column) -> Column:
    """Serialize a variant as compact JSON with sorted keys; return null for JSON null."""

    def compare_keys(left: Column, right: Column) -> Column:
        return (
            F.when(left["key"] < right["key"], -1)
            .when(left["key"] > right["key"], 1)
            .otherwise(0)
        )

    # Variants store keys in UTF-16 order, so re-sort by code point to match `aggregate_counts_to_json`.
    entries = F.array_sort(
        F.map_entries(value.try_cast("map<string,variant>")), compare_keys
    )
    members = F.transform(
        entries,
        lambda entry: F.concat(
            quote_json_string(entry["key"]), F.lit(":"), F.to_json(entry["value"])
        ),
    )
    object_json = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return F.when(~F.is_variant_null(value), F.coalesce(object_json, F.to_json(value)))


def quote_json_string(text: Column) -> Column:
    """Serialize text as a JSON string, or as the literal `null` if the input is null."""
    return F.coalesce(F.to_json(text.cast("variant")), F.lit("null"))


def build_json_object(members: Mapping[str, Column]) -> Column:
    """Build a JSON object from already serialized values, preserving their order."""
    serialized_members = (
        F.concat(F.lit(f'"{name}":'), text) for name, text in members.items()
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *serialized_members), F.lit("}"))


def aggregate_counts_to_json(key_col: str, count_col: str) -> Column:
    """Aggregate rows with distinct keys into one compact, key-sorted JSON object of their counts."""
    return F.to_json(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(key_col, count_col))))
    )
