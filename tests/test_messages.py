"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.awkward import generate_edge_case_logs
from tests.support.compare import collect_rows
from tests.support.logs import make_messages, at, create_df
from tidemark.functions.exact_json import read_fields
from tidemark.operators import ingest
from tidemark.plans.messages import publish_feature_messages
from tidemark.sources.tables import MESSAGE_SCHEMA


def event(**fields: str) -> str:
    """Build an event payload from valid defaults, adding or overriding fields with raw JSON text."""
    fields = {"user_id": '"u"', "timestamp": '"2024-01-01T10:00:00Z"', **fields}
    return "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"


def decoded(spark, decoder, payloads, *columns):
    rows = sorted(
        collect_rows(
            decoder(create_df(spark, make_messages(payloads), MESSAGE_SCHEMA)).select(
                "arrival_seq", *columns
            )
        )
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_payload_must_be_a_single_strict_json_object(spark):
    valid = event()
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{valid}]",
            valid[:-1],
            valid.replace('"', "'"),
        ),
        *(
            valid + suffix
            for suffix in (
                " x",
                "}",
                "]",
                "]}",
                ",",
                valid,
                f",{valid}",
                ',{"_seal":"1"}]}',
            )
        ),
        *(
            event(extra=text)
            for text in ("NaN", "01", "tru", "1,", '"a\tb"', r'"\q"', "1 /* note */")
        ),
        *(event(event_type=text) for text in ("[tru]", "[1 2]", r'"\q')),
    ]
    assert decoded(spark, ingest.inspect_events, payloads, "outcome") == [
        "malformed"
    ] * len(payloads)


@pytest.mark.parametrize(
    "inspect", [ingest.inspect_events, ingest.inspect_features, ingest.inspect_metrics]
)
def test_fuzzed_payload_classification_matches_strict_parser(spark, inspect):
    rng, lone_surrogate = Random(5), chr(0xD800)
    edge_value = {"A": [1, None], lone_surrogate: -2.5e-9, f"{lone_surrogate}b": "text"}
    original = json.dumps(
        {
            "user_id": "u",
            "content_id": edge_value,
            "feature_value": edge_value,
            "wall_clock_time": edge_value,
        }
    )
    positions = (rng.randrange(len(original)) for _ in range(2000))
    payloads = [
        original[:pos]
        + rng.choice('{}[]",:.0e \t\\')
        + original[pos + rng.randrange(3) :]
        for pos in positions
    ]

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rows = inspect(create_df(spark, make_messages(payloads), MESSAGE_SCHEMA)).collect()
    assert {row.payload: row.outcome != "malformed" for row in rows} == {
        text: is_json_object(text) for text in payloads
    }


def test_event_validation_outcomes(spark):
    cases = {
        f"\n {event()}\t": "accepted",
        event(
            extra='{"deep": [1, {"user_id": null}]}', _seal="3", corrupt='"x"'
        ): "accepted",
        event(user_id='""'): "accepted",
        event(user_id='"{not nested}"', content_id='"[1]"'): "accepted",
        event(timestamp='"soon"'): "accepted",
        "{}": "missing_field",
        event(user_id="null"): "missing_field",
        event().replace("user_id", "User_Id"): "missing_field",
        event(timestamp="null", content_id="[]"): "missing_field",
        event(user_id='{"a": 1}'): "bad_field",
        event(content_id="[]"): "bad_field",
        event(timestamp="{}"): "bad_field",
    }
    assert decoded(spark, ingest.inspect_events, cases, "outcome") == list(
        cases.values()
    )


def test_scalars_decode_to_untrimmed_strings(spark):
    cases = {
        "7": "7",
        "-1.5": "-1.5",
        "true": "true",
        '" Ann "': " Ann ",
        '"null"': "null",
    }
    payloads = [event(user_id=text) for text in cases]
    assert decoded(spark, ingest.inspect_events, payloads, "user_id") == list(
        cases.values()
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = ["12345678.5", "1e3", "1.50", "1.5", "1e999", "-0", "0", "9" * 1001]
    assert (
        decoded(
            spark,
            ingest.inspect_events,
            [event(user_id=text) for text in literals],
            "user_id",
        )
        == literals
    )
    payloads = [f'{{"content_id": {text}, "category": "1.50"}}' for text in literals]
    assert decoded(
        spark, ingest.inspect_metadata, payloads, "content_id", "category"
    ) == [(n, "1.50") for n in literals]


def test_parser_limits_do_not_reject_valid_messages(spark):
    extras = [{"extra": "[" * depth + "]" * depth} for depth in (998, 50_000)]
    extras += [{"extra": "1" * 5001}, {"k" * 50_001: "1"}]
    payloads = [
        event(**extra, dwell_time_ms="7.9", wall_clock_time="5") for extra in extras
    ]
    assert (
        decoded(spark, ingest.decode_events, payloads, "user_id", "dwell_time_ms")
        == [("u", 7)] * 4
    )
    assert decoded(spark, ingest.decode_metrics, payloads, "wall_clock_time") == [5] * 4
    invalid = [
        event(**extras[0], content_id="[]"),
        event(**extras[0], user_id="null"),
        event(**extras[0], more="01"),
    ]
    assert decoded(spark, ingest.inspect_events, invalid, "outcome") == [
        "bad_field",
        "missing_field",
        "malformed",
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *'{}[],: "\\',
                '"a"',
                '"a":',
                '"b":',
                "1",
                "-",
                ".5",
                "e3",
                "true",
                "null",
                "{}",
            ]
        )
    )
)
def test_read_fields_matches_strict_parser(tokens):
    payload = '{"a":' + "".join(tokens) + "}"
    try:
        expected = {"a": json.loads(payload)["a"]}
    except ValueError:
        expected = None
    fields = read_fields(payload, ["a"])
    assert (fields and {"a": json.loads(fields["a"])}) == expected


def test_dwell_time_is_truncated_toward_zero_or_rejected(spark):
    valid = {
        "null": None,
        '"12"': 12,
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        "2147483647.9": 2**31 - 1,
    }
    invalid = [
        "2147483648",
        "-2147483649",
        "1e999",
        '"abc"',
        '""',
        '"NaN"',
        '"12d"',
        "true",
        "[1]",
        "{}",
    ]
    payloads = [event(dwell_time_ms=text) for text in (*valid, *invalid)]
    expected = [("accepted", value) for value in valid.values()] + [
        ("bad_field", None)
    ] * len(invalid)
    assert (
        decoded(spark, ingest.inspect_events, payloads, "outcome", "dwell_time_ms")
        == expected
    )


def test_invalid_timestamps_fall_back_to_arrival_time(spark):
    valid = {
        "2024-01-01T10:00:00+05:30": at("04:30"),
        "2023-12-31T23:00:00.5-03:30": at("02:30:00.500"),
        "2024-01-01T10:00:00.999999999Z": at("10:00:00.999"),
    }
    invalid = [
        *(
            "",
            "2024",
            "2024-01-01",
            "2024-01-01 10:00:00Z",
            "2024-01-01T10:00:00",
            "2024-01-01T10:00Z",
        ),
        *(
            "2023-02-29T10:00:00Z",
            "2024-01-01T24:00:00Z",
            "2024-01-01T10:00:60Z",
            "2024-01-01T10:00:00+25:00",
        ),
        *(
            "2024-01-01T10:00:00.1234567890Z",
            "2024-01-01T10:00:00Z\n",
            " 2024-01-01T10:00:00Z",
        ),
    ]
    payloads = [event(timestamp=json.dumps(text)) for text in (*valid, *invalid)]
    expected = [(event_time, False) for event_time in valid.values()] + [
        (at("12:00:00.123"), True)
    ] * len(invalid)
    assert (
        decoded(
            spark, ingest.inspect_events, payloads, "event_time", "time_is_fallback"
        )
        == expected
    )


def test_feature_ids_must_be_non_empty_strings(spark):
    cases = {
        '"7"': True,
        '"true"': True,
        '"{a}"': True,
        '" "': True,
        "7": False,
        "true": False,
        "{}": False,
        '""': False,
    }
    payloads = [f'{{"entity_id": {text}, "feature_name": "f"}}' for text in cases]
    outcomes = decoded(spark, ingest.inspect_features, payloads, "outcome")
    assert [outcome == "accepted" for outcome in outcomes] == list(cases.values())


def test_feature_values_keep_their_type(spark):
    cases = {
        "0.14285714285714285": (1 / 7, None, "0.1429"),
        "2.0": (2.0, None, "2.0000"),
        "3": (3.0, None, "3"),
        "12345678901234567890": (12345678901234567890.0, None, "12345678901234567890"),
        "1e19": (1e19, None, "10000000000000000000.0000"),
        '{"a": 1, "a": 2}': (None, '{"a":2}', '{"a":2}'),
        "[" * 2000 + "]" * 2000: (None, *["[" * 2000 + "]" * 2000] * 2),
        '"0.5"': (None, '"0.5"', "0.5"),
        "true": (None, "true", "true"),
        "null": (None, None, "None"),
        '{"é": 1, "a": {"y": 2, "x": null}}': (
            None,
            '{"a":{"x":null,"y":2},"é":1}',
            '{"a":{"x":null,"y":2},"é":1}',
        ),
    }
    payloads = [
        f'{{"entity_id": "e", "feature_name": "f", "feature_value": {text}}}'
        for text in cases
    ]
    values = decoded(
        spark, ingest.inspect_features, payloads, "value_double", "value_json", "shown"
    )
    assert values == list(cases.values())


def test_watermark_lag(spark):
    cases = {
        (1000, 31500): 30.5,
        (50000, 31500): 0.0,
        (0, 31500): None,
        (1000, "31500"): None,
        (2000.0, 31500): None,
        (-(2**63), 31500): None,
        (1 - 2**63, 2**63 - 1): (2**64 - 2) / 1000,
    }
    payloads = [
        json.dumps({"current_watermark": watermark, "wall_clock_time": wall_clock})
        for watermark, wall_clock in cases
    ]
    lags = decoded(
        spark,
        lambda df: ingest.with_lag(ingest.decode_metrics(df)),
        payloads,
        "lag_seconds",
    )
    assert lags == list(cases.values())


def test_published_features_round_trip(spark, awkward_dir):
    def parse_feature_value(value_double, value_json):
        if value_double is not None and math.isfinite(value_double):
            return value_double
        try:
            return json.loads(value_json or "null")
        except ValueError:
            return None

    expected = {}
    for (
        seq,
        _,
        entity_id,
        feature_name,
        computed_at,
        value_double,
        value_json,
    ) in generate_edge_case_logs()["feature_records"]:
        if entity_id and feature_name:
            timestamp = computed_at and computed_at.strftime("%Y-%m-%dT%H:%M:%SZ")
            fields = zip(
                ingest.FEATURE_FIELDS,
                (
                    entity_id,
                    feature_name,
                    parse_feature_value(value_double, value_json),
                    timestamp,
                ),
                strict=True,
            )
            expected[seq] = f"{entity_id}:{feature_name}", timestamp, list(fields)
    published = collect_rows(publish_feature_messages(spark, awkward_dir))
    assert len(published) == len(expected)
    assert {
        seq: (key, timestamp, list(json.loads(payload).items()))
        for seq, key, timestamp, payload in published
    } == expected
