"""Generate small logs that cover production edge cases. All IDs and payloads are synthetic.

A third of the rows share one hot key, timestamps fall on and around every boundary, and all nullable fields have nulls.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random
from typing import Any

START_TIME = datetime(2025, 3, 8, 21, tzinfo=UTC)
# The first event comes from a device whose clock was reset to just before the Unix epoch.
RESET_CLOCK_TIME = datetime(1969, 12, 31, 22, 58, tzinfo=UTC)

USERS = [
    "ann",
    "Ann",
    "ann ",
    "a:b",
    "zoë",
    "",
    "both",
    *(f"u{n}" for n in range(5)),
    None,
]
ITEMS = ["clip", "Clip", "", "both", "unlisted", *(f"c{n}" for n in range(20)), None]
CATEGORIES = [
    "News",
    "news",
    'Say "hi"',
    "折り紙",
    "😀",
    "Ａ",
    "back\\slash",
    "",
    "Unknown",
    None,
]
EVENT_TYPES = [
    "view",
    "view",
    "VIEW",
    "click",
    "Click",
    "like",
    "like",
    "share",
    "click ",
    "scroll",
    "",
    None,
]
FEATURES = [
    "click_rate",
    "avg_dwell_time",
    "engagement_rate",
    "category_affinity_score",
    "Click_Rate",
    "",
    None,
]
NUMBERS = [0.0, 0.25, 0.25, 0.5, 1.0, 7.5, -1.0, float("nan"), float("inf"), None]
JSON_VALUES = [
    '{"b":2,"a":1}',
    '{"a":1,"b":2}',
    '{"a":0,"c":3,"d":1.5,"e":"4"}',
    "{}",
    '"text"',
    "[1]",
    '{"a":',
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    "plain words",
    "{'user_id': 'ann'}",
    '{"user_id": "an',
    '{"user_id": "ann"} extra',
]

# Arrival time minus event time, in seconds. Negative values produce future-dated events.
LAG_SECONDS = [
    0,
    0,
    0,
    0,
    1,
    29.999,
    30,
    30.001,
    30.002,
    0.0005,
    60,
    90,
    329,
    330,
    900,
    4000,
    90_000,
    -0.002,
    -30,
    -150,
]


def _skewed_choice(rng: Random, values: list, hot_value: Any) -> Any:
    return hot_value if rng.random() < 1 / 3 else rng.choice(values)


def _generate_arrivals(rng: Random, count: int) -> list[tuple[int, datetime]]:
    """Generate (sequence number, arrival time) pairs.

    Sequence numbers increase with gaps. Arrival times can repeat or go backwards, and twice jump by about 20 hours.
    """
    seq, arrived_at, arrivals = -50, START_TIME, []
    for index in range(1, count + 1):
        seq += rng.choice([1, 1, 2, 1000])
        arrived_at += timedelta(seconds=rng.choice([0, 1, 2, -3, 30, 30, 60]))
        if index in (count // 3, 2 * count // 3):
            arrived_at = arrived_at.replace(minute=0, second=0) + timedelta(hours=20)
        arrivals.append((seq, arrived_at))
    return arrivals


def _make_message(
    rng: Random,
    arrival: tuple,
    key: str | None,
    fields: dict[str, Any],
    edge_cases: dict,
) -> tuple:
    if rng.random() < 0.08:
        return *arrival, key, rng.choice(MALFORMED_PAYLOADS)
    if rng.random() < 0.15:
        field_name = rng.choice(list(edge_cases))
        fields = {**fields, field_name: rng.choice(edge_cases[field_name])}
    return (
        *arrival,
        key,
        json.dumps(fields, default=datetime.isoformat, ensure_ascii=rng.random() < 0.5),
    )


def generate_edge_case_logs(
    seed: int = 7, num_events: int = 900
) -> dict[str, list[tuple]]:
    """Return the rows of each log in arrival order, keyed by log name."""
    rng = Random(seed)
    logs: dict[str, list[tuple]] = {}

    def add_row(log_name: str, row: tuple) -> None:
        logs.setdefault(log_name, []).append(row)

    event = {}
    for seq, arrived_at in _generate_arrivals(rng, num_events):
        if not event or rng.random() > 0.05:
            event = {
                "user_id": _skewed_choice(rng, USERS, "kiosk"),
                "content_id": _skewed_choice(rng, ITEMS, "hit"),
                "event_type": rng.choice(EVENT_TYPES),
                "dwell_time_ms": rng.choice([500, 1200, 9000, 0, -5, 2**31 - 1, None]),
                "timestamp": (
                    arrived_at - timedelta(seconds=rng.choice(LAG_SECONDS))
                    if rng.random() > 0.02
                    else None
                ),
            }
        if not logs:
            event = {
                **event,
                "user_id": "ann",
                "content_id": "hit",
                "timestamp": RESET_CLOCK_TIME,
            }
        edge_cases = {
            "user_id": [7, True, {"a": 1}],
            "dwell_time_ms": ["12", -3.9, "brief", 2**31],
            "timestamp": ["soon"],
        }
        add_row("user_events", (seq, arrived_at, *event.values()))
        add_row(
            "event_messages",
            _make_message(rng, (seq, arrived_at), event["user_id"], event, edge_cases),
        )

        if rng.random() < 0.15:
            item = _skewed_choice(
                rng, [item for item in ITEMS if item != "unlisted"], "hit"
            )
            change = {
                "content_id": item,
                "category": _skewed_choice(rng, CATEGORIES, "News"),
                "creator_id": rng.choice(["studio", "solo", None]),
                "publish_timestamp": rng.choice(["2025-01-01T00:00:00Z", "junk", None]),
            }
            add_row("content_metadata", (seq, arrived_at, *change.values()))
            add_row(
                "metadata_messages",
                _make_message(
                    rng, (seq, arrived_at), item, change, {"category": [13, ["News"]]}
                ),
            )

    late_count, watermark_ms = 0, 1
    for seq, arrived_at in _generate_arrivals(rng, num_events // 2):
        entity_id = _skewed_choice(rng, USERS, "kiosk")
        name = rng.choice(FEATURES)
        value_double = rng.choice(NUMBERS)
        value_json = rng.choice(JSON_VALUES)
        hour = arrived_at.replace(minute=0, second=0)
        computed_at = rng.choice(
            [*(hour + timedelta(minutes=n) for n in (0, 0, -60, -120, -5, 1, 60)), None]
        )
        add_row(
            "feature_records",
            (seq, arrived_at, entity_id, name, computed_at, value_double, value_json),
        )
        value = rng.choice(
            [0.25, 3, {"b": 2, "😀": 1, "Ａ": 4}, {}, "pending", "0.5", True, None]
        )
        record = {
            "entity_id": entity_id,
            "feature_name": name,
            "feature_value": value,
            "computed_at": computed_at,
        }
        edge_cases = {"entity_id": [7, "7"], "computed_at": ["unset", 5]}
        add_row(
            "feature_messages",
            _make_message(
                rng,
                (seq, arrived_at),
                entity_id and f"{entity_id}:{name}",
                record,
                edge_cases,
            ),
        )

        wall_clock_ms = int(arrived_at.timestamp() * 1000)
        late_count = 0 if rng.random() < 0.03 else late_count + rng.choice([0, 1, 5])
        watermark_ms = (
            watermark_ms
            if rng.random() < 0.5
            else wall_clock_ms - rng.choice([30_001, -500])
        )
        metrics = {
            "late_events_dropped": late_count,
            "current_watermark": watermark_ms,
            "wall_clock_time": wall_clock_ms,
        }
        edge_cases = dict.fromkeys(
            metrics, [None, 0, "soon", "5", 1.5, -(2**63), 2**63]
        )
        add_row(
            "metric_messages",
            _make_message(rng, (seq, arrived_at), None, metrics, edge_cases),
        )

        if rng.random() < 0.3:
            raw_entity_id = _skewed_choice(
                rng,
                [
                    *USERS,
                    "ANN",
                    " ann\t",
                    "\N{NO-BREAK SPACE}u1\N{IDEOGRAPHIC SPACE}",
                    " ",
                ],
                "kiosk",
            )
            for _ in range(rng.choice([1, 1, 1, 2])):
                add_row("lookup_requests", (seq, arrived_at, raw_entity_id))
    logs["event_deliveries"] = _simulate_deliveries(
        rng, logs["event_messages"], partitions=3
    )
    logs["metadata_deliveries"] = _simulate_deliveries(
        rng, logs["metadata_messages"], partitions=1
    )
    return logs


def _simulate_deliveries(
    rng: Random, messages: list[tuple], partitions: int
) -> list[tuple]:
    """Convert messages to deliveries whose offsets overlap across partitions, repeat, and arrive out of order."""
    rows, latest_offsets = [], [0] * partitions
    for seq, arrived_at, key, payload in messages:
        partition = rng.randrange(partitions)
        latest_offsets[partition] += 2
        offset = 2**33 + latest_offsets[partition] - rng.choice([0] * 12 + [2, 5, 41])
        sent_at = arrived_at - timedelta(
            seconds=rng.choice([0, 0, 0, 0.0005, 59, 60, 4000, -90])
        )
        rows.append((seq, arrived_at, partition, offset, sent_at, key, payload))
    return rows
