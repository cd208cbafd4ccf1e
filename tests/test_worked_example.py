"""A fifteen-row example with hand-computed expected results for batch and incremental streaming runs."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_same_rows
from tests.support.logs import at, write_logs
from tidemark.plans import catalogue, features
from tidemark.sources.tables import USER_EVENTS

METADATA = [
    (seq, at("09:00"), content_id, category, None, None)
    for seq, content_id, category in [
        (1, "c1", "Technology"),
        (2, "c2", "SciFi"),
        (8, "c2", "News"),
        (10, "c3", "Sports"),
    ]
]
EVENTS = [
    (seq, at("12:00"), *fields, at(event_time))
    for seq, *fields, event_time in [
        (3, "u1", "c1", "view", 1000, "10:00:00"),
        (4, "u1", "c1", "CLICK", 2000, "10:01:00"),
        (5, "u1", "c2", "like", None, "10:04:59"),
        (6, "u2", "c1", "share", 4000, "10:05:00"),
        (7, "u2", "c3", "view", 500, "10:06:00"),  # Arrives before its metadata.
        (9, "u1", "c2", "view", 3000, "10:59:50"),
        (
            11,
            "u2",
            "c3",
            "click",
            1500,
            "11:00:29",
        ),  # One second too early to close the hourly window.
        (
            12,
            "u1",
            "c1",
            "click",
            6000,
            "10:58:00",
        ),  # Late, but its windows are still open.
        (
            13,
            "u2",
            "c1",
            "view",
            2500,
            "11:00:30",
        ),  # Closes the windows that end at 11:00.
        (
            14,
            "u1",
            "c1",
            "like",
            9000,
            "10:59:00",
        ),  # Dropped only from the windows that end at 11:00.
        (
            15,
            "u2",
            "c1",
            "like",
            800,
            "11:00:00",
        ),  # Exactly 30 seconds behind the max event time, so not late.
    ]
]

ENGAGEMENT = {
    "c1": {
        "10:05": 0,
        "10:10": 1,
        "10:15": 1,
        "10:20": 0,
        "11:00": 0,
        "11:05": 2,
        "11:10": 2,
        "11:15": 1,
    },
    "c2": dict.fromkeys(["10:05", "10:10", "10:15", "11:00", "11:05", "11:10"], 0),
    "c3": dict.fromkeys(["10:10", "10:15", "10:20", "11:05", "11:10", "11:15"], 0),
}


def user_records(user_id, window_end, click_rate, avg_dwell_time, affinity):
    return [
        (user_id, "click_rate", at(window_end), click_rate, None),
        (user_id, "avg_dwell_time", at(window_end), avg_dwell_time, None),
        (user_id, "category_affinity_score", at(window_end), None, affinity),
    ]


def engagement_records(until):
    return [
        (content_id, "engagement_rate", at(window_end), float(rate), None)
        for content_id, rates_by_window_end in ENGAGEMENT.items()
        for window_end, rate in rates_by_window_end.items()
        if window_end <= until
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_logs(
        tmp_path_factory.mktemp("example"),
        user_events=EVENTS,
        content_metadata=METADATA,
    )


def test_backfill_counts_every_event(spark, data_dir):
    expected = [
        *user_records(
            "u1", "11:00", 2 / 6, 3500.0, '{"News":1,"SciFi":1,"Technology":4}'
        ),
        *user_records("u2", "11:00", 0.0, 2250.0, '{"Technology":1,"Unknown":1}'),
        *user_records("u2", "12:00", 1 / 3, 1600.0, '{"Sports":1,"Technology":2}'),
        *engagement_records(until="23:59"),
    ]
    assert_same_rows(features.feature_backfill_job(spark, data_dir), expected)


def test_current_catalogue_restates_historical_affinity(spark, data_dir):
    expected = [
        ("u1", "News", 1, 2),
        ("u1", "SciFi", 1, 0),
        ("u2", "Sports", 0, 1),
        ("u2", "Unknown", 1, 0),
    ]
    assert_same_rows(
        catalogue.affinity_restatement(spark, data_dir).drop("window_end"), expected
    )
