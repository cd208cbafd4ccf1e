"""Feature store and health tests on a six-record feature log with hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.logs import at, create_df
from tidemark.functions.display import format_lag
from tidemark.operators import audit, health, store
from tidemark.sources.tables import FEATURE_RECORDS

FEATURE_LOG = [
    (seq, at(arrived_at), entity_id, feature_name, at(computed_at), value, None)
    for seq, arrived_at, entity_id, feature_name, value, computed_at in [
        (1, "12:01:00", "u1", "click_rate", 0.25, "12:00"),
        (2, "12:02:00", "c1", "engagement_rate", 2.0, "12:00"),
        (3, "12:03:00", "c1", "engagement_rate", 2.0, "12:00"),  # Duplicate delivery.
        (
            4,
            "12:03:01",
            "u1",
            "click_rate",
            0.4,
            "11:00",
        ),  # Out-of-order record for an older window.
        (5, "12:04:00", "u1", "avg_dwell_time", 2400.0, "11:00"),
        (6, "12:04:30", "", "click_rate", 1.0, "12:00"),
    ]
]


@pytest.fixture
def records(spark):
    return create_df(spark, FEATURE_LOG, FEATURE_RECORDS.schema)


def test_lookup_strips_whitespace_and_is_case_sensitive(records):
    features_df = store.get_entity_features(records, "\N{NO-BREAK SPACE}u1 ").select(
        "feature_name", "value_double"
    )
    assert collect_rows(features_df) == [
        ("avg_dwell_time", 2400.0),
        ("click_rate", 0.4),
    ]
    assert (
        store.get_entity_features(records, "U1").isEmpty()
        and store.get_entity_features(records, " ").isEmpty()
    )


def test_store_serves_stale_record_unless_merged_by_window(records):
    assert collect_rows(audit.find_stale_records(records)) == [
        (4, "u1", "click_rate", at("11:00"), at("12:00"), True)
    ]
    assert (
        store.latest_window_records(records)
        .filter("feature_name = 'click_rate'")
        .first()
        .value_double
        == 0.25
    )


def test_freshness_label_switches_to_minutes_at_120_seconds(records):
    labels_df = health.compute_freshness(records, now=F.lit(at("12:05"))).select(
        "feature_name", "age_label"
    )
    expected_ages = [
        ("click_rate", "119s"),
        ("engagement_rate", "2m"),
        ("avg_dwell_time", "60s"),
    ]
    assert_same_rows(
        labels_df, [*expected_ages, ("category_affinity_score", "Awaiting")]
    )


def test_lag_labels(spark):
    lags_df = create_df(spark, [(30.54,), (None,)], "lag double")
    assert_same_rows(lags_df.select(format_lag(F.col("lag"))), [("30.5s",), ("N/A",)])
