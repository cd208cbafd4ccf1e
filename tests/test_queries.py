"""Tests that queries match their reference SQL, where defined, on typical, edge-case and empty data."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.settings import NO_BROADCAST, configured
from tidemark.definitions import DAY
from tidemark.plans.registry import named_queries
from tidemark.streaming.replay import STEP_CONFIG_KEY

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
EXACT_QUERY_NAMES = [name for name, statement in SQL_STATEMENTS.items() if statement]
# Expected schemas for queries that have no reference SQL to derive them from.
SCHEMAS = {
    "publish_feature_messages": "arrival_seq bigint, message_key string, computed_at_text string, payload string",
    "store_listing_job": (
        "entity_id string, feature_name string, list_position bigint, value_double double, value_json string,"
        " computed_at string, shown string"
    ),
    "approx_active_entities": "arrival_hour timestamp, updates bigint, entities_24h bigint, entities_ever bigint",
    "approx_content_audience": "content_id string, window_end timestamp, events bigint, users bigint",
    "approx_feature_quantiles": "feature_name string, pct int, entities bigint, estimate double",
    "approx_hot_keys": "key_kind string, entity_id string, estimated_events bigint, total_events bigint",
    "approx_lateness_quantiles": (
        "arrival_hour timestamp, events bigint, over_30s bigint, max_ms bigint, p50_ms bigint, p90_ms bigint,"
        " p95_ms bigint, p99_ms bigint"
    ),
    "live_broker_feature_job": "topic string, message_key string, payload string",
    "stream_content_engagement": (
        "content_id string, window_end timestamp, events bigint, views bigint, likes_shares bigint,"
        " engagement_rate double"
    ),
    "stream_metrics_job": (
        "arrival_seq bigint, late_events_dropped bigint, current_watermark bigint, wall_clock_time bigint"
    ),
    "click_model": "arrival_seq bigint, click_rate double, avg_dwell_time double, clicked boolean, probability double",
    "content_recommender": "user_id string, place int, content_id string, score double",
    "engagement_forecast": "content_id string, views bigint, actual_rate double, predicted_rate double",
    "user_affinity_segments": "user_id string, top_category string, segment int, distance double",
}
REPLAY_QUERY_NAMES = [
    "stream_feature_job",
    "stream_feature_job_out_of_order",
    "stream_start_from_latest",
    "live_broker_feature_job",
    "stream_metrics_job",
    "stream_serving_table_job",
    "stream_user_features",
    "stream_content_engagement",
    "stream_late_quarantine",
    "stream_allowed_lateness",
    "stream_enrich_events",
]


def check_queries_concurrently(request, spark, data_dir):
    """Check the queries of all selected tests that use the requesting fixture. Return row count futures by query name.

    Query planning dominates the runtime on data this small, so running queries concurrently saves minutes.
    """

    def check_query(name):
        result_df = QUERIES[name](spark, data_dir)
        if SQL_STATEMENTS[name]:
            return assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == SCHEMAS[name]
        return result_df.count()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in reversed(query_names)}


@pytest.fixture(scope="module")
def on_ordinary_data(request, spark, small_dir):
    return check_queries_concurrently(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_dir):
    with configured(spark, NO_BROADCAST):
        return check_queries_concurrently(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_data(request, spark, empty_dir):
    return check_queries_concurrently(request, spark, empty_dir)


@pytest.fixture(scope="module")
def in_several_steps(request, spark, awkward_dir):
    with configured(spark, {STEP_CONFIG_KEY: str(2 * DAY)}):
        return check_queries_concurrently(request, spark, awkward_dir)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_typical_data(on_ordinary_data, name):
    on_ordinary_data[name].result()


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_edge_case_data_without_broadcasts(on_awkward_data, name):
    assert on_awkward_data[name].result() > 0


@pytest.mark.parametrize("name", REPLAY_QUERY_NAMES)
def test_replays_unordered_log_files_in_multiple_steps(in_several_steps, name):
    assert in_several_steps[name].result() > 0
