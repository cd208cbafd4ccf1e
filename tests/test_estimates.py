"""Test that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support.compare import collect_rows, collect_sql_rows
from tidemark.operators.sketches import content_audience, hot_keys
from tidemark.plans import health
from tidemark.plans.inputs_sql import RECORDS, STORED_INPUTS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_sql_groups(sql, data_dir):
    groups = defaultdict(list)
    for key, value in sorted(collect_sql_rows(sql, data_dir)):
        groups[key].append(value)
    return groups


def assert_quantile(estimate, values, quantile):
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert (
        lower_rank < upper_rank
        and lower_rank / len(values) - 0.005
        <= quantile
        <= upper_rank / len(values) + 0.005
    )


def test_active_entities(spark, data_dir):
    ids_by_hour = collect_sql_groups(
        f"WITH {RECORDS} SELECT date_trunc('hour', arrived_at), entity_id FROM records",
        data_dir,
    )
    estimates = collect_rows(health.approx_active_entities(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == [
        (hour, len(ids)) for hour, ids in ids_by_hour.items()
    ]
    for hour, _, active_24h, active_all_time in estimates:
        for estimate, lookback in (
            (active_24h, timedelta(hours=24)),
            (active_all_time, timedelta.max),
        ):
            exact = len(
                {
                    entity_id
                    for arrival_hour, ids in ids_by_hour.items()
                    if timedelta() <= hour - arrival_hour < lookback
                    for entity_id in ids
                }
            )
            assert estimate == pytest.approx(exact, rel=0.03)


def test_content_audience(spark, data_dir):
    query = f"""{STORED_INPUTS} SELECT content_id, window_end, count(*), count(DISTINCT user_id)
        FROM assigned WHERE window_kind = 'content' GROUP BY ALL"""
    estimates = sorted(collect_rows(health.approx_content_audience(spark, data_dir)))
    exact = sorted(collect_sql_rows(query, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_arrival_delays(spark, data_dir):
    delay_expr = "epoch_us(arrived_at) // 1000 - epoch_us(event_time) // 1000"
    delays_by_hour = collect_sql_groups(
        f"{STORED_INPUTS} SELECT date_trunc('hour', arrived_at), {delay_expr} FROM valid_events",
        data_dir,
    )
    estimates = collect_rows(health.approx_lateness_quantiles(spark, data_dir))
    exact = [
        (hour, len(delays), sum(ms > 30_000 for ms in delays), delays[-1])
        for hour, delays in delays_by_hour.items()
    ]
    assert sorted(row[:4] for row in estimates) == exact
    for row in estimates:
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.95, 0.99), strict=True):
            assert_quantile(estimate, delays_by_hour[row[0]], quantile)


def test_feature_value_percentiles(spark, data_dir):
    query = f"WITH {RECORDS} SELECT feature_name, value_double FROM store WHERE isfinite(value_double)"
    values_by_feature = collect_sql_groups(query, data_dir)
    estimates = sorted(collect_rows(health.approx_feature_quantiles(spark, data_dir)))
    expected = [
        (name, pct, len(values))
        for name, values in values_by_feature.items()
        for pct in range(1, 100)
    ]
    assert [row[:3] for row in estimates] == expected
    for name, pct, _, estimate in estimates:
        assert_quantile(estimate, values_by_feature[name], pct / 100)


def assert_hot_keys(hot_key_rows, pairs):
    counts = Counter(
        key
        for user, item in pairs
        for key in (("user", user), ("content", item))
        if key[1] is not None
    )
    estimates = {
        (kind, entity_id): estimate for kind, entity_id, estimate, _ in hot_key_rows
    }
    assert {total for *_, total in hot_key_rows} == {len(pairs)}
    assert all(
        key in estimates for key, count in counts.items() if count >= 0.01 * len(pairs)
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(pairs) and abs(
            estimate - counts[key]
        ) <= 0.0025 * len(pairs)


def test_hot_keys(spark, data_dir):
    pairs = collect_sql_rows(
        f"{STORED_INPUTS} SELECT user_id, content_id FROM valid_events", data_dir
    )
    assert_hot_keys(collect_rows(health.approx_hot_keys(spark, data_dir)), pairs)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'warm' ELSE string(id) END AS user_id"
    events_df = spark.range(200_000).selectExpr(
        user_id_expr,
        "'c' AS content_id",
        "'view' AS event_type",
        "0 AS dwell_time_ms",
        "timestamp_seconds(0) AS event_time",
    )
    pairs = collect_rows(events_df.select("user_id", "content_id"))
    assert_hot_keys(collect_rows(hot_keys(events_df)), pairs)
    assert content_audience(events_df).first().users == pytest.approx(
        len(set(pairs)), rel=0.03
    )
