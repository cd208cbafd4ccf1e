"""Tests for batch job idempotency, incremental runs and persisted output."""

from __future__ import annotations

import json
import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
)
from tidemark.functions.instants import is_on_utc_date
from tidemark.jobs import features, logs, store
from tidemark.operators.ingest import inspect_events
from tidemark.plans import (
    features_sql,
    inputs,
    inputs_sql,
    lateness_sql,
    store_sql,
    streams_sql,
)
from tidemark.sources.outputs import open_table
from tidemark.sources.tables import EVENT_MESSAGES, FEATURE_MESSAGES

FIRST_DAY = date(2025, 3, 8)


def read_rows_in_file_order(table_dir, *columns):
    files = sorted(table_dir.glob("data/*/*.parquet"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=list(columns)).to_pylist()
    ]


def test_recompute_logs_input_counts_and_overwrites_table(
    spark, awkward_dir, tmp_path, caplog
):
    messages_df = inputs.messages(spark, EVENT_MESSAGES, awkward_dir)
    features.recompute_user_features(messages_df.limit(50), str(tmp_path))
    with caplog.at_level(logging.INFO, "tidemark"):
        features_df = features.recompute_user_features(messages_df, str(tmp_path))
    assert_matches_sql(features_df, features_sql.BATCH_USER_FEATURES_JOB, awkward_dir)
    assert (
        f"read {features_df.agg(F.sum('events')).first()[0]} usable events from 900 messages"
        in caplog.text
    )


@pytest.mark.parametrize("day", [FIRST_DAY, date(2025, 3, 9), date(2025, 3, 10)])
def test_single_date_backfill_repairs_date_and_preserves_others(
    spark, small_dir, tmp_path, day
):
    events_df = inputs.events(spark, small_dir)
    changelog_df = inputs.changelog(spark, small_dir)
    is_morning = F.expr(
        f"event_time BETWEEN timestamp'{day} 00:00:00Z' AND timestamp'{day} 12:00:00Z'"
    )
    corrupted_df = events_df.withColumn(
        "user_id", F.when(is_morning, "nobody").otherwise(F.col("user_id"))
    )
    assert (
        not features.backfill(corrupted_df, changelog_df, str(tmp_path))
        .filter("entity_id = 'nobody'")
        .isEmpty()
    )
    backfilled_df = features.backfill(
        events_df, changelog_df, str(tmp_path), dates=(day, day)
    )
    assert_matches_sql(backfilled_df, features_sql.FEATURE_BACKFILL_JOB, small_dir)


def test_full_backfill_rejects_partial_history(spark, small_dir, tmp_path):
    events_df = inputs.events(spark, small_dir)
    changelog_df = inputs.changelog(spark, small_dir)
    for _ in range(2):
        features.backfill(events_df, changelog_df, str(tmp_path))
    with pytest.raises(ValueError, match="name the parts"):
        features.backfill(
            events_df.filter(is_on_utc_date(F.col("event_time"), FIRST_DAY)),
            changelog_df,
            str(tmp_path),
        )
    assert_matches_sql(
        open_table(spark, str(tmp_path)).read(),
        features_sql.FEATURE_BACKFILL_JOB,
        small_dir,
    )


def test_daily_loads_resume_and_are_applied_once(spark, awkward_dir, tmp_path):
    events_df = inputs.events(spark, awkward_dir)
    table = features.user_counter_table(spark, str(tmp_path))
    features.load_user_features(events_df, str(tmp_path), through=FIRST_DAY)
    features.apply_daily_load(table, events_df, FIRST_DAY)
    assert table.note() == {"loads": ["2025-03-08"]}
    loaded_df = features.load_user_features(events_df, str(tmp_path))
    columns = (
        "user_id",
        "window_end",
        "events",
        "click_rate",
        "avg_dwell_time",
        "first_load",
        "last_load",
        "loads",
    )
    assert_matches_sql(
        loaded_df.select(*columns), features_sql.INCREMENTAL_USER_FEATURES, awkward_dir
    )
    assert table.versions() == [1, 2, 3]


def test_late_window_correction_is_idempotent(spark, awkward_dir, tmp_path):
    events_df = inputs.events(spark, awkward_dir)
    changelog_df = inputs.changelog(spark, awkward_dir)
    for _ in range(2):
        corrections_df = features.correct_late_windows(
            events_df, changelog_df, str(tmp_path)
        )
    assert_matches_sql(corrections_df, lateness_sql.LATE_WINDOW_CORRECTION, awkward_dir)
    quarantine_df = open_table(spark, f"{tmp_path}/quarantine").read()
    assert_matches_sql(quarantine_df, streams_sql.STREAM_LATE_QUARANTINE, awkward_dir)


def test_incremental_compaction_matches_full_compaction(spark, awkward_dir, tmp_path):
    messages_df = inputs.messages(spark, FEATURE_MESSAGES, awkward_dir)
    compacted_df = logs.compact_log(messages_df, f"{tmp_path}/whole")
    logs.compact_log(messages_df.orderBy("arrival_seq").limit(300), f"{tmp_path}/parts")
    for _ in range(2):
        assert_same_rows(
            logs.compact_log(messages_df, f"{tmp_path}/parts"), compacted_df
        )
    assert_same_rows(logs.compact_log(compacted_df, f"{tmp_path}/again"), compacted_df)


def test_rejected_messages_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    logs.quarantine_rejects(
        {"e": inspect_events(inputs.messages(spark, EVENT_MESSAGES, awkward_dir))},
        str(tmp_path),
    )
    expected_sql = f"""WITH {inputs_sql.EVENT_MESSAGES}
        SELECT 'e' AS source, event_messages.*, outcome FROM event_messages JOIN sent_events USING (arrival_seq)
        WHERE outcome <> 'accepted'"""
    assert (
        assert_matches_sql(
            open_table(spark, str(tmp_path)).read(), expected_sql, awkward_dir
        )
        > 0
    )


def test_encoded_messages_are_stored_in_arrival_order_by_key(
    spark, awkward_dir, tmp_path
):
    logs.encode_feature_log(inputs.records(spark, awkward_dir), str(tmp_path))
    stored_rows = read_rows_in_file_order(tmp_path, "message_key", "arrival_seq")
    assert stored_rows and stored_rows == sorted(stored_rows)


def test_exported_listing_is_complete_and_sorted(spark, awkward_dir, tmp_path):
    listing_df = store.export_listing(
        inputs.messages(spark, FEATURE_MESSAGES, awkward_dir), str(tmp_path)
    )
    expected_sql = f"""WITH {inputs_sql.FEATURE_MESSAGES}
        SELECT entity_id, feature_name, row_number() OVER (ORDER BY entity_id, feature_name), value_double, value_json,
            computed_at_text
        FROM (SELECT DISTINCT ON (entity_id, feature_name) * FROM sent_features WHERE is_valid
            ORDER BY arrival_seq DESC)"""
    assert_same_rows(
        listing_df.drop("shown"), collect_sql_rows(expected_sql, awkward_dir)
    )
    assert read_rows_in_file_order(tmp_path, "list_position") == [
        (i + 1,) for i in range(listing_df.count())
    ]
    for stored_json, display_json in collect_rows(
        listing_df.filter("value_json LIKE '{%'").select("value_json", "shown")
    ):
        assert json.loads(display_json) == json.loads(stored_json)


def test_merge_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    events_df = inputs.events(spark, awkward_dir)
    records_df = inputs.records(spark, awkward_dir)
    first_run_df, second_run_df = (
        store.merge_backfill(events_df, records_df, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))


def test_daily_versions_resume_and_support_time_travel(spark, awkward_dir, tmp_path):
    records_df = inputs.records(spark, awkward_dir)
    first_day_changes = collect_rows(
        store.write_daily_versions(records_df, str(tmp_path), through=FIRST_DAY)
    )
    assert_matches_sql(
        store.write_daily_versions(records_df, str(tmp_path)),
        store_sql.STORE_DAILY_VERSIONS,
        awkward_dir,
    )
    assert_same_rows(
        store.daily_store_table(spark, str(tmp_path)).read(1).drop("arrival_seq"),
        first_day_changes,
    )
