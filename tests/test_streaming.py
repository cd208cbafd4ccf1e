"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest

from tests.support.awkward import generate_edge_case_logs
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
)
from tests.support.logs import at
from tests.support.settings import configured
from tidemark.definitions import DAY
from tidemark.operators.catalogue import current_catalogue
from tidemark.operators.features import RECORD_COLUMNS
from tidemark.operators.ingest import (
    decode_events,
    decode_metadata,
    decode_metrics,
    inspect_features,
)
from tidemark.plans import inputs_sql, streams, streams_sql
from tidemark.sources import tables
from tidemark.streaming import events
from tidemark.streaming.replay import STEP_CONFIG_KEY, replay_in_steps

LOGS = generate_edge_case_logs()


def make_failing_stage(stage):
    def handle_then_fail(batch_df, batch_id):
        stage.handle(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    return replace(stage, handle=handle_then_fail)


def expected_metrics(data_dir, decoded=False):
    """Compute the expected health records by iterating over the raw or decoded event log in arrival order."""
    query = f"""{inputs_sql.STORED_INPUTS if decoded else inputs_sql.streamed_inputs_where()}
        SELECT arrival_seq, epoch_us(arrived_at), epoch_us(event_time) // 1000 FROM valid_events"""
    records, max_event_ms, late_count = [], None, 0
    for seq, arrived_us, event_ms in sorted(collect_sql_rows(query, data_dir)):
        watermark_ms = None if max_event_ms is None else max_event_ms - 30_001
        late_count += watermark_ms is not None and event_ms < watermark_ms
        max_event_ms = event_ms if max_event_ms is None else max(max_event_ms, event_ms)
        if not records or arrived_us // 1000 >= records[-1][3] + 2000:
            records.append((seq, late_count, watermark_ms, arrived_us // 1000))
    return records


def test_replay_steps_are_chronological_and_emit_each_row_once(spark, awkward_dir):
    with configured(spark, {STEP_CONFIG_KEY: str(DAY)}):
        steps = replay_in_steps(spark, awkward_dir, tables.USER_EVENTS)
        snapshots = [
            sorted(collect_rows(tables.USER_EVENTS.read_from(spark, step_dir)))
            for step_dir in steps
        ]
    assert len(snapshots) == len({row[1].date() for row in LOGS["user_events"]})
    assert (
        all(rows == LOGS["user_events"][: len(rows)] for rows in snapshots)
        and snapshots[-1] == LOGS["user_events"]
    )


def test_metrics_job(spark, small_dir):
    assert_same_rows(
        streams.stream_metrics_job(spark, small_dir), expected_metrics(small_dir)
    )


def test_concurrent_stages_publish_expected_features_and_metrics(spark, awkward_dir):
    published_df = streams.live_broker_feature_job(spark, awkward_dir)
    features_df = inspect_features(published_df.filter("topic = 'features'")).select(
        *RECORD_COLUMNS
    )
    assert_matches_sql(features_df, streams_sql.STREAM_FEATURE_JOB, awkward_dir)
    metrics_df = decode_metrics(published_df.filter("topic = 'metrics'")).drop("topic")
    assert_same_rows(
        metrics_df, [record[1:] for record in expected_metrics(awkward_dir)]
    )
