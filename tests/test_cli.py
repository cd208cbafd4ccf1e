"""End-to-end CLI tests that use one job's output as the next job's input."""

from __future__ import annotations

import json
import shlex

import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows, collect_sql_rows
from tests.support.logs import append_log_file, make_messages
from tidemark.cli import main
from tidemark.operators.catalogue import with_category_on_arrival
from tidemark.operators.features import RECORD_COLUMNS
from tidemark.operators.ingest import decode_events, decode_metadata
from tidemark.plans import features_sql, inputs_sql, streams_sql
from tidemark.sources.outputs import open_table
from tidemark.sources.topics import FolderTopic

EVENTS = "--events {data}/user_events.parquet"
METADATA = "--metadata {data}/content_metadata.parquet"
RECORDS = "--records {data}/feature_records.parquet"
EVENT_TOPIC = "--event-topic {data}/event_messages.parquet"
METADATA_TOPIC = "--metadata-topic {data}/metadata_messages.parquet"
FEATURE_TOPIC = "--feature-topic {data}/feature_messages.parquet"
METRICS_TOPIC = "--metrics-topic {data}/metric_messages.parquet"
ONCE = "--once --state {out}/state"


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_command(*args):
        dirs = {"data": shlex.quote(awkward_dir), "out": shlex.quote(str(tmp_path))}
        main(shlex.split(" ".join(args).format(**dirs)), spark)

    return run_command


def test_end_to_end_from_raw_messages_to_lookup(
    spark, run, awkward_dir, tmp_path, capsys
):
    feature_topic_arg = "--feature-topic {out}/features"
    topic_args = feature_topic_arg, "--metrics-topic {out}/metrics"
    run(
        "stream-features --events-from earliest",
        EVENT_TOPIC,
        METADATA_TOPIC,
        *topic_args,
        ONCE,
    )
    run(
        "stream-store",
        feature_topic_arg,
        "--output {out}/store --state {out}/store-state --once",
    )
    store_df = open_table(spark, f"{tmp_path}/store").read().select(*RECORD_COLUMNS)
    latest_features_sql = f"""SELECT DISTINCT ON (entity_id, feature_name) * FROM ({streams_sql.STREAM_FEATURE_JOB})
        WHERE entity_id <> '' ORDER BY computed_at DESC"""
    assert_matches_sql(store_df, latest_features_sql, awkward_dir)

    run("lookup --entity ' kiosk ' --store {out}/store")
    run("health", *topic_args)
    run("show --table {out}/store --rows 1")
    stdout = capsys.readouterr().out
    assert (
        stdout.index("avg_dwell_time")
        < stdout.index("category_affinity_score")
        < stdout.index("click_rate")
    )
    assert (
        "avg_dwell_time, category_affinity_score, click_rate, engagement_rate" in stdout
    )
    assert "only showing top 1 row" in stdout


def test_lookup_prints_all_features_for_entity(run, tmp_path, capsys):
    feature_names = [f"feature_{i:02d}" for i in range(45)]
    payloads = (
        json.dumps({"entity_id": "u", "feature_name": name, "feature_value": 1})
        for name in feature_names
    )
    append_log_file(tmp_path, "feature_messages", make_messages(payloads))
    run(
        "stream-store --feature-topic {out}/feature_messages.parquet --output {out}/store",
        ONCE,
    )
    run("lookup --entity u --store {out}/store")
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in feature_names)


def test_current_health_from_overview_table_matches_health_command(run, capsys):
    run(
        "stream-overview", FEATURE_TOPIC, METRICS_TOPIC, "--output {out}/overview", ONCE
    )
    run("current-health --table {out}/overview")
    overview_stdout = capsys.readouterr().out
    run("health", FEATURE_TOPIC, METRICS_TOPIC)
    time_independent_lines = [
        line.strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line and "fresh" not in line
    ]
    assert len(time_independent_lines) == 6 and all(
        line in overview_stdout for line in time_independent_lines
    )


def test_enrichment_reads_merged_partitions_and_ingested_metadata(spark, run, tmp_path):
    delivery_args = (
        f"--{kind}-deliveries {{data}}/{kind}_deliveries.parquet"
        for kind in ("event", "metadata")
    )
    run("merge-partitions", *delivery_args, "--output {out}/merged")
    run(
        "stream-catalogue --metadata-topic {out}/merged/metadata --output {out}/landed",
        ONCE,
    )
    source_args = (
        "--events {out}/merged/events?format=messages --metadata {out}/landed/changelog"
    )
    run(
        "stream-enriched",
        source_args,
        "--output {out}/enriched --once --state {out}/enriching",
    )
    events_df, changelog_df = (
        FolderTopic(f"{tmp_path}/merged/{name}").read(spark)
        for name in ("events", "metadata")
    )
    expected_df = with_category_on_arrival(
        decode_events(events_df), decode_metadata(changelog_df)
    )
    enriched_df = spark.read.parquet(f"{tmp_path}/enriched").drop("batch")
    assert_same_rows(enriched_df, expected_df.select(enriched_df.columns))
    assert expected_df.count() > 500


def test_backfill_reads_archived_events(spark, run, awkward_dir, tmp_path):
    run("stream-archive", EVENT_TOPIC, "--output {out}/archive", ONCE)
    run("query --name ingest_metadata --data {data} --output {out}/metadata")
    run(
        "backfill --events {out}/archive/events --metadata {out}/metadata --output {out}/history"
    )
    expected_sql = inputs_sql.streamed_inputs_where() + inputs_sql.features_where(
        "true"
    )
    assert_matches_sql(
        open_table(spark, f"{tmp_path}/history").read(), expected_sql, awkward_dir
    )


def test_decode_encode_round_trip_preserves_valid_messages(
    spark, run, awkward_dir, tmp_path
):
    run("decode-features", FEATURE_TOPIC, "--output {out}/records")
    run("encode-features --records {out}/records --output {out}/messages")
    expected_sql = f"WITH {inputs_sql.FEATURE_MESSAGES} SELECT arrival_seq FROM sent_features WHERE is_valid"
    encoded_df = open_table(spark, f"{tmp_path}/messages").read()
    assert_same_rows(
        encoded_df.select("arrival_seq"), collect_sql_rows(expected_sql, awkward_dir)
    )


def test_streaming_matches_batch_with_sufficient_watermark_delay(
    spark, run, awkward_dir, tmp_path
):
    run("stream-user-features --delay 93600", EVENTS, "--output {out}/hours", ONCE)
    expected_sql = f"""SELECT * EXCLUDE (window_start) FROM ({features_sql.HOURLY_USER_FEATURES})
        WHERE epoch(window_end) + 93600 <= (SELECT epoch(max(event_time)) FROM user_events WHERE user_id IS NOT NULL)"""
    assert (
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/hours").drop("batch"),
            expected_sql,
            awkward_dir,
        )
        > 0
    )


@pytest.mark.parametrize(
    "words",
    [
        ("stream-enriched", EVENTS, METADATA, ONCE),
        ("stream-serving-table", EVENTS, METADATA, ONCE),
        ("stream-engagement", EVENTS, ONCE),
        ("stream-quarantine", EVENTS, ONCE),
        ("stream-revisions", "--grace 60", EVENTS, ONCE),
        ("stream-affinity", "--files-per-batch 2", EVENTS, METADATA, ONCE),
        ("stream-health", FEATURE_TOPIC, METRICS_TOPIC, ONCE),
        (
            "stream-lookups",
            FEATURE_TOPIC,
            "--requests {data}/lookup_requests.parquet --store {out}/store",
            ONCE,
        ),
        ("user-features", EVENT_TOPIC),
        ("affinity", EVENTS, METADATA),
        ("daily-load", EVENTS, "--through 2025-03-08"),
        ("correct", EVENTS, METADATA),
        ("compact", "--topic {data}/metadata_messages.parquet"),
        ("rejects", EVENT_TOPIC, METADATA_TOPIC),
        ("listing", FEATURE_TOPIC),
        ("vectors", RECORDS),
        ("merge-backfill", EVENTS, RECORDS),
        ("daily-versions", RECORDS, "--through 2025-03-08"),
    ],
    ids=lambda args: args[0],
)
def test_remaining_commands_write_non_empty_output(spark, run, tmp_path, words):
    run(*words, "--output {out}/result")
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("result/**/*.parquet"))).count() > 0
    )
