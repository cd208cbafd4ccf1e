"""Command-line interface. Each subcommand is a function whose parameter names determine its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC, FeatureSpec
from tidemark.functions.display import format_lag
from tidemark.jobs import features as feature_jobs
from tidemark.jobs import logs as log_jobs
from tidemark.jobs import store as store_jobs
from tidemark.operators import ingest
from tidemark.operators.health import overview, format_overview
from tidemark.plans.registry import named_queries
from tidemark.session import build_session
from tidemark.sources.outputs import VersionedTable, open_table
from tidemark.sources.tables import (
    CONTENT_METADATA,
    EVENT_DELIVERIES,
    FEATURE_RECORDS,
    LOOKUP_REQUESTS,
    METADATA_DELIVERIES,
    USER_EVENTS,
    InputTable,
)
from tidemark.sources.topics import Start, Topic, open_topic
from tidemark.streaming import events as event_jobs
from tidemark.streaming import late, upserts, viewer, windows
from tidemark.streaming.runner import TRIGGER_SECONDS, Stage, drain, run_forever


def _start(text: str) -> Start:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _day(text: str) -> date:
    return (
        datetime.now(UTC).date() - timedelta(days=1)
        if text == "yesterday"
        else date.fromisoformat(text)
    )


def _spec(text: str) -> FeatureSpec:
    return FeatureSpec(delay_seconds=int(text))


def _path(help_text: str) -> dict[str, Any]:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _make_topic_option(help_text: str) -> dict[str, Any]:
    return {
        "required": True,
        "type": open_topic,
        "metavar": "TOPIC",
        "help": f"{help_text}: a path or kafka://HOST/NAME",
    }


OPTIONS: dict[str, dict[str, Any]] = {
    "events": _path(
        "Parquet file or folder of decoded events; for a stream also a topic"
    ),
    "metadata": _path(
        "Parquet file or folder of the decoded metadata changelog; for a stream also a topic"
    ),
    "records": _path("Parquet file or folder of decoded feature records"),
    "requests": _path("Parquet file or folder of lookup requests"),
    "event_deliveries": _path(
        "Parquet file or folder of the partitioned event topic as it was delivered"
    ),
    "metadata_deliveries": _path(
        "Parquet file or folder of the metadata topic as it was delivered"
    ),
    "store": _path("folder of the table that stream-store or stream-lookups keeps"),
    "data": _path("folder that holds the logs as NAME.parquet"),
    "table": _path("folder of a versioned table"),
    "output": _path("folder to write to"),
    "state": _path("folder for the job's progress; give the same one to resume"),
    "topic": _make_topic_option("keyed messages"),
    "event_topic": _make_topic_option("event messages"),
    "metadata_topic": _make_topic_option("metadata messages"),
    "feature_topic": _make_topic_option("feature messages"),
    "metrics_topic": _make_topic_option("health messages"),
    "events_from": {
        "type": _start,
        "default": "latest",
        "help": "earliest, latest (default) or an ISO instant",
    },
    "metadata_from": {
        "type": _start,
        "default": "earliest",
        "help": "earliest (default), latest or an ISO instant",
    },
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "take at most N input files per micro-batch",
    },
    "spec": {
        "flag": "--delay",
        "type": _spec,
        "default": DEFAULT_SPEC,
        "metavar": "SECONDS",
        "help": "watermark delay",
    },
    "grace": {
        "type": int,
        "default": late.GRACE_SECONDS,
        "metavar": "SECONDS",
        "help": "how long closed hours stay",
    },
    "through": {
        "type": _day,
        "default": "yesterday",
        "metavar": "DATE",
        "help": "the last complete day (yesterday)",
    },
    "dates": {
        "type": _day,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "write only these dates",
    },
    "entity": {"required": True, "help": "a user or content id"},
    "name": {
        "required": True,
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "version": {"type": int, "help": "an earlier version instead of the newest"},
    "rows": {"type": int, "default": 20, "help": "how many rows to print"},
}

COMMANDS: dict[str, Callable[..., Any]] = {}


def command(function: Callable[..., Any]) -> Callable[..., Any]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def stream_features(
    spark: SparkSession,
    event_topic: Topic,
    metadata_topic: Topic,
    feature_topic: Topic,
    metrics_topic: Topic,
    state: str,
    spec: FeatureSpec,
    events_from: Start,
    metadata_from: Start,
) -> list[Stage]:
    """Run the main job: publish all four features and health metrics from raw events and metadata."""
    topics = event_topic, metadata_topic, feature_topic, metrics_topic
    return windows.feature_job(spark, *topics, state, spec, events_from, metadata_from)


@command
def stream_metrics(
    spark: SparkSession,
    event_topic: Topic,
    metrics_topic: Topic,
    state: str,
    spec: FeatureSpec,
) -> list[Stage]:
    """Publish only the late-event count and the watermark."""
    return late.metrics_job(spark, event_topic, metrics_topic, state, spec)


@command
def stream_archive(
    spark: SparkSession, event_topic: Topic, output: str, state: str
) -> list[Stage]:
    """Write valid events to OUTPUT/events, partitioned by date, and rejected messages to OUTPUT/rejects."""
    archive = event_jobs.open_event_archive(spark, f"{output}/events")
    reject_log = event_jobs.open_reject_log(spark, f"{output}/rejects")
    return event_jobs.build_archive_job(spark, event_topic, archive, reject_log, state)


@command
def stream_enriched(
    spark: SparkSession,
    events: str,
    metadata: str,
    output: str,
    state: str,
    files_per_batch: int | None,
) -> list[Stage]:
    """Append each event enriched with its category from the metadata changelog stream."""
    streams = _read_event_stream(
        spark, events, files_per_batch
    ), _read_changelog_stream(spark, metadata)
    return event_jobs.build_enrichment_job(
        *streams, event_jobs.open_enriched_log(spark, output), state
    )


@command
def stream_serving_table(
    spark: SparkSession,
    events: str,
    metadata: str,
    output: str,
    state: str,
    spec: FeatureSpec,
    files_per_batch: int | None,
) -> list[Stage]:
    """Maintain a serving table of each entity's features from its latest closed window."""
    streams = _read_event_stream(
        spark, events, files_per_batch
    ), _read_changelog_stream(spark, metadata)
    return windows.serving_table_job(
        *streams, windows.serving_table(spark, output), state, spec
    )


@command
def stream_user_features(
    spark: SparkSession,
    events: str,
    output: str,
    state: str,
    spec: FeatureSpec,
    files_per_batch: int | None,
) -> list[Stage]:
    """Append click rate and average dwell time as each hourly window closes."""
    stream_df = _read_event_stream(spark, events, files_per_batch)
    return windows.user_features_job(
        stream_df, windows.user_feature_log(spark, output), state, spec
    )


@command
def stream_engagement(
    spark: SparkSession,
    events: str,
    output: str,
    state: str,
    spec: FeatureSpec,
    files_per_batch: int | None,
) -> list[Stage]:
    """Append sliding-window engagement using a watermark that advances once per micro-batch."""
    stream_df = _read_event_stream(spark, events, files_per_batch)
    return windows.engagement_job(
        stream_df, windows.engagement_log(spark, output), state, spec
    )


@command
def stream_quarantine(
    spark: SparkSession,
    events: str,
    output: str,
    state: str,
    spec: FeatureSpec,
    files_per_batch: int | None,
) -> list[Stage]:
    """Quarantine events that arrive after one of their windows has closed."""
    stream_df = _read_event_stream(spark, events, files_per_batch)
    return late.quarantine_job(
        stream_df, late.quarantine_log(spark, output), state, spec
    )


@command
def stream_revisions(
    spark: SparkSession,
    events: str,
    output: str,
    state: str,
    spec: FeatureSpec,
    grace: int,
    files_per_batch: int | None,
) -> list[Stage]:
    """Append user features as each hourly window closes, plus a revision per late event within the grace period."""
    stream_df = _read_event_stream(spark, events, files_per_batch)
    return late.allowed_lateness_job(
        stream_df, late.revision_log(spark, output), state, spec, grace
    )


@command
def stream_affinity(
    spark: SparkSession,
    events: str,
    metadata: str,
    output: str,
    state: str,
    files_per_batch: int | None,
) -> list[Stage]:
    """Maintain running hourly category counts using a static catalogue."""
    inputs = _read_event_stream(spark, events, files_per_batch), _read(
        spark, CONTENT_METADATA, metadata
    )
    return upserts.build_running_affinity_job(
        *inputs, upserts.open_affinity_table(spark, output), state
    )


@command
def stream_store(
    spark: SparkSession, feature_topic: Topic, output: str, state: str
) -> list[Stage]:
    """Upsert the latest record per entity and feature into the feature store."""
    stream_df = ingest.decode_features(feature_topic.stream(spark))
    return upserts.build_store_job(
        stream_df, upserts.open_store_table(spark, output, displayed=True), state
    )


@command
def stream_lookups(
    spark: SparkSession,
    feature_topic: Topic,
    requests: str,
    store: str,
    output: str,
    state: str,
) -> list[Stage]:
    """Maintain the feature store and append a response to each lookup request as it arrives."""
    outputs = upserts.open_store_table(
        spark, store, displayed=True
    ), viewer.open_response_log(spark, output)
    return viewer.build_lookup_job(
        feature_topic, LOOKUP_REQUESTS.stream(spark, requests), *outputs, state
    )


@command
def stream_catalogue(
    spark: SparkSession, metadata_topic: Topic, output: str, state: str
) -> list[Stage]:
    """Append valid metadata to OUTPUT/changelog and upsert each item's latest row into OUTPUT/catalogue."""
    changelog = upserts.open_landed_changelog(spark, f"{output}/changelog")
    table = upserts.open_catalogue_table(spark, f"{output}/catalogue")
    return upserts.build_catalogue_job(spark, metadata_topic, changelog, table, state)


@command
def stream_overview(
    spark: SparkSession,
    feature_topic: Topic,
    metrics_topic: Topic,
    output: str,
    state: str,
) -> list[Stage]:
    """Maintain a table of health overview snapshots at each two-second refresh."""
    return viewer.build_overview_job(
        spark,
        feature_topic,
        metrics_topic,
        viewer.open_refresh_table(spark, output),
        state,
    )


@command
def stream_health(
    spark: SparkSession,
    feature_topic: Topic,
    metrics_topic: Topic,
    output: str,
    state: str,
) -> list[Stage]:
    """Maintain an hourly table of throughput, late-event count and watermark lag."""
    return upserts.build_health_job(
        spark,
        feature_topic,
        metrics_topic,
        upserts.open_health_table(spark, output),
        state,
    )


@command
def user_features(spark: SparkSession, event_topic: Topic, output: str) -> None:
    """Recompute the hourly user features from the full raw event history."""
    feature_jobs.recompute_user_features(event_topic.read(spark), output)


@command
def backfill(
    spark: SparkSession,
    events: str,
    metadata: str,
    output: str,
    dates: tuple[date, date] | None,
) -> None:
    """Backfill all four features, including late events, for the full history or a date range."""
    inputs = _read(spark, USER_EVENTS, events), _read(spark, CONTENT_METADATA, metadata)
    feature_jobs.backfill(*inputs, output, dates=dates)


@command
def affinity(spark: SparkSession, events: str, metadata: str, output: str) -> None:
    """Write one map of category counts per user and hour."""
    inputs = _read(spark, USER_EVENTS, events), _read(spark, CONTENT_METADATA, metadata)
    feature_jobs.write_affinity_maps(*inputs, output)


@command
def daily_load(
    spark: SparkSession, events: str, output: str, through: date | None
) -> None:
    """Incrementally merge events from each new arrival date into a table of hourly user counters."""
    feature_jobs.load_user_features(_read(spark, USER_EVENTS, events), output, through)


@command
def correct(
    spark: SparkSession, events: str, metadata: str, output: str, spec: FeatureSpec
) -> None:
    """Quarantine late events dropped from closed windows and recompute those windows."""
    inputs = _read(spark, USER_EVENTS, events), _read(spark, CONTENT_METADATA, metadata)
    feature_jobs.correct_late_windows(*inputs, output, spec)


@command
def compact(spark: SparkSession, topic: Topic, output: str) -> None:
    """Compact a topic to the latest message per key."""
    log_jobs.compact_log(topic.read(spark), output)


@command
def merge_partitions(
    spark: SparkSession, event_deliveries: str, metadata_deliveries: str, output: str
) -> None:
    """Write two partitioned topics to OUTPUT/events and OUTPUT/metadata with a global arrival order."""
    deliveries = {
        "metadata": METADATA_DELIVERIES.read(spark, metadata_deliveries),
        "events": EVENT_DELIVERIES.read(spark, event_deliveries),
    }
    log_jobs.merge_partitions(deliveries, output)


@command
def rejects(
    spark: SparkSession,
    event_topic: Topic,
    metadata_topic: Topic,
    output: str,
    rows: int,
) -> None:
    """Quarantine rejected input messages and print validation outcomes for the most recent days."""
    inspected_by_source = {
        "events": ingest.inspect_events(event_topic.read(spark)),
        "metadata": ingest.inspect_metadata(metadata_topic.read(spark)),
    }
    _print(
        log_jobs.quarantine_rejects(inspected_by_source, output).orderBy(
            F.desc("arrival_date"), "source", "outcome"
        ),
        rows,
    )


@command
def decode_features(spark: SparkSession, feature_topic: Topic, output: str) -> None:
    """Deserialize feature messages into typed records."""
    log_jobs.decode_feature_log(feature_topic.read(spark), output)


@command
def encode_features(spark: SparkSession, records: str, output: str) -> None:
    """Serialize typed feature records into keyed messages."""
    log_jobs.encode_feature_log(_read(spark, FEATURE_RECORDS, records), output)


@command
def listing(spark: SparkSession, feature_topic: Topic, output: str) -> None:
    """Export the full feature store as a sorted, human-readable listing."""
    store_jobs.export_listing(feature_topic.read(spark), output)


@command
def vectors(spark: SparkSession, records: str, output: str) -> None:
    """Export the feature store as one wide row per entity."""
    store_jobs.export_vectors(_read(spark, FEATURE_RECORDS, records), output)


@command
def merge_backfill(spark: SparkSession, events: str, records: str, output: str) -> None:
    """Merge recomputed numeric features into the feature store without overwriting newer windows."""
    store_jobs.merge_backfill(
        _read(spark, USER_EVENTS, events),
        _read(spark, FEATURE_RECORDS, records),
        output,
    )


@command
def daily_versions(
    spark: SparkSession, records: str, output: str, through: date | None
) -> None:
    """Write one version of the feature store for each new day of the feature log."""
    store_jobs.write_daily_versions(
        _read(spark, FEATURE_RECORDS, records), output, through
    )


@command
def health(spark: SparkSession, feature_topic: Topic, metrics_topic: Topic) -> None:
    """Print feature store size, freshness, late-event count and watermark lag from a full scan of both logs."""
    _print_overview(
        overview(
            feature_topic.read(spark),
            metrics_topic.read(spark),
            now=F.current_timestamp(),
        )
    )


@command
def current_health(spark: SparkSession, table: str) -> None:
    """Print the same from the table that stream-overview keeps, without reading either log."""
    _print_overview(
        format_overview(
            viewer.get_latest_refresh(open_table(spark, table)),
            now=F.current_timestamp(),
        )
    )


@command
def lookup(spark: SparkSession, store: str, entity: str) -> None:
    """Print all current features for an entity."""
    features_df = store_jobs.lookup_entity(open_table(spark, store), entity)
    _print(
        features_df.selectExpr(
            "feature_name", "shown AS value", "computed_at_text AS computed_at"
        ),
        features_df.count(),
    )


@command
def query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a named query and write its result to a new Parquet directory."""
    named_queries()[name](spark, data).write.parquet(output)


@command
def show(spark: SparkSession, table: str, version: int | None, rows: int) -> None:
    """Print the first rows of a versioned table."""
    _print(open_table(spark, table).read(version), rows)


def _read(spark: SparkSession, log: InputTable, path: str) -> DataFrame:
    """Read a log from plain Parquet, or from a versioned table that another command has written."""
    if VersionedTable(spark, path, log.schema).versions():
        return open_table(spark, path).read()
    return log.read(spark, path)


def _is_topic(address: str) -> bool:
    """Return whether the address refers to raw messages (Kafka or `PATH?format=...`) rather than decoded rows."""
    return address.startswith("kafka://") or "format=" in address.partition("?")[2]


def _read_event_stream(
    spark: SparkSession, address: str, files_per_batch: int | None
) -> DataFrame:
    if _is_topic(address):
        return ingest.decode_events(open_topic(address).stream(spark))
    return USER_EVENTS.stream(spark, address, files_per_batch)


def _read_changelog_stream(spark: SparkSession, address: str) -> DataFrame:
    if _is_topic(address):
        return ingest.decode_metadata(open_topic(address).stream(spark))
    return CONTENT_METADATA.stream(spark, address)


def _print_overview(overview_df: DataFrame) -> None:
    overview_df.withColumn("lag", format_lag(F.col("lag_seconds"))).drop(
        "lag_seconds"
    ).show(truncate=False, vertical=True)


def _print(df: DataFrame, rows: int) -> None:
    df.show(rows, truncate=False)


def _get_option_names(function: Callable[..., Any]) -> list[str]:
    return [name for name in inspect.signature(function).parameters if name != "spark"]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Event-time ML features on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for option in _get_option_names(function):
            settings = dict(OPTIONS[option])
            subparser.add_argument(
                settings.pop("flag", "--" + option.replace("_", "-")),
                dest=option,
                **settings,
            )
        if name.startswith("stream-"):
            subparser.add_argument(
                "--once",
                action="store_true",
                help="stop after the input that is there now",
            )
            subparser.add_argument(
                "--trigger",
                type=int,
                default=TRIGGER_SECONDS,
                help="seconds between micro-batches",
            )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)

    function = COMMANDS[args.command]
    options = {name: getattr(args, name) for name in _get_option_names(function)}
    stages = function(spark or build_session(f"tidemark {args.command}"), **options)
    if stages and args.once:
        drain(stages)
    elif stages:
        run_forever(stages, args.trigger)
