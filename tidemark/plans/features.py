"""Batch queries that compute features from historical data, including late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC
from tidemark.jobs import features as jobs
from tidemark.operators import features
from tidemark.operators.catalogue import with_category_on_arrival
from tidemark.plans import inputs
from tidemark.session import new_folder
from tidemark.sources.tables import EVENT_MESSAGES

_USER_RATES = tuple(features.RATES["user"])


def hourly_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate and average dwell time per user and hour."""
    hourly = features.window_features(inputs.events(spark, data_dir), DEFAULT_SPEC.user)
    return hourly.select(
        "user_id", "window_start", "window_end", "events", *_USER_RATES
    )


def batch_user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the hourly user features from the raw event messages."""
    messages = inputs.messages(spark, EVENT_MESSAGES, data_dir)
    return jobs.recompute_user_features(messages, new_folder(spark, "user-features"))


def content_engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement rate per content item and sliding window."""
    windows = features.window_features(
        inputs.events(spark, data_dir), DEFAULT_SPEC.content
    )
    return windows.select(
        "content_id",
        "window_start",
        "window_end",
        *features.CONTENT_COUNTERS,
        "engagement_rate",
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user, hour and category."""
    events = inputs.events(spark, data_dir)
    changelog = inputs.changelog(spark, data_dir)
    affinity_maps = jobs.write_affinity_maps(
        events, changelog, new_folder(spark, "affinity")
    )
    return affinity_maps.select(
        "user_id", "window_end", F.explode("affinity").alias("category", "events")
    )


def feature_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of all four features."""
    events = inputs.events(spark, data_dir)
    changelog = inputs.changelog(spark, data_dir)
    return jobs.backfill(events, changelog, new_folder(spark, "backfill"))


def user_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each user's hourly counters into daily features."""
    enriched = with_category_on_arrival(
        inputs.events(spark, data_dir), inputs.changelog(spark, data_dir)
    )
    daily = features.daily_rollup(
        features.window_counters(enriched, DEFAULT_SPEC.user, "category")
    )
    return daily.select(
        "user_id", "event_date", "events", "active_hours", *_USER_RATES, "affinity_json"
    )


def trailing_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour user features at the end of each active hour."""
    trailing = features.trailing_features(
        features.window_counters(inputs.events(spark, data_dir), DEFAULT_SPEC.user)
    )
    return trailing.select(
        "user_id", "window_end", "events", "active_hours", *_USER_RATES
    )


def incremental_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly user features incrementally, with one load per arrival date."""
    table = jobs.load_user_features(
        inputs.events(spark, data_dir), new_folder(spark, "user-counters")
    )
    return table.select(
        "user_id",
        "window_end",
        "events",
        *_USER_RATES,
        "first_load",
        "last_load",
        "loads",
    )


def resent_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how double-counting duplicate events affects the hourly user features."""
    metrics = (
        name + suffix for name in ("events", *_USER_RATES) for suffix in ("", "_once")
    )
    return features.duplicate_event_impact(inputs.events(spark, data_dir)).select(
        "user_id", "window_end", *metrics
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the user and content features as of its event time, without leaking future data."""
    joined = features.with_point_in_time_features(
        inputs.events(spark, data_dir), *DEFAULT_SPEC.windowings
    )
    return joined.select(
        "arrival_seq",
        "user_window_end",
        *_USER_RATES,
        "content_window_end",
        "engagement_rate",
    )
