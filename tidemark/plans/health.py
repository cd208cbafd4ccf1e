"""Queries for monitoring the feature job's health and traffic patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import health, sketches
from tidemark.operators.ingest import decode_metrics
from tidemark.plans import inputs
from tidemark.sources.tables import FEATURE_MESSAGES, METRIC_MESSAGES


def health_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of store size, freshness, late events and watermark lag."""
    features, metrics = (
        inputs.messages(spark, table, data_dir)
        for table in (FEATURE_MESSAGES, METRIC_MESSAGES)
    )
    return health.overview(features, metrics)


def metrics_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job's latest metrics and watermark lag. This is a cheap check that does not read the feature log."""
    return health.latest_metrics(
        decode_metrics(inputs.messages(spark, METRIC_MESSAGES, data_dir))
    )


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since each feature's last update, relative to the end of the log."""
    return health.compute_freshness(inputs.records(spark, data_dir))


def store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store's updates, entities, keys and feature types by hour."""
    return health.store_growth(inputs.records(spark, data_dir))


def watermark_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the watermark did not advance."""
    return health.watermark_stalls(
        decode_metrics(inputs.messages(spark, METRIC_MESSAGES, data_dir))
    )


def late_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative late event count and the downtime across job restarts, which reset the counter."""
    return health.counter_runs(
        decode_metrics(inputs.messages(spark, METRIC_MESSAGES, data_dir))
    )


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trailing 24-hour and cumulative counts of distinct updated entities per hour."""
    return sketches.active_entities(inputs.records(spark, data_dir))


def approx_content_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per content item and sliding window."""
    return sketches.content_audience(inputs.events(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of event arrival delay."""
    return sketches.arrival_delays(inputs.events(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of each numeric feature's served values."""
    return sketches.served_percentiles(inputs.records(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that account for roughly 1% or more of all events."""
    return sketches.hot_keys(inputs.events(spark, data_dir))
