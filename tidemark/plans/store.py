"""Queries that read, update and audit the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import store as jobs
from tidemark.operators import audit, store
from tidemark.plans import inputs
from tidemark.session import new_folder
from tidemark.sources.tables import FEATURE_MESSAGES, LOOKUP_REQUESTS


def store_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full feature store as a sorted, human-readable listing."""
    return jobs.export_listing(
        inputs.messages(spark, FEATURE_MESSAGES, data_dir), new_folder(spark, "listing")
    )


def entity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current features of each requested entity."""
    return store.lookup_current_features(
        LOOKUP_REQUESTS.read_from(spark, data_dir), inputs.records(spark, data_dir)
    )


def entity_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time features for each lookup, as of its request time."""
    return store.lookup_features_as_of(
        LOOKUP_REQUESTS.read_from(spark, data_dir), inputs.records(spark, data_dir)
    )


def entity_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature store as one wide row per entity."""
    return jobs.export_vectors(
        inputs.records(spark, data_dir), new_folder(spark, "vectors")
    )


def backfill_merge_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed features into the store and return its rows with the merge outcome for each key."""
    events = inputs.events(spark, data_dir)
    records = inputs.records(spark, data_dir)
    return jobs.merge_backfill(events, records, new_folder(spark, "store"))


def store_daily_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily versions of the store and return the changes between consecutive versions."""
    return jobs.write_daily_versions(
        inputs.records(spark, data_dir), new_folder(spark, "daily-store")
    )


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale records that arrived after a newer window's record for the same key."""
    return audit.find_stale_records(inputs.records(spark, data_dir))


def feature_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by key and window, counting redeliveries and conflicting values."""
    return audit.delivery_history(inputs.records(spark, data_dir))


def feature_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that violate the feature definitions."""
    return audit.find_rule_violations(inputs.records(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day distribution drift for each numeric feature."""
    return audit.daily_drift(inputs.records(spark, data_dir))
