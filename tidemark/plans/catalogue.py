"""Queries on the content catalogue and on the events joined to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import catalogue
from tidemark.operators.features import EVENT_COLUMNS
from tidemark.plans import inputs


def metadata_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalogue: the latest changelog record for each item."""
    return catalogue.current_catalogue(
        inputs.changelog(spark, data_dir).drop("arrived_at")
    )


def metadata_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's category history as validity intervals."""
    return catalogue.category_intervals(inputs.changelog(spark, data_dir))


def enrich_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its content's category as of the event's arrival."""
    enriched = catalogue.with_category_on_arrival(
        inputs.events(spark, data_dir), inputs.changelog(spark, data_dir)
    )
    return enriched.select("arrival_seq", *EVENT_COLUMNS, "category", "metadata_seq")


def enrich_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its content's current category."""
    categories = catalogue.current_categories(inputs.changelog(spark, data_dir))
    enriched = catalogue.with_current_category(
        inputs.events(spark, data_dir), categories
    )
    return enriched.select("arrival_seq", *EVENT_COLUMNS, "category", "is_listed")


def enrichment_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category lookup matches and misses by day and reason."""
    return catalogue.count_miss_reasons(
        inputs.events(spark, data_dir), inputs.changelog(spark, data_dir)
    )


def affinity_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly affinity counts that change when recomputed with the current catalogue."""
    return catalogue.restated_affinity(
        inputs.events(spark, data_dir), inputs.changelog(spark, data_dir)
    )


def category_creator_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily engagement rate per category and per creator."""
    events = inputs.events(spark, data_dir)
    changelog = inputs.changelog(spark, data_dir)
    return catalogue.engagement_by_category_and_creator(events, changelog)
