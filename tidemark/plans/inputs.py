"""Shared readers for the decoded logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.features import content_events, filter_valid_events
from tidemark.sources.tables import (
    CONTENT_METADATA,
    FEATURE_RECORDS,
    USER_EVENTS,
    InputTable,
)
from tidemark.sources.topics import DeliveredTopic, FolderTopic


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events that have a user id and an event time."""
    return filter_valid_events(USER_EVENTS.read_from(spark, data_dir))


def item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events that have a user id, an event time and a content id."""
    return content_events(events(spark, data_dir))


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return CONTENT_METADATA.read_from(spark, data_dir)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FEATURE_RECORDS.read_from(spark, data_dir)


def topic(table: InputTable, data_dir: str) -> FolderTopic:
    topic_cls = DeliveredTopic if table.schema == DeliveredTopic.schema else FolderTopic
    return topic_cls(table.path_in(data_dir))


def messages(spark: SparkSession, table: InputTable, data_dir: str) -> DataFrame:
    return topic(table, data_dir).read(spark)
