"""Tests for Kafka topics, using a file-backed fake connector with the real connector's columns and options."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.logs import at, create_df
from tidemark.jobs.logs import compact_log
from tidemark.operators.ingest import decode_metadata
from tidemark.sources.topics import FolderTopic, KafkaTopic, open_topic
from tidemark.streaming.runner import run_until_caught_up
from tidemark.streaming.upserts import (
    build_catalogue_job,
    open_catalogue_table,
    open_landed_changelog,
)


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """A made-up broker: the folder that `kafka.bootstrap.servers` names, with a JSON file of records per write.

    A record is a key and a value, and perhaps a partition and its timestamp in seconds after noon. Every partition's
    offsets start at the same number, just below a power of two.
    """
    noon = at("12:00")

    def read_records(options):
        offsets = defaultdict(lambda: count(2**21 - 2))

        def to_kafka_record(key, value, partition=0, seconds=0):
            encoded = (text and text.encode() for text in (key, value))
            return (
                *encoded,
                partition,
                next(offsets[partition]),
                noon + timedelta(seconds=seconds),
            )

        files = sorted(
            Path(options["kafka.bootstrap.servers"]).glob(f"{options['subscribe']}.*")
        )
        return [
            to_kafka_record(*record)
            for file in files
            for record in json.loads(file.read_text())
        ]

    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return iter(read_records(self.options))

        def write(self, rows):
            records = [
                (row.key and row.key.decode(), row.value.decode()) for row in rows
            ]
            filename = f"{self.options['topic']}.{uuid.uuid4().hex}"
            Path(self.options["kafka.bootstrap.servers"], filename).write_text(
                json.dumps(records)
            )
            return WriterCommitMessage()

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {
                "offset": {"earliest": 0, "latest": len(read_records(self.options))}[
                    self.options["startingOffsets"]
                ]
            }

        def read(self, start):
            records = read_records(self.options)
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.options)[start["offset"] : end["offset"]])

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return FakeKafkaReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "tidemark.sources.topics.KAFKA_CONNECTOR", FakeKafkaDataSource.name()
    )
    return tmp_path


def test_open_topic_parses_uris():
    topic = open_topic("kafka://a:9092,b:9092/events?maxOffsetsPerTrigger=5")
    assert topic == KafkaTopic("a:9092,b:9092", "events", {"maxOffsetsPerTrigger": "5"})
    assert open_topic("hdfs:///logs/events?files_per_batch=2") == FolderTopic(
        "hdfs:///logs/events", 2
    )
    with pytest.raises(ValueError, match="broker and a topic"):
        open_topic("kafka://a:9092")


def test_round_trip_preserves_order_per_key(spark, broker):
    topic = KafkaTopic(str(broker), "values")
    messages_df = create_df(
        spark,
        [("zoë", str(n), n) for n in (3, 1, 2, 0)],
        "message_key string, payload string, n int",
    )
    topic.publish(messages_df.repartition(3), "n", batch_id=0)
    result_df = (
        topic.read(spark)
        .orderBy("arrival_seq")
        .select("arrived_at", "message_key", "payload")
    )
    assert collect_rows(result_df) == [(at("12:00"), "zoë", str(n)) for n in range(4)]


def versions(version_numbers, seconds_after_noon):
    """Return JSON records with the given versions of three items, one item per partition."""
    return json.dumps(
        [
            (
                item,
                json.dumps({"content_id": item, "category": str(version)}),
                partition,
                seconds,
            )
            for version, seconds in zip(
                version_numbers, seconds_after_noon, strict=True
            )
            for partition, item in enumerate("abc")
        ]
    )


def test_tied_and_out_of_order_timestamps_preserve_records_and_partition_order(
    spark, broker
):
    topic = KafkaTopic(str(broker), "items")
    compacted_path = f"{broker}/compacted"
    changelog = open_landed_changelog(spark, f"{broker}/changelog")
    table = open_catalogue_table(spark, f"{broker}/catalogue")
    for filename, version_numbers, seconds in (
        ("items.0", [0, 1, 2, 3], [0, 9, 9, -5]),
        ("items.1", [4, 5], [9, -60]),
    ):
        (broker / filename).write_text(versions(version_numbers, seconds))
        run_until_caught_up(
            build_catalogue_job(spark, topic, changelog, table, f"{broker}/state"),
            trigger_seconds=1,
        )
        expected = [
            (item, str(version))
            for item in "abc"
            for version in range(version_numbers[-1] + 1)
        ]
        for log_df in (changelog.read(), decode_metadata(topic.read(spark))):
            assert (
                collect_rows(
                    log_df.orderBy("content_id", "arrival_seq").select(
                        "content_id", "category"
                    )
                )
                == expected
            )
            assert log_df.select("arrival_seq").distinct().count() == len(expected)
        for latest_df in (
            table.read(),
            decode_metadata(compact_log(topic.read(spark), compacted_path)),
        ):
            assert_same_rows(
                latest_df.select("content_id", "category"),
                [(item, str(version_numbers[-1])) for item in "abc"],
            )
