"""Message topics backed by Kafka or a directory. Every implementation exposes the same four columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import ClassVar, Literal, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import seq_in_batch
from tidemark.operators.partitions import log_position, with_merged_order
from tidemark.session import checkpoint, shuffle_partitions
from tidemark.sources.files import Journal, Location
from tidemark.sources.outputs import BatchLog, VersionedTable
from tidemark.sources.tables import (
    DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    read_parquet,
    stream_parquet,
)

# Starting position for a stream with no checkpoint: at the first message, after the last, as if it had been started at
# a given timestamp, or after a given `arrival_seq`.
Start = Literal["earliest", "latest"] | datetime | int

KAFKA_CONNECTOR = "kafka"

# Logs in this size range (bytes per core) benefit from parallelism but are too small for Spark to split on its own.
REPARTITION_BYTES_PER_CORE = range(16 * 1024, 8 * 1024 * 1024)


class Topic(Protocol):
    """A message log with the columns `arrival_seq`, `arrived_at`, `message_key` and `payload`."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch."""

    def stream(
        self,
        spark: SparkSession,
        start: Start = "earliest",
        state_dir: str | None = None,
    ) -> DataFrame:
        """Stream the topic. The starting position is fixed on the first run and may be persisted in `state_dir`."""

    def publish(self, messages: DataFrame, order_col: str, batch_id: int) -> None:
        """Append a micro-batch with at-least-once delivery, ordering each key's messages by `order_col`."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as plain Parquet files or as a table written by a batch job. Publishing is exactly-once."""

    path: str
    files_per_batch: int | None = None
    schema: ClassVar[str] = MESSAGE_SCHEMA

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> FolderTopic:
        """Create the directory so that the topic can be read or streamed before anything is published to it."""
        Location(spark, path).make_folder()
        return cls(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._spread(self._stored(spark))

    def stream(
        self,
        spark: SparkSession,
        start: Start = "earliest",
        state_dir: str | None = None,
    ) -> DataFrame:
        df = stream_parquet(
            spark, self._files(spark), self.schema, self.files_per_batch
        )
        messages = self._spread(self._as_messages(df))
        after_seq = self._start_position(spark, start, state_dir)
        return (
            messages
            if after_seq is None
            else messages.filter(F.col("arrival_seq") > after_seq)
        )

    def publish(self, messages: DataFrame, order_col: str, batch_id: int) -> None:
        """Append a micro-batch. If it has no `arrival_seq`, assign values that follow those of earlier batches."""
        log = BatchLog(messages.sparkSession, self.path, MESSAGE_SCHEMA)
        if "arrival_seq" not in messages.columns:
            messages = _assign_arrival_seq(messages, order_col, batch_id)
        log.append(messages.withColumn("arrived_at", F.current_timestamp()), batch_id)

    def last_seq(
        self, spark: SparkSession, before: datetime | None = None
    ) -> int | None:
        """Return the maximum `arrival_seq`, optionally limited to messages that arrived before a timestamp."""
        messages = self._stored(spark)
        filtered_df = (
            messages
            if before is None
            else messages.filter(F.col("arrived_at") < before)
        )
        return filtered_df.agg(F.max("arrival_seq")).first()[0]

    def _files(self, spark: SparkSession) -> str:
        return next(
            iter(VersionedTable(spark, self.path, self.schema).folders()), self.path
        )

    def _stored(self, spark: SparkSession) -> DataFrame:
        return self._as_messages(read_parquet(spark, self._files(spark), self.schema))

    def _as_messages(self, df: DataFrame) -> DataFrame:
        return df

    def _start_position(
        self, spark: SparkSession, start: Start, state_dir: str | None
    ) -> int | None:
        if start == "earliest":
            return None
        if isinstance(start, int):
            return start
        if state_dir is None:
            raise ValueError(
                "a folder topic needs a state folder to remember where it started"
            )
        journal = Journal(spark, state_dir)
        if 0 not in journal:
            journal.add(
                0,
                {
                    "after_seq": self.last_seq(
                        spark, before=None if start == "latest" else start
                    )
                },
            )
        return journal.entry(0)["after_seq"]

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Repartition a log that is too small to use every core. Parsing costs far more than the shuffle."""
        cores = messages.sparkSession.sparkContext.defaultParallelism
        is_small = (
            Location(messages.sparkSession, self.path).size() // cores
            in REPARTITION_BYTES_PER_CORE
        )
        return messages.repartition(cores, "arrival_seq") if is_small else messages


@dataclass(frozen=True)
class DeliveredTopic(FolderTopic):
    """A partitioned topic that a consumer has written to a directory. Delivery time is used as arrival time."""

    schema: ClassVar[str] = DELIVERY_SCHEMA

    def _as_messages(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {"delivery_seq": "arrival_seq", "delivered_at": "arrived_at"}
        ).drop("sent_at")


def _assign_arrival_seq(
    messages: DataFrame, order_col: str, batch_id: int
) -> DataFrame:
    """Assign `arrival_seq` in `order_col` order per key. Values interleave, so partitions need no coordination."""
    num_partitions = shuffle_partitions(messages.sparkSession)
    sorted_df = messages.repartition(
        num_partitions, "message_key"
    ).sortWithinPartitions(order_col, "payload")
    row_in_partition = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    numbered_df = sorted_df.withColumn(
        "arrival_seq", row_in_partition * num_partitions + F.spark_partition_id()
    )
    return numbered_df.withColumn(
        "arrival_seq", seq_in_batch(batch_id, F.col("arrival_seq"))
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through the `spark-sql-kafka` connector, which receives `options`.

    Kafka has no ordering across partitions, so they are merged by timestamp, preserving offset order within each. For
    streams, the `Stage` running the query assigns sequence numbers per micro-batch. Messages also include
    `partition_id` and `log_offset`.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format(KAFKA_CONNECTOR).options(
            **self._connection(), subscribe=self.name
        )
        records = _select_kafka_columns(
            reader.options(startingOffsets="earliest", endingOffsets="latest").load()
        )
        return with_merged_order(
            checkpoint(records.withColumn("source", F.lit(0)))
        ).drop("source", "sent_at")

    def stream(
        self,
        spark: SparkSession,
        start: Start = "earliest",
        state_dir: str | None = None,
    ) -> DataFrame:
        reader = spark.readStream.format(KAFKA_CONNECTOR).options(
            **self._connection(), subscribe=self.name
        )
        if isinstance(start, int):
            raise ValueError(
                "a Kafka topic has no single position; start it from an instant instead"
            )
        if isinstance(start, datetime):
            start_ms = round(start.timestamp() * 1000)
            reader = reader.options(
                startingTimestamp=start_ms, startingOffsetsByTimestampStrategy="latest"
            )
        else:
            reader = reader.options(startingOffsets=start)
        position = log_position(*map(F.col, ("partition_id", "log_offset", "sent_at")))
        return (
            _select_kafka_columns(reader.load())
            .withColumn("arrival_seq", position)
            .withColumnRenamed("sent_at", "arrived_at")
        )

    def publish(self, messages: DataFrame, order_col: str, batch_id: int) -> None:
        sorted_df = messages.repartition("message_key").sortWithinPartitions(order_col)
        records = sorted_df.selectExpr(
            "binary(message_key) AS key", "binary(payload) AS value"
        )
        records.write.format(KAFKA_CONNECTOR).options(
            **self._connection(), topic=self.name
        ).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def _select_kafka_columns(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "partition AS partition_id",
        "offset AS log_offset",
        "timestamp AS sent_at",
        "string(key) AS message_key",
        "string(value) AS payload",
    )


def open_topic(address: str) -> Topic:
    """Open the topic at `kafka://host:port[,host:port]/name[?option=value]` or `path[?option=value]`.

    Directory-backed topics accept the options `files_per_batch` and `format` (`messages` or `deliveries`).
    """
    parts = urlsplit(address)
    options = dict(parse_qsl(parts.query))
    if parts.scheme != "kafka":
        topic_cls = {"messages": FolderTopic, "deliveries": DeliveredTopic}[
            options.pop("format", "messages")
        ]
        return topic_cls(
            address.partition("?")[0],
            **{name: int(value) for name, value in options.items()},
        )
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"{address} must name both a broker and a topic")
    return KafkaTopic(parts.netloc, parts.path.strip("/"), options)
