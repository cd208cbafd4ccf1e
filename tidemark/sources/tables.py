"""Schemas of the input logs, and readers for their Parquet files or directories.

Every log starts with `arrival_seq`, a unique arrival sequence number, and `arrived_at`, the arrival timestamp. Events
and metadata share one sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import Location

_ARRIVAL = "arrival_seq bigint, arrived_at timestamp"
MESSAGE_SCHEMA = f"{_ARRIVAL}, message_key string, payload string"
EVENT_FIELDS_SCHEMA = "user_id string, content_id string, event_type string, dwell_time_ms int, event_time timestamp"
RECORD_SCHEMA = "entity_id string, feature_name string, computed_at timestamp, value_double double, value_json string"
DELIVERY_SCHEMA = (
    "delivery_seq bigint, delivered_at timestamp, partition_id int, log_offset bigint, sent_at timestamp,"
    " message_key string, payload string"
)

# By default Spark ignores new files modified over a week before the latest one, which could skip restored files.
_ANY_AGE = "3650000d"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns of a flat `schema`, ignoring any extra data or partition columns."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(field.split()[0] for field in schema.split(",")))
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream.

    Each micro-batch consumes all new files, so their order does not matter. Set `files_per_batch` to process a
    backlog incrementally; files are then read oldest first and must have been written in arrival order.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_ANY_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so wrap a single file's name in a brace glob.
        parent_dir, sep, file_name = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class InputTable:
    """An input log with a fixed schema, stored in a data directory as `<name>.parquet`.

    `order` is an integer expression that gives the arrival order, and `clock` is the arrival timestamp column.
    """

    name: str
    schema: str
    order: str = "arrival_seq"
    clock: str = "arrived_at"

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return read_parquet(spark, path, self.schema)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        return stream_parquet(spark, path, self.schema, files_per_batch)

    def read_from(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path_in(data_dir))

    def stream_from(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.stream(spark, self.path_in(data_dir))


USER_EVENTS = InputTable("user_events", f"{_ARRIVAL}, {EVENT_FIELDS_SCHEMA}")
CONTENT_METADATA = InputTable(
    "content_metadata",
    f"{_ARRIVAL}, content_id string, category string, creator_id string, publish_timestamp string",
)
FEATURE_RECORDS = InputTable("feature_records", f"{_ARRIVAL}, {RECORD_SCHEMA}")
LOOKUP_REQUESTS = InputTable(
    "lookup_requests",
    "request_id bigint, requested_at timestamp, search_id string",
    order="unix_micros(requested_at)",
    clock="requested_at",
)

EVENT_MESSAGES = InputTable("event_messages", MESSAGE_SCHEMA)
METADATA_MESSAGES = InputTable("metadata_messages", MESSAGE_SCHEMA)
FEATURE_MESSAGES = InputTable("feature_messages", MESSAGE_SCHEMA)
METRIC_MESSAGES = InputTable("metric_messages", MESSAGE_SCHEMA)

# Partitioned topics as delivered to the consumer. Both share one delivery sequence.
EVENT_DELIVERIES = InputTable(
    "event_deliveries", DELIVERY_SCHEMA, "delivery_seq", "delivered_at"
)
METADATA_DELIVERIES = InputTable(
    "metadata_deliveries", DELIVERY_SCHEMA, "delivery_seq", "delivered_at"
)
