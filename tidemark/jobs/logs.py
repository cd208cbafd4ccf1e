"""Batch jobs that process full message logs. Each writes a table and returns it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import ingest, store
from tidemark.operators.partitions import merge_deliveries
from tidemark.operators.publish import with_feature_message
from tidemark.session import checkpoint
from tidemark.sources.outputs import VersionedTable
from tidemark.sources.tables import FEATURE_RECORDS, MESSAGE_SCHEMA


def compact_log(messages: DataFrame, output_path: str) -> DataFrame:
    """Keep the latest message per key in `output_path`, merging only messages that earlier runs have not processed.

    For a partitioned topic, offsets are tracked per partition and new messages are sequenced after all earlier ones.
    """
    table = VersionedTable(messages.sparkSession, output_path, MESSAGE_SCHEMA)
    is_partitioned = "log_offset" in messages.columns
    partition, offset = (
        ("string(partition_id)", "log_offset")
        if is_partitioned
        else ("'whole'", "arrival_seq")
    )
    committed_offsets = table.note().get("through", {})
    last_seq = table.note().get("last_seq", 0)

    def is_within_offsets(end_offsets: Mapping[str, int]) -> Column:
        predicates = (
            f"({partition} = '{name}' AND {offset} <= {end})"
            for name, end in end_offsets.items()
        )
        return F.expr(" OR ".join(predicates) or "false")

    pending = messages.filter(~is_within_offsets(committed_offsets))
    if (
        maxima := pending.groupBy(F.expr(partition))
        .agg(F.max(offset), F.max("arrival_seq"))
        .collect()
    ):
        base_seq = last_seq if is_partitioned else 0
        through = committed_offsets | {name: end for name, end, _ in maxima}
        updates = pending.filter(is_within_offsets(through)).withColumn(
            "arrival_seq", F.col("arrival_seq") + base_seq
        )
        table.merge(
            updates,
            store.compact,
            through=through,
            last_seq=base_seq + max(seq for _, _, seq in maxima),
        )
    return table.read()


def merge_partitions(
    deliveries: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Overwrite `output_path/<topic>` with each topic's messages, using one global ordering across all topics.

    Any job can read the resulting tables as topics.
    """
    logs = {}
    for topic, messages in merge_deliveries(deliveries).items():
        schema = f"partition_id int, log_offset bigint, {MESSAGE_SCHEMA}"
        table = VersionedTable(messages.sparkSession, f"{output_path}/{topic}", schema)
        table.replace(messages)
        logs[topic] = table.read()
    return logs


def quarantine_rejects(
    inspected_by_source: Mapping[str, DataFrame], output_path: str
) -> DataFrame:
    """Overwrite `output_path` with each source's rejected messages and return daily outcome counts for all messages."""
    outcome_log = checkpoint(ingest.build_outcome_log(inspected_by_source))
    table = VersionedTable(
        outcome_log.sparkSession,
        output_path,
        f"source string, {MESSAGE_SCHEMA}, outcome string",
    )
    table.replace(outcome_log.filter(F.col("outcome") != ingest.ACCEPTED))
    return ingest.daily_outcomes(outcome_log)


def decode_feature_log(messages: DataFrame, output_path: str) -> DataFrame:
    """Decode a raw feature log into typed records and overwrite `output_path`."""
    table = VersionedTable(messages.sparkSession, output_path, FEATURE_RECORDS.schema)
    table.replace(ingest.decode_features(messages))
    return table.read()


def encode_feature_log(records: DataFrame, output_path: str) -> DataFrame:
    """Overwrite `output_path` with the records as keyed JSON messages, globally sorted by key and arrival order.

    The sort uses range partitioning, so a hot key spans several consecutive files instead of skewing one task.
    """
    sorted_records = store.filter_valid_keys(records).orderBy(
        F.concat_ws(":", *store.KEY), "arrival_seq"
    )
    table = VersionedTable(
        records.sparkSession, output_path, f"{MESSAGE_SCHEMA}, computed_at_text string"
    )
    table.replace(with_feature_message(sorted_records))
    return table.read()
