"""Batch jobs that export, version and update the feature store. Each writes a table and returns it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC, FeatureSpec
from tidemark.functions.display import strip_whitespace
from tidemark.functions.instants import is_on_utc_date
from tidemark.jobs.calendar import get_arrival_dates
from tidemark.operators import store
from tidemark.operators.features import latest_numeric_records, filter_valid_events
from tidemark.operators.ingest import decode_features
from tidemark.sources.outputs import KeyedTable, Split, VersionedTable
from tidemark.sources.tables import RECORD_SCHEMA


def export_listing(messages: DataFrame, output_path: str) -> DataFrame:
    """Overwrite `output_path` with all current values from a raw feature log, numbered and globally sorted."""
    display_cols = (
        "value_double",
        "value_json",
        "computed_at_text AS computed_at",
        "shown",
    )
    values = store.current_values(
        decode_features(messages).selectExpr("arrival_seq", *store.KEY, *display_cols)
    )
    schema = (
        "entity_id string, feature_name string, list_position bigint,"
        " value_double double, value_json string, computed_at string, shown string"
    )
    table = VersionedTable(messages.sparkSession, output_path, schema)
    table.replace(store.with_list_position(values).orderBy("list_position"))
    return table.read()


def export_vectors(records: DataFrame, output_path: str) -> DataFrame:
    """Overwrite `output_path` with one wide row of current features per entity."""
    vectors = store.feature_vectors(records)
    table = VersionedTable(
        records.sparkSession, output_path, vectors.schema.toNullable().toDDL()
    )
    table.replace(vectors)
    return table.read()


def merge_backfill(
    events: DataFrame, records: DataFrame, path: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Upsert recomputed numeric features into the store at `path`. The first run initialises it from `records`."""
    table = VersionedTable(
        events.sparkSession, path, f"{RECORD_SCHEMA}, outcome string"
    )
    if not table.versions():
        table.replace(
            store.current_values(records).withColumn("outcome", F.lit("untouched"))
        )
    table.replace(
        store.upsert_by_window(
            table.read(), latest_numeric_records(filter_valid_events(events), spec)
        )
    )
    return table.read()


def daily_store_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of daily feature store snapshots.

    Rows that changed since the previous day have a `change_kind` and are stored in a separate partition.
    """
    schema = (
        f"version_date date, {RECORD_SCHEMA}, change_kind string, arrival_seq bigint"
    )
    return VersionedTable(
        spark, path, schema, Split("is_changed", F.isnotnull("change_kind").cast("int"))
    )


def write_daily_versions(
    records: DataFrame, output_path: str, through: date | None = None
) -> DataFrame:
    """Write a snapshot for each arrival date after the latest version and return the changed rows of all versions.

    Each date is written only once. If records are still arriving, pass the last complete date as `through`.
    """
    records = store.filter_valid_keys(records)
    table = daily_store_table(records.sparkSession, output_path)
    for day in get_arrival_dates(
        records, after=table.note().get("date"), through=through
    ):
        snapshot = store.build_next_version(
            table.read(), records.filter(is_on_utc_date(F.col("arrived_at"), day))
        )
        table.replace(
            snapshot.withColumn("version_date", F.lit(day)), date=day.isoformat()
        )
    return table.read_history(parts=[1]).drop("arrival_seq")


def lookup_entity(table: KeyedTable, entity_id: str) -> DataFrame:
    """Return an entity's rows from the store, sorted by feature name. Only that entity's bucket is read."""
    return table.read_key(strip_whitespace(F.lit(entity_id))).orderBy("feature_name")
