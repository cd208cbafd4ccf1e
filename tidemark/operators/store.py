"""Read and update the feature store, which holds the last record to arrive for each entity and feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.definitions import CATEGORY_AFFINITY, ENGAGEMENT_RATE, FEATURE_NAMES
from tidemark.functions.display import strip_whitespace
from tidemark.functions.instants import whole_seconds_between
from tidemark.operators.joins import Lookup, as_of_join
from tidemark.operators.ordered import Ordering, latest
from tidemark.session import checkpoint

KEY = ("entity_id", "feature_name")
VALUE = ("computed_at", "value_double", "value_json")
# Display columns of a record decoded from a message.
DISPLAYED = ("computed_at_text", "shown")


def has_valid_key() -> Column:
    return F.expr("entity_id != '' AND feature_name != ''")


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Drop records whose entity or feature is null or empty; the store cannot serve them."""
    return records.filter(has_valid_key())


def current_values(records: DataFrame) -> DataFrame:
    """Return the latest record per key by arrival order, even if it belongs to an older window."""
    return latest(filter_valid_keys(records), KEY)


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest unparsed message per key. A null payload is a tombstone that deletes its key."""
    return latest(messages.filter("message_key IS NOT NULL"), ["message_key"]).filter(
        "payload IS NOT NULL"
    )


def with_list_position(store: DataFrame) -> DataFrame:
    """Add `list_position`, a global row number ordered by entity and then feature."""
    rows = checkpoint(store)
    return Ordering.balanced(rows, [], KEY).numbered(rows, "list_position")


def get_entity_features(records: DataFrame, search_id: str) -> DataFrame:
    """Return one entity's current features sorted by name. The filter is pushed down to limit the data scanned."""
    entity_records = records.filter(
        F.col("entity_id") == strip_whitespace(F.lit(search_id))
    )
    return current_values(entity_records).orderBy("feature_name")


def deduplicate_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct requests with the trimmed `search_id` as `entity_id`, dropping null or blank ids."""
    normalised = requests.select(
        "request_id", *extra_cols, strip_whitespace("search_id").alias("entity_id")
    )
    return normalised.filter("entity_id != ''").distinct()


def lookup_current_features(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Join each request to its entity's current features, numbered in name order."""
    name_window = Window.partitionBy("entity_id").orderBy("feature_name")
    features = current_values(records).select(
        *KEY, F.row_number().over(name_window).alias("name_position"), *VALUE
    )
    joined = Lookup(features, "entity_id").join(
        deduplicate_requests(requests), spread_by="request_id", costly=True
    )
    return joined.select(
        "request_id", "feature_name", "name_position", "entity_id", *VALUE
    )


def _values_as_of_request(
    requests: DataFrame, log: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per request and feature available at request time, with the as-of record in `match`."""
    first_seen = Lookup(
        log.groupBy(*KEY).agg(F.min("arrived_at").alias("since")), "entity_id"
    )
    keys = (
        first_seen.join(requests, spread_by="request_id", costly=True)
        .filter("since <= requested_at")
        .drop("since")
    )
    return as_of_join(
        keys,
        log,
        KEY,
        value_cols,
        "requested_at",
        "arrived_at",
        fact_id="request_id",
        costly=True,
    )


def lookup_features_as_of(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Join each request to its entity's features as of the request time, and compute their age."""
    distinct_requests = deduplicate_requests(requests, "requested_at")
    matches = _values_as_of_request(
        distinct_requests, filter_valid_keys(records), ["arrived_at", *VALUE]
    )
    age = whole_seconds_between("match.arrived_at", "requested_at").alias("age_seconds")
    match_cols = (f"match.{name}" for name in ("arrival_seq", *VALUE))
    return matches.select("request_id", "feature_name", "entity_id", *match_cols, age)


def lookup_live_features(
    requests: DataFrame, stored: DataFrame, records: DataFrame
) -> DataFrame:
    """Look up features in `stored` rows and in newer `records` whose `clock` is at or before the request time.

    `requests` comes from `deduplicate_requests`. A request with no matching features gets one row with `found` false.
    """
    value_cols = ["value_double", "value_json", *DISPLAYED]
    log = stored.select(
        *KEY, *value_cols, "arrival_seq", F.lit(-(2**63)).alias("arrived_at")
    ).union(records.select(*KEY, *value_cols, "arrival_seq", F.unix_micros("clock")))
    requests_micros = requests.withColumn("requested_at", F.unix_micros("requested_at"))
    matches = _values_as_of_request(requests_micros, checkpoint(log), value_cols)
    name_window = Window.partitionBy("request_id").orderBy("feature_name")
    return requests.join(
        matches.select("request_id", "feature_name", "match.*"), "request_id", "left"
    ).withColumns(
        {
            "name_position": F.count("feature_name").over(name_window).cast("int"),
            "found": F.isnotnull("feature_name"),
            "computed_at": F.col("computed_at_text"),
        }
    )


def feature_vectors(records: DataFrame) -> DataFrame:
    """Pivot the current values of the four features into one wide row per entity."""
    feature_name = F.col("feature_name")
    is_content = feature_name == ENGAGEMENT_RATE
    entity_kind = (
        F.when(F.bool_and(is_content), "content")
        .when(F.bool_or(is_content), "both")
        .otherwise("user")
    )

    def pivot_feature(feature: str) -> Column:
        column = "value_json" if feature == CATEGORY_AFFINITY else "value_double"
        return F.max(F.when(feature_name == feature, F.col(column))).alias(feature)

    return (
        current_values(records.filter(feature_name.isin(*FEATURE_NAMES)))
        .groupBy("entity_id")
        .agg(
            entity_kind.alias("entity_kind"),
            *map(pivot_feature, FEATURE_NAMES),
            F.min("computed_at").alias("oldest_computed_at"),
            F.max("computed_at").alias("newest_computed_at"),
        )
    )


def latest_window_records(records: DataFrame) -> DataFrame:
    """Return the latest window's record per key, so that correcting an old window cannot overwrite a newer value."""
    return latest(filter_valid_keys(records), KEY, by="computed_at")


def upsert_by_window(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert one candidate per key unless the stored window is newer, and record the result in `outcome`."""
    existing = stored.select(*KEY, F.struct(*VALUE).alias("old"))
    incoming = filter_valid_keys(candidates).select(*KEY, F.struct(*VALUE).alias("new"))
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "untouched")
        .when(F.expr("old.computed_at > new.computed_at"), "kept")
        .otherwise("updated")
    )
    return (
        existing.join(incoming, list(KEY), "full")
        .withColumn("outcome", outcome)
        .withColumn(
            "winner", F.expr("if(outcome IN ('inserted', 'updated'), new, old)")
        )
        .select(*KEY, "winner.*", "outcome")
    )


def build_next_version(previous: DataFrame, records: DataFrame) -> DataFrame:
    """Apply log records to a store version. `change_kind` marks the keys that are new or whose value changed."""
    record = F.struct("arrival_seq", F.struct(*VALUE).alias("value"))
    existing = previous.select(*KEY, record.alias("old"))
    incoming = (
        filter_valid_keys(records)
        .groupBy(*KEY)
        .agg(F.max_by(record, "arrival_seq").alias("new"))
    )
    change_kind = F.when(F.isnull("old"), "inserted").when(
        F.expr("old.value != winner.value"), "updated"
    )
    return (
        existing.join(incoming, list(KEY), "full")
        .withColumn("winner", F.greatest("old", "new"))
        .select(
            *KEY,
            "winner.value.*",
            "winner.arrival_seq",
            change_kind.alias("change_kind"),
        )
    )
