"""The content catalogue, stored as a changelog of full-row upserts.

Arrival order determines which row is current. `publish_timestamp` is an attribute, not a version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC, UNKNOWN, Windowing
from tidemark.functions.instants import utc_date
from tidemark.operators.features import (
    content_events,
    assign_windows,
    rate_columns,
    sum_counters,
    with_counters,
)
from tidemark.operators.joins import Lookup, as_of_join
from tidemark.operators.ordered import Ordering, latest


def fill_unknown(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(UNKNOWN))


def listed(changelog: DataFrame) -> DataFrame:
    return changelog.filter("content_id IS NOT NULL")


def current_catalogue(changelog: DataFrame) -> DataFrame:
    """Return the latest row for each item, with its number of `versions`."""
    return latest(listed(changelog), ["content_id"], versions=F.count("*"))


def category_intervals(changelog: DataFrame) -> DataFrame:
    """Build each item's category history (SCD Type 2) as arrival-order intervals [`from_seq`, `to_seq`)."""
    updates = listed(changelog).select(
        "content_id", "arrival_seq", fill_unknown("category").alias("category")
    )
    ordering = Ordering.balanced(updates, ["content_id"], ["arrival_seq"])
    runs = ordering.with_runs(
        updates, F.col("category") != F.col("previous.category"), "category"
    )

    # The first row of a run also closes the previous run, so emit it for both versions.
    is_own_run = F.col("version") == F.col("run_number")
    versions = F.expr(
        "sequence(run_number - int(starts_run AND run_number > 1), run_number)"
    )
    return (
        runs.withColumn("version", F.explode(versions))
        .groupBy("content_id", "version")
        .agg(
            F.min("arrival_seq").alias("from_seq"),
            F.max(F.when(~is_own_run, F.col("arrival_seq"))).alias("to_seq"),
            F.min_by("category", "arrival_seq").alias("category"),
            F.count_if(is_own_run).alias("records"),
        )
        .select("content_id", "from_seq", "to_seq", "version", "category", "records")
    )


def with_metadata_on_arrival(
    events: DataFrame, changelog: DataFrame, *attributes: str, costly: bool = False
) -> DataFrame:
    """Enrich each event with its content's attributes as of its arrival, and the matched row's `metadata_seq`.

    On a tie in arrival order, the metadata is applied first. Missing or null attributes default to `Unknown`.
    """
    matched = as_of_join(events, changelog, ["content_id"], attributes, costly=costly)
    attribute_cols = {name: fill_unknown(f"match.{name}") for name in attributes}
    return matched.withColumns(
        {**attribute_cols, "metadata_seq": F.col("match.arrival_seq")}
    ).drop("match")


def with_category_on_arrival(
    events: DataFrame, changelog: DataFrame, costly: bool = False
) -> DataFrame:
    return with_metadata_on_arrival(events, changelog, "category", costly=costly)


def current_categories(changelog: DataFrame) -> Lookup:
    """Build a lookup of each item's latest category that can be reused across joins."""
    items = latest(
        listed(changelog).select("content_id", "arrival_seq", "category"),
        ["content_id"],
    )
    return Lookup(
        items.select("content_id", fill_unknown("category").alias("category")),
        "content_id",
    )


def with_current_category(
    df: DataFrame,
    categories: Lookup,
    spread_by: str = "arrival_seq",
    costly: bool = False,
) -> DataFrame:
    """Add the current `category` of each row's content, and `is_listed`, which flags content found in the catalogue."""
    joined = categories.join(df, "left", spread_by, costly)
    return joined.withColumns(
        {"category": fill_unknown("category"), "is_listed": F.isnotnull("category")}
    )


def count_miss_reasons(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Count each day's events by category lookup outcome: either matched or the reason for the miss."""
    outcome = (
        F.when(F.isnull("content_id"), "no_content_id")
        .when(F.isnull("is_listed"), "never_listed")
        .when(~F.col("has_match"), "not_yet_listed")
        .when(~F.col("has_category"), "null_category")
        .otherwise("matched")
    )
    item_counts = (
        as_of_join(events, changelog, ["content_id"], ["category"])
        .groupBy(
            "content_id",
            utc_date("event_time").alias("event_date"),
            F.isnotnull("match").alias("has_match"),
            F.isnotnull("match.category").alias("has_category"),
        )
        .agg(F.count("*").alias("events"))
    )
    catalogue_ids = (
        listed(changelog)
        .select("content_id", F.lit(True).alias("is_listed"))
        .distinct()
    )
    return (
        item_counts.join(catalogue_ids, "content_id", "left")
        .groupBy("event_date", outcome.alias("outcome"))
        .agg(F.sum("events").alias("events"), F.count("content_id").alias("contents"))
        .withColumn(
            "share",
            F.col("events") / F.sum("events").over(Window.partitionBy("event_date")),
        )
    )


def restated_affinity(
    events: DataFrame, changelog: DataFrame, windowing: Windowing = DEFAULT_SPEC.user
) -> DataFrame:
    """Return the affinity counts that differ between the categories as of arrival and the current categories."""
    windowed = assign_windows(events, windowing).select(
        "arrival_seq", "user_id", "content_id", "window_end"
    )
    restated = with_current_category(
        windowed, current_categories(changelog)
    ).withColumnRenamed("category", "restated")
    stack_expr = "stack(2, category, 1, 0, restated, 0, 1) AS (category, original_events, restated_events)"
    return (
        with_category_on_arrival(restated, changelog, costly=True)
        .selectExpr("user_id", "window_end", stack_expr)
        .groupBy("user_id", "window_end", "category")
        .agg(*sum_counters(["original_events", "restated_events"]))
        .filter("original_events != restated_events")
    )


def engagement_by_category_and_creator(
    events: DataFrame, changelog: DataFrame
) -> DataFrame:
    """Compute the daily reach and engagement rate for each category and each creator."""
    enriched = with_metadata_on_arrival(
        content_events(events), changelog, "category", "creator_id"
    )
    stack_expr = (
        "stack(2, 'category', category, 'creator', creator_id) AS (dimension, member)"
    )
    return (
        with_counters(enriched)
        .withColumn("event_date", utc_date("event_time"))
        .selectExpr(
            "event_date", "content_id", "user_id", "views", "likes_shares", stack_expr
        )
        .groupBy("event_date", "dimension", "member")
        .agg(
            F.count_distinct("content_id").alias("contents"),
            F.count_distinct("user_id").alias("users"),
            *sum_counters(["views", "likes_shares"]),
        )
        .withColumns(rate_columns("content"))
    )
