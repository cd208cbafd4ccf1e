"""Top-N rankings computed directly from the features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.definitions import CATEGORY_AFFINITY
from tidemark.functions import payloads
from tidemark.operators.audit import latest_per_window
from tidemark.operators.ordered import top_n_per_key
from tidemark.session import checkpoint


def rank_trending_content(engagement: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top items by engagement rate in each window, breaking ties by most views and then by id."""
    order = [F.desc("engagement_rate"), F.desc("views"), "content_id"]
    return top_n_per_key(
        engagement.filter("engagement_rate > 0"), ["window_end"], order, top_n
    )


def rank_user_categories(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each user's most frequent categories across their stored affinity maps.

    Map values that are not positive integers are ignored.
    """
    affinities = latest_per_window(
        records.filter(F.col("feature_name") == CATEGORY_AFFINITY)
    )
    counts = checkpoint(
        affinities.select(
            "entity_id",
            F.explode(payloads.parse_entries(F.col("value_json"))).alias(
                "category", "count"
            ),
        )
        .withColumn("count", payloads.integer_or_null(F.col("count")))
        .filter("count > 0")
        .groupBy("entity_id", "category")
        .agg(F.sum(F.col("count").cast("decimal(19,0)")).alias("events"))
    )
    totals = counts.groupBy("entity_id").agg(F.sum("events").alias("total"))
    return (
        top_n_per_key(counts, ["entity_id"], [F.desc("events"), "category"], top_n)
        .join(totals, "entity_id")
        .selectExpr(
            "entity_id",
            "place",
            "category",
            "try_cast(events AS bigint) AS events",
            "double(events) / total AS share",
        )
    )
