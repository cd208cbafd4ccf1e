"""Cluster users by the category distribution of their events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import Lookup
from tidemark.session import checkpoint


def _compute_centroid_distances(
    user_shares: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Compute each user's squared `distance` to the centroid of their `segment`, and find their `nearest` segment.

    `user_shares` holds each user's segment and `share` of each category; `sizes` maps each segment to its user count.
    """
    mean_shares = (
        F.expr(f"sum(if(segment = {n}, share, 0)) / {size} AS mean_{n}")
        for n, size in sizes.items()
    )
    centroids = Lookup(user_shares.groupBy("category").agg(*mean_shares), "category")
    squared_norms = centroids.table.selectExpr(
        *(f"sum(mean_{n} * mean_{n})" for n in sizes)
    ).first()

    def build_candidate(segment: int, squared_norm: float) -> Column:
        # |p - m|^2 = |m|^2 + dot(p, p - 2m), so the sum only needs the categories that the user has.
        distance = F.greatest(
            F.lit(0.0),
            F.expr(f"sum(share * (share - 2 * mean_{segment}))") + squared_norm,
        )
        is_move = F.col("segment") != segment
        return F.struct(
            distance.alias("distance"),
            is_move.alias("is_move"),
            F.lit(segment).alias("segment"),
        )

    return (
        centroids.join(user_shares, spread_by="user_id", costly=True)
        .groupBy("user_id", "segment")
        .agg(F.array(*map(build_candidate, sizes, squared_norms)).alias("options"))
        .selectExpr(
            "user_id",
            "segment",
            "filter(options, option -> NOT option.is_move)[0].distance AS distance",
            "array_min(options).segment AS nearest",
        )
    )


def segment_users(
    categorised: DataFrame,
    num_segments: int = 8,
    tolerance: float = 0.03,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each user's `top_category`, `segment` and squared `distance` to the segment's centroid.

    Runs k-means on sparse rows, so the number of categories is unbounded. It is initialised with one segment for each
    of the most common top categories and one for all other users, and iterations never worsen that clustering. It
    converges once the fraction of users closer to another centroid is at most `tolerance`, and raises `RuntimeError`
    if that takes more than `max_iterations`.
    """
    counts = checkpoint(
        categorised.groupBy("user_id", "category").agg(F.count("*").alias("events"))
    )
    top_category = F.expr("min_by(category, struct(-events, category)) AS top_category")
    profiles = checkpoint(
        counts.groupBy("user_id").agg(top_category, F.sum("events").alias("total"))
    )
    shares = checkpoint(
        counts.join(profiles, "user_id").selectExpr(
            "user_id", "category", "events / total AS share"
        )
    )

    top_rows = (
        profiles.groupBy("top_category")
        .count()
        .orderBy(F.desc("count"), "top_category")
        .take(num_segments - 1)
    )
    seeds = F.lit([row.top_category for row in top_rows]).cast("array<string>")
    users = profiles.select(
        "user_id",
        F.array_position(seeds, F.col("top_category")).cast("int").alias("segment"),
    )
    sizes = dict(users.groupBy("segment").count().collect())
    if not sizes:
        return profiles.selectExpr(
            "user_id", "top_category", "0 AS segment", "0D AS distance"
        )

    for _ in range(max_iterations):
        distances = checkpoint(
            _compute_centroid_distances(shares.join(users, "user_id"), sizes)
        )
        segment_stats = (
            distances.groupBy("nearest")
            .agg(F.count("*"), F.expr("count_if(nearest != segment)"))
            .collect()
        )
        if sum(
            num_reassigned for _, _, num_reassigned in segment_stats
        ) <= tolerance * sum(sizes.values()):
            break
        users = distances.selectExpr("user_id", "nearest AS segment")
        sizes = {segment: size for segment, size, _ in segment_stats}
    else:
        raise RuntimeError(
            f"the segments have not settled after {max_iterations} iterations"
        )
    return profiles.join(distances, "user_id").select(
        "user_id", "top_category", "segment", "distance"
    )
