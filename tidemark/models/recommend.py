"""Recommend unseen items without a cross join of users and items.

Both recommenders group items by category or cluster (the `shelf` column) and score an item as the user's affinity for
its group times a per-item score. The order within a group is therefore the same for all users, so a user's top items
are always among the first few unseen items of each group. Only those candidates are scored, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import fraction_sort_key
from tidemark.operators.catalogue import current_categories, with_current_category
from tidemark.operators.features import CONTENT_COUNTERS, sum_counters, with_counters
from tidemark.operators.joins import Lookup, Salting
from tidemark.operators.ordered import Ordering, top_n_per_key
from tidemark.session import checkpoint, shuffle_partitions

NUM_ITEM_CLUSTERS = 16
# Candidate pseudo-counts, in items, for smoothing a user's affinity towards the global average.
PRIOR_WEIGHTS = (2, 5, 15, 50, 200)
HOLDOUT_FRACTION = 0.1
# Affinities are used only if they beat the popularity baseline on held-out pairs by this many standard errors.
STANDARD_ERRORS = 3

# The number of top ranks per group tracked in the seen-items bitmask, one for each bit of a long.
_BITMASK_RANKS = 64
_SENTINEL_RANK = 2**62


def top_unseen_items(
    items: DataFrame,
    score_cols: Sequence[Column],
    seen: DataFrame,
    affinities: DataFrame,
    places: int,
) -> DataFrame:
    """Return the top `places` unseen items for each user and item group (`shelf`) in `affinities`.

    Items are ranked by `score_cols` descending, then by id. Most users only need a group's top-ranked items, a set that
    stays small regardless of catalogue size. The others fall back to a search of the whole group. All columns of
    `items` and `affinities` are preserved.
    """
    sort_keys = {f"_key_{index}": -value for index, value in enumerate(score_cols)}
    keyed = checkpoint(items.withColumns(sort_keys))
    ordering = Ordering.balanced(keyed, ["shelf"], [*sort_keys, "content_id"])
    ranked_items = Lookup(
        ordering.numbered(keyed, "rank").drop(*sort_keys), "shelf", "rank"
    )
    if places > _BITMASK_RANKS:
        return _unseen_from_rank_gaps(ranked_items, seen, affinities, places)

    seen = seen.select("user_id", "content_id")
    top_items = Lookup(
        ranked_items.table.filter(F.col("rank") <= _BITMASK_RANKS), "shelf", "rank"
    )
    seen_top_items = (
        top_items.on("content_id")
        .join(seen, spread_by="user_id")
        .groupBy("user_id", "shelf")
    )
    seen_masks = checkpoint(
        seen_top_items.agg(F.expr("bit_or(shiftleft(1L, int(rank) - 1)) AS _taken"))
    )
    with_masks = (
        affinities.dropna(subset="user_id")
        .join(seen_masks, ["user_id", "shelf"], "left")
        .fillna(0, "_taken")
    )
    needs_fallback = F.bit_count("_taken") + places > _BITMASK_RANKS
    candidates = _unseen_from_bitmask(
        top_items, with_masks.filter(~needs_fallback), places
    )

    fallback_keys = Lookup(
        seen_masks.filter(needs_fallback).select("user_id", "shelf"), "user_id", "shelf"
    )
    if fallback_keys.table.isEmpty():
        return candidates
    fallback_seen = checkpoint(
        fallback_keys.on("user_id").join(seen, "left_semi", spread_by="content_id")
    )
    fallback_affinities = checkpoint(
        fallback_keys.join(affinities, "left_semi", spread_by="shelf")
    )
    return candidates.unionByName(
        _unseen_from_rank_gaps(ranked_items, fallback_seen, fallback_affinities, places)
    )


def _unseen_from_bitmask(
    top_items: Lookup, affinities: DataFrame, places: int
) -> DataFrame:
    """Find unseen items from the unset bits of `_taken`. Output is co-located by user, which makes ranking cheap."""
    by_user = affinities.repartition(
        shuffle_partitions(affinities.sparkSession), "user_id"
    ).sortWithinPartitions("user_id")
    # Shift out the bits of later ranks, leaving this rank's bit as the sign bit.
    prefix_mask = F.expr(f"shiftleft(_taken, {_BITMASK_RANKS} - rank)")
    ranks = by_user.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.bit_count("_taken") + places))
    )
    unseen_ranks = ranks.filter(
        (prefix_mask >= 0) & (F.col("rank") - F.bit_count(prefix_mask) <= places)
    )
    return top_items.join(
        unseen_ranks.drop("_taken"), spread_by="user_id", costly=True
    ).drop("rank")


def _unseen_from_rank_gaps(
    ranked_items: Lookup, seen: DataFrame, affinities: DataFrame, places: int
) -> DataFrame:
    """Find unseen items from the gaps between seen ranks, so the cost scales with the number of seen items."""
    seen_ranks = ranked_items.on("content_id").join(
        seen.select("user_id", "content_id"), spread_by="user_id"
    )
    sentinels = affinities.select(
        "user_id", "shelf", F.lit(_SENTINEL_RANK).alias("rank")
    )
    boundaries = checkpoint(seen_ranks.select(sentinels.columns).unionByName(sentinels))
    gap_start = F.zeroifnull("previous") + 1
    gap_end = F.least(F.col("rank") - 1, F.zeroifnull("skipped") + places)
    unseen_ranks = (
        Ordering.balanced(boundaries, ["user_id", "shelf"], ["rank"])
        .before(boundaries, previous=(F.max, F.col("rank")), skipped=(F.sum, F.lit(1)))
        .filter(gap_start <= gap_end)
        .join(affinities, ["user_id", "shelf"])
        .select(
            *affinities.columns, F.explode(F.sequence(gap_start, gap_end)).alias("rank")
        )
    )
    return ranked_items.join(unseen_ranks, spread_by="user_id", costly=True).drop(
        "rank"
    )


def recommend_by_affinity(
    events: DataFrame, changelog: DataFrame, places: int = 5
) -> DataFrame:
    """Rank unseen items by the user's event count in the item's current category times its all-time engagement rate."""
    counts = (
        with_counters(events)
        .groupBy("user_id", "content_id")
        .agg(*sum_counters(CONTENT_COUNTERS))
    )
    categorised = with_current_category(
        counts, current_categories(changelog), spread_by="user_id", costly=True
    )
    pairs = checkpoint(categorised.withColumnRenamed("category", "shelf"))
    items = pairs.groupBy("content_id", "shelf").agg(
        *sum_counters(["views", "likes_shares"])
    )
    affinities = pairs.groupBy("user_id", "shelf").agg(
        F.sum("events").alias("affinity")
    )

    views = F.col("views")
    likes = F.col("likes_shares")
    eligible_items = items.filter((views > 0) & (likes > 0))
    candidates = top_unseen_items(
        eligible_items, fraction_sort_key(likes, views), pairs, affinities, places
    )
    weighted = F.col("affinity").cast("decimal(18,0)") * likes.cast("decimal(18,0)")
    order = [
        *(sort_key.desc() for sort_key in fraction_sort_key(weighted, views)),
        "content_id",
    ]
    ranked = top_n_per_key(candidates, ["user_id"], order, places).withColumn(
        "score", weighted.cast("double") / views
    )
    return ranked.selectExpr(
        "user_id", "place", "content_id", "shelf AS category", "score"
    )


def _with_als_ids(pairs: DataFrame) -> DataFrame:
    """Add the integer id columns `user_id_alias` and `content_id_alias`.

    ALS requires integer ids and processes all pairs for an id in one task. Ids are therefore hashed, and hot ids are
    salted into several aliases. A hash collision can assign an item to the wrong cluster but cannot drop it.
    """
    aliased = pairs
    for column, other in (("user_id", "content_id"), ("content_id", "user_id")):
        aliased = (
            Salting(pairs, [column])
            .spread(aliased, other)
            .withColumn(f"{column}_alias", F.hash(column, "_salt"))
        )
    return aliased.drop("_salt")


def _fit_item_clusters(
    pairs: DataFrame, user_counts: DataFrame, shelves: int
) -> Lookup:
    """Return each item's number of `users` and its cluster (`shelf`), the index of its largest non-negative ALS factor.

    `user_counts` holds the `count` of users for each item alias. Items that appear only in held-out pairs are assigned
    to cluster 0.
    """
    blocks = shuffle_partitions(pairs.sparkSession)
    als = ALS(
        userCol="user_id_alias",
        itemCol="content_id_alias",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=0,
    )
    als.setParams(
        rank=shelves,
        implicitPrefs=True,
        nonnegative=True,
        alpha=10.0,
        regParam=0.1,
        maxIter=6,
    )
    factors = als.fit(
        pairs.filter("NOT is_held_out").withColumn("rating", F.lit(1.0))
    ).itemFactors
    clusters = factors.selectExpr(
        "id AS content_id_alias",
        "array_position(features, array_max(features)) AS shelf",
    )
    items = (
        user_counts.join(clusters, "content_id_alias", "left")
        .fillna(0, "shelf")
        .groupBy("content_id")
        .agg(
            F.sum("count").alias("users"),
            F.min_by("shelf", "content_id_alias").cast("int").alias("shelf"),
        )
    )
    return Lookup(items, "content_id")


def _count_by_cluster(pairs: DataFrame, items: Lookup) -> DataFrame:
    """Count each user's seen and held-out items, per cluster and in total.

    `average` is the cluster's share of all user-item pairs.
    """
    sizes = dict(items.table.groupBy("shelf").sum("users").collect())

    def build_cluster_stats(cluster: int) -> Column:
        average = F.lit(sizes[cluster] / sum(sizes.values())).alias("average")
        counts = (
            f"count_if(shelf = {cluster}) AS seen",
            f"count_if(shelf = {cluster} AND is_held_out) AS held",
        )
        return F.struct(F.lit(cluster).alias("shelf"), average, *map(F.expr, counts))

    totals = F.count("*").alias("all_seen"), F.count_if("is_held_out").alias("all_held")
    user_stats = checkpoint(
        items.join(pairs, spread_by="user_id")
        # Repartition before aggregating, because the pair rows are much narrower than the aggregated rows.
        .repartition(shuffle_partitions(pairs.sparkSession), "user_id_alias")
        .groupBy("user_id")
        .agg(*totals, F.array(*map(build_cluster_stats, sizes)).alias("shelves"))
    )
    return user_stats.select("user_id", "all_seen", "all_held", F.inline("shelves"))


def _lift(prior_weight: int) -> Column:
    """Return the smoothed ratio of a cluster's share of a user's items to its global share.

    The user's held-out pairs are excluded.
    """
    return F.expr(
        f"((seen - held) / average + {prior_weight}) / (all_seen - all_held + {prior_weight})"
    )


def _tune_prior_weight(
    pairs: DataFrame, user_counts: DataFrame, shelves: int
) -> int | None:
    """Return the prior weight that best predicts held-out pairs, or None if none significantly beats popularity."""
    split = pairs.withColumn(
        "is_held_out", F.hash("user_id", "content_id") / 2**32 + 0.5 < HOLDOUT_FRACTION
    )
    if split.filter("NOT is_held_out").isEmpty():
        return None
    gains = (F.log(_lift(weight)) for weight in PRIOR_WEIGHTS)
    held_out = F.col("held")
    lower_bounds = (
        F.sum(held_out * gain) - STANDARD_ERRORS * F.sqrt(F.sum(held_out * gain**2))
        for gain in gains
    )
    results = (
        _count_by_cluster(split, _fit_item_clusters(split, user_counts, shelves))
        .agg(*lower_bounds)
        .first()
    )
    gain, weight = max(zip(results, PRIOR_WEIGHTS, strict=True))
    return weight if gain > 0 else None


def recommend_by_als(
    history: DataFrame, places: int = 10, shelves: int = NUM_ITEM_CLUSTERS
) -> DataFrame:
    """Rank unseen items by their number of users times the user's lift for the item's ALS cluster.

    The prior weight that smooths the lift is tuned on held-out pairs, and the model is then refitted on all pairs.
    If personalisation gives no significant gain, items are ranked purely by popularity, and the score is scaled by a
    confidence factor based on the user's item count.
    """
    pairs = checkpoint(
        history.select("user_id", "content_id")
        .distinct()
        .withColumn("is_held_out", F.lit(False))
    )
    pairs = _with_als_ids(pairs)
    user_counts = checkpoint(pairs.groupBy("content_id", "content_id_alias").count())
    if (weight := _tune_prior_weight(pairs, user_counts, shelves)) is None:
        items = user_counts.groupBy("content_id").agg(
            F.sum("count").alias("users"), F.lit(0).alias("shelf")
        )
        affinities = pairs.groupBy("user_id").agg(
            F.lit(0).alias("shelf"), F.expr("count(*) / (count(*) + 1) AS lift")
        )
    else:
        item_clusters = _fit_item_clusters(pairs, user_counts, shelves)
        items = item_clusters.table
        affinities = _count_by_cluster(pairs, item_clusters).select(
            "user_id", "shelf", _lift(weight).alias("lift")
        )
    candidates = top_unseen_items(items, [F.col("users")], pairs, affinities, places)
    scored = candidates.selectExpr("user_id", "content_id", "lift * users AS score")
    ranked = top_n_per_key(scored, ["user_id"], [F.desc("score"), "content_id"], places)
    return ranked.select("user_id", "place", "content_id", "score")
