"""Iterative graph algorithms over user-item interaction events.

PageRank edges are aggregated, salted and partitioned once, then reused in every iteration. Only scores are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.definitions import UNKNOWN
from tidemark.models.propagation import propagate_labels
from tidemark.operators.catalogue import current_categories, with_current_category
from tidemark.operators.features import sum_counters
from tidemark.operators.joins import Lookup, Salting
from tidemark.operators.ordered import Ordering
from tidemark.session import cached, checkpoint, shuffle_partitions
from tidemark.staging import stage, stage_step

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 3


@contextmanager
def _edge_propagator(edges: DataFrame, source: str, target: str) -> Iterator[Step]:
    """Yield a function that propagates each `source` node's `score` to its targets, multiplied by the edge `weight`."""
    edges = checkpoint(edges.select(source, target, "weight"))
    salting = Salting(edges, [source])
    salted_edges = salting.spread(edges, target).repartition(
        shuffle_partitions(edges.sparkSession), *salting.join_keys
    )

    def propagate(scores: DataFrame) -> DataFrame:
        return (
            salting.join(cached_edges, scores)
            .withColumn("score", F.expr("score * weight"))
            .drop(source, "weight")
        )

    with cached(salted_edges.sortWithinPartitions(*salting.join_keys)) as cached_edges:
        yield propagate


def _iterate(step: Step, scores: DataFrame, iterations: int) -> DataFrame:
    for iteration in range(1, iterations + 1):
        scores = step(scores)
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = checkpoint(scores)
    return scores


def _count_transitions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return transition counts per `source`-`target` pair (`moves`) and per item (`moves_in`, `moves_out`)."""
    visits = events.select("user_id", "event_time", "arrival_seq", "content_id")
    lagged = Ordering.balanced(
        visits, ["user_id"], ["event_time", "arrival_seq"]
    ).with_previous(visits, "content_id")
    # Keep non-transition visits with a count of 0, so that items with no transitions still appear in the output.
    pairs = checkpoint(
        lagged.selectExpr(
            "coalesce(previous.content_id, content_id) AS source",
            "content_id AS target",
        )
        .groupBy("source", "target")
        .agg(F.expr("count_if(source != target) AS moves"))
    )
    endpoints = pairs.selectExpr(
        "stack(2, target, moves, 0L, source, 0L, moves) AS (content_id, moves_in, moves_out)"
    )
    return pairs.filter("moves > 0"), checkpoint(
        endpoints.groupBy("content_id").agg(*sum_counters(["moves_in", "moves_out"]))
    )


def _build_pagerank_edges(
    transitions: DataFrame, items: DataFrame, damping: float
) -> DataFrame:
    """Express one PageRank iteration as weighted edges between items (`#<id>`) and a teleport node (the empty string).

    The teleport node holds the rank to be redistributed uniformly: `1 - damping` of each item's rank, or all of it for
    dangling nodes. Every contribution to an item also goes to the teleport node in that proportion, which avoids a
    separate global aggregation in each iteration.
    """
    outgoing = Lookup(
        items.selectExpr("content_id AS source", "moves_out"), "source"
    ).join(transitions, spread_by="target")
    item_edges = outgoing.selectExpr(
        "'#' || source AS source", "target", f"{damping}D * moves / moves_out AS weight"
    )
    teleport_edges = items.selectExpr(
        "'' AS source",
        "content_id AS target",
        f"1D / {max(items.count(), 1)} AS weight",
    )

    teleport_probs = items.selectExpr(
        "content_id AS target", f"if(moves_out = 0, 1D, 1 - {damping}D) AS shared"
    )
    return (
        Lookup(teleport_probs, "target")
        .join(item_edges.unionByName(teleport_edges), spread_by="source", costly=True)
        .selectExpr(
            "source",
            "stack(2, '#' || target, weight, '', weight * shared) AS (target, weight)",
        )
        .groupBy("source", "target")
        .agg(*sum_counters(["weight"]))
    )


def compute_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over users' item-to-item transitions. Scores sum to 1."""
    transitions, items = _count_transitions(events)

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            propagate(scores)
            .groupBy(F.col("target").alias("source"))
            .agg(*sum_counters(["score"]))
        )

    # All rank starts on the teleport node, and one extra iteration distributes it uniformly.
    initial_scores = events.sparkSession.range(1).selectExpr(
        "'' AS source", "1D AS score"
    )
    with _edge_propagator(
        _build_pagerank_edges(transitions, items, damping), "source", "target"
    ) as propagate:
        scores = _iterate(update_scores, initial_scores, iterations + 1)
    return items.join(
        scores.filter("source != ''").selectExpr(
            "substr(source, 2) AS content_id", "score"
        ),
        "content_id",
    )


def propagate_categories(
    events: DataFrame, changelog: DataFrame, iterations: int = 5
) -> DataFrame:
    """Compute category scores for uncategorized items by label propagation over the user-item graph.

    Each iteration sets a user's score to the event-weighted mean of their items' scores, then sets each uncategorized
    item's score to the event-weighted mean of its users' scores. Categorized items are clamped to 1 for their category.
    """
    is_unknown = F.col("category") == UNKNOWN

    def count_events() -> DataFrame:
        """Count each user's events per uncategorized item and per known category, whose items have identical scores."""
        pairs = stage(
            events.groupBy("user_id", "content_id").agg(F.count("*").alias("events")),
            "pairs",
        )
        return (
            with_current_category(
                pairs, current_categories(changelog), spread_by="user_id"
            )
            .groupBy(
                "user_id",
                "category",
                F.when(is_unknown, F.col("content_id")).alias("content_id"),
            )
            .agg(*sum_counters(["events"]))
        )

    counts = stage_step(count_events, "counts")
    categorized = counts.filter(~is_unknown)
    uncategorized = counts.filter(is_unknown)
    agg_exprs = F.sum("events").alias("user_events"), F.count("content_id").alias(
        "user_links"
    )
    user_totals = Lookup(
        counts.groupBy("user_id").agg(*agg_exprs).filter("user_links > 0"), "user_id"
    )
    item_totals = Lookup(
        uncategorized.groupBy("content_id").agg(F.sum("events").alias("item_events")),
        "content_id",
    )
    categories = checkpoint(categorized.select("category").distinct())
    indexed_categories = Ordering.balanced(categories, [], ["category"]).numbered(
        categories, "number"
    )
    labels = Lookup(
        indexed_categories.selectExpr("category", "number - 1 AS label"), "category"
    )

    user_weights = user_totals.join(counts, spread_by="content_id").withColumn(
        "of_user", F.expr("events / user_events")
    )
    links = item_totals.join(
        user_weights.filter(is_unknown), spread_by="user_id", costly=True
    )
    fixed_scores = labels.join(
        user_weights.filter(~is_unknown), spread_by="user_id", costly=True
    )
    scores = propagate_labels(
        links.withColumn("of_item", F.expr("events / item_events")),
        fixed_scores.selectExpr("user_id", "label", "of_user AS score"),
        iterations,
    )
    return (
        labels.on("label")
        .join(scores, spread_by="content_id")
        .select("content_id", "category", "score")
    )
