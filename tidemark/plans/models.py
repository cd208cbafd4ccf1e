"""Queries that consume the features: rankings, recommendations, segments and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.definitions import DEFAULT_SPEC
from tidemark.models import graphs, predict, rankings, recommend
from tidemark.models.holdout import last_day_cutoff
from tidemark.models.segments import segment_users
from tidemark.operators.catalogue import current_categories, with_current_category
from tidemark.operators.features import window_features
from tidemark.plans import inputs


def trending_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by engagement rate in each sliding window."""
    ranked = rankings.rank_trending_content(
        window_features(inputs.events(spark, data_dir), DEFAULT_SPEC.content)
    )
    return ranked.select(
        "window_end", "place", "content_id", "views", "likes_shares", "engagement_rate"
    )


def user_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three categories from their stored affinity maps."""
    return rankings.rank_user_categories(inputs.records(spark, data_dir))


def affinity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen items per user, scored by category affinity times engagement rate."""
    return recommend.recommend_by_affinity(
        inputs.item_events(spark, data_dir), inputs.changelog(spark, data_dir)
    )


def content_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user with ALS, holding out the last day from training."""
    events = inputs.item_events(spark, data_dir)
    return recommend.recommend_by_als(
        events.filter(F.col("event_time") <= last_day_cutoff(events))
    )


def content_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over users' item-to-item transitions."""
    return graphs.compute_pagerank(inputs.item_events(spark, data_dir))


def infer_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use label propagation to infer categories for items that have none in the catalogue."""
    return graphs.propagate_categories(
        inputs.item_events(spark, data_dir), inputs.changelog(spark, data_dir)
    )


def user_affinity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into up to eight segments by category affinity."""
    categories = current_categories(inputs.changelog(spark, data_dir))
    return segment_users(
        with_current_category(inputs.events(spark, data_dir), categories)
    )


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click probability of each event in the last day."""
    return predict.predict_click_probabilities(inputs.events(spark, data_dir))


def serving_skew_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing a batch-trained model's predictions on batch and streamed features."""
    return predict.predict_with_serving_skew(inputs.events(spark, data_dir))


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's predicted and actual engagement rate over the last day."""
    return predict.predict_engagement(inputs.item_events(spark, data_dir))
