"""Simple predictive models, trained on historical events and applied to the held-out last day."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.definitions import CLICK_RATE, DAY, DEFAULT_SPEC, FeatureSpec
from tidemark.functions.arithmetic import safe_divide
from tidemark.functions.instants import add_seconds
from tidemark.models.holdout import last_day_cutoff
from tidemark.operators.features import (
    rate_columns,
    sum_counters,
    with_counters,
    with_point_in_time_features,
)
from tidemark.operators.lateness import window_closings
from tidemark.operators.skew import paired_counters
from tidemark.session import checkpoint

# Clip log odds so probabilities never reach 0 or 1, even if the training data is perfectly separable.
MAX_LOG_ODDS = 20.0

# Candidate weights, in pseudo-views, for the global engagement rate prior. The first is the default and is used unless
# another outperforms it by more than STANDARD_ERRORS standard errors.
PRIOR_WEIGHTS = (10, 5, 20, 40)
STANDARD_ERRORS = 2


def _fit_click_model(
    examples: DataFrame, features: Sequence[Column], num_events: int
) -> tuple[float, Column]:
    """Fit a weighted logistic regression and return its Bayesian information criterion (BIC) and log-odds column."""
    train_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("clicked").cast("double").alias("label"),
        "events",
    )
    model = LogisticRegression(weightCol="events", family="binomial", tol=1e-5).fit(
        train_df
    )
    bic = 2 * num_events * model.summary.objectiveHistory[-1] + len(
        features
    ) * math.log(num_events)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return bic, sum(terms, F.lit(model.intercept))


def predict_click_probabilities(
    events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Predict the click probability of each event in the last day from point-in-time user features.

    The model is a logistic regression on click rate. Dwell time is included if it lowers the BIC on the training data.
    """
    is_train = F.col("event_time") <= last_day_cutoff(events)
    features_df = with_point_in_time_features(events, spec.user).filter(
        "user_window_end IS NOT NULL"
    )
    labelled_df = with_counters(features_df).withColumn("clicked", F.col("clicks") == 1)
    examples = checkpoint(
        labelled_df.filter(is_train)
        .groupBy("click_rate", "avg_dwell_time", "clicked")
        .agg(F.count("*").alias("events"))
    )
    num_events, num_clicks = examples.selectExpr(
        "zeroifnull(sum(events))", "zeroifnull(sum(events * int(clicked)))"
    ).first()
    if 0 < num_clicks < num_events:
        click_rate = F.col("click_rate")
        dwell_time = F.asinh("avg_dwell_time")
        fits = (
            _fit_click_model(examples, features, num_events)
            for features in ([click_rate], [click_rate, dwell_time])
        )
        _, log_odds = min(fits, key=lambda fit: fit[0])
    else:
        log_odds = F.lit(math.log((num_clicks + 1) / (num_events - num_clicks + 1)))
    probability = 1 / (
        1
        + F.exp(
            -F.least(F.greatest(log_odds, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS))
        )
    )
    return labelled_df.filter(~is_train).select(
        "arrival_seq",
        "click_rate",
        "avg_dwell_time",
        "clicked",
        probability.alias("probability"),
    )


def predict_with_serving_skew(
    events: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Predict each user's next click rate from both batch and streaming features.

    Both predictions use the same linear regression, fitted on the batch features.
    """
    user_window = Window.partitionBy("user_id").orderBy("window_end")
    batch_rate = rate_columns("user")[CLICK_RATE]
    window_rates = checkpoint(
        paired_counters(events, spec.user, window_closings(events, spec)).select(
            "user_id",
            "window_end",
            batch_rate.alias("batch_rate"),
            F.try_divide("clicks_streamed", "events_streamed").alias("streamed_rate"),
            F.lead(batch_rate).over(user_window).alias("next_rate"),
            (F.lead("window_end").over(user_window) <= last_day_cutoff(events)).alias(
                "is_past"
            ),
        )
    )
    slope = (
        "if(min(batch_rate) = max(batch_rate), 0D, regr_slope(next_rate, batch_rate))"
    )
    coefficients = (
        window_rates.filter("is_past")
        .selectExpr(slope, f"avg(next_rate) - {slope} * avg(batch_rate)")
        .first()
    )
    slope, intercept = (F.lit(value).cast("double") for value in coefficients)
    predictions = {
        f"{mode}_prediction": intercept + slope * F.col(f"{mode}_rate")
        for mode in ("batch", "streamed")
    }
    return window_rates.filter("NOT is_past").drop("is_past").withColumns(predictions)


def predict_engagement(events: DataFrame) -> DataFrame:
    """Predict each item's engagement rate on the last day by shrinking its historical rate towards the global rate.

    The prior weight is tuned using the final day of the training period as a validation set.
    """
    cutoff = last_day_cutoff(events)
    event_time = F.col("event_time")
    periods = {
        "_early": event_time <= add_seconds(cutoff, -DAY),
        "_recent": (event_time > add_seconds(cutoff, -DAY)) & (event_time <= cutoff),
        "_past": event_time <= cutoff,
        "": event_time > cutoff,
    }
    counters = (
        sum_counters(["views", "likes_shares"], in_period.cast("int"), suffix)
        for suffix, in_period in periods.items()
    )
    item_totals = checkpoint(
        with_counters(events).groupBy("content_id").agg(*chain(*counters))
    )
    global_totals = (
        item_totals.agg(*sum_counters(item_totals.columns[1:])).fillna(0).first()
    )

    def smooth_rate(suffix: str, weight: int) -> Column:
        likes_col = f"likes_shares{suffix}"
        views_col = f"views{suffix}"
        prior = (
            global_totals[likes_col] / global_totals[views_col]
            if global_totals[views_col]
            else 0.0
        )
        return (F.col(likes_col) + weight * prior) / (F.col(views_col) + weight)

    def compute_validation_error(weight: int) -> Column:
        return (
            F.col("views_recent")
            * (
                smooth_rate("_early", weight)
                - safe_divide("likes_shares_recent", "views_recent")
            )
            ** 2
        )

    gains = (
        compute_validation_error(PRIOR_WEIGHTS[0]) - compute_validation_error(weight)
        for weight in PRIOR_WEIGHTS
    )
    lower_bounds = item_totals.agg(
        *(
            F.zeroifnull(F.sum(gain) - STANDARD_ERRORS * F.sqrt(F.sum(gain**2)))
            for gain in gains
        )
    )
    _, weight = max(
        zip(lower_bounds.first(), PRIOR_WEIGHTS, strict=True),
        key=lambda candidate: candidate[0],
    )
    return item_totals.filter("views > 0").select(
        "content_id",
        "views",
        safe_divide("likes_shares", "views").alias("actual_rate"),
        smooth_rate("_past", weight).alias("predicted_rate"),
    )
