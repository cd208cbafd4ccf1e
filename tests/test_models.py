"""Tests for ML models against simple baselines on held-out data, and for the recommenders' exact top-k search."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows, collect_sql_rows
from tests.support.logs import at, create_df
from tidemark.models import predict
from tidemark.models.holdout import last_day_cutoff
from tidemark.models.recommend import recommend_by_als, top_unseen_items
from tidemark.models.segments import segment_users
from tidemark.plans import inputs, models
from tidemark.plans.features_sql import POINT_IN_TIME_FEATURES
from tidemark.plans.inputs_sql import STORED_INPUTS
from tidemark.sources.tables import USER_EVENTS

HISTORY_PREDICATE = (
    "event_time <= (SELECT max(event_time) FROM valid_events) - INTERVAL 24 HOUR"
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("either_join")
def test_top_unseen_items_is_exact_for_any_history_size(spark):
    rng = Random(3)
    items = [(f"i{n:02d}", n % 2, rng.randrange(5)) for n in range(60)]
    ranked = sorted(items, key=lambda item: (-item[2], item[0]))
    seen = {
        "none": [],
        "best": ranked[:50],
        "nearly": ranked[1:],
        "all": items,
        "some": rng.sample(items, 30),
    }
    result_df = top_unseen_items(
        create_df(spark, items, "content_id string, shelf int, merit int"),
        [F.col("merit")],
        create_df(
            spark,
            [(user, item[0]) for user in seen for item in seen[user]],
            "user_id string, content_id string",
        ),
        create_df(
            spark,
            [(user, group) for user in seen for group in (0, 1, 2)],
            "user_id string, shelf int",
        ),
        places=4,
    )
    expected = [
        (user, item[0])
        for user in seen
        for group in (0, 1)
        for item in [
            item for item in ranked if item[1] == group and item not in seen[user]
        ][:4]
    ]
    assert_same_rows(result_df.select("user_id", "content_id"), expected)


@pytest.mark.parametrize("places", [4, 64, 70])
def test_top_unseen_items_is_exact_around_top_rank_cutoff(spark, places):
    items = [
        (f"i{group}-{rank:03d}", group, -rank)
        for group in (0, 1)
        for rank in range(150)
    ]
    seen = {
        f"first {count}": items[:count] for count in (0, 59, 60, 61, 64, 65, 148, 300)
    }
    seen |= {
        "last of the front": items[4:64],
        "across its end": items[3:70],
        "behind it": items[64:],
    }
    result_df = top_unseen_items(
        create_df(spark, items, "content_id string, shelf int, merit int"),
        [F.col("merit")],
        create_df(
            spark,
            [(user, item[0]) for user in seen for item in seen[user]],
            "user_id string, content_id string",
        ),
        create_df(
            spark,
            [(user, group) for user in seen for group in (0, 1)],
            "user_id string, shelf int",
        ),
        places,
    )
    expected = [
        (user, item[0])
        for user in seen
        for group in (0, 1)
        for item in [
            item for item in items if item[1] == group and item not in seen[user]
        ][:places]
    ]
    assert_same_rows(result_df.select("user_id", "content_id"), expected)


def test_recommender_returns_full_lists_and_beats_popularity_baseline(spark, data_dir):
    history, holdout_pairs = defaultdict(set), set()
    query = f"{STORED_INPUTS} SELECT user_id, content_id, {HISTORY_PREDICATE} FROM valid_events WHERE content_id IS NOT NULL"
    for user, item, is_history in collect_sql_rows(query, data_dir):
        if is_history:
            history[user].add(item)
        else:
            holdout_pairs.add((user, item))
    users_per_item = Counter(item for items in history.values() for item in items)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )

    recommendations = defaultdict(list)
    for user, *entry in sorted(
        collect_rows(models.content_recommender(spark, data_dir))
    ):
        recommendations[user].append(entry)
    assert recommendations.keys() <= history.keys()
    hits = baseline_hits = 0
    for user, seen in history.items():
        baseline = [item for item in popular_items if item not in seen][:10]
        items, scores = {item for _, item, _ in recommendations[user]}, [
            score for *_, score in recommendations[user]
        ]
        assert [rank for rank, *_ in recommendations[user]] == list(
            range(1, len(baseline) + 1)
        )
        assert len(items) == len(baseline) and items <= users_per_item.keys() - seen
        assert scores == sorted(scores, reverse=True)
        hits += sum((user, item) in holdout_pairs for item in items)
        baseline_hits += sum((user, item) in holdout_pairs for item in baseline)
    if len(popular_items) >= 200:
        assert hits >= 1.2 * baseline_hits


@pytest.mark.parametrize("seed", range(3))
def test_recommender_ranks_by_popularity_without_user_preferences(spark, seed):
    rng = Random(seed)
    pairs = {
        (f"u{rng.randrange(300)}", f"i{int(rng.expovariate(0.007))}")
        for _ in range(6000)
    }
    users_per_item = Counter(item for _, item in pairs)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )
    recommendations = collect_rows(
        recommend_by_als(
            create_df(spark, sorted(pairs), "user_id string, content_id string")
        )
    )
    unseen = {
        user: [item for item in popular_items if (user, item) not in pairs][:10]
        for user in dict(pairs)
    }
    expected = [
        (user, rank, item)
        for user, items in unseen.items()
        for rank, item in enumerate(items, 1)
    ]
    assert_same_rows([row[:3] for row in recommendations], expected)
    assert (
        np.median(
            [
                abs(score / users_per_item[item] - 1)
                for _, _, item, score in recommendations
            ]
        )
        < 0.1
    )


def test_recommender_refits_on_all_pairs_after_tuning(spark, monkeypatch):
    rng = Random(0)
    original_fit = ALS.fit
    fit_row_counts = []

    def counting_fit(als, df):
        fit_row_counts.append(df.count())
        return original_fit(als, df)

    monkeypatch.setattr(ALS, "fit", counting_fit)
    pairs = [
        (f"u{user}", f"i{user % 4}-{item}")
        for user in range(120)
        for item in rng.sample(range(20), 10)
    ]
    recommend_by_als(
        create_df(spark, pairs, "user_id string, content_id string"), shelves=4
    )
    tuning_count, final_count = fit_row_counts
    assert tuning_count < final_count == len(pairs)


def test_segmentation_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        segment_users(
            create_df(spark, [("u", "News")], "user_id string, category string"),
            tolerance=-1,
            max_iterations=1,
        )


def test_segments_converge_and_match_or_beat_top_category_baseline(spark, data_dir):
    query = f"""{STORED_INPUTS} SELECT user_id, coalesce(category, 'Unknown')
        FROM valid_events LEFT JOIN catalogue USING (content_id)"""
    events_pdf = pd.DataFrame(
        collect_sql_rows(query, data_dir), columns=["user", "category"]
    )
    profiles_pdf = pd.crosstab(
        events_pdf["user"], events_pdf["category"], normalize="index"
    )
    result_pdf = (
        models.user_affinity_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    top_category = profiles_pdf.idxmax(axis="columns")
    assert (
        result_pdf["top_category"].to_dict() == top_category.to_dict()
        and result_pdf["segment"].between(0, 7).all()
    )

    def compute_squared_distances(segments):
        return (
            (profiles_pdf - profiles_pdf.groupby(segments).transform("mean")) ** 2
        ).sum(axis="columns")

    centroids = profiles_pdf.groupby(result_pdf["segment"]).mean().to_numpy()
    min_distances = (
        ((profiles_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    most_common = (
        top_category.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index[:7]
    )
    assert np.allclose(
        result_pdf["distance"], compute_squared_distances(result_pdf["segment"])
    )
    assert (result_pdf["distance"] <= min_distances + 1e-12).mean() >= 0.97
    assert (
        result_pdf["distance"].sum()
        <= compute_squared_distances(
            top_category.where(top_category.isin(most_common), "all others")
        ).sum()
        + 1e-9
    )


def test_click_model_matches_click_rate_regression_baseline(spark, data_dir):
    query = f"""{STORED_INPUTS} SELECT arrival_seq, click_rate, avg_dwell_time, click = 1, {HISTORY_PREDICATE}
        FROM enriched JOIN ({POINT_IN_TIME_FEATURES}) USING (arrival_seq) WHERE user_window_end IS NOT NULL"""
    rows = collect_sql_rows(query, data_dir)
    predictions = collect_rows(models.click_model(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in predictions], [row[:4] for row in rows if not row[4]]
    )

    def build_features_and_labels(examples):
        return np.array([(1, row[1]) for row in examples]), np.array(
            [row[3] for row in examples]
        )

    (x_train, y_train), weights = build_features_and_labels(
        [row for row in rows if row[4]]
    ), np.zeros(2)
    for _ in range(20):
        train_probs = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * train_probs * (1 - train_probs) @ x_train,
            x_train.T @ (y_train - train_probs),
        )
    x_test, y_test = build_features_and_labels(predictions)
    model_loss, baseline_loss = (
        -np.log(np.where(y_test, probs, 1 - probs)).mean()
        for probs in (
            np.array([row[4] for row in predictions]),
            1 / (1 + np.exp(-x_test @ weights)),
        )
    )
    assert model_loss <= 1.005 * baseline_loss


@pytest.mark.parametrize(
    "past_types", [["click"] * 4, ["click", "view"] * 2], ids=["constant", "separable"]
)
def test_probabilities_are_strictly_between_zero_and_one(spark, past_types):
    times = [*(at(f"0{hour}:30") for hour in range(4)), at("12:00", day=3)]
    rows = [
        (n, times[n], "u", "c", event_type, 5, times[n])
        for n, event_type in enumerate([*past_types, "view"])
    ]
    (prediction,) = predict.predict_click_probabilities(
        create_df(spark, rows, USER_EVENTS.schema)
    ).collect()
    assert 0 < prediction.probability < 1


def test_constant_click_rate_gives_zero_slope(spark):
    events = [
        ("view", at("01:30")),
        ("click", at("02:30")),
        ("view", at("01:30", day=3)),
    ]
    rows = [
        (n, event_time, "u", "c", event_type, 5, event_time)
        for n, (event_type, event_time) in enumerate(events)
    ]
    predictions_df = predict.predict_with_serving_skew(
        create_df(spark, rows, USER_EVENTS.schema)
    )
    assert collect_rows(predictions_df) == [("u", at("03:00"), 1.0, 1.0, 0.0, 1.0, 1.0)]


def test_forecast_is_close_to_or_better_than_fixed_shrinkage_baseline(spark, data_dir):
    query = f"""{STORED_INPUTS} SELECT content_id, sum(viewed * past)::INT, sum(liked * past)::INT,
            sum(viewed * (1 - past))::INT, sum(liked * (1 - past))::INT
        FROM (SELECT *, ({HISTORY_PREDICATE})::INT AS past FROM enriched) WHERE content_id IS NOT NULL GROUP BY ALL"""
    item_counts = collect_sql_rows(query, data_dir)
    prior = sum(row[2] for row in item_counts) / sum(row[1] for row in item_counts)
    baseline = [
        (item, views, likes / views, (past_likes + 10 * prior) / (past_views + 10))
        for item, past_views, past_likes, views, likes in item_counts
        if views
    ]
    forecast = collect_rows(models.engagement_forecast(spark, data_dir))
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in baseline])
    model_error, baseline_error = (
        sum(n * (actual - predicted) ** 2 for _, n, actual, predicted in rows)
        for rows in (forecast, baseline)
    )
    assert model_error <= 1.1 * baseline_error


def test_forecast_tunes_prior_weight_on_small_datasets(spark):
    """Half the items have a like rate of 1 and the rest 0, so the smallest prior weight predicts best."""
    days = at("10:00"), at("10:00", day=2), at("10:00", day=3)
    events = [
        (f"i{item}", event_type, day)
        for item in range(40)
        for event_type in ("view", "like")[: 1 + item % 2]
        for day in days
    ]
    rows = [
        (n, day, "u", item, event_type, 5, day)
        for n, (item, event_type, day) in enumerate(events)
    ]
    forecast_df = predict.predict_engagement(create_df(spark, rows, USER_EVENTS.schema))
    min_weight = min(predict.PRIOR_WEIGHTS)
    assert min_weight != predict.PRIOR_WEIGHTS[0]
    assert forecast_df.where(
        "content_id = 'i0'"
    ).first().predicted_rate == pytest.approx(min_weight / 2 / (2 + min_weight))


def test_forecast_has_no_leakage_from_holdout_day(spark, medium_dir):
    events_df = inputs.item_events(spark, medium_dir)
    is_holdout_click = (F.col("event_time") > last_day_cutoff(events_df)) & (
        F.col("event_type") == "click"
    )
    modified_df = events_df.withColumn(
        "event_type", F.when(is_holdout_click, "like").otherwise(F.col("event_type"))
    )
    assert_same_rows(
        *(
            predict.predict_engagement(df).drop("actual_rate")
            for df in (modified_df, events_df)
        )
    )
