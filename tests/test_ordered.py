"""Tests that sliced, salted and chained operators match their single-task equivalents and balance skewed data."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.logs import create_df
from tests.support.settings import configured
from tidemark.functions.arithmetic import fraction_sort_key
from tidemark.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    Salting,
    as_of_join,
)
from tidemark.operators.ordered import Ordering, latest


@pytest.fixture
def skewed(spark):
    """Return rows with positions skewed to the low end. A third share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 401) END AS key"
    return spark.range(6000).selectExpr(
        key_expr, "id * id * id - 500 AS position", "hash(id) % 100 AS value"
    )


def get_largest_group_fraction(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count") / F.sum("count")).first()[0]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_native_window(skewed, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "most": F.max("value").over(preceding_window),
            "total": F.sum("value").over(preceding_window),
        }
    )
    ordering = Ordering.balanced(skewed, keys, ["position"])
    assert_same_rows(
        ordering.before(
            skewed, most=(F.max, F.col("value")), total=(F.sum, F.col("value"))
        ),
        expected_df,
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_slices_are_balanced_on_skewed_data(skewed, keys, monkeypatch):
    monkeypatch.setattr("tidemark.operators.balance.ROWS_PER_SLICE", 100)
    sliced_df = Ordering.balanced(skewed, keys, ["position"]).add_slice(skewed)
    assert get_largest_group_fraction(sliced_df, *keys, "_slice") < 0.05


def test_row_numbers_continue_across_calendar_slices_in_both_directions(spark):
    days_df = spark.range(-100, 100).selectExpr(
        "timestamp_seconds(id * 86400) AS day", "id"
    )
    ascending_df = Ordering.calendar("day").numbered(days_df, "number")
    descending_df = Ordering.calendar("day", backwards=True).numbered(days_df, "number")
    assert_same_rows(
        ascending_df.drop("day"), [(day, day + 101) for day in range(-100, 100)]
    )
    assert_same_rows(
        descending_df.drop("day"), [(day, 100 - day) for day in range(-100, 100)]
    )


def test_latest_returns_entire_last_row_including_nulls(spark):
    df = create_df(
        spark,
        [("a", 1, "old"), ("a", 2, None), ("b", 3, "only")],
        "key string, arrival_seq bigint, v string",
    )
    assert_same_rows(
        latest(df, ["key"], seen=F.count("*")), [("a", 2, None, 2), ("b", 3, "only", 1)]
    )


def test_salting_splits_hot_and_null_keys(skewed, monkeypatch):
    monkeypatch.setattr("tidemark.operators.balance.ROWS_PER_SLICE", 100)
    assert (
        get_largest_group_fraction(
            Salting(skewed, ["key"]).spread(skewed, "position"), "key", "_salt"
        )
        < 0.05
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_matches_native_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4), (None, 5)],
        "key string, found int",
    )
    assert_same_rows(
        Lookup(lookup_df, "key").join(skewed, how, "position"),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark):
    with configured(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert Lookup(
            spark.range(2).withColumn("text", F.lit("x")), "id"
        ).fits_broadcast
        assert not Lookup(
            spark.range(2).withColumn("text", F.lit("x" * 600)), "id"
        ).fits_broadcast


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("history", [60, 1500], ids=["short", "long"])
def test_as_of_join_selects_latest_arrival_at_or_before_position(spark, history):
    rng = Random(1)
    keys = ["hot", "hot", "hot", "a", "z", None]
    facts = [
        (seq, rng.choice([*keys, "new"]), rng.randrange(-5, history // 2 + 10))
        for seq in range(2000)
    ]
    versions = [
        (seq, rng.choice(keys), seq // 2 + rng.randrange(4)) for seq in range(history)
    ]
    schema = "arrival_seq bigint, key string, position int"
    input_dfs = create_df(spark, facts, schema), create_df(spark, versions, schema)
    joined_df = as_of_join(
        *input_dfs, ["key"], [], fact_position="position", version_position="position"
    )
    expected = [
        (
            seq,
            max(
                (
                    version_seq
                    for version_seq, version_key, valid_from in versions
                    if key and version_key == key and valid_from <= position
                ),
                default=None,
            ),
        )
        for seq, key, position in facts
    ]
    assert_same_rows(
        joined_df.select("arrival_seq", F.col("match.arrival_seq").alias("found")),
        expected,
    )


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    big = 10**17
    pairs = [
        (big, big + 1),
        (big + 1, big + 2),
        (big - 1, big),
        (1, 3),
        (2, 6),
        (0, 5),
        (7, 2),
        (big + 2, big + 1),
    ]
    sorted_df = create_df(spark, pairs, "a bigint, b bigint").orderBy(
        *fraction_sort_key(F.col("a"), F.col("b")), "a"
    )
    assert collect_rows(sorted_df) == sorted(
        pairs, key=lambda pair: (Fraction(*pair), pair)
    )
