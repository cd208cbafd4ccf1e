"""Tests for physical plan properties that matter at scale but have no visible effect on small datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support.settings import configured
from tidemark import cli
from tidemark.models.recommend import top_unseen_items
from tidemark.operators.joins import BROADCAST_LIMIT_SETTING
from tidemark.operators.store import get_entity_features
from tidemark.plans import catalogue, features, inputs, messages, models


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle in the plan."""
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


def test_user_features_prune_columns_push_down_filters_and_shuffle_once(
    spark, small_dir, plan_of
):
    plan = plan_of(features.hourly_user_features(spark, small_dir))
    assert (
        "ReadSchema: struct<user_id:string,event_type:string,dwell_time_ms:int,event_time:timestamp>"
        in plan
    )
    assert "IsNotNull(user_id)" in plan and "partial_sum" in plan
    assert get_shuffle_keys(plan) == [["user_id", "window_end"]]


def test_payloads_are_parsed_once_with_python_udf_only_as_fallback(
    spark, small_dir, plan_of
):
    plan = plan_of(
        messages.ingest_events(spark, small_dir).filter(
            "user_id != '' AND NOT time_is_fallback"
        )
    )
    assert (
        plan.count("from_json(StructField(body") == 1
        and plan.count("read(CASE WHEN") == 1
    )
    assert "BatchEvalPython" not in plan


def test_sliding_windows_are_aggregated_from_panes(spark, small_dir, plan_of):
    assert "Expand" not in plan_of(features.content_engagement_rate(spark, small_dir))


@pytest.mark.parametrize(
    "query", [catalogue.enrich_as_of_arrival, catalogue.enrich_from_snapshot]
)
def test_small_catalogue_uses_broadcast_join(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "NestedLoop" not in plan
    )


@pytest.mark.usefixtures("no_broadcast")
def test_large_catalogue_join_splits_hot_keys(spark, small_dir, plan_of):
    assert (
        get_shuffle_keys(plan_of(catalogue.enrich_from_snapshot(spark, small_dir)))
        == [["content_id", "_salt"]] * 2
    )
    assert get_shuffle_keys(plan_of(catalogue.enrich_as_of_arrival(spark, small_dir)))[
        -1
    ] == ["content_id", "_slice"]


def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        models.trending_content(spark, small_dir)
    )


def test_candidates_are_not_shuffled_by_rank_when_items_exceed_broadcast_threshold(
    spark, plan_of
):
    items_df = spark.range(2000).selectExpr(
        "string(id) AS content_id", "0 AS shelf", "-id AS merit"
    )
    seen_df = spark.range(20).selectExpr(
        "string(id) AS user_id", "string(id) AS content_id"
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        result_df = top_unseen_items(
            items_df,
            [F.col("merit")],
            seen_df,
            seen_df.selectExpr("user_id", "0 AS shelf"),
            places=10,
        )
    assert not any("rank" in keys for keys in get_shuffle_keys(plan_of(result_df)))
    assert result_df.count() == 200


def test_point_lookup_pushes_filter_down_to_scan(spark, small_dir, plan_of):
    assert "EqualTo(entity_id,guest)" in plan_of(
        get_entity_features(inputs.records(spark, small_dir), " guest\t")
    )


def test_lookup_command_reads_one_bucket_with_filter_pushdown(
    spark, small_dir, tmp_path, plan_of, monkeypatch
):
    printed_dfs = []
    store_arg = f"--store={tmp_path}/store"
    path_args = (
        f"--feature-topic={small_dir}/feature_messages.parquet",
        f"--state={tmp_path}/state",
    )
    cli.main(
        ["stream-store", "--once", *path_args, f"--output={tmp_path}/store"], spark
    )
    monkeypatch.setattr(cli, "_print", lambda df, rows: printed_dfs.append(df))
    cli.main(["lookup", store_arg, "--entity= guest\t"], spark)
    assert "EqualTo(entity_id,guest)" in plan_of(printed_dfs[0])
    assert len({file.split("/")[-2] for file in printed_dfs[0].inputFiles()}) == 1
