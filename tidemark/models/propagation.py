"""Multi-label propagation over the user-item graph, without shuffling one row per link and label.

Users are hash-partitioned into blocks. An item's scores are sent once to each block that links to it, and each block
returns one partial sum per item, so user scores stay local to their task. Labels are independent, so they are grouped
into fixed-width bands and processed a few bands per pass. Shuffle files are released after each iteration.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.operators.features import sum_counters
from tidemark.operators.joins import Salting
from tidemark.session import ship_library
from tidemark.staging import stage, stage_step

LINKS_PER_BLOCK = 200_000
LABELS_PER_BAND = 32
# Each pass takes MIN_BANDS_PER_PASS bands, or more if an iteration still sends at most SCORES_PER_PASS scores to blocks.
MIN_BANDS_PER_PASS = 4
SCORES_PER_PASS = 2**25

_SLOTS = [f"score_{slot}" for slot in range(LABELS_PER_BAND)]
_BANDED = pa.schema(
    {"content_id": pa.string(), "band": pa.int64()}
    | dict.fromkeys(_SLOTS, pa.float64())
)


def _propagate_block(links: pa.Table, scores: pa.Table) -> pa.Table:
    """Compute each item's score contributions from the users in one block."""
    encoded_users, encoded_items = (
        links[name].combine_chunks().dictionary_encode()
        for name in ("user_id", "content_id")
    )
    user_idx, item_idx = (
        encoded.indices.to_numpy().astype(np.intp)
        for encoded in (encoded_users, encoded_items)
    )
    item_ids = encoded_items.dictionary
    user_weights = links["of_user"].to_numpy()
    item_weights = links["of_item"].to_numpy()
    contribs = [_BANDED.empty_table()]
    for band in scores["band"].unique().to_pylist():
        band_scores = scores.filter(pc.equal(scores["band"], band))
        positions = pc.index_in(band_scores["content_id"], item_ids).to_numpy()
        score_matrix = np.zeros((LABELS_PER_BAND, len(item_ids)))
        for slot, values in zip(_SLOTS, score_matrix, strict=True):
            values[positions] = band_scores[slot].to_numpy()
            if values.any():
                values[:] = np.bincount(
                    item_idx,
                    np.bincount(user_idx, values[item_idx] * user_weights)[user_idx]
                    * item_weights,
                )
        band_table = pa.table(
            [item_ids, np.full(len(item_ids), band), *score_matrix], schema=_BANDED
        )
        contribs.append(band_table.filter(score_matrix.any(axis=0)))
    return pa.concat_tables(contribs)


def _propagate_with_joins(links: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each item's score contributions from the few hot users with too many links to fit in one block."""
    grouped_by_user = links.join(scores.hint("merge"), "content_id").groupBy(
        "user_id", "band"
    )
    scored_links = links.join(
        F.broadcast(grouped_by_user.agg(*sum_counters(_SLOTS, F.col("of_user")))),
        "user_id",
    )
    return scored_links.selectExpr(
        "content_id", "band", *(f"{slot} * of_item AS {slot}" for slot in _SLOTS)
    )


def _propagate_fixed_scores(links: DataFrame, fixed_scores: DataFrame) -> DataFrame:
    """Compute each item's contributions from its users' fixed scores, which are constant across iterations."""
    salting = Salting(links, ["user_id"])
    banded_scores = fixed_scores.selectExpr(
        "*",
        f"label DIV {LABELS_PER_BAND} AS band",
        f"label % {LABELS_PER_BAND} AS slot",
    )
    agg_exprs = (
        F.expr(f"sum(if(slot = {slot}, score * of_item, 0D)) AS {name}")
        for slot, name in enumerate(_SLOTS)
    )
    return (
        salting.join(salting.spread(links, "content_id"), banded_scores)
        .groupBy("content_id", "band")
        .agg(*agg_exprs)
    )


def propagate_labels(
    links: DataFrame, fixed_scores: DataFrame, iterations: int
) -> DataFrame:
    """Run label propagation and return each positive `score` by `content_id` and `label`. Labels are zero-indexed.

    Each iteration sets a user's score to their fixed score plus the sum of their items' scores, weighted by each link's
    `of_user`. It then sets an item's score to the sum of its users' scores, weighted by each link's `of_item`. Item
    scores start at 0. The `user_links` column holds the total link count of each link's user.
    """
    spark = links.sparkSession
    ship_library(spark)
    links = stage(
        links.select("user_id", "content_id", "of_user", "of_item", "user_links"),
        "links",
    )
    seeds = stage(_propagate_fixed_scores(links, fixed_scores), "seeds")

    is_hot = F.col("user_links") > LINKS_PER_BLOCK
    num_regular_links, num_hot_links = links.agg(
        F.count_if(~is_hot), F.count_if(is_hot)
    ).first()
    num_blocks = max(
        spark.sparkContext.defaultParallelism, num_regular_links // LINKS_PER_BLOCK + 1
    )
    block_links = (
        links.where(~is_hot)
        .drop("user_links")
        .withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(num_blocks)))
    )
    routing_table = stage(
        block_links.groupBy("content_id").agg(F.collect_set("block").alias("blocks")),
        "routes",
    )

    def run_pass(seed_scores: DataFrame) -> DataFrame:
        scores = seed_scores
        for iteration in range(1, iterations):
            scores = stage(scores, "scores") if iteration > 1 else scores
            routed_scores = scores.hint("merge").join(routing_table, "content_id")
            by_block = routed_scores.select(
                F.explode("blocks").alias("block"), *_BANDED.names
            ).groupBy("block")
            contribs = (
                block_links.groupBy("block")
                .cogroup(by_block)
                .applyInArrow(_propagate_block, from_arrow_schema(_BANDED))
            )
            if num_hot_links:
                contribs = contribs.unionByName(
                    _propagate_with_joins(links.where(is_hot), scores)
                )
            scores = (
                contribs.unionByName(seed_scores)
                .groupBy("content_id", "band")
                .agg(*sum_counters(_SLOTS))
            )
        return scores

    last_band = seeds.agg(F.max("band")).first()[0] or 0
    num_replicas = routing_table.agg(F.sum(F.size("blocks"))).first()[0] or 1
    bands_per_pass = max(
        MIN_BANDS_PER_PASS, SCORES_PER_PASS // (num_replicas * LABELS_PER_BAND)
    )
    pass_results = [
        stage_step(
            partial(
                run_pass,
                seeds.where(F.col("band").between(start, start + bands_per_pass - 1)),
            ),
            "scores",
        )
        for start in range(0, last_band + 1, bands_per_pass)
    ]
    return (
        reduce(DataFrame.unionByName, pass_results)
        .select(
            "content_id", "band", F.posexplode(F.array(*_SLOTS)).alias("slot", "score")
        )
        .where("score > 0")
        .selectExpr("content_id", f"band * {LABELS_PER_BAND} + slot AS label", "score")
    )
