"""Find exact duplicate texts, ignoring whitespace, in duplicate groups of any size.

Duplicates are aggregated in three steps: within each batch, within each salted subgroup of a digest (a `share`), and
across the representatives of those subgroups. This avoids skew, as no task sees more than a fraction of a large group.
The digest only co-locates candidates; each step compares the full content, so a collision cannot merge different texts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidemark.llm.batches import Columns, map_slices
from tidemark.llm.corpus import select_texts
from tidemark.llm.staging import stage

ASCII_WHITESPACE = b" \t\n\v\f\r"

_LOCAL_SLICE_BYTES = 16 * 1024 * 1024
_LOCAL_GROUPS_SCHEMA = "sha256 binary, content binary, best_chars bigint, best_id bigint, members array<bigint>"


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest_bytes: int = 8
) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id` and `group_size`, `kept`, and its content's `text_sha256`.

    The content is the text without ASCII whitespace, so null, empty and blank texts form one group. The row with the
    most code points is kept, with ties broken by smallest id, nulls last. Identical rows are counted separately, and
    exactly one row per group is `kept`. Rows are partitioned by the first `digest_bytes` bytes of the SHA-256.
    """
    local_groups_df = map_slices(
        select_texts(docs),
        _pre_aggregate_batch,
        _LOCAL_GROUPS_SCHEMA,
        _LOCAL_SLICE_BYTES,
    )
    # Salt by partition id: a retried task may batch its rows differently, but must give each the same salt as before.
    salt = F.spark_partition_id() % salts
    salted_df = local_groups_df.withColumns(
        {"digest": F.substring("sha256", 1, digest_bytes), "salt": salt}
    )
    subgroups_df = stage(_merge_salted_groups(salted_df), "salted-copies")
    group_results_df = _merge_group_representatives(subgroups_df.filter("leads_share"))
    return (
        subgroups_df.drop("content")
        .join(group_results_df, "share")
        .select("*", F.posexplode("members").alias("place", "doc_id"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "leads_group AND leads_share AND place = 0 AS kept",
            "lower(hex(sha256)) AS text_sha256",
        )
    )


def _pre_aggregate_batch(batch: pa.RecordBatch) -> Columns:
    """Return one row per distinct content in the batch, with its document ids in rank order."""
    sort_keys_by_content = defaultdict(list)
    columns = (
        batch["doc_id"],
        pc.utf8_length(batch["text"]),
        batch["text"].cast(pa.large_binary()),
    )
    for doc_id, num_chars, text in zip(*(column.to_pylist() for column in columns)):
        sort_keys_by_content[text.translate(None, ASCII_WHITESPACE)].append(
            (-num_chars, doc_id is None, doc_id)
        )
    groups = [sorted(sort_keys) for sort_keys in sort_keys_by_content.values()]
    return (
        [hashlib.sha256(content).digest() for content in sort_keys_by_content],
        list(sort_keys_by_content),
        [-sort_keys[0][0] for sort_keys in groups],
        [sort_keys[0][2] for sort_keys in groups],
        [[doc_id for _, _, doc_id in sort_keys] for sort_keys in groups],
    )


def _build_ranking_windows(*keys: str) -> tuple[WindowSpec, WindowSpec]:
    """Return a ranking window partitioned by `keys` and content, and the same window with an unbounded frame."""
    rank_window = Window.partitionBy(*keys, "content").orderBy(
        F.desc("best_chars"), F.asc_nulls_last("best_id")
    )
    return rank_window, rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _merge_salted_groups(salted_df: DataFrame) -> DataFrame:
    """Assign each local group a subgroup id, `share`. Only representatives keep content for the final comparison."""
    rank_window, full_window = _build_ranking_windows("digest", "salt")
    return (
        salted_df.repartition("digest", "salt")
        .withColumn("number", F.monotonically_increasing_id())
        .withColumns(
            {
                "share": F.first("number").over(full_window),
                "share_size": F.sum(F.size("members")).over(full_window),
                "leads_share": F.row_number().over(rank_window) == 1,
            }
        )
        .withColumn("content", F.when(F.col("leads_share"), F.col("content")))
        .drop("number", "salt")
    )


def _merge_group_representatives(representatives_df: DataFrame) -> DataFrame:
    rank_window, full_window = _build_ranking_windows("digest")
    return representatives_df.repartition("digest").select(
        "share",
        F.first("best_id").over(full_window).alias("keep_id"),
        F.sum("share_size").over(full_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("leads_group"),
    )
