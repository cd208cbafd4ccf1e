"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed independently with best-fit
decreasing. Nearly full bins are finalized. Underfull bins from several groups become the items of the next level,
which repeats until a single group remains or no two underfull bins can be merged.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.batches import (
    Columns,
    unflatten_strings,
    map_slices,
    lengths_to_offsets,
    positions_within_runs,
)
from tidemark.llm.corpus import select_texts
from tidemark.llm.staging import stage
from tidemark.llm.tokenizing import document_encoder
from tidemark.session import ship_library

# A sequence id packs three bit fields, from high to low: level, group, and bin index within the group.
_GROUP_SHIFT, _LEVEL_SHIFT = 28, 58
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "open_fill")


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into chunks of `capacity` tokens plus a remainder.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids` as
    little-endian 32-bit integers. Empty or null text yields one chunk containing only `end_id`. Null and duplicate
    document ids are passed through.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = document_encoder(tokenizer_path).encode(
            batch["text"], end_id
        )
        doc_lengths = np.diff(offsets)
        chunk_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_idx = positions_within_runs(chunk_counts)
        chunk_lengths = np.minimum(
            doc_lengths[row_idx] - chunk_idx * capacity, capacity
        )
        token_bytes = unflatten_strings(
            token_ids.astype("<u4", copy=False), 4 * lengths_to_offsets(chunk_lengths)
        )
        return (
            batch["doc_id"].take(row_idx),
            chunk_idx,
            chunk_idx * capacity,
            chunk_lengths,
            token_bytes,
        )

    return map_slices(
        select_texts(docs),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset, placing items longest first into the tightest bin that fits."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        pos = bisect_left(open_bins, (length, 0))
        free_space, bin_idx = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, num_bins)
        )
        num_bins = max(num_bins, bin_idx + 1)
        bins[item_idx], offsets[item_idx] = bin_idx, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return bins, offsets


@dataclass(frozen=True)
class SequencePacker:
    """Packs items into sequences of at most `capacity`, holding about `group_size` items in memory per task.

    A bin is underfull if its fill ratio is below `nearly_full`. Each underfull bin with space for another is promoted
    to the next level, where bins from `fan_in` groups are combined. Combined groups that would exceed `group_size`
    are split by hash.
    """

    capacity: int = 2048
    nearly_full: float = 0.98
    group_size: int = 8192
    fan_in: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.fan_in <= self.group_size:
            raise ValueError("fan_in must be between 2 and group_size")

    def pack(self, items: DataFrame) -> DataFrame:
        """Assign each row a `sequence_id` and an `offset` (contiguous from 0), replacing those columns if present.

        Every row must have a `length` between 1 and `capacity`. Duplicate rows are packed as separate items. The
        result is deterministic regardless of row order or partitioning.
        """
        items = items.drop("sequence_id", "offset")
        length = F.col("length").cast("bigint")
        staged = stage(
            items.select(
                F.struct("*").alias("item"), length, F.xxhash64("*").alias("lot")
            ),
            "items",
        )
        invalid_count_expr = F.count_if(
            ~F.coalesce(length.between(1, self.capacity), F.lit(False))
        )
        num_items, num_invalid = staged.agg(F.count("*"), invalid_count_expr).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} items have no length between 1 and {self.capacity}"
            )
        ship_library(items.sparkSession)
        num_groups = max(1, math.ceil(num_items / self.group_size))
        placements = self._place(
            staged.withColumn("group", F.pmod("lot", F.lit(num_groups))),
            num_groups,
            level=0,
        )
        return placements.select("item.*", "sequence_id", "offset")

    def _place(self, items: DataFrame, num_groups: int, level: int) -> DataFrame:
        """Return the final sequence id and offset of each `item` at this level, recursively merging underfull bins."""
        schema = StructType(
            [
                *items.schema,
                *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
            ]
        )
        packed = stage(
            items.groupBy("group").applyInArrow(
                lambda group: self._fit(group, level), schema
            ),
            "bins",
        )
        num_mergeable, max_fill = (
            self._mergeable_bins(packed) if num_groups > 1 else (0, 0)
        )
        if num_mergeable < 2:
            return packed.select("item", "sequence_id", "offset")
        num_parents = math.ceil(num_groups / self.fan_in)
        num_splits = math.ceil(num_mergeable / (num_parents * self.group_size))
        parent_group = f"pmod(xxhash64(sequence_id), {num_splits}) * {num_parents} + group div {self.fan_in} AS group"
        is_mergeable = F.coalesce(F.col("open_fill") <= max_fill, F.lit(False))
        bins = packed.filter(is_mergeable & (F.col("offset") == 0)).selectExpr(
            "sequence_id AS item",
            "open_fill AS length",
            "sequence_id AS lot",
            parent_group,
        )
        bin_mapping = self._place(bins, num_parents * num_splits, level + 1).toDF(
            "sequence_id", "target", "shift"
        )
        merged = (
            packed.filter(is_mergeable)
            .join(bin_mapping, "sequence_id")
            .selectExpr("item", "target", "offset + shift")
        )
        return (
            packed.filter(~is_mergeable)
            .select("item", "sequence_id", "offset")
            .union(merged)
        )

    def _mergeable_bins(self, packed: DataFrame) -> tuple[int, int]:
        """Return the number of underfull bins with space for the smallest one, and the maximum fill that allows it."""
        # Safe to collect: there is one row per distinct fill, so fewer than `capacity` rows.
        fill_counts = dict(
            packed.filter("open_fill IS NOT NULL AND offset = 0")
            .groupBy("open_fill")
            .count()
            .collect()
        )
        max_fill = self.capacity - min(fill_counts, default=self.capacity)
        return (
            sum(count for fill, count in fill_counts.items() if fill <= max_fill),
            max_fill,
        )

    def _fit(self, group: pa.Table, level: int) -> pa.Table:
        """Pack one group. `open_fill` is the total length in the item's bin if it is underfull, otherwise null."""
        group = group.sort_by("lot")
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, self.capacity)
        fill = np.bincount(bins, lengths).astype(np.int64)
        is_nearly_full = fill[bins] >= self.nearly_full * self.capacity
        base_id = level << _LEVEL_SHIFT | group["group"][0].as_py() << _GROUP_SHIFT
        placement = (
            pa.array(base_id + bins),
            pa.array(offsets),
            pa.array(fill[bins], mask=is_nearly_full),
        )
        return pa.table(
            [*group.columns, *placement], [*group.column_names, *_PLACEMENT_COLUMNS]
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its `ids`, `length`, `doc_ids` and `offsets`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
