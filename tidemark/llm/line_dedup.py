"""Deduplicate lines across a corpus, removing each line that is within one character edit of an earlier line.

Two distinct lines are one edit apart if and only if their deletion neighbourhoods intersect in one of two ways:
deleting the same position from both gives the same text, or deleting a position from one gives the other. Each deletion
variant is therefore hashed into a key, a self-join on it yields candidate pairs, and each pair is verified on the text.

A line has one variant per character, so two lossless filters run first. Identical lines are reduced to their first
occurrence. Then lines that share neither half with another line are skipped: one edit always leaves one half unchanged,
so they cannot have a near duplicate and need no variants.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    positions_within_runs,
    run_start_indices,
    splitmix64,
)
from tidemark.llm.corpus import IDENTITY_COLUMNS, with_row_identity, columns_with_text
from tidemark.llm.staging import stage

_POSITION_COLUMNS = [*IDENTITY_COLUMNS, "line_number"]
_POSITION_FIELDS = "doc_rank bigint, text_hash bigint, line_number int"
_POSITION_TYPE = "struct<doc_rank: bigint, text_hash: bigint, line_number: int>"
_COUNT_COLUMNS = ("n_lines", "n_exact_repeats", "n_near_repeats")

_NO_DELETION = -1
_LENGTH_STEP = 8
_VARIANTS_PER_TASK = 1_000_000
_VARIANT_SLICE_BYTES = 256 * 1024


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return every row with duplicate lines removed, adding `n_lines`, `n_exact_repeats` and `n_near_repeats`.

    Lines are split on line feeds and ordered by `doc_id`, then line number. A line is removed if any earlier line, kept
    or not, is within `max_edits` (0 or 1) code point insertions, deletions or substitutions. Blank lines are always
    kept. A document that loses all its lines is kept with an empty text, and a null text stays null. `n_chars` is
    updated if present, existing count columns are overwritten, and all other columns pass through.

    Rows with a null id sort last. Different texts with the same id are ordered by text hash; rows with the same id and
    text are treated as one document, and all get the same result.
    """
    docs = docs.drop(*_COUNT_COLUMNS)
    num_lines, num_kept, num_near = (
        F.size(name).cast("bigint") for name in ("lines", "staying", "near")
    )
    count_cols = (
        count.alias(name)
        for count, name in zip(
            (num_lines, num_lines - num_kept - num_near, num_near), _COUNT_COLUMNS
        )
    )
    return _find_and_remove_duplicates(docs, max_edits).select(
        *columns_with_text(docs, "row", F.col("remaining")), *count_cols
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Deduplicate lines like `dedup_lines`, but return only the columns of `docs`, without the counts."""
    return _find_and_remove_duplicates(docs, max_edits).select(
        *columns_with_text(docs, "row", F.col("remaining"))
    )


def _find_and_remove_duplicates(docs: DataFrame, max_edits: int) -> DataFrame:
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1")
    keyed_df = with_row_identity(docs)
    first_occurrences_df = stage(_find_first_occurrences(keyed_df), "first-lines")
    line_flags_df = first_occurrences_df.select(
        *_POSITION_COLUMNS, F.lit(False).alias("is_near")
    )
    if max_edits:
        near_duplicates_df = stage(
            _find_near_duplicate_lines(
                stage(
                    _find_lines_with_shared_half(keyed_df, first_occurrences_df),
                    "similar-lines",
                )
            ),
            "near-repeats",
        )
        line_flags_df = line_flags_df.unionByName(
            near_duplicates_df.withColumn("is_near", F.lit(True))
        )
    return _rebuild_documents(keyed_df, line_flags_df)


def within_one_edit(a: str, b: str) -> bool:
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    prefix_length = len(os.path.commonprefix((a, b)))
    return longer[prefix_length + 1 :] == shorter[prefix_length + (len(a) == len(b)) :]


def _split_lines() -> Column:
    return F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _find_first_occurrences(keyed_df: DataFrame) -> DataFrame:
    """Return the position of each distinct non-blank line's first occurrence, with the hashes of its halves."""
    lines_df = keyed_df.select(
        *IDENTITY_COLUMNS, F.posexplode(_split_lines()).alias("line_number", "line")
    )
    return (
        lines_df.filter(~_is_blank(F.col("line")))
        .withColumn("chars", F.length("line"))
        .select(
            F.unhex(F.sha2("line", 256)).alias("digest"),
            F.struct(*_POSITION_COLUMNS, _hash_line_halves()).alias("first"),
        )
        .groupBy("digest")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _hash_line_halves() -> Column:
    """Hash a line's prefix and suffix, each half its length after rounding down to a multiple of `_LENGTH_STEP`.

    A near duplicate one character shorter may round down a step lower, so exact multiples are hashed at both sizes.
    """

    def build_hash_sql(length_expr: str) -> str:
        half_length = f"int(({length_expr}) div {_LENGTH_STEP} * {_LENGTH_STEP // 2})"
        return f"xxhash64(0, left(line, {half_length})), xxhash64(1, substr(line, chars - {half_length} + 1))"

    boundary_hashes = f"array({build_hash_sql('chars')}, {build_hash_sql('chars - 1')})"
    return F.expr(
        f"if(chars % {_LENGTH_STEP} = 0, {boundary_hashes}, array({build_hash_sql('chars')})) AS halves"
    )


def _find_lines_with_shared_half(
    keyed_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Return the position and text of each line that shares a prefix or suffix hash with another line.

    Subtracting the hashes that occur only once needs only aggregations, which avoids join skew on common hashes.
    """
    unique_halves_df = (
        first_occurrences_df.select(
            *_POSITION_COLUMNS, F.explode("halves").alias("half")
        )
        .groupBy("half")
        .agg(
            *(F.min(name).alias(name) for name in _POSITION_COLUMNS),
            F.count("*").alias("lines"),
        )
        .filter("lines = 1")
    )
    candidates_df = (
        first_occurrences_df.select(
            *_POSITION_COLUMNS, F.size("halves").alias("shared")
        )
        .union(unique_halves_df.select(*_POSITION_COLUMNS, F.lit(-1)))
        .repartition(*IDENTITY_COLUMNS)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter("shared > 0")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.collect_list("line_number").alias("numbers"))
    )
    return (
        keyed_df.join(candidates_df, IDENTITY_COLUMNS)
        .select(*IDENTITY_COLUMNS, "numbers", _split_lines().alias("lines"))
        .selectExpr(
            *IDENTITY_COLUMNS,
            "inline(transform(numbers, n -> struct(n AS line_number, lines[n] AS line)))",
        )
    )


def _find_near_duplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Given distinct lines, return the positions of those that are one edit away from an earlier line."""
    num_variants = lines_df.agg(F.sum(F.length("line") + 1)).first()[0] or 0
    num_partitions = max(
        lines_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_variants / _VARIANTS_PER_TASK),
    )
    variants_df = map_slices(
        lines_df,
        _hash_deletion_variants,
        f"{_POSITION_FIELDS}, deleted int, variant bigint",
        _VARIANT_SLICE_BYTES,
    )
    pairs_df = map_partitions(
        variants_df.repartition(num_partitions, "variant"),
        _join_variants,
        f"a {_POSITION_TYPE}, b {_POSITION_TYPE}",
    )

    candidates_df = pairs_df.select(
        F.least("a", "b").alias("earlier"), F.greatest("a", "b").alias("later")
    ).distinct()
    for side in ("earlier", "later"):
        candidates_df = candidates_df.join(
            lines_df.select(F.struct(*_POSITION_COLUMNS), "line").toDF(
                side, f"{side}_line"
            ),
            side,
        )
    verified_df = map_slices(
        candidates_df.filter("earlier != later"),
        _verify_candidate_pairs,
        f"later {_POSITION_TYPE}",
    )
    return verified_df.select("later.*")


def _hash_deletion_variants(batch: pa.RecordBatch) -> Columns:
    """Hash each line and all of its single-character deletion variants.

    A text's hash is the sum of its (position, character) hashes. A deletion shifts the following characters left by
    one, so two prefix sums give all variant hashes in linear time.
    """
    lengths = pc.utf8_length(batch["line"]).to_numpy()
    code_points = np.frombuffer(
        "".join(batch["line"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(lengths)
    char_idx = positions_within_runs(lengths)
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    prefix_sums, shifted_sums = (
        np.insert(np.cumsum(splitmix64((char_idx - shift) << 21 | code_points)), 0, 0)
        for shift in (0, 1)
    )
    line_hashes = prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]
    deletion_hashes = (
        prefix_sums[:-1]
        - prefix_sums[offsets[row_idx]]
        + shifted_sums[offsets[row_idx + 1]]
        - shifted_sums[1:]
    )

    line_positions = batch.select(_POSITION_COLUMNS).take(
        np.concatenate((np.arange(len(lengths)), row_idx))
    )
    deleted_idx = np.concatenate((np.full(len(lengths), _NO_DELETION), char_idx))
    return (
        *line_positions.columns,
        deleted_idx,
        np.concatenate((line_hashes, deletion_hashes)).view(np.int64),
    )


def _join_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Per variant hash, pair each line with the earliest that has the same deleted index, and with the unmodified line.

    This emits at most two pairs per row, and still finds an earlier near duplicate for every line that has one.
    """
    if not (non_empty_batches := list(filter(len, batches))):
        return
    table = pa.Table.from_batches(non_empty_batches)
    _, group_idx, group_sizes = np.unique(
        table["variant"].to_numpy(), return_inverse=True, return_counts=True
    )
    collisions = table.filter(group_sizes[group_idx] > 1).sort_by(
        [(name, "ascending") for name in ("variant", "deleted", *_POSITION_COLUMNS)]
    )
    variant_hashes = collisions["variant"].to_numpy()
    deleted_idx = collisions["deleted"].to_numpy()
    line_positions = pa.StructArray.from_arrays(
        [collisions[name].combine_chunks() for name in _POSITION_COLUMNS],
        _POSITION_COLUMNS,
    )
    row_idx = np.arange(len(collisions))
    group_starts = run_start_indices(variant_hashes)
    for match_idx in (
        run_start_indices(variant_hashes, deleted_idx),
        np.where(deleted_idx[group_starts] == _NO_DELETION, group_starts, row_idx),
    ):
        is_paired = match_idx != row_idx
        yield line_positions.take(match_idx[is_paired]), line_positions.take(
            row_idx[is_paired]
        )


def _verify_candidate_pairs(batch: pa.RecordBatch) -> Columns:
    is_near_duplicate = map(
        within_one_edit,
        batch["earlier_line"].to_pylist(),
        batch["later_line"].to_pylist(),
    )
    return (batch["later"].filter(np.fromiter(is_near_duplicate, bool)),)


def _rebuild_documents(keyed_df: DataFrame, line_flags_df: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the first occurrences that are not near duplicates."""
    line_numbers_df = line_flags_df.groupBy(*IDENTITY_COLUMNS).agg(
        F.expr("collect_list(line_number) FILTER (WHERE NOT is_near) AS firsts"),
        F.expr("collect_set(line_number) FILTER (WHERE is_near) AS near"),
    )
    empty_array = F.array().cast("array<int>")
    blank_line_numbers = F.array_compact(
        F.transform(
            "lines", lambda line, line_number: F.when(_is_blank(line), line_number)
        )
    )
    return (
        keyed_df.join(line_numbers_df, IDENTITY_COLUMNS, "left")
        .select(
            "row",
            _split_lines().alias("lines"),
            *(F.coalesce(name, empty_array).alias(name) for name in ("firsts", "near")),
        )
        .withColumn(
            "staying",
            F.sort_array(
                F.concat(F.array_except("firsts", "near"), blank_line_numbers)
            ),
        )
        .withColumn(
            "remaining", F.expr(r"array_join(transform(staying, n -> lines[n]), '\n')")
        )
    )
