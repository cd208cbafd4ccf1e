"""Detect licence notices in texts using n-gram matching and diagonal voting.

Every word n-gram in a document is hashed and joined to an index of template n-gram positions. Each hit votes for its
diagonal, the document position minus the template position. A verbatim notice puts all its votes on one diagonal, while
inserted or deleted words shift later votes to a nearby one. Nearby diagonals are therefore merged into bands, and the
span of each band with enough votes is verified by its word-level edit distance to the template.

Hits do not include the text. The few documents with a candidate band are read again to verify the span.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import Columns, map_slices
from tidemark.llm.corpus import select_texts
from tidemark.llm.license_templates import TEMPLATES, LicenseTemplate
from tidemark.llm.staging import stage
from tidemark.operators.joins import filter_by_keys

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Limits the size of the broadcast template index, which takes about 50 bytes per n-gram.
MAX_TEMPLATE_WORDS = 500_000

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCH_SCHEMA = (
    "first_word bigint, end_word bigint, template int, label string, score double"
)


def tokenize_words(text: str) -> list[str]:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return re.findall(WORD_PATTERN, text.translate(_TO_LOWER))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
) -> DataFrame:
    """Scan for licence notices and return `doc_id`, `n_words` and `matches` for each row.

    Each match has `first_word` and `end_word` (zero-based, end exclusive), its `template` index and `label`, and a
    `score` of 1 - word edits / template words. To be detected, a notice must keep at least `ngram_size` consecutive
    words intact, or all of a shorter template. Empty and null texts have no words and no matches. Null and duplicate
    ids are passed through. `docs` is read twice and must return the same rows both times, in any order.
    """
    patterns = [tokenize_words(template.text) for template in templates]
    if (
        not patterns
        or not all(patterns)
        or sum(map(len, patterns)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"every template needs words, and all together at most {MAX_TEMPLATE_WORDS}"
        )
    index_df = _build_template_ngram_index(
        docs.sparkSession, templates, patterns, ngram_size
    )
    ngram_sizes = sorted({min(ngram_size, len(pattern)) for pattern in patterns})
    keyed_df = select_texts(docs).withColumn("identity", F.xxhash64("doc_id", "text"))
    hits_df = stage(_find_ngram_hits(keyed_df, index_df, ngram_sizes), "license-hits")
    bands_df = stage(
        _find_candidate_bands(hits_df.filter("template IS NOT NULL")), "license-bands"
    )

    def verify_bands(batch: pa.RecordBatch) -> Columns:
        rows = []
        for band in batch.to_pylist():
            template = templates[band["template"]]
            pattern = patterns[band["template"]]
            start, end, edits = find_best_span(
                pattern, dict(enumerate(band["words"], band["start"])), band["diagonal"]
            )
            if edits <= _max_allowed_edits(template, pattern):
                rows.append(
                    (
                        band["row"],
                        start,
                        end,
                        band["template"],
                        template.label,
                        1 - edits / len(pattern),
                    )
                )
        return [[row[col_idx] for row in rows] for col_idx in range(6)]

    matches_df = map_slices(
        _attach_band_words(bands_df, keyed_df),
        verify_bands,
        f"row bigint, {_MATCH_SCHEMA}",
    )
    matches_agg = F.sort_array(F.collect_set(F.struct(*matches_df.columns[1:]))).alias(
        "matches"
    )
    word_counts_df = (
        hits_df.filter("opens_row")
        .select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
    )
    result_df = word_counts_df.join(
        matches_df.groupBy("row").agg(matches_agg), "row", "left"
    )
    return result_df.select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def find_best_span(
    pattern: list[str], words_by_position: dict[int, str], diagonal: int
) -> tuple[int, int, int]:
    """Return the start, end and word-level edit distance of the span that best matches `pattern`.

    Ties are broken by distance to `diagonal`, since the words around a hit may contain a second copy of the notice.
    """
    offset = min(words_by_position)
    words = np.array(
        [
            words_by_position.get(position)
            for position in range(offset, max(words_by_position) + 1)
        ],
        object,
    )
    distances = _edit_distances(pattern, words)
    best_ends = np.flatnonzero(distances == distances.min())
    end = int(best_ends[np.abs(offset + best_ends - len(pattern) - diagonal).argmin()])
    length = int(_edit_distances(pattern[::-1], words[:end][::-1]).argmin())
    return offset + end - length, offset + end, int(distances[end])


def _edit_distances(pattern: list[str], words: np.ndarray) -> np.ndarray:
    """For each position in `words`, return the minimum edit distance from `pattern` to any span ending there."""
    positions = np.arange(len(words) + 1)
    distances = np.zeros_like(positions)
    for word in pattern:
        costs = np.minimum(distances[1:] + 1, distances[:-1] + (words != word))
        distances = (
            np.minimum.accumulate(np.append(distances[0] + 1, costs) - positions)
            + positions
        )
    return distances


def _max_allowed_edits(template: LicenseTemplate, pattern: list[str]) -> int:
    return math.floor((1 - template.min_score) * len(pattern) + 1e-9)


def _text_words() -> Column:
    return F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def _gram_hash(words: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(len(words)), *words)


def _build_template_ngram_index(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    patterns: list[list[str]],
    ngram_size: int,
) -> DataFrame:
    """Index all template n-grams with the minimum votes for a match, given that one edit breaks at most n n-grams."""
    rows = []
    for template_idx, (template, pattern) in enumerate(zip(templates, patterns)):
        size, max_edits = min(ngram_size, len(pattern)), _max_allowed_edits(
            template, pattern
        )
        num_ngrams = len(pattern) - size + 1
        template_fields = {
            "template": template_idx,
            "length": len(pattern),
            "edits": max_edits,
            "quorum": max(1, num_ngrams - size * max_edits),
        }
        rows += [
            {
                **template_fields,
                "offset": offset,
                "words": pattern[offset : offset + size],
            }
            for offset in range(num_ngrams)
        ]
    ngrams_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return ngrams_df.withColumn("gram", F.xxhash64(F.size("words"), "words")).drop(
        "words"
    )


def _find_ngram_hits(
    keyed_df: DataFrame, index_df: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return the n-grams that match a template, plus each document's first n-gram (`opens_row`) even if unmatched."""
    tokenized_df = keyed_df.withColumns(
        {"row": F.monotonically_increasing_id(), "words": _text_words()}
    )
    with_counts_df = tokenized_df.withColumn("n_words", F.size("words").cast("bigint"))
    # Zip shifted arrays to get the following words at each position without repeating the whole text on every row.
    shifts = range(max(ngram_sizes))
    word_windows = F.arrays_zip(
        *(
            F.expr(f"slice(words, {shift + 1}, int(n_words))").alias(f"w{shift}")
            for shift in shifts
        )
    )
    word_cols = [F.col(f"near.w{shift}") for shift in shifts]
    ngram_hashes = F.array(*(_gram_hash(word_cols[:size]) for size in ngram_sizes))
    return (
        with_counts_df.select(
            "doc_id",
            "identity",
            "row",
            "n_words",
            F.posexplode_outer(word_windows).alias("position", "near"),
        )
        .select("*", F.posexplode(ngram_hashes).alias("size_number", "gram"))
        .join(F.broadcast(index_df), "gram", "left")
        .withColumn(
            "opens_row", F.expr("coalesce(position, 0) = 0 AND size_number = 0")
        )
        .filter("opens_row OR template IS NOT NULL")
        .drop("gram", "near", "size_number")
    )


def _find_candidate_bands(hits_df: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most `edits` apart into bands, and return the bands with enough votes.

    Any match that includes one of a band's hits lies within the word range [`start`, `stop`).
    """
    diagonals_df = (
        hits_df.withColumn("diagonal", F.col("position") - F.col("offset"))
        .repartition("row", "template")
        .groupBy("row", "identity", "template", "length", "edits", "quorum", "diagonal")
        .agg(F.count("*").alias("votes"))
    )
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "edits"
    )
    return (
        diagonals_df.withColumn("is_apart", is_new_band)
        .withColumn("band", F.count_if("is_apart").over(diagonal_window))
        .groupBy("row", "identity", "template", "quorum", "band")
        .agg(
            F.sum("votes").alias("total"),
            F.max_by("diagonal", F.struct("votes", "diagonal")).alias("diagonal"),
            F.expr("int(greatest(min(diagonal - edits), 0)) AS start"),
            F.expr("int(max(diagonal + length + edits)) AS stop"),
        )
        .filter("total >= quorum")
        .select("row", "identity", "template", "diagonal", "start", "stop")
    )


def _attach_band_words(bands_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Add the `words` in each band's span. Each text is fetched and tokenized once, however many bands it has.

    The join key is `identity`, since a second read may assign different row ids.
    """
    texts_df = (
        filter_by_keys(keyed_df, bands_df, "identity")
        .select("identity", "text")
        .distinct()
    )
    bands_agg = F.collect_list(F.struct("template", "diagonal", "start", "stop")).alias(
        "bands"
    )
    joined_df = (
        bands_df.groupBy("row", "identity").agg(bands_agg).join(texts_df, "identity")
    )
    band_expr = "struct(b.template, b.diagonal, b.start, slice(words, b.start + 1, b.stop - b.start) AS words)"
    return joined_df.withColumn("words", _text_words()).selectExpr(
        "row", f"inline(transform(bands, b -> {band_expr}))"
    )
