"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Each result is
checkpointed as Parquet in the shared directory, so losing an executor recomputes at most part of one stage.
Every stage accepts empty tables and extra columns; see the individual operators for other edge cases.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import queries
from tidemark.llm.cli import main
from tidemark.llm.corpus import DOCUMENTS
from tidemark.llm.line_dedup import drop_repeated_lines
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.staging import stage_step


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep all rows if there are no labels."""
    return queries.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line. Keep every row, even if its text becomes empty."""
    return drop_repeated_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster (linked by Hamming distance <= 3). Empty and null texts share a cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder. No rows are dropped."""
    return queries.secret_scanner(docs).redact(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a sequence of at most 2,048 tokens."""
    return queries.build_packing_plan(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. The directory must also contain `labels`."""
    docs = DOCUMENTS.read_from(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = stage_step(partial(stage_fn, spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    main(query=run)
