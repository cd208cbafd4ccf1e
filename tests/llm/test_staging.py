"""Tests for staging table cleanup and size-limited batch slicing."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa

from tidemark.llm.batches import slice_batches
from tidemark.llm.staging import stage, stage_step


def all_files_exist(files: list[str]) -> bool:
    return all(Path(urlsplit(file).path).exists() for file in files)


def test_stage_step_cleans_up_only_its_own_tables(spark):
    original_conf = dict(spark.conf.getAll)
    upstream_df = stage(spark.range(3), "earlier")
    inner_files = []

    def run_step():
        inner_df = stage(upstream_df.filter("id > 0"), "inner")
        inner_files.extend(inner_df.inputFiles())
        return inner_df

    assert stage_step(run_step, "step").count() == 2
    assert all_files_exist(upstream_df.inputFiles()) and not all_files_exist(
        inner_files
    )
    assert spark.conf.getAll == original_conf


def test_slices_preserve_order_and_fit_limit_unless_single_row():
    values = ["x" * size for size in (10, 900, 5000, 10, 10, 400, 400, 400)]
    batches = list(
        slice_batches(iter([pa.record_batch([values], ["text"])]), limit=1000)
    )
    assert [value for batch in batches for value in batch["text"].to_pylist()] == values
    assert all(batch.nbytes <= 1000 or len(batch) == 1 for batch in batches)
