"""Write and read a corpus as bit-packed token files sorted by `doc_id`.

Each range partition becomes one file. Every task attempt writes to a unique file name, and only files from committed
tasks are listed in the directory's Parquet `manifest`, so readers never use output from failed or duplicate attempts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    SLICE_BYTES,
    Columns,
    unflatten_strings,
    map_partitions,
    slice_batches,
)
from tidemark.llm.corpus import select_texts
from tidemark.llm.staging import stage
from tidemark.llm.token_format import TokenFile, TokenFileWriter
from tidemark.llm.tokenizing import document_encoder
from tidemark.operators.ordered import Ordering
from tidemark.sources.files import Location
from tidemark.sources.tables import read_parquet

_FILES_SCHEMA = "shard int, file string, first_doc_id bigint, n_tokens bigint"
_FILES_PER_SLICE = 4096


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if urlsplit(path).scheme else os.path.abspath(path))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 65_536,
) -> None:
    """Tokenize each row, append `end_id`, and write the token ids under `path`, which all executors must have access to.

    Empty or null text is stored as just `end_id`. Rows with duplicate ids are all stored, sorted by text, and null ids
    sort last. Raises `FileExistsError` if the directory already has a manifest.
    """
    if Location(docs.sparkSession, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds token files")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        encoder = document_encoder(tokenizer_path)
        shard = TaskContext.get().partitionId()
        file_name = f"part-{shard:06d}-{uuid.uuid4().hex}.tokens"
        fs, root = _resolve_file_system(path)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            writer = TokenFileWriter(
                stream, max(encoder.largest_id, end_id, 1).bit_length(), block_ids
            )
            for batch in chain([first_slice], slices):
                writer.append(batch["doc_id"], *encoder.encode(batch["text"], end_id))
            num_tokens = writer.finish()
        yield [shard], [file_name], first_slice["doc_id"][:1], [num_tokens]

    sort_key = F.asc_nulls_last("doc_id")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key, "text")
    )
    written_files = stage(
        map_partitions(sorted_docs, write_partition, _FILES_SCHEMA), "token-files"
    )
    slice_id = F.expr(f"shard div {_FILES_PER_SLICE}")
    ordering = Ordering(
        [], ["shard"], F.lit(True), lambda df: df.withColumn("_slice", slice_id)
    )
    manifest = ordering.before(written_files, start=(F.sum, F.col("n_tokens"))).fillna(
        {"start": 0}
    )
    manifest.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file: `shard`, `file`, `first_doc_id`, `n_tokens`, and `start` (token offset in the corpus)."""
    return read_parquet(spark, f"{path}/manifest", f"{_FILES_SCHEMA}, start bigint")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens`, `ids` (little-endian uint32)."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = _resolve_file_system(path)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as input_file:
                yield from _read_documents(TokenFile(input_file), entry["start"])

    manifest = read_manifest(spark, path)
    file_partitions = manifest.repartition(max(1, manifest.count()))
    return map_partitions(
        file_partitions,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _read_documents(file: TokenFile, file_start: int) -> Iterator[Columns]:
    """Yield the documents in a token file, one slice at a time."""
    num_docs = len(file.doc_offsets) - 1
    doc_ids = pa.concat_arrays(
        [pa.array(file.doc_ids), pa.nulls(num_docs - len(file.doc_ids), pa.int64())]
    )
    _, slice_starts = np.unique(
        4 * file.doc_offsets[:-1] // SLICE_BYTES, return_index=True
    )
    for start, end in pairwise([*slice_starts, num_docs]):
        offsets = file.doc_offsets[start : end + 1]
        token_ids = file.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
        token_bytes = unflatten_strings(token_ids, 4 * (offsets - offsets[0]))
        yield doc_ids[start:end], file_start + offsets[:-1], np.diff(
            offsets
        ), token_bytes
