"""Round-trip tests for token files, covering full and partial reads."""

from __future__ import annotations

import io
import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import documents, make_edge_case_documents, reference_token_ids
from tests.support.settings import configured
from tidemark.llm.token_files import read_manifest, read_token_files, write_token_files
from tidemark.llm.token_format import TokenFile, TokenFileWriter, pack_bits, unpack_bits
from tidemark.llm.tokenizing import vocabulary_path


@pytest.mark.parametrize("width", [1, 3, 8, 13, 16, 17, 31, 32])
def test_bit_packing_round_trips_at_exact_width(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 203, dtype=np.uint32)
    expected_bits = sum(value << i * width for i, value in enumerate(ids.tolist()))
    packed = pack_bits(ids, width)
    assert packed == expected_bits.to_bytes(-(-203 * width // 8), "little")
    assert unpack_bits(packed, width, 5, 203).tolist() == ids[5:].tolist()


def make_small_token_file() -> bytes:
    writer = TokenFileWriter(stream := io.BytesIO(), width=7, block_ids=10)
    writer.append(
        pa.array([3, 8]), np.arange(45, dtype=np.uint32), np.array([0, 4, 45])
    )
    writer.append(
        pa.array([9, None]), np.arange(45, 100, dtype=np.uint32), np.array([0, 50, 55])
    )
    writer.finish()
    return stream.getvalue()


def test_supports_random_access_by_range_and_document():
    token_file = TokenFile(io.BytesIO(make_small_token_file()))
    for start, stop in [(0, 100), (9, 11), (10, 20), (37, 37), (99, 100), (100, 100)]:
        assert token_file.ids(start, stop).tolist() == list(range(start, stop))
    assert token_file.document(8).tolist() == list(range(4, 45))
    with pytest.raises(KeyError):
        token_file.document(4)
    with pytest.raises(IndexError):
        token_file.ids(90, 101)


def test_corruption_is_detected_and_isolated_to_affected_block():
    # The file is corrupted on purpose.
    corrupted_file = TokenFile(io.BytesIO(b"\xff" + make_small_token_file()[1:]))
    assert corrupted_file.document(9).tolist() == list(range(45, 95))
    with pytest.raises(ValueError, match="damaged"):
        corrupted_file.document(3)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(io.BytesIO(make_small_token_file()[:-3]))


def test_rejects_token_id_exceeding_bit_width():
    with pytest.raises(ValueError):
        TokenFileWriter(io.BytesIO(), 7, 10).append(
            pa.array([1]), np.array([128], np.uint32), np.array([0, 1])
        )


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    vocab_path = vocabulary_path("byte_bpe_50k.json")
    rows = make_edge_case_documents()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows), str(tmp_path), vocab_path, end_id=2, block_ids=1000
        )
    files = list(tmp_path.glob("*.tokens"))
    assert len(files) == read_manifest(spark, str(tmp_path)).count() > 1
    assert TokenFile(io.BytesIO(files[0].read_bytes())).width == 16
    shutil.copy(files[0], tmp_path / "left-by-a-lost-task.tokens")

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    expected_ids = [reference_token_ids(vocab_path, text, 2) for _, text in sorted_rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    actual = read_token_files(spark, str(tmp_path)).sort("start").collect()
    assert [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(sorted_rows, offsets, expected_ids)
    ]


def test_empty_input_writes_empty_output_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), vocabulary_path("byte_bpe_50k.json"), 2
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
