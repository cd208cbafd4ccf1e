"""Find credentials in texts by fixed rules, and by a convolutional network that judges every other candidate.

The network is trained on labelled findings. Its scores are calibrated on findings that it has not seen, and its
threshold is the highest that still gives the required recall on them. What a rule finds is always reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import Columns, map_column, map_partitions, map_slices
from tidemark.llm.calibration import Calibration, recall_threshold
from tidemark.llm.char_cnn import CHARS_AFTER, CHARS_BEFORE, CHARS_INSIDE, CharCnn
from tidemark.llm.corpus import text_or_empty, select_texts, columns_with_text
from tidemark.llm.secret_rules import find_all_spans
from tidemark.llm.staging import stage

LEARNED_KIND = "learned"
PLACEHOLDER = "<SECRET>"

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, probability: double, secret_start: bigint>>"
# Logits are counted in steps of this size up to this bound, which keeps their histogram small.
_LOGIT_STEP, _LOGIT_BOUND = 1 / 32, 64


@dataclass(frozen=True)
class SecretScanner:
    """A trained network, its calibration, and the logit from which a candidate is a secret."""

    network: CharCnn
    calibration: Calibration
    threshold: float

    def scan(self, docs: DataFrame) -> DataFrame:
        """`doc_id` and `spans` for every row: the `kind`, `start`, `end` and `probability` of each secret, by start.

        Positions are code points, and the end is exclusive. The kind is a rule's name or `learned`. A rule's span is
        its whole match; `secret_start` tells where an assignment's value begins, and is otherwise the start. An empty
        or null text has no spans. Null and repeated ids are passed through.
        """

        def run(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], [
                self.find(text) for text in batch["text"].to_pylist()
            ]

        return map_slices(
            select_texts(docs), run, f"doc_id bigint, spans {_SPANS_TYPE}"
        )

    def redact(self, docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Every row with each stretch of secrets replaced by `placeholder`, and `n_chars` updated if present.

        Rows without secrets, null texts among them, are unchanged.
        """

        def clean(text: str) -> str:
            parts, done = [], 0
            for start, end in sorted(
                (span["secret_start"], span["end"]) for span in self.find(text)
            ):
                if start > done or not parts:
                    parts += text[done:start], placeholder
                done = max(done, end)
            return "".join(parts) + text[done:]

        def clean_all(values: pa.Array) -> pa.Array:
            return pa.array(map(clean, values.to_pylist()), pa.string())

        cleaned = map_column(docs.sparkSession, text_or_empty(), clean_all, "string")
        both = docs.select(F.struct("*").alias("row"), cleaned.alias("cleaned"))
        return both.select(*columns_with_text(docs, "row", F.col("cleaned")))

    def find(self, text: str) -> list[dict[str, Any]]:
        """The secrets in one text."""
        if not (spans := find_all_spans(text)):
            return []
        logits = self.network.logits([span.excerpt(text) for span in spans])
        return [
            span._asdict()
            | {"kind": span.kind or LEARNED_KIND, "probability": probability}
            for span, logit, probability in zip(
                spans, logits, self.calibration.probability(logits).tolist()
            )
            if span.kind or logit >= self.threshold
        ]


def train(
    findings: DataFrame, recall: float = 0.98, max_training_rows: int = 20_000
) -> SecretScanner:
    """Learn from `findings`: a `span`, the text `before` and `after` it, and whether it `is_secret`.

    A quarter of the distinct spans is set aside, and all findings of those decide the calibration and the threshold.
    The network is fitted on at most `max_training_rows` of the rest, chosen by hash. Unlabelled findings are ignored,
    and null text is empty. Both parts must contain secrets.
    """
    labelled = findings.select(
        "before", "span", "after", F.col("is_secret").cast("boolean")
    )
    labelled = stage(labelled.dropna(subset="is_secret").fillna(""), "findings")
    calibrates = F.pmod(F.xxhash64("span"), F.lit(4)) == 0
    network = _fit_network(labelled.filter(~calibrates), max_training_rows)

    def measure(batch: pa.RecordBatch) -> Columns:
        logits = network.logits(
            list(
                zip(*(batch[name].to_pylist() for name in ("before", "span", "after")))
            )
        )
        return (
            logits.clip(-_LOGIT_BOUND, _LOGIT_BOUND) // _LOGIT_STEP * _LOGIT_STEP,
            batch["is_secret"],
        )

    measured = map_slices(
        labelled.filter(calibrates), measure, "logit double, is_secret boolean"
    )
    logits, labels, counts = (
        np.array(sorted(measured.groupBy("logit", "is_secret").count().collect()))
        .reshape(-1, 3)
        .T
    )
    threshold = recall_threshold(logits[labels == 1], counts[labels == 1], recall)
    return SecretScanner(network, Calibration.fit(logits, labels, counts), threshold)


def _fit_network(findings: DataFrame, max_rows: int) -> CharCnn:
    """Fit in a task, on a sample that is bounded in rows and cut to what the network's window shows of each."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
        if any(labels := [row[3] for row in rows]):
            weights = CharCnn.fit([row[:3] for row in rows], labels).weights
            yield list(weights), [matrix.tolist() for matrix in weights.values()]

    visible = findings.selectExpr(
        f"right(before, {CHARS_BEFORE}) AS before",
        f"left(span, {CHARS_INSIDE + CHARS_AFTER}) AS span",
        f"left(after, {CHARS_AFTER}) AS after",
        "is_secret",
    )
    sample = visible.orderBy(F.xxhash64(*visible.columns)).limit(max_rows)
    if not (
        layers := map_partitions(
            sample, fit, "name string, matrix array<array<float>>"
        ).collect()
    ):
        raise ValueError("the findings hold too few secrets to learn from")
    return CharCnn({name: np.array(matrix, np.float32) for name, matrix in layers})
