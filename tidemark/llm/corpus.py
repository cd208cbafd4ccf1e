"""Corpus table definitions and helpers for the `doc_id` and `text` columns that the text operators read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")

# Documents are keyed by id and text hash, so that rows with duplicate or null ids can be distinguished.
IDENTITY_COLUMNS = ["doc_rank", "text_hash"]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def with_row_identity(docs: DataFrame) -> DataFrame:
    """Return the `IDENTITY_COLUMNS` and the original row as a `row` struct. Rows with a null id rank last."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc_rank"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.struct("*").alias("row"),
    )


def columns_with_text(
    docs: DataFrame, struct_col: str, new_text: Column
) -> list[Column]:
    """Return the columns of `docs` extracted from `struct_col`, updating `text` and, if present, `n_chars`.

    Rows whose text is null or unchanged keep their original values.
    """
    row = F.col(struct_col)
    is_changed = new_text != row["text"]
    updates = {"text": new_text, "n_chars": F.length(new_text)}
    return [
        (
            F.when(is_changed, updates[col].cast(dtype)).otherwise(row[col])
            if col in updates
            else row[col]
        ).alias(col)
        for col, dtype in docs.dtypes
    ]
