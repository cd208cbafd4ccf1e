"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable
from functools import cache

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "item",
    "lines",
    "line",
    "words",
    "digest",
    "salt",
    "_salt",
    "share",
    "node",
    "bucket",
    "fingerprint",
    "score",
    "toxic",
    "spans",
    "length",
    "ids",
    "place",
    "cleaned",
    "sequence_id",
    "n_lines",
    "odd.name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "Two  WORDS",
    "naïve Σίσυφος ΟΔΟΣ İstanbul 日本語のテキスト 🙂👩‍👩‍👧 é ́x",
    "it's we'LL don't 'quoted' 1234567 3.14 a≠b",
    "gaps   x  y  \nz　 w\u0085 \x1c v\n\nPara\n \nEnd \n",
    "nul\0byte <|endoftext|> <|startoftext|>",
    "z" * 3000,
)

# Characters that trigger boundary cases in a tokenizer's split pattern or normaliser.
EDGE_CASE_TEXT_STRATEGY = st.text(
    "  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\u0301\u0338'stlA1.,=àéΣ日🙂",
    max_size=30,
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return rows covering edge-case and very long texts, duplicate texts, duplicate rows, reused ids and null ids."""
    rows: list[Document] = list(enumerate(EDGE_CASE_TEXTS))
    rows += [
        (20, generate_text(1, 40_000)),
        (-5, generate_text(2, 30)),
        (2**40, generate_text(2, 30)),
    ]
    rows += [
        (21, generate_text(3, 30)),
        (21, generate_text(3, 30)),
        (22, generate_text(4, 30)),
        (22, generate_text(5, 30)),
    ]
    return [*rows, (None, generate_text(6, 30)), (None, None)]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions, with an extra column for each conflicting name."""
    base_df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
        3
    )
    return base_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours: dict = {}
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    component_ids: dict = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def reference_token_ids(path: str, text: str | None, end_id: int) -> list[int]:
    """Encode the full text directly with the `tokenizers` library and append `end_id`."""
    return [*_tokenizer(path).encode(text or "", add_special_tokens=False).ids, end_id]


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
