"""Synthetic labeled findings for bootstrapping the secret scanner when no reviewed findings are available.

All values are randomly generated. None is a real credential, address or card number.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import Columns, map_slices
from tidemark.llm.char_cnn import CHARS_AFTER, CHARS_BEFORE
from tidemark.llm.corpus import select_texts
from tidemark.llm.secret_rules import find_all_spans
from tidemark.llm.staging import stage

FINDINGS_SCHEMA = "before string, span string, after string, is_secret boolean"

# In the templates below, {x8} expands to 8 characters from alphabet x, and {x8-12} to between 8 and 12.
# {w}, {W} and {C} expand to a lowercase, capitalized and uppercase word, respectively.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "p": string.ascii_letters + string.digits + "!#$%&*?^~" * 2,
    "c": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "d": string.digits,
}

# Publicly documented credential formats and contexts where credentials commonly leak. Brackets mark the secret.
SECRET_TEMPLATES = (
    "[ghp_{a36}]",
    "[gho_{a36}]",
    "[github_pat_{a22}_{a59}]",
    "[glpat-{u20}]",
    "[npm_{a36}]",
    "[hf_{a34}]",
    "[sk_live_{a24}]",
    "[sk-{a32-48}]",
    "[xoxb-{d11}-{d12}-{a24}]",
    "[AIza{u35}]",
    "[AKIA{c16}]",
    "[ASIA{c16}]",
    "[SG.{u22}.{u43}]",
    "[eyJ{u17-33}.eyJ{u30-60}.{u43}]",
    "[{a32-48}]",
    "[{b40-64}]",
    "Authorization: Bearer [{u24-48}]",
    "Authorization: Basic [{b22-38}==]",
    "PRIVATE KEY-----\n[MII{b61}]\n",
    "{w}://{w}:[{a8-20}]@{w}.example.com",
    "postgres://{w}:[{p8-16}]@{w}",
    "pwd=[{p8-16}]",
    "pwd: [{a8-16}]",
    'passphrase = "[{p10-24}]"',
    "DB_PASS=[{a8-24}]",
    'password: "[{p8-20}]"',
    "password=[{W}{d2-4}!]",
    'token = "[{h32-40}]"',
    "secret_access_key = [{b40}]",
    'private_key: "[{b32-44}]"',
    "{w}_auth = '[{u16-40}]'",
    '"credentials": "[{a16-32}]"',
    "AccountKey=[{b86}==]",
    "signing_key: [{u20-40}]",
)

# Hard negatives: strings that resemble secrets but are not.
NON_SECRET_TEMPLATES = (
    "{d16}",
    "{d13-19}",
    "{d16}{p2-3}",
    "{d4}-{d4}-{d4}-{d4}",
    "+{d1-2}-{d3}-{d3}-{d4}-{d2}",
    "ISBN 978-{d1}-{d4}-{d4}-{d1}",
    "{d3}.{d3}.{d3}.{d3}.",
    "{d1-3}.{d3}.{d2-3}.{d3}/{d2}",
    "{w}{w}.{d1-3}@{w}{d1}.example.com",
    "{w}@{w}{d1}.example.com",
    "{W}{w}.{d2}@mail{d1}.example.org",
    "{w}{d1-2}.{w}.example.net",
    "{h8}-{h4}-{h4}-{h4}-{h12}",
    "id: {h8}-{h4}-{h4}-{h4}-{h12}",
    "commit {h16-20}",
    "etag: {h8-22}",
    "20{d2}-0{d1}-1{d1}T1{d1}:3{d1}:0{d1}.{d6}Z",
    "get{W}{W}{W}",
    "{W}{W}{W}Exception",
    "{w}_{w}_{w}_v{d1}",
    "MAX_{C}_{C}_{C}",
    "{C}{C}{C}",
    "{C}{C}{C}.",
    "{w}{w}.{W}{w}",
    "{W}-{W}-{W}",
    "SS{w}{w}{w}",
    "/usr/lib/{w}{d1}/{w}.so.{d1}",
    "{w}-{d1}.{d1-2}.{d1}-linux-x86_64.tar.gz",
    "IMG_20{d6}_{d6}.jpg",
    "https://example.com/{w}/{d4}/{w}-{w}.html",
    "https://example.org/{w}?{w}={w}&page={d1-2}",
    "{W}: {W}{w}",
    "{w}: {w}{w}",
    '{w} = "{w}_{w}"',
    "{w} = {w}.{w}({w})",
    "{w}={d6-10}",
    "version: {d1}.{d2}.{d1-2}",
    "color: #{h6}",
    "order: {c3}-{d8}",
    "user = {w}{d2-4}",
    "pwd = os.getcwd()",
    "password: ${C}_{C}",
    "pass: ********",
)

_COMMON_WORDS = (
    "account admin buffer client config customer default event factory handler index item manager message network "
    "number object profile record report request response result server service session stream system table value"
).split()
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w)(\d*)-?(\d*)\}")


def generate_bootstrap_findings(
    docs: DataFrame, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate about `count` labeled findings by inserting synthetic secrets and non-secrets into passages of `docs`.

    Passages come from distinct documents sampled by hash. An empty passage is always included, so an empty corpus
    still yields findings.
    """
    seeded = select_texts(docs).withColumn(
        "seed", F.xxhash64("doc_id", "text", F.lit(seed))
    )
    sampled = seeded.filter(F.pmod("seed", F.lit(max(docs.count(), 1))) < count)
    passage_expr = "substr(text, pmod(xxhash64(seed), greatest(length(text) - 200, 1)) + 1, 200) AS passage"
    empty_passage = docs.sparkSession.range(0, 1, 1, 1).selectExpr("''", f"{seed}L")
    passages = stage(
        sampled.selectExpr(passage_expr, "seed").union(empty_passage).distinct(),
        "passages",
    )
    per_passage = max(1, round(count / passages.count()))

    def generate_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            row
            for record in batch.to_pylist()
            for row in generate_synthetic_findings(**record, count=per_passage)
        ]
        return [[row[col_idx] for row in rows] for col_idx in range(4)]

    return map_slices(passages, generate_batch, FINDINGS_SCHEMA)


def generate_synthetic_findings(
    passage: str, seed: int, count: int
) -> Iterator[tuple[str, str, str, bool]]:
    """Insert `count` random examples into `passage`, one at a time, and label the detected spans that overlap them."""
    rng = random.Random(seed)
    words = _COMMON_WORDS + re.findall(r"[a-z]{4,}", passage)
    for _ in range(count):
        example = _fill_template(
            rng.choice(rng.choice((SECRET_TEMPLATES, NON_SECRET_TEMPLATES))), words, rng
        )
        pos = rng.randint(0, len(passage))
        separator = rng.choice("    \n")
        before, after = (
            passage[:pos][-CHARS_BEFORE:] + separator,
            rng.choice("    \n,") + passage[pos:][:CHARS_AFTER],
        )
        before, after = (
            context if rng.random() < 0.9 else "" for context in (before, after)
        )
        text = before + example.replace("[", "").replace("]", "") + after
        is_secret = "[" in example
        start, end = (
            (example.index("["), example.index("]") - 1)
            if is_secret
            else (0, len(example))
        )
        for span in find_all_spans(text):
            if span.start < len(before) + end and span.end > len(before) + start:
                yield *span.excerpt(text), is_secret


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match[str]) -> str:
        name, min_len, max_len = match.groups()
        if name in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_len), int(max_len or min_len)),
                )
            )
        return {"w": str.lower, "W": str.capitalize, "C": str.upper}[name](
            rng.choice(words)
        )

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
