"""Queries that run each operator on a full table with production settings. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, secret_scan, simhash, toxicity
from tidemark.llm.corpus import DOCUMENTS, LABELS
from tidemark.llm.cross_polytope import CrossPolytopeLSH
from tidemark.llm.embedding_dedup import find_near_duplicate_vectors
from tidemark.llm.exact_dedup import find_exact_duplicates
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.license_templates import BASE_PHRASES, NOTICES
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.packing import SequencePacker, tokenize_and_chunk
from tidemark.llm.secret_examples import generate_bootstrap_findings
from tidemark.llm.secret_rules import RULES
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import vocabulary_path
from tidemark.session import new_folder

SEQUENCE_TOKENS = 2048


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and return each document with its removed line count."""
    return dedup_lines(DOCUMENTS.read_from(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule-based spans, and all spans as a string."""
    docs = DOCUMENTS.read_from(spark, data_dir)

    def format_spans(spans_expr: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    def count_spans(kind: str) -> Column:
        return F.expr(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        )

    return (
        secret_scanner(docs)
        .scan(docs)
        .select(
            "doc_id",
            *map(count_spans, RULES),
            F.sha2(
                format_spans(
                    f"filter(spans, s -> s.kind != '{secret_scan.LEARNED_KIND}')"
                ),
                256,
            ).alias("base_sha256"),
            format_spans("spans").alias("spans"),
            count_spans(secret_scan.LEARNED_KIND),
            F.array_max("spans.probability").alias("max_probability"),
        )
    )


def secret_scanner(docs: DataFrame) -> secret_scan.SecretScanner:
    """Train a scanner on synthetic bootstrap findings inserted into passages from `docs`."""
    return secret_scan.train(generate_bootstrap_findings(docs))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document chunk in sequences of at most 2,048 tokens."""
    return build_packing_plan(DOCUMENTS.read_from(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack `docs`, replacing each chunk's token ids with their checksum before the shuffle."""
    chunks = tokenize_and_chunk(
        docs, vocabulary_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return SequencePacker(SEQUENCE_TOKENS).pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the one-third holdout split."""
    docs = DOCUMENTS.read_from(spark, data_dir)
    scores = train_toxicity_model(docs, data_dir).score(docs)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` using the labels in `data_dir`, excluding the holdout split."""
    return toxicity.train(
        docs, LABELS.read_from(docs.sparkSession, data_dir).filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    components = simhash.find_near_duplicates(
        DOCUMENTS.read_from(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_id_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back, and return a summary of each document."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        DOCUMENTS.read_from(spark, data_dir),
        output_dir,
        vocabulary_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text, ignoring whitespace."""
    return find_exact_duplicates(DOCUMENTS.read_from(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded bytes."""
    round_tripped = byte_bpe.round_trip(
        DOCUMENTS.read_from(spark, data_dir), vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its resulting connected component."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"),
        CrossPolytopeLSH(threshold=0.95),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match positions for three common licenses, all its labels, and its best match score."""
    scanned = scan_licenses(
        DOCUMENTS.read_from(spark, data_dir), BASE_PHRASES + NOTICES
    )
    return scanned.withColumn(
        "base", F.expr(f"filter(matches, m -> m.template < {len(BASE_PHRASES)})")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )
