"""Score text toxicity by comparing how well two Zstandard dictionaries compress each window of words.

One dictionary is trained on toxic text and the other on non-toxic text. A window's margin is the number of bytes the
toxic dictionary saves over the non-toxic one. The sum of a text's top margins is calibrated to a probability using
cross-validation.

Toxic documents consist mostly of neutral words, so dictionaries trained on full documents differ mainly by noise. Two
steps remove that noise. First, each word is replaced by a fixed-width hash, so only whole words can match. Second, each
dictionary only includes words significantly associated with its class across all labelled documents.

A document duplicated thousands of times would make all its words look discriminative, so training data is deduplicated.
MinHash only generates candidates: a document is dropped if it is an exact duplicate, or if shingle similarity confirms
that it is a near-duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.batches import (
    Columns,
    unflatten_strings,
    flatten_strings,
    map_column,
    map_slices,
    positions_within_runs,
    splitmix64,
)
from tidemark.llm.calibration import Calibration
from tidemark.llm.corpus import text_or_empty, select_texts
from tidemark.llm.spreading import salted_join_groups
from tidemark.llm.staging import stage
from tidemark.operators.joins import Lookup, filter_by_keys

THRESHOLD = 0.7
WINDOW_WORDS = 32
# Score only the top N windows, so long texts neither dilute a toxic passage nor accumulate random matches.
WINDOWS_COUNTED = 3
# Minimum lift in class odds for a word to be discriminative, measured two standard errors below the estimate.
TOXIC_LIFT, ORDINARY_LIFT = 3.0, 1.25
# Words must also pass a G-test at the 0.1% significance level, since many rare words occur in one class by chance.
LEAST_G_STATISTIC = 10.83
FOLDS = 4
SHINGLE_WORDS = 5
# Minimum Jaccard similarity between shingle sets for two texts to be near-duplicates.
COPY_SIMILARITY = 0.8

# The lowest compression level that searches every position, so no word is accidentally skipped.
_LEVEL = 5
# Zstandard stores a window uncompressed unless the savings are large enough. This zero padding ensures they are.
_PADDING = bytes(32)
# Pad the dictionary because Zstandard does not search for matches at its very start or end.
_BOOKEND = b"\xff" * 16
_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Maps UTF-8 lead byte to sequence length for the non-ASCII punctuation and symbol blocks.
_WIDE_PUNCTUATION = {0xC2: 2, 0xE2: 3}
# Per-position multipliers that make the shingle hash sensitive to word order.
_PLACE_FACTORS = splitmix64(np.arange(SHINGLE_WORDS)).view(np.int64) | 1
# Eight LSH bands of two MinHashes each. Only 3 in 10,000 pairs at the similarity threshold match in no band.
_BAND_FACTORS = (splitmix64(SHINGLE_WORDS + np.arange(16)).view(np.int64) | 1).reshape(
    8, 2
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes, one per lowercased word, and the per-text offsets into it."""
    data, text_offsets = flatten_strings(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    in_word = _WORD_BYTE.take(data)
    for lead_byte, size in _WIDE_PUNCTUATION.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    is_start = in_word & ~np.roll(in_word, 1)
    word_bytes = data[in_word]
    words = unflatten_strings(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxh64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)), np.uint64
    )
    return hashes.view(np.int64)[words.indices.to_numpy()], np.searchsorted(
        np.flatnonzero(is_start), text_offsets
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    """Trained Zstandard dictionaries for the toxic and non-toxic classes."""

    toxic: bytes
    ordinary: bytes

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes the toxic dictionary saves over the non-toxic one, summed over each text's top windows."""
        hashes, offsets = hash_words(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_WORDS)
        text_idx = np.repeat(np.arange(len(texts)), window_counts)
        window_idx = positions_within_runs(window_counts)
        windows = unflatten_strings(
            hashes,
            8 * np.append(offsets[text_idx] + window_idx * WINDOW_WORDS, len(hashes)),
        )
        padded = [
            window + _PADDING for window in windows.to_numpy(zero_copy_only=False)
        ]
        window_margins = _compressed_sizes(padded, self.ordinary) - _compressed_sizes(
            padded, self.toxic
        )
        sorted_margins = window_margins[np.lexsort((-window_margins, text_idx))]
        return np.bincount(
            text_idx, sorted_margins * (window_idx < WINDOWS_COUNTED), len(texts)
        ).astype(np.int64)


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        _LEVEL, dict_data=zstd_dict, write_dict_id=False
    )
    return np.fromiter(map(len, map(compressor.compress, windows)), np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1) and `predicted` for each row, based only on its full text.

        Texts with no words, including empty and null texts, are scored with a zero margin. Null and duplicate IDs are
        passed through.
        """
        scored = docs.select(
            F.col("doc_id").cast("bigint"), self._probability(docs).alias("score")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return docs.filter(self._probability(docs) < threshold)

    def _probability(self, docs: DataFrame) -> Column:
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.probability(
                    _log_scale_margins(self.dictionaries.margins(texts))
                )
            )

        return map_column(
            docs.sparkSession, text_or_empty(), predict_probabilities, "double"
        )


def _log_scale_margins(margins: np.ndarray) -> np.ndarray:
    """Log-scale margins with arcsinh for calibration, since the first few bytes saved are the most informative."""
    return np.arcsinh(margins)


def train(docs: DataFrame, labels: DataFrame, max_words: int = 20_000) -> ToxicityModel:
    """Train a toxicity model on `docs`, joined on `doc_id` to `labels` with a `toxic` column of 1 or 0.

    Null IDs and labels are ignored, and documents with conflicting labels are treated as toxic. Word counts and
    calibration use all labelled rows except verified duplicates within a class. Each dictionary holds its class's top
    `max_words` discriminative words by document frequency. Calibration is fitted on out-of-fold margins. If either
    class has no examples, all texts get the same score.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("bool_or(toxic = 1) AS toxic"))
    )
    labelled_docs = Lookup(doc_labels, "doc_id").join(
        select_texts(docs), spread_by="doc_id"
    )
    examples = _deduplicate_examples(labelled_docs)
    vocabularies = map_slices(
        examples, _distinct_words, "fold bigint, toxic boolean, words array<bigint>"
    )
    *fold_dictionaries, final_dictionaries = _train_dictionaries(
        stage(vocabularies, "labelled-words"), max_words
    )

    def compute_out_of_fold_margins(batch: pa.RecordBatch) -> Columns:
        batch_margins = np.zeros(len(batch), np.int64)
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            batch_margins[folds == fold] = fold_dictionaries[fold].margins(
                batch["text"].filter(folds == fold)
            )
        return batch_margins, batch["toxic"]

    # Safe to collect: margins are integer byte counts over a few windows, giving at most a few thousand histogram rows.
    margins = map_slices(
        examples, compute_out_of_fold_margins, "margin bigint, toxic boolean"
    )
    margin, toxic, count = (
        np.array(sorted(margins.groupBy("margin", "toxic").count().collect()))
        .reshape(-1, 3)
        .T
    )
    return ToxicityModel(
        final_dictionaries, Calibration.fit(_log_scale_margins(margin), toxic, count)
    )


def _deduplicate_examples(labelled_docs: DataFrame) -> DataFrame:
    """Drop exact and near-duplicate texts within each class, returning `text`, `toxic` and `fold`."""
    distinct_texts = labelled_docs.select("text", "toxic").distinct()
    hashed = map_slices(
        distinct_texts,
        _compute_minhashes,
        "text string, toxic boolean, fold bigint, bands array<bigint>",
    )
    examples = stage(
        hashed.withColumn("example", F.xxhash64("text", "toxic")), "labelled-texts"
    )
    deduplicated = Lookup(_find_near_duplicates(examples), "example").join(
        examples, "left_anti", spread_by="example"
    )
    return deduplicated.select("text", "toxic", "fold")


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return each `example` that is a near-duplicate of the lowest-ID example in one of its per-class LSH buckets."""
    bands = examples.select("example", "toxic", F.explode("bands").alias("band"))
    buckets = bands.groupBy("toxic", "band").agg(
        F.min("example").alias("first"), F.count("*").alias("members")
    )
    collisions = Lookup(
        buckets.filter("members > 1").drop("members"), "toxic", "band"
    ).join(bands, spread_by="example")
    pairs = Lookup(
        collisions.filter("example != first").select("example", "first").distinct(),
        "example",
    )
    candidates = pairs.join(examples.select("example", "text"), spread_by="example")
    originals = filter_by_keys(
        examples.selectExpr("example AS first", "text AS original"),
        pairs.table,
        "first",
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        similarities = map(
            _jaccard_similarity,
            _hash_words_per_text(batch["text"]),
            _hash_words_per_text(batch["original"]),
        )
        return [
            batch["example"].filter(np.fromiter(similarities, float) >= COPY_SIMILARITY)
        ]

    return map_slices(
        salted_join_groups(candidates, originals, "first", "example"),
        verify_pairs,
        "example bigint",
    ).distinct()


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    hashes, offsets = hash_words(texts)
    return np.split(hashes, offsets[1:-1])


def _hash_shingles(words: np.ndarray) -> np.ndarray:
    """Hash each shingle of `SHINGLE_WORDS` consecutive words. Shorter texts form a single shingle."""
    size = min(len(words), SHINGLE_WORDS)
    return sliding_window_view(words, size) @ _PLACE_FACTORS[:size]


def _jaccard_similarity(words: np.ndarray, others: np.ndarray) -> float:
    shingles = set(_hash_shingles(words).tolist())
    other_shingles = set(_hash_shingles(others).tolist())
    intersection_size = len(shingles & other_shingles)
    return intersection_size / (len(shingles) + len(other_shingles) - intersection_size)


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    """Compute the cross-validation fold and MinHash LSH bands for each text.

    The fold is derived from the minimum shingle hash, so similar texts usually share a fold, which limits leakage.
    """
    shingles = list(map(_hash_shingles, _hash_words_per_text(batch["text"])))
    hashes = np.concatenate(shingles)
    starts = np.cumsum([0, *map(len, shingles[:-1])])
    bands = [
        sum(np.minimum.reduceat(hashes * factor, starts) for factor in factors)
        for factors in _BAND_FACTORS
    ]
    return (
        batch["text"],
        batch["toxic"],
        np.minimum.reduceat(hashes, starts) % FOLDS,
        list(np.column_stack(bands)),
    )


def _distinct_words(batch: pa.RecordBatch) -> Columns:
    return (
        batch["fold"],
        batch["toxic"],
        list(map(np.unique, _hash_words_per_text(batch["text"]))),
    )


def _train_dictionaries(
    vocabularies: DataFrame, max_words: int
) -> list[CompressionDictionaries]:
    """Train one dictionary `pair` per held-out fold, plus a final pair on all folds, in a single pass."""
    agg_exprs = F.sum("hits").alias("hits"), F.collect_set("pair").alias("pairs")
    word_stats = stage(
        _find_discriminative_words(vocabularies)
        .groupBy("toxic", "word")
        .agg(*agg_exprs),
        "telling-words",
    )

    def build_class_dictionaries(is_toxic: bool) -> list[bytes]:
        top_words = (
            word_stats.filter(F.col("toxic") == is_toxic)
            .orderBy(F.desc("hits"), "word")
            .take(max_words)
        )
        return [
            _build_compression_dictionary(
                [row.word for row in top_words if pair in row.pairs]
            )
            for pair in range(FOLDS + 1)
        ]

    return list(
        map(
            CompressionDictionaries,
            build_class_dictionaries(True),
            build_class_dictionaries(False),
        )
    )


def _find_discriminative_words(vocabularies: DataFrame) -> DataFrame:
    """For each dictionary pair, return the words significantly associated with a class, along with that class.

    `hits` and `misses` are the word's document frequencies in that class and the other class, respectively.
    """

    def count_classes_excluding(fold: int) -> Column:
        count_exprs = (
            f"count_if({condition} AND fold != {fold})"
            for condition in ("toxic", "NOT toxic")
        )
        return F.expr(
            "struct({} AS pair, {} AS in_toxic, {} AS in_ordinary)".format(
                fold, *count_exprs
            )
        )

    class_counts = F.array(*map(count_classes_excluding, range(FOLDS + 1))).alias(
        "classes"
    )
    doc_counts = vocabularies.agg(class_counts).first()[0]
    odds = [
        toxic / non_toxic if toxic and non_toxic else None
        for _, toxic, non_toxic in doc_counts
    ]
    prior_odds = F.lit(odds).cast("array<double>")[F.col("pair")]
    return (
        vocabularies.select("toxic", "fold", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(class_counts)
        .select("word", F.inline("classes"))
        .withColumn("prior", prior_odds)
        .selectExpr(
            "pair",
            "word",
            "in_toxic > in_ordinary * prior AS toxic",
            "if(toxic, in_toxic, in_ordinary) AS hits",
            "if(toxic, in_ordinary, in_toxic) AS misses",
            "if(toxic, prior, 1 / prior) AS chance_odds",
            f"if(toxic, {TOXIC_LIFT} * prior, {ORDINARY_LIFT} / prior) AS least_odds",
        )
        .filter(
            (_wilson_lower_bound_odds() >= F.col("least_odds"))
            & (_g_statistic() >= LEAST_G_STATISTIC)
        )
    )


def _wilson_lower_bound_odds() -> Column:
    """Return the odds of `hits` to `misses` at the lower bound of the Wilson score interval (z = 2)."""
    lower_bound = F.expr(
        "(hits + 2 - 2 * sqrt(try_divide(hits, hits + misses) * misses + 1)) / (hits + misses + 4)"
    )
    return lower_bound / (1 - lower_bound)


def _g_statistic() -> Column:
    """Return twice the log-likelihood ratio of `hits` and `misses` under their observed odds versus `chance_odds`."""
    return F.expr(
        "2 * (hits * ln(greatest(hits, 1) / chance_odds) + misses * ln(greatest(misses, 1))"
        " - (hits + misses) * ln(greatest(hits + misses, 1) / (1 + chance_odds)))"
    )


def _build_compression_dictionary(words: Sequence[int]) -> bytes:
    """Build a raw-content dictionary from word hashes sorted by descending frequency.

    The most frequent word is placed last, where matches are cheapest to encode.
    """
    return _BOOKEND + np.array(words[::-1], np.int64).tobytes() + _BOOKEND
