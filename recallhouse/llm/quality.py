"""Select documents that resemble a target corpus using importance resampling.

Two hashed bag-of-n-grams models are fitted, one on the target and one on the full raw corpus. A
document's importance weight is its likelihood ratio under the two models. Sampling without
replacement takes the top k by log weight plus Gumbel noise (Xie et al., "Data selection for
language models via importance resampling", 2023).

The features are unigrams and bigrams of words and of word shapes. Shape features let a small
target score the surface form of a text regardless of its language or topic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.llm.arrays import Ragged, map_texts, iter_text_slices, whole_text
from recallhouse.llm.corpus import row_digest
from recallhouse.llm.prefix_sums import prefix_sums
from recallhouse.llm.words import GOLDEN_RATIO_64, hash_strings, mix64, split_words
from recallhouse.storage.scratch import broadcast_if_small, materialize

# Word features hash to the first half of the buckets, shape features to the second.
_HALF_BITS = 15
_HALF = 2**_HALF_BITS
_BUCKETS = 2 * _HALF

# Pseudocount that smooths each bucket's ratio toward 1, limiting the influence of rare n-grams.
_PRIOR_COUNT = 4

# Log weights are length-normalized to a passage of this many words.
_PASSAGE_WORDS = 32

# Shorter texts count as padded with neutral words, so a single rare word cannot reject them.
_MIN_WORDS = 8

_MAX_SHAPE_LENGTH = 10


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's length and the character classes of its first two and last two bytes.

    Each ASCII symbol is its own class.
    """
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    data, offsets = Ragged.of_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.minimum(np.diff(offsets), _MAX_SHAPE_LENGTH).astype(np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | char_classes[np.append(data, np.uint8(0))[positions]]
    return mix64(shapes)


def hashed_ngrams(texts: pa.Array) -> Ragged:
    """Return four hash buckets per word: the word unigram and bigram, then those of its shape."""
    codes, vocabulary = split_words(texts)
    text_starts = codes.offsets[:-1][codes.lengths > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 1
        return shifted

    words = hash_strings(vocabulary)[codes.values]
    shapes = _word_shapes(vocabulary)[codes.values] + (words == lag(words))
    ngrams = [
        words,
        lag(words) * GOLDEN_RATIO_64 + words,
        shapes,
        lag(shapes) * GOLDEN_RATIO_64 + shapes,
    ]
    buckets = [
        (ngram * GOLDEN_RATIO_64 >> 64 - _HALF_BITS).astype(np.int32)
        for ngram in ngrams
    ]
    return Ragged(
        np.stack(buckets, axis=1) + np.int32([0, 0, _HALF, _HALF]), codes.offsets
    )


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                counts += np.bincount(
                    hashed_ngrams(texts).values.ravel(), minlength=_BUCKETS
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    texts = docs.select(whole_text("text").alias("text"))
    totals = (
        texts.mapInArrow(count_partition, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=_BUCKETS
    )


@dataclass(frozen=True)
class SampleRule:
    """Sampling parameters. The sample is deterministic and independent of partitioning."""

    # Number of documents to keep. Defaults to the number that score at most ``tolerance`` nats per
    # word lower under the target model than under the raw model, so a clean corpus is kept in full.
    k: int | None = None
    tolerance: float = 1.5
    # Interpolation weight of the target in its word model; the raw corpus gets the remainder.
    # A low value scores mostly on surface form and avoids rejecting good text just because it is
    # heavily duplicated. A value near 1 also selects by topic.
    topic_share: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw corpus probability."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, topic_share: float
    ) -> "ImportanceModel":
        """Fit on all texts in both DataFrames. If either has no words, every ratio is 1."""
        raw_counts = _bucket_counts(raw)
        target_counts = _bucket_counts(target)
        if not raw_counts.any():
            return cls(np.zeros(_BUCKETS))
        raw_probs = raw_counts / raw_counts.sum()
        ratios = (target_counts + _PRIOR_COUNT) / (
            raw_probs * target_counts.sum() + _PRIOR_COUNT
        )
        ratios[:_HALF] = topic_share * ratios[:_HALF] + 1 - topic_share
        return cls(np.log(ratios / np.average(ratios, weights=raw_counts)))

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of a text, or null if it has no words."""

        def score_texts(texts: pa.Array) -> pa.Array:
            ngrams = hashed_ngrams(texts)
            word_scores = sum(
                self.log_ratios.take(buckets) for buckets in ngrams.values.T
            )
            totals = np.bincount(ngrams.owners(), word_scores, len(texts))
            scale = _PASSAGE_WORDS / np.maximum(ngrams.lengths, _MIN_WORDS)
            return pa.array(totals * scale, mask=ngrams.lengths == 0)

        return map_texts(text, "double", lambda: score_texts)


def sample_target_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000
) -> DataFrame:
    """Build a target corpus by hash-sampling up to ``max_docs`` documents with ``quality`` 1."""
    ids = (
        docs.select("doc_id")
        .distinct()
        .join(labels.where("quality = 1"), "doc_id", "left_semi")
    )
    sampled_ids = materialize(
        ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_ids, max_docs), "doc_id"
    )


def _with_gumbel_noise(log_weight: Column, digest: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(digest, F.lit(seed)), 12) + 0.5) / 2**52
    return log_weight - F.ln(-F.ln(uniform))


def _resample(docs: DataFrame, log_weight: Column, rule: SampleRule) -> DataFrame:
    weighted = docs.select(
        "doc_id", row_digest().alias("digest"), log_weight.alias("log_weight")
    )
    weighted = materialize(weighted.distinct())
    if (k := rule.k) is None:
        k = weighted.where(
            F.col("log_weight") >= -rule.tolerance * _PASSAGE_WORDS
        ).count()
    sampling_key = _with_gumbel_noise(F.col("log_weight"), F.col("digest"), rule.seed)
    keyed = weighted.withColumn("sampling_key", sampling_key)
    order_by = [F.isnull("sampling_key"), -F.col("sampling_key"), "digest"]
    return prefix_sums(keyed, order_by, F.lit(1)).rows.selectExpr(
        "row.*",
        "rows_before + 1 AS rank",
        f"rows_before < {k} AND row.log_weight IS NOT NULL AS kept",
    )


def resample(
    docs: DataFrame, target: DataFrame, rule: SampleRule = SampleRule()
) -> DataFrame:
    """Return each ``doc_id`` with its ``log_weight, sampling_key, rank`` and ``kept`` flag.

    Null, empty and blank texts get a null weight and key, rank last and are never kept. Long texts
    are not truncated. Rows are deduplicated by id and text, null ids are preserved, and ties are
    broken by text hash, then by id. An empty target gives all texts the same weight, and empty
    input returns no rows.
    """
    log_weight = ImportanceModel.fit(docs, target, rule.topic_share).log_weight("text")
    return _resample(docs, log_weight, rule).drop("digest")


def keep_resampled(
    docs: DataFrame, target: DataFrame, rule: SampleRule = SampleRule()
) -> DataFrame:
    """Filter to the rows that ``resample`` keeps, preserving all columns and duplicates.

    A sampling key depends only on its own row, so it is recomputed map-side and compared with the
    sample's cutoff key. No text is shuffled, regardless of how many rows are rejected.
    """
    log_weight = ImportanceModel.fit(docs, target, rule.topic_share).log_weight("text")
    sample = _resample(docs, log_weight, rule).where("kept")
    cutoff = sample.selectExpr("max_by(struct(sampling_key, digest), rank)").first()[0]
    if cutoff is None:
        return docs.where("false")
    sampling_key = _with_gumbel_noise(log_weight, row_digest(), rule.seed)
    passes_tiebreak = (sampling_key == cutoff.sampling_key) & (
        row_digest() <= F.lit(cutoff.digest)
    )
    return docs.where((sampling_key > cutoff.sampling_key) | passes_tiebreak)
