"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

This follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is an n-gram indicator
multiplied by the log ratio of its rates in toxic and non-toxic documents. Character n-grams need
no word list and generalize across spellings, compounds and languages.

The rates are computed over all labelled documents. Only the regression uses a bounded sample.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from tillstar.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    distinct,
    offsets_to_row_indices,
    slice_text_batches,
)
from tillstar.llm.corpus import doc_id, select_texts, sanitize_text
from tillstar.llm.optimize import minimize, sigmoid
from tillstar.llm.tallies import count_cells
from tillstar.operators.bloom import MAX_WORDS, possibly_in
from tillstar.operators.joins import lookup_join
from tillstar.scratch import Workspace

NGRAM_LENGTHS = (4, 5, 6)
HASH_BITS = 22
MAX_FEATURES = 2_048
MAX_EXAMPLES = 50_000
THRESHOLD = 0.5

# Broadcasting up to this many labels takes no more memory than the Bloom filter used otherwise.
BROADCAST_LABELS = MAX_WORDS

# Minimum G statistic for an n-gram to be selected as a feature (p = 0.001).
MIN_G_STATISTIC = 10.8
L2_PENALTY = 1.0

_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """The n-gram hash buckets selected as model features."""

    buckets: np.ndarray

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, feature index) pairs for the features found in `texts`."""
        text_indices, buckets = _extract_distinct_ngrams(texts, self._is_feature)
        return text_indices, np.searchsorted(self.buckets, buckets)

    @cached_property
    def _is_feature(self) -> np.ndarray:
        is_feature = np.zeros(1 << HASH_BITS, bool)
        is_feature[self.buckets] = True
        return is_feature


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its `weights` include the naive Bayes ratios.

    Each text is scored in full and independently of other rows. A null or empty text has no
    features, so it gets the same score as any other text without features.
    """

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_indices, feature_indices = self.features.present(texts)
        return sigmoid(
            np.bincount(text_indices, self.weights[feature_indices], len(texts))
            + self.bias
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, probability `score` and `predicted` (1 if score >= 0.5)."""
        scored = docs.select(doc_id().alias("doc_id"), self._score().alias("score"))
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic. Keeps all columns and does not shuffle."""
        return docs.filter(self._score() < THRESHOLD)

    def _score(self) -> Column:
        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(self.probabilities(b["text"]) for b in batches)])
            )

        return toxicity(sanitize_text())


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 1 or 0.

    The regression is fitted on at most `max_examples` documents, stored as one bit per feature.
    Null labels and ids are ignored, and conflicting labels resolve to toxic. With no labels, all
    texts get the same score, below the threshold.
    """
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.save(
            _join_labels_to_texts(docs, workspace.save(_deduplicate_labels(labels)))
        )
        class_sizes = dict(examples.groupBy("toxic").count().collect())
        class_sizes = np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)])
        doc_counts = count_cells(
            examples, _encode_label_bucket_pairs, 2 << HASH_BITS
        ).reshape(2, -1)
        buckets, log_ratios = _select_informative_ngrams(doc_counts, class_sizes)
        features = NgramFeatures(buckets)
        sample = _sample_examples(
            examples, features, max_examples, int(class_sizes.sum())
        )
    return ToxicityModel(features, *_fit_logistic_regression(*sample, log_ratios))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select(
            doc_id().alias("doc_id"), col("toxic").cast("boolean").cast("int")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _join_labels_to_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    if labels.count() <= BROADCAST_LABELS:
        return select_texts(docs).join(broadcast(labels), "doc_id")
    texts = select_texts(possibly_in(docs, doc_id(), labels.select("doc_id")))
    return lookup_join(texts, labels, ["doc_id"], "inner", keys_from=select_texts(docs))


def _extract_distinct_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram bucket) pairs, optionally filtered by `bucket_mask`."""
    padded = [f" {' '.join(text.lower().split())} " for text in texts.to_pylist()]
    text_indices = offsets_to_row_indices(
        sizes_to_offsets([len(text) for text in padded])
    )
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    hashes, pairs = code_points * _HASH_FACTOR, []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * _HASH_FACTOR
        if length in NGRAM_LENGTHS:
            buckets = hashes >> 32 - HASH_BITS
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            starts = starts[text_indices[starts] == text_indices[starts + length - 1]]
            pairs.append(text_indices[starts] << HASH_BITS | buckets[starts])
    return np.divmod(distinct(np.concatenate(pairs)), 1 << HASH_BITS)


def _encode_label_bucket_pairs(examples: pa.RecordBatch) -> np.ndarray:
    text_indices, buckets = _extract_distinct_ngrams(examples["text"])
    return examples["toxic"].to_numpy()[text_indices] << HASH_BITS | buckets


def _select_informative_ngrams(
    doc_counts: np.ndarray, class_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most strongly associated with the label, and their log-count ratios."""
    class_sizes = class_sizes[:, None]
    g_stats = np.concatenate(
        [
            _compute_g_statistic(chunk, class_sizes)
            for chunk in np.split(doc_counts, 64, axis=1)
        ]
    )
    significant = np.flatnonzero(
        (g_stats >= MIN_G_STATISTIC) & (doc_counts[0] + doc_counts[1] > 1)
    )
    selected = np.sort(
        significant[np.argsort(-g_stats[significant], kind="stable")[:MAX_FEATURES]]
    )
    log_rates = np.log((doc_counts[:, selected] + 1) / (class_sizes + 2))
    return selected, log_rates[1] - log_rates[0]


def _compute_g_statistic(doc_counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic for independence of each n-gram's presence and the label."""
    statistic = np.zeros(doc_counts.shape[1])
    for observed in (doc_counts, class_sizes - doc_counts):
        expected = class_sizes * (observed.sum(axis=0) / max(class_sizes.sum(), 1))
        log_ratio = np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
        statistic += 2 * (observed * log_ratio).sum(axis=0)
    return statistic


def _sample_examples(
    examples: DataFrame, features: NgramFeatures, limit: int, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to `limit` examples by hash and return their packed feature bits and labels."""
    sample_key = pmod(xxhash64("doc_id", "text"), lit(max(total, 1)))
    candidates = examples.withColumn("draw", sample_key).filter(col("draw") < limit)
    pack_features = partial(_pack_feature_bits, features=features)
    featurized = candidates.mapInArrow(
        pack_features, "draw long, toxic int, bits binary"
    )
    sample = featurized.orderBy(*featurized.columns).limit(limit).toArrow()
    bits = np.frombuffer(b"".join(sample["bits"].to_pylist()), np.uint8)
    return bits.reshape(len(sample), MAX_FEATURES // 8), sample["toxic"].to_numpy()


def _pack_feature_bits(batches: Batches, features: NgramFeatures) -> Batches:
    for batch in slice_text_batches(batches):
        has_feature = np.zeros((len(batch), MAX_FEATURES), bool)
        has_feature[features.present(batch["text"])] = True
        bits = to_binary_array(
            np.packbits(has_feature), np.arange(len(batch) + 1) * (MAX_FEATURES // 8)
        )
        yield pa.record_batch(
            {"draw": batch["draw"], "toxic": batch["toxic"], "bits": bits}
        )


def _fit_logistic_regression(
    bits: np.ndarray, labels: np.ndarray, log_ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on ratio-scaled features; return weights and bias."""
    row_indices, byte_indices = np.nonzero(bits)
    lookup_indices = byte_indices * 256 + bits[row_indices, byte_indices]
    bit_patterns = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    scale = np.pad(log_ratios, (0, MAX_FEATURES - len(log_ratios)))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logit_lookup = ((weights * scale).reshape(-1, 8) @ bit_patterns.T).ravel()
        # Add one featureless negative example so a model trained with no labels predicts non-toxic.
        logits = (
            np.bincount(row_indices, logit_lookup[lookup_indices], len(labels) + 1)
            + bias
        )
        targets = np.append(labels, 0)
        errors = sigmoid(logits) - targets
        error_sums = np.bincount(
            lookup_indices, errors[row_indices], len(logit_lookup)
        ).reshape(-1, 256)
        gradient = (error_sums @ bit_patterns).ravel() * scale + L2_PENALTY * weights
        loss = (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + L2_PENALTY / 2 * weights @ weights
        return loss, np.append(gradient, errors.sum())

    params = minimize(objective, MAX_FEATURES + 1)
    return params[: len(log_ratios)] * log_ratios, float(params[-1])
