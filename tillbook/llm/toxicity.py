"""Toxicity scoring with a sparse logistic regression trained by FTRL-Proximal.

The update follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import TextBlock, mark_changes, map_text_blocks
from tillbook.llm.examples import (
    SparseFeatures,
    featurize_in_batches,
    sample_labelled_texts,
    log_odds,
    sigmoid,
)
from tillbook.llm.hashing import hash_ngrams, mix64, uint64_windows, hash_spans

_HASH_BITS = 22
# Unigrams, bigrams, and skip-grams with a gap of one or two words.
_WORD_NGRAM_OFFSETS = (0,), (0, 1), (0, 2), (0, 3)
# Word prefixes of these lengths act as stems, so that inflected forms share weights.
_STEM_BYTES = 4, 5, 6, 7, 8
_BATCH_BYTES = 2**15


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights after L1 regularization: usually a few hundred, at most one per hash slot.

    Each weight is stored with its full feature hash, in ascending hash order. A very long text hits
    a large fraction of the slots, so matching by slot alone would pick up the weights of toxic
    terms through hash collisions.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-slot learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 4

    def fit(self, texts: TextBlock, labels: np.ndarray) -> ToxicityModel:
        """Train on mini-batches of ``texts`` in input order."""
        z, squared_grad_sums = np.zeros((2, 2**_HASH_BITS), np.float32)
        bias = log_odds(labels)
        bias_squared_grad_sum = 0.0
        batches = featurize_in_batches(texts, labels, word_features, _BATCH_BYTES)
        for _ in range(self.epochs):
            for features, batch_labels in batches:
                slots = features.slots
                weights = self._weights(z[slots], squared_grad_sums[slots])
                errors = sigmoid(features.row_sums(weights) + bias) - batch_labels

                gradients = features.spread(errors).astype(np.float32)
                prev_grad_norms = np.sqrt(squared_grad_sums[slots])
                np.add.at(squared_grad_sums, slots, gradients**2)
                np.add.at(z, slots, gradients)
                z[slots] -= (
                    (np.sqrt(squared_grad_sums[slots]) - prev_grad_norms)
                    / self.alpha
                    * weights
                )

                bias_squared_grad_sum += errors @ errors
                bias -= (
                    self.alpha
                    * errors.sum()
                    / (self.beta + np.sqrt(bias_squared_grad_sum))
                )
        active_slots = np.flatnonzero(np.abs(z) > self.l1)
        weights = self._weights(z[active_slots], squared_grad_sums[active_slots])
        return ToxicityModel(
            _most_frequent_hashes(texts, active_slots), weights, float(bias)
        )

    def _weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    learner: Ftrl = Ftrl(),
    most_rows: int = 10_000,
    most_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Fit on a sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    The sample is capped at ``most_rows`` untruncated texts and ``most_bytes`` bytes. Rows with
    nulls are skipped and ids are deduplicated. With no training examples, every text scores 0.5.
    """
    return learner.fit(
        *sample_labelled_texts(docs, labels, "toxic", most_rows, most_bytes)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability that ``text`` is toxic) and ``predicted`` (1 if >= ``threshold``).

    Features are binary, so benign text does not dilute a toxic term, and texts are never truncated.
    A null or empty text is scored from the bias alone. Rows are scored independently and without a
    shuffle, so duplicate rows are preserved and get the same score.
    Empty input returns an empty DataFrame. Existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.hashes, model.weights)
    )
    bias = model.bias

    def score_block(block: TextBlock) -> pa.Array:
        model_hashes, weights = broadcast_model.value
        hashes, text_indices = _feature_hashes(block)
        positions = pc.index_in(hashes, pa.array(model_hashes)).fill_null(-1).to_numpy()
        features = _build_binary_features(
            text_indices[positions >= 0], positions[positions >= 0], len(block)
        )
        return pa.array(sigmoid(features.margins(weights) + bias))

    scored = docs.withColumn("score", map_text_blocks("text", score_block, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def word_features(block: TextBlock) -> SparseFeatures:
    """Build hashed binary features from each text's word n-grams and stems."""
    hashes, text_indices = _feature_hashes(block)
    return _build_binary_features(text_indices, hashes_to_slots(hashes), len(block))


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _feature_hashes(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram and stem. Punctuation separates words."""
    data = block.lower_cased().data
    is_word_byte = (
        (data - np.uint8(97) < 26) | (data - np.uint8(48) < 10) | (data > 127)
    )
    starts, ends = block.runs(is_word_byte)
    word_hashes = hash_spans(data, starts, ends)
    prefixes = uint64_windows(data)[starts]
    text_indices = block.owners(starts)

    feature_groups = [
        hash_ngrams(word_hashes, text_indices, offsets)
        for offsets in _WORD_NGRAM_OFFSETS
    ]
    for length in _STEM_BYTES:
        eligible_indices = np.flatnonzero(ends - starts >= length)
        feature_groups.append(
            (
                mix64(prefixes[eligible_indices] >> np.uint64(64 - 8 * length)),
                eligible_indices,
            )
        )
    hashes, first_word_indices = map(np.concatenate, zip(*feature_groups))
    return hashes, text_indices[first_word_indices]


def _build_binary_features(
    text_indices: np.ndarray, slots: np.ndarray, texts: int
) -> SparseFeatures:
    packed_keys = np.sort(text_indices << _HASH_BITS | slots)
    packed_keys = packed_keys[mark_changes(packed_keys)]
    row_sizes = np.bincount(packed_keys >> _HASH_BITS, minlength=texts)
    return SparseFeatures(
        row_sizes, (packed_keys & (2**_HASH_BITS - 1)).astype(np.int32)
    )


def _most_frequent_hashes(texts: TextBlock, slots: np.ndarray) -> np.ndarray:
    """Return the most frequent feature hash in each of ``slots``, which must be ascending."""
    slot_mask = np.zeros(2**_HASH_BITS, bool)
    slot_mask[slots] = True
    matched_hashes = [np.empty(0, np.uint64)]
    for block in texts.split():
        hashes, _ = _feature_hashes(block)
        matched_hashes.append(hashes[slot_mask[hashes_to_slots(hashes)]])
    hashes, counts = np.unique(np.concatenate(matched_hashes), return_counts=True)
    hashes = hashes[np.lexsort([-counts, hashes_to_slots(hashes)])]
    return hashes[mark_changes(hashes_to_slots(hashes))]
