"""Quality filtering: two heuristic rules, then a calibrated classifier over hashed n-grams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import compress, cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillbook.llm.blocks import (
    TextBlock,
    mark_changes,
    map_text_blocks,
    to_struct_array,
)
from tillbook.llm.columns import pack_columns, unpack_columns, with_struct_fields
from tillbook.llm.examples import (
    SparseFeatures,
    featurize_in_batches,
    sample_labelled_texts,
    log_odds,
    sigmoid,
)
from tillbook.llm.hashing import hash_ngrams, mix64, uint64_windows, hash_runs
from tillbook.llm.text_statistics import STATISTICS, text_statistics

_HASH_BITS = 18
_WORD_NGRAM_OFFSETS = (0,), (0, 1)
_CHAR_NGRAM_SIZE = 3
_BATCH_BYTES = 2**15
_FOLDS = 3
_EPOCHS = 2
_MIN_UPDATES = 600
_LEARNING_RATE = 6.0


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds: two on word counts and two on the predicted quality probability."""

    least_words: int = 50
    most_repeated_percent: int = 50
    keep_from: float = 0.5
    high_from: float = 0.9

    def base_failed(self, stats: Mapping[str, np.ndarray]) -> np.ndarray:
        words = stats["n_words"]
        repeated = stats["n_repeat_words"]
        return (words < self.least_words) | (
            100 * repeated > self.most_repeated_percent * words
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated linear model with one weight per hashed feature (1 MB in total) and a bias."""

    weights: np.ndarray
    bias: float

    def probabilities(self, block: TextBlock) -> np.ndarray:
        return sigmoid(gram_features(block).margins(self.weights) + self.bias)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rules: QualityRules = QualityRules(),
    max_rows: int = 5_000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit on a sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality``).

    The sample is capped at ``max_rows`` untruncated texts and ``max_bytes``. Rows with nulls are
    skipped and ids are deduplicated. Texts that fail the heuristic rules are excluded, because they
    are rejected regardless of their score. With no training examples, the model predicts 0.5.
    """
    texts, targets = sample_labelled_texts(docs, labels, "quality", max_rows, max_bytes)
    failure_masks = (
        rules.base_failed(text_statistics(block)) for block in texts.split()
    )
    passed = [not failed for mask in failure_masks for failed in mask]
    return fit_quality_model(
        TextBlock.of(list(compress(texts.strings(), passed))), targets[passed]
    )


def with_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``text_statistics`` counts and quality columns for ``text``.

    ``base_failed`` flags a failed heuristic rule, ``quality`` is the probability that the text is
    good, ``grade`` is high, fair or rejected, and ``kept`` is true unless it is rejected. Null or
    empty texts have no words and fail. Each text is scored in full, independently and without a
    shuffle, so duplicate rows are preserved and get the same result.
    Empty input returns an empty DataFrame. Existing columns with the same names are overwritten.
    """
    return with_struct_fields(docs, _score_quality(model, rules))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``with_quality`` marks as ``kept``, with only the input columns."""
    return unpack_columns(
        pack_columns(docs, kept=_score_quality(model, rules)["kept"]).filter("kept")
    )


def _score_quality(model: QualityModel, rules: QualityRules) -> Column:
    def score_block(block: TextBlock) -> pa.Array:
        stats = text_statistics(block)
        failed = rules.base_failed(stats)
        quality = model.probabilities(block)
        kept = ~failed & (quality >= rules.keep_from)
        grade = np.select(
            [~kept, quality >= rules.high_from], ["rejected", "high"], "fair"
        )
        return to_struct_array(
            **stats, base_failed=failed, kept=kept, quality=quality, grade=grade
        )

    stats_schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    quality_schema = "base_failed boolean, kept boolean, quality double, grade string"
    return map_text_blocks("text", score_block, f"{stats_schema}, {quality_schema}")


def gram_features(block: TextBlock) -> SparseFeatures:
    """Build hashed features from word unigrams, word bigrams and character trigrams.

    Each value is the square root of the feature's relative frequency. This gives every vector unit
    L2 norm, so longer texts don't get more extreme scores.
    """
    words, word_rows = hash_runs(block, block.in_word())
    word_ngrams = [
        hash_ngrams(words, word_rows, offsets) for offsets in _WORD_NGRAM_OFFSETS
    ]
    ngrams = [(hashes, word_rows[starts]) for hashes, starts in word_ngrams] + [
        _hash_char_ngrams(block)
    ]

    hashes, ngram_rows = map(np.concatenate, zip(*ngrams))
    keys = np.sort(
        ngram_rows << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    )
    starts = np.flatnonzero(mark_changes(keys))
    rows, slots = np.divmod(keys[starts], 2**_HASH_BITS)
    freqs = (
        np.diff(starts, append=len(keys))
        / np.bincount(ngram_rows, minlength=len(block))[rows]
    )
    sizes = np.bincount(rows, minlength=len(block))
    return SparseFeatures(
        sizes, slots.astype(np.int32), np.sqrt(freqs, dtype=np.float32)
    )


def _hash_char_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash the first eight bytes of each code point trigram; return the hashes and row indices."""
    starts = np.flatnonzero(block.data & 0xC0 != 0x80)
    rows = block.owners(starts)
    ends = np.append(starts, len(block.data))[_CHAR_NGRAM_SIZE:]
    valid = np.flatnonzero(ends <= block.bounds[1:][rows[: len(ends)]])
    excess_bits = np.maximum(8 - (ends[valid] - starts[valid]), 0) << 3
    return (
        mix64(uint64_windows(block.data)[starts[valid]] >> excess_bits.view(np.uint64)),
        rows[valid],
    )


def fit_quality_model(texts: TextBlock, labels: np.ndarray) -> QualityModel:
    """Average the logistic regressions of three folds and calibrate on out-of-fold margins."""
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(2**_HASH_BITS, np.float32), log_odds(labels))
    batches = featurize_in_batches(
        texts, np.arange(len(labels)), gram_features, _BATCH_BYTES
    )
    folds = np.random.default_rng(0).permutation(len(labels)) % _FOLDS
    weights = np.zeros(2**_HASH_BITS)
    oof_margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        fold_weights = _fit_logistic_sgd(batches, labels, taught=folds != fold)
        margins = np.concatenate(
            [features.margins(fold_weights) for features, _ in batches]
        )
        oof_margins[folds == fold] = margins[folds == fold]
        weights += fold_weights / _FOLDS
    slope, bias = platt_scaling(oof_margins, labels)
    return QualityModel((slope * weights).astype(np.float32), bias)


def _fit_logistic_sgd(
    batches: list[tuple[SparseFeatures, np.ndarray]],
    labels: np.ndarray,
    taught: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with SGD on the rows selected by the training mask ``taught``."""
    weights = np.zeros(2**_HASH_BITS)
    prior = log_odds(labels[taught])
    updates = max(_MIN_UPDATES, _EPOCHS * len(batches))
    for step, (features, rows) in enumerate(islice(cycle(batches), updates)):
        errors = (sigmoid(features.margins(weights) + prior) - labels[rows]) * taught[
            rows
        ]
        learning_rate = _LEARNING_RATE * (1 - step / updates) / len(rows)
        np.add.at(weights, features.slots, features.spread(-learning_rate * errors))
    return weights


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to the log odds of label 1 (Platt, 1999).

    Targets are smoothed away from 0 and 1, which keeps the slope finite on separable data.
    """
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels > 0, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.array([0.0, log_odds(labels)])
    for _ in range(30):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])
