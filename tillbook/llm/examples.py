"""Training data for the classifiers: bounded labelled samples and their hashed features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import TextBlock, sizes_to_offsets
from tillbook.session import materialize_narrow


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int, most_bytes: int
) -> tuple[TextBlock, np.ndarray]:
    """Sample whole texts and their binary labels in a deterministic pseudorandom order.

    The tables are joined on ``doc_id``. The sample is capped at ``most_rows`` documents and
    ``most_bytes`` of text, and only sampled texts are shuffled or collected. Rows with a null id,
    text or label are dropped. Duplicate ids keep their highest label and first text in sort order.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("draw"), "label")
        .agg(F.min("text").alias("text"))
    )
    sample = _collect_within_byte_limit(texts, most_bytes)
    return (
        TextBlock.of(sample["text"].combine_chunks()),
        (sample["label"].to_numpy() > 0) * 1.0,
    )


def sample_distinct_texts(df: DataFrame, most_rows: int, most_bytes: int) -> pa.Table:
    """Sample rows with distinct whole texts, capped and ordered as in ``sample_labelled_texts``."""
    hashed = df.dropna(subset="text").withColumn("draw", F.xxhash64("text"))
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(most_rows)
    sampled = hashed.join(F.broadcast(lowest_hashes), "draw").dropDuplicates(["draw"])
    return _collect_within_byte_limit(sampled, most_bytes)


def _collect_within_byte_limit(texts: DataFrame, most_bytes: int) -> pa.Table:
    """Collect rows by ascending ``draw``, skipping any whose ``text`` exceeds the remaining budget.

    The input row count must already be bounded.
    """
    texts = materialize_narrow(texts)
    excluded_hashes = []
    for row_hash, size in sorted(
        texts.select("draw", F.octet_length("text")).collect()
    ):
        if size <= most_bytes:
            most_bytes -= size
        else:
            excluded_hashes.append(row_hash)
    if excluded_hashes:
        texts = texts.filter(f"draw NOT IN ({', '.join(map(str, excluded_hashes))})")
    return texts.toArrow().sort_by("draw")


class SparseFeatures:
    """A sparse matrix with one row per text: ``sizes`` entries per row, in columns ``slots``."""

    def __init__(
        self, sizes: np.ndarray, slots: np.ndarray, values: np.ndarray | float = 1.0
    ):
        self.sizes = sizes
        self.slots = slots
        self.values = values

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return self.row_sums(weights[self.slots] * self.values)

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.append(entries, 0.0), sizes_to_offsets(self.sizes)[:-1]
        ) * (self.sizes > 0)

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """Return each entry's contribution to the gradient, given the per-row errors."""
        return errors.repeat(self.sizes) * self.values


def featurize_in_batches(
    texts: TextBlock,
    labels: np.ndarray,
    featurize: Callable[[TextBlock], SparseFeatures],
    batch_bytes: int,
) -> list[tuple[SparseFeatures, np.ndarray]]:
    """Return features and labels for each batch of about ``batch_bytes`` of consecutive texts."""
    batches, offset = [], 0
    for block in texts.split(batch_bytes):
        batches.append((featurize(block), labels[offset : offset + len(block)]))
        offset += len(block)
    return batches


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing for empty or single-class input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
