"""Vectorized 64-bit hashing of the words, lines and sliding windows in a text block."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillbook.llm.blocks import TextBlock, group_sums, positions_within_groups

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read each zero-padded 8-byte sliding window as a big-endian uint64, preserving sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each variable-length span ``data[start:end]``."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    offsets = positions_within_groups(chunk_counts) << 3
    excess_bits = np.maximum(offsets + 8 - lengths.repeat(chunk_counts), 0) << 3
    values = uint64_windows(data)[
        starts.repeat(chunk_counts) + offsets
    ] >> excess_bits.view(np.uint64)
    sums = group_sums(
        mix64(values + offsets.view(np.uint64) * GOLDEN_GAMMA), chunk_counts
    )
    return mix64(sums + lengths.view(np.uint64))


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` bytes in ``data``."""
    hashed_bytes = min(width, 8)
    hashes = mix64(uint64_windows(data) >> np.uint64(64 - 8 * hashed_bytes))
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        hashed_bytes += step
    return hashes[: max(len(data) - width + 1, 0)]


def hash_runs(block: TextBlock, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each run selected by ``mask``, such as a word or line."""
    starts, ends = block.runs(mask)
    return hash_spans(block.data, starts, ends), block.owners(starts)


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first-word index of each n-gram that lies within a single text.

    An n-gram is the words at the ascending ``offsets``: (0, 1) is a bigram, (0, 2) a skip-gram.
    """
    count = max(len(word_hashes) - offsets[-1], 0)
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes = (
            mix64(hashes + np.uint64(offset)) ^ word_hashes[offset : offset + count]
        )
    starts = np.flatnonzero(text_indices[:count] == text_indices[offsets[-1] :])
    return hashes[starts], starts
