"""Suffix sorting by bucket-pointer refinement.

Follows Schuermann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007),
processing a group of adjacent buckets at a time so that it can be vectorized with NumPy.
"""

from __future__ import annotations

import numpy as np

from tillbook.llm.blocks import (
    TextBlock,
    mark_changes,
    positions_within_groups,
    iter_chunk_ranges,
)
from tillbook.llm.hashing import uint64_windows

_PREFIX_BYTES = 8
_SUFFIXES_PER_GROUP = 2**13


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least their first ``depth`` bytes.

    Suffixes are initially bucketed by their first eight bytes, and each position points to the last
    index of its bucket. A bucket with a common prefix of ``k`` bytes is sorted by the pointers
    ``k`` bytes ahead, then split, and its sub-buckets are refined the same way. Pointers are
    updated immediately, so later buckets sort by refined pointers and skip known common prefixes.
    """
    size = len(data)
    prefixes = uint64_windows(data)
    order = prefixes.argsort().astype(np.int32)
    is_bucket_start = mark_changes(prefixes[order])

    # Positions past the end sort before all others, so that a shorter suffix comes first.
    pointers = size - 1 - np.arange(size + depth + _PREFIX_BYTES, dtype=np.int32)
    pointers[order] = _last_of_bucket(np.arange(size), is_bucket_start)
    prefix_lens = np.full(len(pointers), _PREFIX_BYTES, np.int32)

    unresolved = np.flatnonzero(_in_non_singleton_bucket(is_bucket_start))
    bucket_offsets = np.append(
        np.flatnonzero(is_bucket_start[unresolved]), len(unresolved)
    )
    for start, end in iter_chunk_ranges(bucket_offsets, _SUFFIXES_PER_GROUP):
        indices = unresolved[bucket_offsets[start] : bucket_offsets[end]]
        while len(indices):
            indices = _refine_buckets(order, pointers, prefix_lens, indices, depth)
    return order


def _refine_buckets(
    order: np.ndarray,
    pointers: np.ndarray,
    prefix_lens: np.ndarray,
    indices: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Refine the complete buckets at ``indices`` once, in place; return the unresolved indices."""
    suffixes = order[indices]
    shifted = suffixes + prefix_lens[suffixes]
    keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[shifted]
    by_key = keys.argsort(kind="stable")
    suffixes = suffixes[by_key]
    shifted = shifted[by_key]
    is_bucket_start = mark_changes(keys[by_key])

    new_prefix_lens = np.minimum(shifted - suffixes + prefix_lens[shifted], depth)
    order[indices], prefix_lens[suffixes] = suffixes, new_prefix_lens
    pointers[suffixes] = _last_of_bucket(indices, is_bucket_start)
    return indices[
        _in_non_singleton_bucket(is_bucket_start) & (new_prefix_lens < depth)
    ]


def _last_of_bucket(indices: np.ndarray, is_bucket_start: np.ndarray) -> np.ndarray:
    return indices[np.roll(is_bucket_start, -1)][is_bucket_start.cumsum() - 1]


def _in_non_singleton_bucket(is_bucket_start: np.ndarray) -> np.ndarray:
    return ~(is_bucket_start & np.roll(is_bucket_start, -1))


def window_start_mask(block: TextBlock, length: int) -> np.ndarray:
    """Flag the start of each ``length``-byte window that fits within a single text."""
    mask = np.ones(len(block.data), bool)
    tail_sizes = np.minimum(block.sizes, length - 1)
    mask[
        block.bounds[1:].repeat(tail_sizes) - 1 - positions_within_groups(tail_sizes)
    ] = False
    return mask


def repeated_window_mask(block: TextBlock, length: int) -> np.ndarray:
    """Flag the start of each ``length``-byte window that occurs more than once in the block.

    ``length`` must be at least 8. Identical windows are adjacent in suffix order, so comparing the
    bytes of adjacent entries finds them all.
    """
    order = build_suffix_array(block.data, length)
    order = order[window_start_mask(block, length)[order]]
    prefixes = uint64_windows(block.data)
    left = order[:-1]
    right = order[1:]
    for offset in length - _PREFIX_BYTES, *range(
        0, length - _PREFIX_BYTES, _PREFIX_BYTES
    ):
        matches = prefixes[offset:][left] == prefixes[offset:][right]
        left, right = left[matches], right[matches]
    repeated = np.zeros(len(block.data), bool)
    repeated[left] = repeated[right] = True
    return repeated
