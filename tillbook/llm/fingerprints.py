"""Fuzzy text fingerprints that are robust to edits, using context-triggered piecewise hashing.

Follows Kornblum, "Identifying almost identical files using context triggered piecewise
hashing" (2006), with hash functions that numpy can vectorize over a whole block.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import chain, groupby, islice, pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillbook.llm.blocks import (
    TextBlock,
    make_arrow_udf,
    sizes_to_offsets,
    mark_changes,
    map_text_blocks,
)
from tillbook.llm.hashing import hash_spans, hash_windows

_WINDOW_BYTES = 7
_MIN_BLOCK_SIZE = 4
_MAX_PIECES = 64
_MAX_PIECES_PER_RUN = 4
_MIN_COMMON_SUBSTRING_LENGTH = 5
_BASE64_ALPHABET = np.frombuffer(
    f"{ascii_uppercase}{ascii_lowercase}{digits}+/".encode(), np.uint8
)
_LONG_RUN_PATTERN = re.compile(r"(.)\1{3,}")


def fingerprint(text: Column | str) -> Column:
    """Compute a fuzzy hash of each text, usually under 105 characters long.

    The format is ``block size:signature:signature at twice the block size``. A piece ends wherever
    the rolling hash of the last seven bytes is a multiple of the block size, unless the same bytes
    occurred less than half a block earlier, so an edit only moves nearby boundaries. The whole
    text is covered, with one character per piece; after three identical pieces, the rest of the
    run is hashed as one piece. If no block size fits, e.g. when a passage keeps recurring, the
    signatures grow as needed.

    Null is treated as empty and gives ``4::``. As a column expression, it gives duplicate rows
    equal values, works on empty input, and ignores all other columns.
    """
    return map_text_blocks(text, fingerprints, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1 (identical); null if either is null."""

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else compare_fingerprints(*pair) for pair in pairs],
            pa.float64(),
        )

    return make_arrow_udf(compare_batch, "double")(left, right)


def fingerprints(block: TextBlock) -> pa.Array:
    rolling_hashes = hash_windows(block.data, _WINDOW_BYTES).astype(np.uint32)
    block_sizes, piece_offsets = [], []
    for start, size in zip(block.bounds.tolist(), block.sizes.tolist()):
        hashes = rolling_hashes[start : start + max(size - _WINDOW_BYTES, 0)]
        find_boundaries = cache(
            partial(
                _find_piece_boundaries,
                block.data[start : start + size].tobytes(),
                hashes,
            )
        )
        block_sizes.append(_choose_block_size(find_boundaries, size))
        for factor in 1, 2:
            boundaries = find_boundaries(factor * block_sizes[-1])
            piece_offsets.append(
                start + np.array([0, *boundaries, size] if size else [0])
            )

    starts = np.concatenate([offsets[:-1] for offsets in piece_offsets])
    ends = np.concatenate([offsets[1:] for offsets in piece_offsets])
    chars = _BASE64_ALPHABET[hash_spans(block.data, starts, ends) >> np.uint64(58)]
    signatures = TextBlock(
        chars, sizes_to_offsets([len(offsets) - 1 for offsets in piece_offsets])
    ).strings()
    parts = zip(block_sizes, signatures[::2], signatures[1::2])
    return pa.array([f"{size}:{fine}:{coarse}" for size, fine, coarse in parts])


def _find_trigger_points(hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return the end offsets of windows whose hash is a multiple of the block size.

    Closely spaced repeats are skipped, since a frequent window would otherwise dominate the
    signature at any block size.
    """
    candidates = np.flatnonzero(hashes & (block_size - 1) == 0)
    sorted_by_hash = candidates[hashes[candidates].argsort(kind="stable")]
    is_trigger = mark_changes(hashes[sorted_by_hash])
    is_trigger[1:] |= np.diff(sorted_by_hash) >= block_size // 2
    return np.sort(sorted_by_hash[is_trigger]) + _WINDOW_BYTES


def _find_piece_boundaries(
    text: bytes, hashes: np.ndarray, block_size: int
) -> list[int]:
    """Return the offsets between pieces, merging a run of identical pieces from the fourth on."""
    spans = pairwise(
        chain([0], _find_trigger_points(hashes, block_size).data, [len(text)])
    )
    runs = groupby(spans, lambda span: text[span[0] : span[1]])
    return [
        start
        for _, run in runs
        for start, _ in islice(run, _MAX_PIECES_PER_RUN)
        if start
    ]


def _choose_block_size(
    find_boundaries: Callable[[int], list[int]], text_size: int
) -> int:
    """Estimate a block size from the text size, halving it while the signature is under half full.

    The size is doubled once if that makes an oversized signature fit. Fingerprints are comparable
    only when their block sizes are within a factor of two, so doubling again would prevent matches
    with similar texts. The signature is allowed to grow instead.
    """
    block_size = _MIN_BLOCK_SIZE
    while block_size * _MAX_PIECES < text_size:
        block_size *= 2
    while (
        block_size > _MIN_BLOCK_SIZE
        and len(find_boundaries(block_size)) < _MAX_PIECES // 2
    ):
        block_size //= 2
    is_oversized = len(find_boundaries(block_size)) >= _MAX_PIECES
    if (
        is_oversized
        and _MAX_PIECES // 2 <= len(find_boundaries(2 * block_size)) < _MAX_PIECES
    ):
        block_size *= 2
    return block_size


def compare_fingerprints(left: str, right: str) -> float:
    """Return the highest signature similarity over common block sizes, or 0 if there are none."""
    if left == right:
        return 1.0
    left_sigs = _parse_signatures(left)
    right_sigs = _parse_signatures(right)
    common_sizes = left_sigs.keys() & right_sigs.keys()
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in common_sizes
        ),
        default=0.0,
    )


def _parse_signatures(fuzzy_hash: str) -> dict[int, str]:
    """Map block sizes to signatures, truncating uninformative long runs of one character."""
    block_size, _, signatures = fuzzy_hash.partition(":")
    fine, coarse = _LONG_RUN_PATTERN.sub(r"\1\1\1", signatures).split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    """Return the normalized edit similarity, or 0 if the signatures have no n-gram in common.

    The n-gram check is needed because unrelated signatures share single characters by chance.
    """
    if set(_iter_ngrams(left)).isdisjoint(_iter_ngrams(right)):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def _iter_ngrams(signature: str) -> Iterator[str]:
    starts = range(len(signature) - _MIN_COMMON_SUBSTRING_LENGTH + 1)
    return (signature[start : start + _MIN_COMMON_SUBSTRING_LENGTH] for start in starts)


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion edit distance, using one bit vector per row of the DP table."""
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
