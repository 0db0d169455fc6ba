"""Split texts into overlapping segments by minimizer, so identical windows share a bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillbook.llm.blocks import (
    TextBlock,
    mark_changes,
    to_list_array,
    map_text_blocks,
    positions_within_groups,
    to_struct_array,
)
from tillbook.llm.hashing import hash_windows
from tillbook.llm.suffix_array import window_start_mask


def minimizer_segments(content: Column | str, length: int, ngram_size: int) -> Column:
    """Return segments (``start``, ``size``, ``bucket``, ``echoes``) covering each window once.

    A window is ``length`` bytes, and its bucket is its minimizer: the lowest hash of any
    ``ngram_size`` consecutive bytes in it. Consecutive windows usually share a minimizer and form
    one segment, shorter than twice ``length``. ``echoes`` is true if the minimizer repeats within
    the segment; otherwise all of the segment's windows are distinct.
    """
    schema = "array<struct<start int, size int, bucket bigint, echoes boolean>>"
    return map_text_blocks(
        content,
        lambda block: compute_minimizer_segments(block, length, ngram_size),
        schema,
        2**16,
    )


def compute_minimizer_segments(
    block: TextBlock, length: int, ngram_size: int
) -> pa.Array:
    hashes = hash_windows(block.data, ngram_size)
    minimizers = _sliding_minimum(hashes, length - ngram_size + 1)
    is_window_start = window_start_mask(block, length)[: len(minimizers)]
    is_run_start = mark_changes(minimizers, is_window_start)

    bounds = np.append(np.flatnonzero(is_run_start), len(minimizers))
    is_valid_run = is_window_start[bounds[:-1]]
    starts = bounds[:-1][is_valid_run]
    ends = bounds[1:][is_valid_run]
    n_segments = -((starts - ends) // length)
    starts = starts.repeat(n_segments) + positions_within_groups(n_segments) * length
    ends = np.minimum(starts + length, ends.repeat(n_segments))

    # If the minimizer slides out of the window but the minimum is unchanged, it must occur again.
    repeat_positions = np.flatnonzero(
        (hashes[: len(minimizers)] == minimizers)[:-1] & ~is_run_start[1:]
    )
    segments = to_struct_array(
        start=(starts - block.bounds[block.owners(starts)]).astype(np.int32),
        size=(ends - starts + length - 1).astype(np.int32),
        bucket=minimizers[starts].view(np.int64),
        echoes=repeat_positions.searchsorted(starts)
        < repeat_positions.searchsorted(ends),
    )
    return to_list_array(segments, block.counts(starts))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
