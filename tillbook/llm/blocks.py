"""Apply vectorized numpy code to a text column in cache-sized blocks of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2**18


class TextBlock:
    """Texts in one contiguous byte buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self.sizes = np.diff(bounds)

    @classmethod
    def of(cls, texts: pa.Array | list) -> TextBlock:
        """Build a block from strings or byte strings, treating nulls as empty."""
        array = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_binary())
        )
        array = array.cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def split(self, target_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
        """Yield sub-blocks in order. Texts stay whole, so a block may run over by one text."""
        for start, end in iter_chunk_ranges(self.bounds, target_bytes):
            bounds = self.bounds[start : end + 1]
            yield TextBlock(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        data = self.data.tobytes()
        return [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(self.bounds.tolist())
        ]

    def counts(self, positions: np.ndarray) -> np.ndarray:
        """Count how many of the ascending byte ``positions`` fall in each text."""
        return np.diff(positions.searchsorted(self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the ascending byte ``positions``."""
        return np.arange(len(self)).repeat(self.counts(positions))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal true runs in ``mask``, split at text bounds."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of bytes that are not ASCII whitespace (space, or tab through CR)."""
        return (self.data != 32) & (self.data - np.uint8(9) > 4)

    def lower_cased(self) -> TextBlock:
        """Return a copy of the block with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(65) < 26
        return TextBlock(self.data + is_upper * np.uint8(32), self.bounds)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - offsets[:-1].repeat(sizes)


def group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of integers. Groups may be empty."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[sizes_to_offsets(sizes)])


def mark_changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Iterate over index ranges of consecutive groups totalling about ``chunk_size`` items."""
    starts = np.flatnonzero(mark_changes(offsets[:-1] // chunk_size))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per consecutive group of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a string or binary column to bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on Arrow batches of its arguments.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a later filter or
    projection, which would evaluate it again.
    """
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()


def map_text_blocks(
    text: Column | str,
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of a text column, producing one ``return_type`` value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in TextBlock.of(texts).split(block_bytes)]
        )

    return make_arrow_udf(process_batch, return_type)(to_utf8_bytes(text))
