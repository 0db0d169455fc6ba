"""Word shingle sets and the column expressions derived from them."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillbook.llm.blocks import (
    TextBlock,
    sizes_to_offsets,
    mark_changes,
    to_list_array,
    map_text_blocks,
    to_struct_array,
)
from tillbook.llm.hashing import mix64, hash_runs
from tillbook.llm.set_sketch import sketches


def shingle_sets(block: TextBlock, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles, with A-Z lower-cased, as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    hashes, rows = hash_runs(block.lower_cased(), block.in_word())
    word_counts = np.bincount(rows, minlength=len(block))
    shingles = hashes
    for offset in range(1, shingle_size):
        shingles = mix64(shingles)
        shingles[:-offset] ^= hashes[offset:] * (rows[offset:] == rows[:-offset])

    sets = []
    for start, count in zip(
        sizes_to_offsets(word_counts).tolist(), word_counts.tolist()
    ):
        row_shingles = np.sort(
            shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
        )
        sets.append(row_shingles[mark_changes(row_shingles)])
    return sets


def shingle_sketch(text: Column | str, shingle_size: int) -> Column:
    """Return a struct of the shingle set's ``digest``, ``n_shingles`` and sketch ``registers``."""

    def sketch_block(block: TextBlock) -> pa.Array:
        sets = shingle_sets(block, shingle_size)
        sizes = np.array([len(hashes) for hashes in sets])
        registers = pa.array(
            [row.tobytes() for row in sketches(np.concatenate(sets), sizes)]
        )
        return to_struct_array(
            digest=_hash_shingle_sets(sets), n_shingles=sizes, registers=registers
        )

    return map_text_blocks(
        text, sketch_block, "digest binary, n_shingles bigint, registers binary"
    )


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return a struct of the shingle set's ``digest`` and all of its ``shingles``."""

    def shingle_block(block: TextBlock) -> pa.Array:
        sets = shingle_sets(block, shingle_size)
        shingles = to_list_array(
            np.concatenate(sets).view(np.int64), [len(hashes) for hashes in sets]
        )
        return to_struct_array(digest=_hash_shingle_sets(sets), shingles=shingles)

    return map_text_blocks(text, shingle_block, "digest binary, shingles array<bigint>")


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [blake2b(hashes.tobytes(), digest_size=16).digest() for hashes in sets]
    )
