"""Text statistics for quality filtering: counts of words, symbols, repeated lines and phrases."""

from __future__ import annotations

import numpy as np

from tillbook.llm.blocks import TextBlock, mark_changes
from tillbook.llm.hashing import hash_ngrams, mix64, hash_spans

STATISTICS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_TRIGRAM_OFFSETS = 0, 1, 2


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Words are separated by ASCII whitespace.

    - ``word_chars``: code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.

    Lines and trigrams are compared by 64-bit hashes.
    """
    data, in_word = block.data, block.in_word()
    starts, ends = block.runs(in_word)
    is_space_or_continuation = ~in_word | (data & 0xC0 == 0x80)
    return {
        "n_words": block.counts(starts),
        "word_chars": block.sizes
        - block.counts(np.flatnonzero(is_space_or_continuation)),
        "n_symbols": block.counts(np.flatnonzero(_IS_SYMBOL[data])),
        "n_dup_lines": _count_duplicate_lines(block, starts),
        "n_repeat_words": _count_repeated_words(block, starts, ends),
    }


def _count_duplicate_lines(block: TextBlock, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = block.runs(block.data != 10)
    has_words = word_starts.searchsorted(starts) < word_starts.searchsorted(ends)
    starts, ends = starts[has_words], ends[has_words]
    rows = block.owners(starts)
    order, is_group_start = _group_hashes(hash_spans(block.data, starts, ends), rows)
    return np.bincount(rows[order[~is_group_start]], minlength=len(block))


def _count_repeated_words(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    rows = block.owners(starts)
    trigrams, trigram_starts = hash_ngrams(
        hash_spans(block.data, starts, ends), rows, _TRIGRAM_OFFSETS
    )
    order, is_group_start = _group_hashes(trigrams, rows[trigram_starts])
    is_unique = is_group_start & np.roll(is_group_start, -1)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[trigram_starts[order[~is_unique], None] + _TRIGRAM_OFFSETS] = True
    return block.counts(starts[is_repeated])


def _group_hashes(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes within each text, and a mask of group starts."""
    keys = hashes ^ mix64(rows.view(np.uint64))
    order = keys.argsort()
    return order, mark_changes(keys[order])
