"""LSTM-CRF span tagging for texts of any length, using overlapping windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm import lstm_crf
from tillbook.llm.blocks import sizes_to_offsets, mark_changes, positions_within_groups
from tillbook.llm.lstm_crf import viterbi_decode, emissions
from tillbook.llm.personal_patterns import KINDS, Span

_CORE, _MARGIN = 336, 24
_WINDOWS_PER_BATCH = 1000
_TRAINING_WINDOW, _TRAINING_BATCH = 80, 48
# Digits map to one symbol and non-ASCII characters to another. Every other character has its own.
_NOT_ASCII = 128
_PADDING = ord("\n")


@dataclass(frozen=True)
class SpanTagger:
    """A tagger with about 2,000 weights. Tag 0 is plain text; the rest are ``KINDS`` in order."""

    weights: lstm_crf.Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts.

        Each window tags its core and uses a margin on either side as context. When adjacent
        windows disagree at their boundary, the whole chain of conflicting windows is decoded again
        as one sequence, so a span stays intact however many windows it crosses.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        n_windows = -(-lengths // _CORE)
        text_starts = sizes_to_offsets(n_windows * _CORE + _MARGIN) + _MARGIN
        symbols = np.full(text_starts[-1] + _CORE + _MARGIN, _PADDING, np.uint8)
        for start, text in zip(text_starts.tolist(), texts):
            symbols[start : start + len(text)] = _encode_symbols(text)

        core_starts = (
            text_starts[:-1].repeat(n_windows)
            + positions_within_groups(n_windows) * _CORE
        )
        windows = sliding_window_view(symbols, _CORE + 2 * _MARGIN)[
            core_starts - _MARGIN
        ]
        tags = self._reconciled(windows, follows=np.diff(core_starts) == _CORE).ravel()
        starts = (sizes_to_offsets(n_windows) * _CORE).tolist()
        return [
            _tags_to_spans(tags[start : start + len(text)])
            for start, text in zip(starts, texts)
        ]

    def _reconciled(self, windows: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Decode each window's core tags; ``follows`` flags adjacent windows from the same text."""
        transition = self.weights["transition"]
        paths = np.empty_like(windows)
        for batch in _batch_slices(len(windows)):
            paths[batch] = viterbi_decode(
                emissions(self.weights, windows[batch].T), transition
            ).T

        left_tags = paths[:-1, -_MARGIN - 1 :][:, :2]
        right_tags = paths[1:, _MARGIN - 1 :][:, :2]
        conflicts = follows & (left_tags != right_tags).any(axis=1)
        chains = np.flatnonzero(
            np.diff(conflicts, prepend=False, append=False)
        ).reshape(-1, 2)
        tags = paths[:, _MARGIN:-_MARGIN]
        for first, last in chains:
            chain = windows[first : last + 1]
            batch_scores = [
                emissions(self.weights, chain[batch].T)
                for batch in _batch_slices(len(chain))
            ]
            scores = np.concatenate(batch_scores, axis=2).transpose(2, 0, 1)
            stitched = [
                scores[0, :_MARGIN],
                *scores[:, _MARGIN:-_MARGIN],
                scores[-1, -_MARGIN:],
            ]
            path = viterbi_decode(np.concatenate(stitched)[:, :, None], transition)
            tags[first : last + 1] = path[_MARGIN:-_MARGIN].reshape(-1, _CORE)
        return tags


def fit_span_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], updates: int = 500, seed: int = 0
) -> SpanTagger:
    """Train on texts with labelled spans, sampling half the windows so that they overlap a span."""
    separator = "\n" * _MARGIN
    starts = (
        sizes_to_offsets([len(text) + _MARGIN for text, _ in examples])
        + _TRAINING_WINDOW
    )
    encoded = _encode_symbols("".join(text + separator for text, _ in examples))
    symbols = np.pad(encoded, _TRAINING_WINDOW, constant_values=_PADDING)
    tags = np.zeros_like(symbols)
    for offset, (text, spans) in zip(starts.tolist(), examples):
        for start, kind, end in spans:
            tags[offset + max(start, 0) : offset + min(end, len(text))] = kind + 1

    rng = np.random.default_rng(seed)
    anchor_range = range(_TRAINING_WINDOW - 1, len(symbols) - _TRAINING_WINDOW + 1)
    tagged_positions = np.flatnonzero(tags)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        anchors = rng.integers(anchor_range.start, anchor_range.stop, _TRAINING_BATCH)
        if len(tagged_positions):
            anchors[::2] = rng.choice(tagged_positions, len(anchors[::2]))
        window_starts = anchors - rng.integers(0, _TRAINING_WINDOW, _TRAINING_BATCH)
        indices = np.arange(_TRAINING_WINDOW)[:, None] + window_starts
        return symbols[indices], tags[indices]

    weights = lstm_crf.init_weights(_NOT_ASCII + 1, len(KINDS) + 1, rng)
    lstm_crf.train(weights, next_batch, updates)
    return SpanTagger(weights)


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    symbols = np.minimum(code_points, _NOT_ASCII).astype(np.uint8)
    symbols[symbols - np.uint8(ord("0")) < 10] = ord("0")
    return symbols


def _batch_slices(n_windows: int) -> list[slice]:
    """Split the windows into evenly sized batches that fit in the CPU cache."""
    bounds = (
        np.linspace(0, n_windows, -(-n_windows // _WINDOWS_PER_BATCH) + 1)
        .astype(int)
        .tolist()
    )
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    if not tags.any():
        return []
    bounds = [*np.flatnonzero(mark_changes(tags)).tolist(), len(tags)]
    runs = zip(bounds, bounds[1:])
    return [(start, int(tags[start]) - 1, end) for start, end in runs if tags[start]]
