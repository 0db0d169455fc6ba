"""PII detection and masking using regex patterns and a character-level tagger."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillbook.llm.blocks import TextBlock, map_text_blocks
from tillbook.llm.examples import sample_distinct_texts
from tillbook.llm.personal_examples import generate_bootstrap_examples
from tillbook.llm.personal_patterns import KINDS, Span, find_pattern_spans
from tillbook.llm.span_tagger import SpanTagger, fit_span_tagger

_BLOCK_BYTES = 2**21
# No address or number is shorter than a@b.cd or consists only of letters.
_MIN_SPAN_LENGTH = 6
_PII_HINT = re.compile(r"[0-9@(\[]")
# Shorter numbers that fail the checksum are nearly always timestamps, ISBNs or bar codes.
_MIN_CARD_DIGITS = 15
_YEARS_OR_THOUSANDS = re.compile(
    r"((1[0-9]|20)[0-9]{2}\b[ -]?)+|[0-9]{1,3}( [0-9]{3}){3,}"
)
_TRIMMED_SPAN = re.compile(r"[\w+(](.*\w)?", re.DOTALL)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def train_tagger(
    labelled_docs: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 2**24,
    updates: int = 500,
) -> SpanTagger:
    """Train a tagger on rows with ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    Samples distinct, untruncated texts up to ``max_rows`` and ``max_bytes``. Null texts are
    skipped, as are spans with a null field or an unknown kind.
    """
    sample = sample_distinct_texts(
        labelled_docs.select("text", "spans"), max_rows, max_bytes
    ).to_pylist()
    return fit_span_tagger(
        [(row["text"], _parse_labelled_spans(row["spans"])) for row in sample], updates
    )


def bootstrap_tagger(
    docs: DataFrame,
    *,
    max_rows: int = 2_000,
    max_bytes: int = 2**22,
    updates: int = 500,
) -> SpanTagger:
    """Train a tagger without annotations, using ``generate_bootstrap_examples`` on a sample.

    The sample is limited as in ``train_tagger``. If ``docs`` has no text, training uses only
    synthetic examples.
    """
    texts = sample_distinct_texts(docs.select("text"), max_rows, max_bytes)[
        "text"
    ].to_pylist()
    return fit_span_tagger(generate_bootstrap_examples(texts), updates)


def detect_pii_spans(text: Column | str, tagger: SpanTagger) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``by_pattern``), sorted by start and kind.

    Offsets are in code points and the end is exclusive. Includes every span from
    ``find_pattern_spans``, plus tagger predictions outside them, such as local phone numbers and
    mistyped card numbers of at least 15 digits. Lists of years are not treated as card numbers.
    Null or empty texts have no spans. Texts are processed independently, without truncation or a
    shuffle. Duplicate rows get identical results, empty DataFrames are supported, and other
    columns are ignored.
    """

    def detect_spans(block: TextBlock) -> pa.Array:
        rows = [
            [
                (KINDS[kind], start, end, by_pattern)
                for start, kind, end, by_pattern in spans
            ]
            for _, spans in _tag_block(block, tagger)
        ]
        return pa.array(rows, pa.list_(_SPAN_TYPE))

    return_type = "array<struct<kind string, start int, end int, by_pattern boolean>>"
    return map_text_blocks(text, detect_spans, return_type, _BLOCK_BYTES)


def mask_pii(text: Column | str, tagger: SpanTagger) -> Column:
    """Replace each span found by ``detect_pii_spans`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Null is treated as an empty string.
    """

    def mask_block(block: TextBlock) -> pa.Array:
        return pa.array(
            [_mask_spans(*tagged) for tagged in _tag_block(block, tagger)], pa.string()
        )

    return map_text_blocks(text, mask_block, "string", _BLOCK_BYTES)


def _tag_block(
    block: TextBlock, tagger: SpanTagger
) -> Iterator[tuple[str, list[tuple]]]:
    texts = block.strings()
    for text, predicted_spans in zip(texts, tagger.spans(texts)):
        pattern_spans = find_pattern_spans(text)
        extra_spans = [
            (start, kind, end, False)
            for start, kind, end in _subtract_spans(
                pattern_spans, predicted_spans, text
            )
            if _is_plausible(KINDS[kind], text[start:end])
        ]
        yield text, sorted([(*span, True) for span in pattern_spans] + extra_spans)


def _subtract_spans(
    pattern_spans: list[Span], predicted_spans: list[Span], text: str
) -> Iterator[Span]:
    """Yield the parts of predicted spans outside all pattern spans, with separators trimmed."""
    gap_starts = [0, *accumulate((end for _, _, end in pattern_spans), max)]
    gap_ends = [*(start for start, _, _ in pattern_spans), len(text)]
    for start, kind, end in predicted_spans:
        for gap in range(bisect_left(gap_ends, start), bisect_left(gap_ends, end) + 1):
            if match := _TRIMMED_SPAN.search(
                text, max(start, gap_starts[gap]), min(end, gap_ends[gap])
            ):
                yield match.start(), kind, match.end()


def _is_plausible(kind: str, value: str) -> bool:
    """Validate a prediction with checks the tagger can't make, since it treats all digits alike."""
    if _YEARS_OR_THOUSANDS.fullmatch(value):
        return False
    if kind == "card":
        return sum(map(str.isdigit, value)) >= _MIN_CARD_DIGITS
    return len(value) >= _MIN_SPAN_LENGTH and bool(_PII_HINT.search(value))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for start, kind, end, _ in spans:
        if start >= offset:
            parts += [text[offset:start], f"<{KINDS[kind].upper()}>"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def _parse_labelled_spans(spans: list[dict | None] | None) -> list[Span]:
    return [
        (span["start"], KINDS.index(span["kind"]), span["end"])
        for span in spans or []
        if span and span["kind"] in KINDS and None not in (span["start"], span["end"])
    ]
