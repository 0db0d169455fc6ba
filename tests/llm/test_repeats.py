import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillbook.llm.blocks import TextBlock
from tillbook.llm.repeats import remove_repeated_substrings
from tillbook.llm.stretches import compute_minimizer_segments
from tillbook.llm.suffix_array import build_suffix_array


def brute_force_repeats(texts: list, length: int) -> list[tuple]:
    contents = [(text or "").encode() for text in texts]
    windows = [
        [c[pos : pos + length] for pos in range(len(c) - length + 1)] for c in contents
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        removal_mask = bytearray(len(content))
        for pos, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results.append((len(content), sum(removal_mask), spans, remaining))
    return results


def to_result_tuples(rows) -> list[tuple]:
    return [
        (r.n_bytes, r.n_removed, list(map(tuple, r.spans)), bytes(r.remaining))
        for r in rows
    ]


@given(
    st.text("ab\x00", max_size=20), st.integers(1, 12), st.text("ab\x00é", max_size=20)
)
@settings(database=None, deadline=None, max_examples=300)
def test_full_depth_suffix_array_matches_naive_sort(pattern, repeat_count, tail):
    content = (pattern * repeat_count + tail).encode()
    suffix_array = build_suffix_array(TextBlock.of([content]).data, len(content) + 9)
    assert suffix_array.tolist() == sorted(
        range(len(content)), key=lambda pos: content[pos:]
    )


def test_suffix_array_stays_sorted_when_reusing_earlier_buckets():
    content = (
        generate_prose(3000, 1) * 3 + "ab" * 5000 + generate_prose(3000, 1)[::-1]
    ).encode()
    suffix_array = build_suffix_array(TextBlock.of([content]).data, 200).tolist()
    prefixes = [content[pos : pos + 200] for pos in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(content))
    )


@given(st.lists(st.text("ab", max_size=70), max_size=5), st.integers(1, 10))
@settings(database=None, deadline=None, max_examples=300)
def test_segments_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, ngram_size
):
    bucket_by_window = {}
    for text, segments in zip(
        texts,
        compute_minimizer_segments(TextBlock.of(texts), 10, ngram_size).to_pylist(),
    ):
        start_ranges = [
            range(segment["start"], segment["start"] + segment["size"] - 9)
            for segment in segments
        ]
        assert [pos for starts in start_ranges for pos in starts] == list(
            range(len(text) - 9)
        )
        for segment, starts in zip(segments, start_ranges):
            windows = {text[pos : pos + 10] for pos in starts}
            assert segment["size"] < 20 and (
                segment["echoes"] or len(windows) == len(starts)
            )
            for window in windows:
                assert (
                    bucket_by_window.setdefault(window, segment["bucket"])
                    == segment["bucket"]
                )


def sample_texts() -> list:
    rng = Random(8)
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000))
    passage = generate_prose(70, "passage")
    line = generate_prose(14, "line")
    repeat_unit = letters[1500:1650]
    return [
        *(f"{n}{letters[:200]}{n}" for n in range(2)),
        *(f"{n}{letters[300:499]}{n}" for n in range(2)),
        letters[600:750],
        letters[750:900],
        letters[600:900],
        letters[1000:1200],
        letters[1200:1400],
        letters[1000:1400],
        repeat_unit * 2 + repeat_unit[:49],
        repeat_unit[::-1] * 2 + repeat_unit[::-1][:50],
        *(
            f"{boundary_char}{letters[1700:1950]}{boundary_char}"
            for boundary_char in "éè"
        ),
        *(
            f"{generate_prose(n, n)} {passage} {generate_prose(40, -n)}\n{line}\n{generate_prose(30, [n])}"
            for n in range(50)
        ),
        *[generate_prose(80, "hot")] * 40,
        *EDGE_CASE_TEXTS,
        generate_prose(40_000, "long") + passage,
    ]


@pytest.mark.parametrize("length, crowded_from", [(200, 4096), (200, 3), (16, 5)])
def test_repeated_substring_removal_matches_brute_force(
    spark, overlapped, length, crowded_from
):
    texts = sample_texts()

    def collect_deduplicated(length, crowded_from):
        return collect_sorted_by_id(
            remove_repeated_substrings(
                documents(spark, texts), length, crowded_from=crowded_from
            )
        )

    assert to_result_tuples(overlapped(collect_deduplicated)) == brute_force_repeats(
        texts, length
    )


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    texts = [
        generate_prose(60, 1),
        generate_prose(60, 1),
        generate_prose(60, 2),
        generate_prose(60, 3),
        "short",
        "short",
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, 1, None, None, None, 2])
    )
    deduplicated_df = remove_repeated_substrings(docs_df)
    assert_input_columns_preserved(deduplicated_df)
    assert sorted(to_result_tuples(deduplicated_df.collect())) == sorted(
        brute_force_repeats(texts, 200)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
