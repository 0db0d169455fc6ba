from functools import cache
from random import Random
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tillbook.llm.blocks import TextBlock
from tillbook.llm.fingerprints import (
    compare_fingerprints,
    edit_distance,
    fingerprint,
    fingerprints,
    fingerprint_similarity,
)


def fingerprint_text(text) -> str:
    return fingerprints(TextBlock.of([text]))[0].as_py()


def text_similarity(left: str, right: str) -> float:
    return compare_fingerprints(fingerprint_text(left), fingerprint_text(right))


def similarity_with_second_half_replaced(text: str, replacement: str) -> float:
    midpoint = len(text) // 2
    return text_similarity(text, text[:midpoint] + replacement[midpoint:])


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
@settings(database=None, deadline=None)
def test_edit_distance_matches_recursive_reference(left, right):
    @cache
    def reference_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        if a[0] == b[0]:
            return reference_distance(a[1:], b[1:])
        return 1 + min(reference_distance(a[1:], b), reference_distance(a, b[1:]))

    assert edit_distance(left, right) == reference_distance(left, right)


def test_similarity_reflects_fraction_of_shared_text():
    texts = [generate_prose(length, length) for length in range(60, 6000, 97)]
    insertion_scores = [
        text_similarity(text, "A new first line.\n" + text) for text in texts
    ]
    truncation_scores = [
        text_similarity(text, text[: len(text) // 2]) for text in texts
    ]
    unrelated_scores = [
        text_similarity(left, right) for left, right in zip(texts, texts[1:])
    ]
    assert (
        min(insertion_scores) > 0.8
        and 0.55 < mean(truncation_scores) < 0.75
        and max(unrelated_scores) == 0
    )


def test_comparison_requires_block_sizes_within_factor_of_two():
    assert compare_fingerprints("8:aaaa:BCDEFGHI", "16:BCDEFGHx:yy") == 1 - 2 / 16
    assert compare_fingerprints("8:BCDEFGHI:BCDEFGHI", "32:BCDEFGHI:BCDEFGHI") == 0


def test_fingerprint_detects_change_at_end_of_long_text():
    text = generate_prose(300_000, "long")
    assert (
        0.9 < text_similarity(text, text + "!") < 1
        and len(fingerprint_text(text)) <= 104
    )


@pytest.mark.parametrize("seed", range(12))
def test_similarity_weights_both_halves_of_long_text_equally(seed):
    rng, vocabulary = Random(seed), words(300, seed)
    text, replacement = (" ".join(rng.choices(vocabulary, k=100_000)) for _ in range(2))
    assert 0.35 < similarity_with_second_half_replaced(text, replacement) < 0.75


@pytest.mark.parametrize("seed", range(12))
def test_similarity_weights_both_halves_of_repetitive_text_equally(seed):
    repeated_passage = generate_prose(40, seed)
    text, replacement = (
        repeated_passage.join(generate_prose(30, (variant, n)) for n in range(300))
        for variant in "ab"
    )
    assert 0.35 < similarity_with_second_half_replaced(text, replacement) < 0.75


@pytest.mark.parametrize("seed", range(12))
def test_small_edit_within_repeated_lines_slightly_reduces_similarity(seed):
    repeated_lines = (generate_prose(12, seed) + "\n") * 250
    assert (
        0.9
        < text_similarity(
            repeated_lines + repeated_lines,
            repeated_lines + "A new line in the middle.\n" + repeated_lines,
        )
        < 1
    )


def test_block_size_doubles_to_fit_all_chunks():
    texts = [generate_prose(1000, seed).encode()[: 64 * 64] for seed in range(40)]
    parsed_fingerprints = [fingerprint_text(text).split(":") for text in texts]
    signature_lengths = [
        len(signature)
        for block_size, signature, _ in parsed_fingerprints
        if block_size == "128"
    ]
    assert signature_lengths and all(32 < length <= 64 for length in signature_lengths)


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(500, 1), generate_prose(20, 2)] * 2
    docs = with_conflicting_columns(documents(spark, texts)).withColumn(
        "own", fingerprint("text")
    )
    null_fingerprint = F.lit(None).cast("string")
    rows = collect_sorted_by_id(
        docs.select(
            "doc_id",
            "own",
            fingerprint_similarity("own", "own"),
            fingerprint_similarity("own", null_fingerprint),
        )
    )
    assert [tuple(row)[1:] for row in rows] == [
        (fingerprint_text(text), 1.0, None) for text in texts
    ]
    assert rows[0].own == rows[1].own == "4::"
    assert documents(spark, []).select(fingerprint("text")).collect() == []
