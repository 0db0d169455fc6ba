"""All addresses and numbers in these tests are synthetic."""

import re
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillbook.llm import lstm_crf, personal_data, span_tagger
from tillbook.llm.blocks import TextBlock
from tillbook.llm.personal_data import (
    bootstrap_tagger,
    mask_pii,
    detect_pii_spans,
    train_tagger,
)
from tillbook.llm.personal_examples import generate_bootstrap_examples
from tillbook.llm.personal_patterns import find_pattern_spans
from tillbook.llm.span_tagger import SpanTagger

REFERENCE_PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
PARTS = [" ", *"a _ @ @b.c . - +1 ( 0 000000 255. 256. 0018 ٣".split()]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        documents(
            spark, [*EDGE_CASE_TEXTS, *(generate_prose(200, n) for n in range(100))]
        )
    )


def is_valid_match(kind: int, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    luhn_sum = sum(
        map(int, "".join(str(int(d) << n % 2) for n, d in enumerate(digits[::-1])))
    )
    if kind == 1:
        return max(map(int, text.split("."))) <= 255
    return [
        True,
        None,
        12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        9 <= len(digits) <= 15,
    ][kind]


@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
@settings(database=None, deadline=None, max_examples=1000)
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == sorted(
        (match.start(), kind, match.end())
        for kind, pattern in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    )


def test_long_character_runs_do_not_take_quadratic_time():
    text = "a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1 " + "0" * 9000 + "1.2.3.4"
    assert find_pattern_spans(text) == [(len(text) - 9007, 1, len(text))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(11)
    weights = {k: v.astype(float) for k, v in lstm_crf.init_weights(6, 3, rng).items()}
    batch = rng.integers(0, 6, (9, 4)), rng.integers(0, 3, (9, 4))
    loss, gradients = lstm_crf.compute_loss_and_gradients(weights, *batch)
    for name, values in weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        perturbed_loss, _ = lstm_crf.compute_loss_and_gradients(
            weights | {name: values + delta}, *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(12)
    scores = rng.normal(size=(6, 3, 5))
    transition = rng.normal(size=(3, 3))
    paths = np.array(list(np.ndindex(*[3] * 6)))
    path_scores = scores[range(6), paths].sum(axis=1).T + transition[
        paths[:, :-1], paths[:, 1:]
    ].sum(1)
    assert (
        lstm_crf.viterbi_decode(scores, transition).T
        == paths[path_scores.argmax(axis=1)]
    ).all()


def test_conflicting_windows_are_decoded_jointly(monkeypatch):
    def fake_emissions(_, symbols):
        tag_scores = np.select(
            [symbols == ord("x"), symbols == ord("-")], [5, -0.2], -9
        )
        return np.stack([np.zeros_like(tag_scores), tag_scores], axis=1)

    monkeypatch.setattr(span_tagger, "emissions", fake_emissions)
    start_penalty_tagger = SpanTagger({"transition": np.array([[0, -20.0], [0, 0]])})
    text = " " * 300 + "x" * 10 + "-" * 35 + "x" * 10 + " " * 700
    assert start_penalty_tagger.spans([text, "", text]) == [
        [(300, 0, 355)],
        [],
        [(300, 0, 355)],
    ]
    text = " " * 290 + "x" * 24 + "-" * 40 + "x" * 4 + " " * 700
    assert start_penalty_tagger.spans([text]) == [[(290, 0, 358)]]


def test_span_precision_and_recall_on_held_out_examples(tagger):
    texts, true_spans = zip(
        *generate_bootstrap_examples([generate_prose(900, "unseen")], count=400, seed=1)
    )
    predicted_spans = tagger.spans(texts)
    true_positives = sum(
        len(set(actual) & set(expected))
        for actual, expected in zip(predicted_spans, true_spans)
    )
    assert (
        true_positives / sum(map(len, true_spans)) > 0.95
        and true_positives / sum(map(len, predicted_spans)) > 0.95
    )


def test_span_is_detected_at_any_window_offset(tagger):
    filler = generate_prose(200, "plain")
    starts = range(280, 400)
    texts = [f"{filler[: start - 1]} (415) 555-0132 {filler}" for start in starts]
    assert tagger.spans(texts) == [[(start, 3, start + 14)] for start in starts]


def test_masks_pattern_and_tagger_spans_and_preserves_clean_text(spark, tagger):
    long_text = generate_prose(150_000, "long")
    cases = {
        "é😀 write to ann.lee@example.org or 10.0.12.7 now": "é😀 write to <EMAIL> or <IP> now",
        "pay 4111 1111 1111 1111 or 4111111111111112 today": "pay <CARD> or <CARD> today",
        "call 415-555-0132 or ann[at]example.com soon": "call <PHONE> or <EMAIL> soon",
        "+1 4111 1111 1115": "<PHONE>",
        f"{long_text} +1 (415) 555-0132": f"{long_text} <PHONE>",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "on 2024-03-04 at 12:30:00 version 3.12.1 cost $19.99 for 1,500,000 men",
    ]
    docs_df = with_conflicting_columns(documents(spark, [*cases, *clean_texts] * 2))
    rows = collect_sorted_by_id(
        docs_df.select(
            "doc_id", detect_pii_spans("text", tagger), mask_pii("text", tagger)
        )
    )
    assert [row[2] for row in rows] == [
        *cases.values(),
        *(text or "" for text in clean_texts),
    ] * 2
    assert list(map(tuple, rows[0][1])) == [
        ("email", 12, 31, True),
        ("ip", 35, 44, True),
    ]
    assert list(map(tuple, rows[1][1])) == [
        ("card", 4, 23, True),
        ("card", 27, 43, False),
    ]
    assert documents(spark, []).select(mask_pii("text", tagger)).collect() == []


def test_long_non_pii_numbers_are_not_masked(spark, tagger):
    texts = [
        "the wars of 1914 1939 1950 were long",
        "seasons 2019 2020 2021 2022 ended",
        "at 1700000000000 ms it ran",
        "stamped 20240304123000 there",
        "isbn 9780306406157 is out",
        "build 10.0.19041.1288 shipped",
        "pi is 3.14159265358979 or so",
        "it cost 250 000 000 000 000 euros",
    ]
    rows = collect_sorted_by_id(
        documents(spark, texts).select("doc_id", mask_pii("text", tagger))
    )
    assert [row[1] for row in rows] == texts


def test_national_phone_numbers_are_masked(spark, tagger):
    docs_df = documents(spark, ["call 020 7946 0958 now", "call 415.555.0132 now"])
    assert [text for (text,) in docs_df.select(mask_pii("text", tagger)).collect()] == [
        "call <PHONE> now"
    ] * 2


def test_predicted_span_is_split_around_pattern_matches():
    text = "415-555-0132, 10.0.0.1 10.0.0.2 (415) 555-0199"
    mock_tagger = Mock(spans=lambda texts: [[(0, 3, len(text))]])
    ((_, spans),) = personal_data._tag_block(TextBlock.of([text]), mock_tagger)
    assert [(text[start:end], by_pattern) for start, _, end, by_pattern in spans] == [
        ("415-555-0132", False),
        ("10.0.0.1", True),
        ("10.0.0.2", True),
        ("(415) 555-0199", False),
    ]


def test_tagger_learns_from_labelled_spans(spark):
    def make_labelled_example(n: int) -> tuple:
        prefix, extension = (
            generate_prose(8 + n % 9, n) + " ",
            f"ext#{n * 7919 % 10_000:04}",
        )
        span = ("phone", len(prefix), len(prefix + extension))
        return f"{prefix}{extension} {generate_prose(9, -n)} {n}", [
            span,
            ("other", 0, 3),
            (None, None, 1),
            None,
        ]

    schema = "text string, spans array<struct<kind string, start int, end int>>"
    rows = [*map(make_labelled_example, range(200)), (None, None), ("", None)]
    labelled_df = spark.createDataFrame(rows, schema)
    text, ((_, start, end), *_) = make_labelled_example(777)
    assert train_tagger(labelled_df, updates=80).spans([text]) == [[(start, 3, end)]]
    assert train_tagger(labelled_df.limit(0), updates=5).spans([""]) == [[]]
