import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)
from tillbook.llm.blocks import TextBlock
from tillbook.llm.examples import sample_labelled_texts, sigmoid
from tillbook.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    platt_scaling,
    train_quality_model,
    with_quality,
)
from tillbook.llm.text_statistics import STATISTICS, text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counted_plainly(text: str) -> tuple:
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def example(n: int) -> tuple[str, int]:
    """Return a (text, label) pair. Every fourth text is low quality but passes the rule-based filters."""
    length = 50 + n * 37 % 300
    if n % 4:
        return generate_prose(length, n), 1
    join_with_noise = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        "### ".join,
    ][n % 3]
    return join_with_noise(words(length, n)), 0


@given(st.lists(st.text("ab é#\n\n\r\x0b\u00a0", max_size=60), max_size=6))
@settings(database=None, deadline=None, max_examples=300)
def test_statistics_match_reference_implementation(texts):
    counts = text_statistics(TextBlock.of(texts))
    assert list(zip(*(counts[name] for name in STATISTICS))) == list(
        map(counted_plainly, texts)
    )


def test_drops_unseen_low_quality_texts_and_keeps_clean_texts_of_any_length(spark):
    texts, labels = zip(*map(example, range(400)), (generate_prose(200_000, "long"), 1))
    docs_df = documents(spark, texts)
    model = train_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, list(enumerate(labels[:200])))
    )
    assert [
        row.kept for row in collect_sorted_by_id(with_quality(docs_df, model))
    ] == list(map(bool, labels))
    filtered_df = drop_low_quality(with_conflicting_columns(docs_df), model)
    assert_input_columns_preserved(filtered_df)
    assert filtered_df.count() == sum(labels)


def test_probabilities_match_positive_label_rate():
    rng = Random(6)
    texts, labels = zip(*map(example, range(2400)))
    noisy_labels = np.array(
        [rng.random() < (0.8 if label else 0.25) for label in labels], float
    )
    model = fit_quality_model(TextBlock.of(list(texts[:2000])), noisy_labels[:2000])
    probabilities = model.probabilities(TextBlock.of(list(texts[2000:])))
    for class_mask in np.array(labels) == 0, np.array(labels) == 1:
        positive_rate = noisy_labels[:2000][class_mask[:2000]].mean()
        assert probabilities[class_mask[2000:]].mean() == pytest.approx(
            positive_rate, abs=0.03
        )


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(7)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(3 * margins - 1)) * 1.0
    assert platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.15)


def test_only_rule_based_filters_apply_without_labels(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    half_repeated = " ".join(distinct_words + ["a"] * 50)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(distinct_words[1:]),
        half_repeated + " a",
        *[half_repeated] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, " ".join(distinct_words)])
    )
    model = train_quality_model(docs_df, table(spark, LABELS_SCHEMA, []))
    scored_df = with_quality(docs_df, model)
    assert_input_columns_preserved(scored_df, replaced=["kept"])

    rows = collect_sorted_by_id(scored_df)
    assert all(
        tuple(row[name] for name in STATISTICS) == counted_plainly(row.text or "")
        for row in rows
    )
    assert [row.grade for row in rows] == ["rejected"] * (len(rows) - 3) + ["fair"] * 3
    assert all(row.kept != row.base_failed and row.quality == 0.5 for row in rows)
    assert with_quality(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_skips_nulls_and_duplicates(spark):
    docs_df = documents(
        spark, ["b", "a", None, "no id", "no label", "x" * 99], [1, 1, 2, None, 3, 4]
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 1), (2, 1), (None, 1), (3, None), (4, 0), (5, 1)],
    )
    texts, labels = sample_labelled_texts(
        docs_df, labels_df, "quality", most_rows=9, most_bytes=50
    )
    assert (texts.strings(), labels.tolist()) == (["a"], [1.0])

    large_labels_df = table(spark, LABELS_SCHEMA, [(n, 1) for n in range(50)])
    texts, _ = sample_labelled_texts(
        documents(spark, ["text"] * 50), large_labels_df, "quality", 7, 10**6
    )
    assert len(texts) == 7
