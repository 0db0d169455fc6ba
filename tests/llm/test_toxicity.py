from random import Random

import numpy as np
import pytest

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
from tillbook.llm import toxicity
from tillbook.llm.blocks import TextBlock
from tillbook.llm.examples import sigmoid
from tillbook.llm.toxicity import (
    Ftrl,
    train_toxicity_model,
    with_toxicity,
    word_features,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for real insults.
INSULTS = ["grobnik", "Zwurfel", "plonkhead"]


def example(n: int) -> tuple[str, int]:
    """Return a (text, label) pair.

    Every fifth text is toxic: it contains an insult or a skip-gram of two otherwise harmless words.
    """
    rng = Random(n)
    tokens = words(40 + n * 13 % 100, n)
    if n % 10 == 0:
        tokens[rng.randrange(30)] = rng.choice(INSULTS) + rng.choice(
            ["", "s", "ish", "!"]
        )
    tokens[35:35] = (
        ["go", tokens[0], "away"] if n % 10 == 5 else ["away", tokens[0], "go"]
    )
    return " ".join(tokens), int(n % 5 == 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(1500)))
    labels_df = table(spark, LABELS_SCHEMA, list(enumerate(labels)))
    return train_toxicity_model(documents(spark, texts), labels_df)


def test_model_is_sparse_and_accurate_on_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(2000, 2500)))
    rows = collect_sorted_by_id(with_toxicity(documents(spark, texts), model))
    assert np.mean([row.predicted == label for row, label in zip(rows, labels)]) >= 0.99
    assert len(model.weights) < 300


def test_scores_edge_case_and_very_long_texts(spark, model):
    long_text = generate_prose(200_000, "long")
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text, f"{long_text} grobniks, you zwurfel"],
    )
    scored_df = with_toxicity(with_conflicting_columns(docs_df), model)
    assert_input_columns_preserved(scored_df, replaced=["score"])
    rows = collect_sorted_by_id(scored_df)
    assert all(0 <= row.score <= 1 for row in rows) and rows[-3].score == rows[-2].score
    assert rows[0].score == rows[1].score == pytest.approx(sigmoid(model.bias))
    assert [row.predicted for row in rows[-3:]] == [0, 0, 1]
    assert with_toxicity(documents(spark, []), model).collect() == []


def test_score_is_one_half_without_training_examples(spark):
    docs_df = documents(spark, ["text", None])
    untrained_model = train_toxicity_model(
        docs_df, table(spark, LABELS_SCHEMA, [(0, None), (None, 1)])
    )
    assert [row.score for row in with_toxicity(docs_df, untrained_model).collect()] == [
        0.5,
        0.5,
    ]


def test_single_example_updates_match_published_ftrl_rule(monkeypatch):
    monkeypatch.setattr(toxicity, "_BATCH_BYTES", 1)
    texts, labels = zip(*map(example, range(30)))
    fitted_model = Ftrl(alpha=0.2, l1=0.5, l2=0.1, epochs=1).fit(
        TextBlock.of(list(texts)), np.array(labels)
    )

    z, n, bias, bias_n = {}, {}, np.log(7 / 25), 0.0

    def compute_weight(slot: int) -> float:
        z_i = z.setdefault(slot, 0.0)
        denominator = (1 + n.setdefault(slot, 0.0) ** 0.5) / 0.2 + 0.1
        return 0.0 if abs(z_i) <= 0.5 else -(z_i - np.sign(z_i) * 0.5) / denominator

    for text, label in zip(texts, labels):
        weights = {
            slot: compute_weight(slot)
            for slot in word_features(TextBlock.of([text])).slots.tolist()
        }
        gradient = sigmoid(sum(weights.values()) + bias) - label
        for slot, weight in weights.items():
            z[slot] += (
                gradient
                - ((n[slot] + gradient**2) ** 0.5 - n[slot] ** 0.5) / 0.2 * weight
            )
            n[slot] += gradient**2
        bias_n += gradient**2
        bias -= 0.2 * gradient / (1 + bias_n**0.5)
    expected = {slot: compute_weight(slot) for slot in z if compute_weight(slot)}
    actual = dict(
        zip(
            toxicity.hashes_to_slots(fitted_model.hashes).tolist(), fitted_model.weights
        )
    )
    assert actual == pytest.approx(expected, abs=1e-5)
