import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tillbook.llm import near_duplicates
from tillbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillbook.llm.set_sketch import SketchPairs, choose_lsh_bands, sketches


def compute_sketches(*sets) -> np.ndarray:
    elements = np.concatenate([np.array(values, np.uint64) for values in sets])
    return sketches(elements, np.array([len(values) for values in sets]))


def brute_force_groups(texts: list, percent: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"\S+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[n : n + 5])
                for n in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    ]


def generate_variants(count: int, length: int, max_edits: int, seed: int) -> list[str]:
    """Generate copies with a few words replaced or deleted, so many pairs are near the similarity threshold."""
    rng, texts = Random(seed), []
    for _ in range(count):
        tokens = words(length, seed)
        for _ in range(rng.randint(1, max_edits)):
            tokens[rng.randrange(0, length, 11)] = rng.choice(["", "x", "y"])
        texts.append(" ".join(tokens))
    return texts


def test_union_sketch_equals_elementwise_max():
    left, right, union, empty = compute_sketches(
        range(3), range(2, 5000), range(5000), []
    )
    assert (np.maximum(left, right) == union).all() and not empty.any()


@pytest.mark.parametrize(
    "size, other_size, common", [(200, 200, 184), (40, 400, 40), (9, 9, 3)]
)
def test_jaccard_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(
    size, other_size, common
):
    starts = range(0, 300_000, 1000)
    left = compute_sketches(*(range(n, n + size) for n in starts))
    right = compute_sketches(
        *(range(n + size - common, n + size - common + other_size) for n in starts)
    )
    pairs = SketchPairs(left, right, np.full(300, size), np.full(300, other_size))
    jaccard = common / (size + other_size - common)
    assert pairs.estimate().mean() == pytest.approx(jaccard, abs=0.006)
    assert pairs.estimate().std() <= 1.01 * (left == right).mean(axis=1).std()
    assert pairs.may_reach(0.85, 1e-5).tolist() == [jaccard >= 0.85] * 300


def test_lsh_bands_depend_on_threshold():
    assert choose_lsh_bands(0.85, 1e-5) == (30, 7) and choose_lsh_bands(0.8, 1e-5) == (
        38,
        6,
    )


def sample_texts() -> list:
    chain_words = words(400, "chain")
    boundary_words = words(104, "exact")
    long_text = generate_prose(60_000, "long")
    return [
        *(" ".join(chain_words[n : n + 100]) for n in range(300, -1, -6)),
        *(" ".join(boundary_words[:n]) for n in (104, 89)),
        *(" ".join(words(104, "just below")[:n]) for n in (104, 88)),
        *generate_variants(150, 120, 4, seed=4),
        *(
            generate_prose(120, "boilerplate") + " " + generate_prose(25, n)
            for n in range(60)
        ),
        *[
            generate_prose(40, "hot"),
            generate_prose(40, "hot").upper().replace("É", "é").replace("Ü", "ü"),
        ]
        * 60,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text + " tail",
        long_text[: len(long_text) // 2] + generate_prose(30_000, "other end"),
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(spark, overlapped, percent):
    texts = sample_texts()

    def collect_groups(percent):
        return collect_sorted_by_id(
            find_near_duplicate_groups(
                documents(spark, texts), SimilarityConfig(percent)
            )
        )

    assert list(map(tuple, overlapped(collect_groups))) == brute_force_groups(
        texts, percent
    )


def test_bucket_resolution_alone_finds_all_edges_without_pairing_boilerplate(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_without_leader_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(
            pairs_df.limit(0) if len(pair_counts) == 1 else pairs_df, *args
        )

    monkeypatch.setattr(near_duplicates, "_verified", verify_without_leader_pairs)
    texts = generate_variants(30, 120, 3, seed=5) + [
        f"{generate_prose(120, -1)} {generate_prose(25, n)}" for n in range(200)
    ]
    result = collect_sorted_by_id(find_near_duplicate_groups(documents(spark, texts)))
    assert list(map(tuple, result)) == brute_force_groups(texts, 80)
    assert pair_counts[1] <= 30 * 29


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_prose(100, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_a + " more"),
        (9, text_a),
        (None, text_a),
        (5, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (7, None), (8, ""), (6, None)]
    ids, texts = zip(*rows)
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    assert_input_columns_preserved(deduplicated_df)
    actual = [
        (row.doc_id, row.text and row.text.removesuffix(" more"))
        for row in deduplicated_df.collect()
    ]
    expected = [(5, text_a), (5, text_b), (None, text_c), (7, None), (8, ""), (6, None)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
