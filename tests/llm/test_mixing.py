import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    assert_input_columns_preserved,
    table,
    with_conflicting_columns,
)
from tillbook.llm.corpus import build_default_mix
from tillbook.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    repeat_copies,
    compute_source_targets,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def create_weights_df(spark, weights: dict):
    return table(spark, "source string, weight double", list(weights.items()))


def reference_source_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Iteratively cap sources at twice their size and redistribute the remainder by weight."""
    targets, uncapped = {}, dict(weights)
    while uncapped:
        size_per_weight = (total - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if size_per_weight * uncapped[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: size_per_weight * weight for source, weight in uncapped.items()
            }
        targets[over_cap[0]] = 2 * sizes[over_cap[0]]
        del uncapped[over_cap[0]]
    return targets


@pytest.mark.parametrize("scale", [0.3, 1.5, 2.5])
def test_source_targets_match_iterative_reference(spark, overlapped, scale):
    rng = Random(1)
    sizes = {
        f"s{n}": rng.choice([0, 10, 10, 400, rng.randrange(9000)]) for n in range(40)
    }
    weights = {source: rng.choice([1.0, 2.0, 3.0]) for source in sizes}

    def collect_targets(scale):
        sizes_df = table(
            spark, "source string, source_size bigint", [*sizes.items(), ("other", 0)]
        )
        return compute_source_targets(
            sizes_df, create_weights_df(spark, weights), scale, 2
        ).collect()

    expected = reference_source_targets(sizes, weights, scale * sum(sizes.values())) | {
        "other": 0
    }
    assert {
        row.source: row.target for row in overlapped(collect_targets)
    } == pytest.approx(expected)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src1", "src10", "src2", "é", "\uffff", "😀", None]
    docs = table(spark, "source string", [[source] for source in sources * 2])
    weights = dict(assign_round_robin_weights(docs, [3.0, 1.0, 2.0]).collect())
    assert [weights[source] for source in sources] == [3, 1, 2, 3, 1, 2, 3, 1, 2, 3]


def test_samples_fixed_count_per_stratum_by_lowest_odds_ratio(spark):
    rng = Random(2)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "hot", "b", "c", None]),
            int(rng.lognormvariate(5, 1)),
        )
        for n in range(3000)
    ]
    docs = table(spark, "doc_id bigint, source string, words bigint", rows)
    weights_df = create_weights_df(spark, {"hot": 2.0, "b": 3.0, "c": 1.0, None: 1.2})
    mixed_df = mix_sources(
        docs, weights_df, scale=1.2, size=docs.words, preference=docs.doc_id % 2 + 1
    )
    result = mixed_df.withColumn(
        "draw", F.xxhash64(F.lit(0), "doc_id", "size")
    ).collect()

    def odds_ratio(row):
        uniform = ((row.draw % 2**64 >> 12) + 0.5) / 2**52
        return (
            uniform / (1 - uniform) * (1 - row.inclusion) / max(row.inclusion, 1e-300)
        )

    def count_extra_copies(row):
        return row.copies - math.floor(row.target / row.source_size)

    strata = defaultdict(list)
    sampled_size_by_target = defaultdict(int)
    for row in result:
        strata[row.source, math.floor(4 * math.log2(row["size"]))].append(row)
        sampled_size_by_target[row.target] += row.taken
    for stratum in strata.values():
        extra_copies = [
            count_extra_copies(row) for row in sorted(stratum, key=odds_ratio)
        ]
        assert extra_copies == sorted(extra_copies, reverse=True) and set(
            extra_copies
        ) <= {0, 1}
        if all(row.inclusion < 1 for row in stratum):
            assert sum(extra_copies) == pytest.approx(
                sum(row.inclusion for row in stratum)
            )

    assert len(result) == 3000 and max(row.copies for row in result) == 2
    assert list(sampled_size_by_target.values()) == pytest.approx(
        list(sampled_size_by_target), rel=0.005
    )
    preferred_count, baseline_count = (
        sum(count_extra_copies(row) for row in result if row.doc_id % 2 == n)
        for n in (1, 0)
    )
    assert preferred_count > 1.2 * baseline_count


def test_mix_handles_edge_case_rows_regardless_of_partitioning(spark):
    rows = [(n, "a", "w " * 10) for n in range(40)] + [(7, "b", "x\ty\nz")] * 6
    rows += [
        (None, None, "lonely words"),
        (50, "a", None),
        (51, "a", " "),
        (52, "empty", ""),
    ]
    mixed_dfs = [
        build_default_mix(
            with_conflicting_columns(table(spark, DOCS_SCHEMA, rows, num_partitions))
        )
        for num_partitions in (1, 5)
    ]
    mixed_rows, repartitioned_rows = (sorted(df.collect(), key=str) for df in mixed_dfs)
    assert mixed_rows == repartitioned_rows and len(mixed_rows) == len(rows)
    assert_input_columns_preserved(mixed_dfs[0], replaced=["size"])

    assert {
        (row["size"], row.taken) for row in mixed_rows if row.doc_id in (50, 51, 52)
    } == {(0, 0)}
    assert {row.copies for row in mixed_rows if row.source in ("b", None)} == {2}
    assert (
        sum(row.taken for row in mixed_rows if row.source == "a") == 1.5 * 420 - 2 * 20
    )
    assert repeat_copies(mixed_dfs[0]).count() == sum(row.copies for row in mixed_rows)


def test_empty_input_produces_empty_mix(spark):
    assert build_default_mix(table(spark, DOCS_SCHEMA, [])).collect() == []
