"""Mix data sources to target weights using Pareto order sampling.

The sampling design follows Rosén, "On sampling with probability proportional to size" (1997).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import zero_if_null
from tillbook.llm.columns import pack_columns, unpack_columns
from tillbook.operators.joins import attach, broadcast_if_small
from tillbook.operators.running import with_running_aggregate
from tillbook.session import written, materialize_narrow

_STRATUM_KEY = ["source", "size_class"]
_CLASSES_PER_DOUBLING = 4
_BUCKETS_PER_LOG_UNIT = 64


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zero_if_null(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    most_repeats: int = 2,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` (``doc_id``, ``source``) go into a mix.

    A budget of ``scale`` times the total ``size`` (default: the word count of ``text``) is split
    across sources by ``compute_source_targets``. Each document first gets the whole copies that
    its source's target guarantees. The remainder is sampled without replacement, stratified by
    size. Each stratum gets a fixed number of draws, so the sampled total is close to the target
    and the proportions of short and long documents are preserved. Within a stratum, ``inclusion``
    probability is proportional to ``preference`` (default: size), and the documents with the
    lowest ratios of random odds to inclusion odds are selected.

    Adds ``size``, ``source_size``, ``target``, ``taken`` (size times copies), ``copies`` and
    ``inclusion``, replacing input columns of the same name. Null is treated as a regular source.
    Null or empty texts have size 0 and are never sampled. The random odds come from a hash of id,
    size and ``seed``, so results are deterministic and rows equal in these values are selected or
    rejected together. Texts are scanned twice and are not shuffled unless there are too many
    sources to broadcast. Texts are never truncated. Empty input gives empty output.
    """
    size = zero_if_null(word_count() if size is None else size).cast("bigint")
    packed_docs = pack_columns(
        docs, source=F.col("source"), size=size, wish=F.lit(preference)
    )
    stratified_docs = packed_docs.withColumns(
        {
            "wish": F.greatest(
                F.col("size" if preference is None else "wish"), F.lit(1e-9)
            ),
            "size_class": F.floor(F.log2("size") * _CLASSES_PER_DOUBLING),
            "draw": F.xxhash64(F.lit(seed), "row.doc_id", "size"),
        }
    )
    sampling_frame = written(stratified_docs.drop("row"))
    strata = materialize_narrow(
        _allocate_strata(sampling_frame, weights, scale, most_repeats)
    )
    sampling_plan = materialize_narrow(
        attach(strata, _compute_rank_cutoffs(sampling_frame, strata), _STRATUM_KEY)
    )

    is_sampled = F.coalesce(F.col("rank") <= F.col("cutoff"), F.lit(False))
    mixed_docs = (
        _with_sampling_rank(stratified_docs, sampling_plan)
        .withColumn("copies", F.col("certain") + is_sampled.cast("int"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )
    return unpack_columns(
        mixed_docs, "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def repeat_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode each row of a mix into ``copies`` rows, with a zero-based ``copy`` index."""
    selected = mixed_docs.where("copies > 0")
    return selected.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, most_repeats: int
) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``), given (``source``, ``weight``).

    Uses water-filling: each target is the source's weight times a common level, capped at
    ``most_repeats`` times its size. The level is chosen so that the targets sum to ``scale`` times
    the total size, if the caps allow. A source without a positive weight gets a target of 0. If a
    source has several weights, the highest is used.
    """
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    cap = (F.col("source_size") * most_repeats).cast("double")
    sources = materialize_narrow(
        attach(sizes, weights, ["source"]).withColumn("cap", cap)
    )

    # Each candidate level caps the sources that saturate below a threshold and splits the remaining
    # budget among the others. No candidate exceeds the true level and one equals it: take the max.
    levels = (
        sources.where("weight > 0")
        .groupBy((F.col("cap") / F.col("weight")).alias("full_at"))
        .agg(F.sum("cap").alias("cap"), F.sum("weight").alias("weight"))
    )
    bucket = F.floor(F.log1p("full_at") * _BUCKETS_PER_LOG_UNIT)
    ascending = {"group": [], "order": "full_at", "slot": bucket}
    descending = {"group": [], "order": -F.col("full_at"), "slot": -bucket}
    levels = with_running_aggregate(
        levels, "capped", F.sum, F.col("cap"), before=True, **ascending
    )
    levels = with_running_aggregate(
        levels, "open_weight", F.sum, F.col("weight"), **descending
    )

    (total_size,) = sources.agg(zero_if_null(F.sum("source_size"))).first()
    (level,) = levels.agg(
        F.max((scale * total_size - zero_if_null("capped")) / F.col("open_weight"))
    ).first()
    uncapped_target = F.greatest("weight", F.lit(0.0)) * (level or 0.0)
    return sources.select(
        "source", "source_size", F.least("cap", uncapped_target).alias("target")
    )


def assign_round_robin_weights(docs: DataFrame, weight_cycle: list[float]) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, in code point order with nulls last."""
    sources = materialize_narrow(docs.select("source").distinct())
    window_args = {
        "group": [],
        "order": F.col("source"),
        "slot": F.struct(F.isnull("source"), F.substring("source", 1, 4)),
    }
    numbered = with_running_aggregate(sources, "number", F.sum, F.lit(1), **window_args)
    weight_index = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered.select("source", F.lit(weight_cycle)[weight_index].alias("weight"))


def _allocate_strata(
    sampling_frame: DataFrame, weights: DataFrame, scale: float, most_repeats: int
) -> DataFrame:
    """Compute the guaranteed copies (``certain``) and ``draws`` for each source and size class."""
    strata = materialize_narrow(
        sampling_frame.groupBy(*_STRATUM_KEY).agg(
            F.count("*").alias("documents"),
            F.sum("size").alias("words"),
            F.sum("wish").alias("wishes"),
            (F.sum(F.col("wish") * F.col("size")) / F.sum("wish")).alias(
                "words_per_draw"
            ),
        )
    )
    sizes = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    guaranteed_copies = zero_if_null(
        F.floor(F.try_divide("target", "source_size"))
    ).cast("int")
    targets = compute_source_targets(sizes, weights, scale, most_repeats).withColumn(
        "certain", guaranteed_copies
    )
    allocations = attach(strata, targets, ["source"]).withColumn(
        "draws", F.lit(0).cast("bigint")
    )
    return allocations.groupBy("source").applyInPandas(
        _allocate_draws, allocations.schema
    )


def _allocate_draws(strata: pd.DataFrame) -> pd.DataFrame:
    """Allocate one source's remaining target across its size classes (at most 253), largest first.

    Rounding errors carry over to the smaller classes, so each class avoids rounding in a direction
    they cannot compensate for.
    """
    strata = strata.sort_values("size_class", ascending=False, ignore_index=True)
    remaining_words = int(strata.source_size[0])
    budget = strata.target[0] - int(strata.certain[0]) * remaining_words
    for stratum in strata[strata.words > 0].itertuples():
        ideal_draws = min(
            max(budget / remaining_words * stratum.words / stratum.words_per_draw, 0),
            stratum.documents,
        )
        remaining_words -= stratum.words
        options = []
        for draws in math.floor(ideal_draws), math.ceil(ideal_draws):
            residual = budget - (
                stratum.words
                if draws == stratum.documents
                else draws * stratum.words_per_draw
            )
            options.append(
                (
                    max(-residual, residual - remaining_words, 0),
                    abs(draws - ideal_draws),
                    draws,
                    residual,
                )
            )
        _, _, strata.at[stratum.Index, "draws"], budget = min(options)
    return strata


def _with_sampling_rank(df: DataFrame, strata: DataFrame) -> DataFrame:
    """Join each row to its stratum, and add ``inclusion`` and the log odds ratio as ``rank``."""
    inclusion = F.least(F.col("draws") * F.col("wish") / F.col("wishes"), F.lit(1.0))
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    rank = F.when(inclusion == 1, -math.inf).otherwise(
        _log_odds(uniform) - _log_odds(inclusion)
    )
    joined = attach(df, broadcast_if_small(strata), _STRATUM_KEY)
    return joined.withColumns({"inclusion": inclusion, "rank": rank})


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _compute_rank_cutoffs(sampling_frame: DataFrame, strata: DataFrame) -> DataFrame:
    """Find the rank of each stratum's last sampled document, bucketing ranks for parallelism."""
    ranks = (
        _with_sampling_rank(sampling_frame, strata)
        .where("draws > 0")
        .groupBy(*_STRATUM_KEY, "draws", "rank")
        .count()
    )
    bucket = F.floor(F.col("rank") * _BUCKETS_PER_LOG_UNIT)
    cumulative_counts = with_running_aggregate(
        ranks,
        "reached",
        F.sum,
        F.col("count"),
        group=_STRATUM_KEY,
        order="rank",
        slot=bucket,
    )
    return (
        cumulative_counts.where("reached >= draws")
        .groupBy(*_STRATUM_KEY)
        .agg(F.min("rank").alias("cutoff"))
    )
