"""Near-duplicate document detection using LSH over SetSketch registers, with exact verification.

Identical shingle sets are deduplicated first. Sets that match on a band of registers share a
bucket, and each is compared only with the bucket's most central set, which connects a group of
duplicates in linear time. Buckets that still span multiple components are then resolved exactly.
Prefix filtering pairs their members only on their rarest shingles, so neither boilerplate nor the
text common to a large group of duplicates generates candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import TextBlock, make_arrow_udf
from tillbook.llm.columns import pack_columns, unpack_columns
from tillbook.llm.set_sketch import REGISTERS, SketchPairs, choose_lsh_bands
from tillbook.llm.shingles import shingle_set, shingle_sketch
from tillbook.operators.components import connected_components
from tillbook.operators.joins import attach, broadcast_if_small, having_match, anti_join
from tillbook.session import written, materialize_narrow, materialize_with_row_ids

_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``words``-word shingle sets reach ``percent`` Jaccard similarity.

    LSH banding and the sketch filter each miss a pair at the threshold with probability at most
    ``most_missed``, and more similar pairs far less often. Every match is verified on full sets.
    """

    percent: int = 80
    words: int = 5
    most_missed: float = 1e-5


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Each connected component is identified by its smallest id, and that document is kept.
    Null texts and texts without words match nothing. Texts are never truncated.
    There is one output row per input row, so duplicate rows get identical results. A component's
    id is null only if all of its document ids are null. Other columns are ignored.
    """
    groups = _assign_groups(docs, config)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept")
    return groups.select(
        "doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group, preserving all columns.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    is_canonical = " AND ".join(f"{column} <=> keeper.{column}" for column in _ROW_KEY)
    key_counts = (
        _assign_groups(docs, config)
        .groupBy(*_ROW_KEY, F.expr(is_canonical).alias("kept"))
        .count()
    )
    affected_keys = materialize_narrow(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )

    keyed_docs = pack_columns(
        docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    unaffected_docs = anti_join(
        keyed_docs, broadcast_if_small(affected_keys), _ROW_KEY, unique=True
    )
    tied_keys = affected_keys.filter("kept")
    if tied_keys.isEmpty():
        return unpack_columns(unaffected_docs)
    deduplicated_docs = (
        having_match(keyed_docs, broadcast_if_small(tied_keys), _ROW_KEY, unique=True)
        .groupBy(*_ROW_KEY)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unpack_columns(unaffected_docs.unionByName(deduplicated_docs))


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and its group's canonical row key (``keeper``)."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketch = shingle_sketch("text", config.words).alias("sketch")
    sketches = written(docs.select(*_ROW_KEY, sketch).select(*_ROW_KEY, "sketch.*"))

    row_key = F.struct(F.isnull("doc_id").alias("unnamed"), *_ROW_KEY)
    copy_count = F.count("*").alias("copies")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(row_key).alias("first"),
            F.first("registers").alias("registers"),
            copy_count,
        )
    )
    sets = materialize_with_row_ids(distinct_sets, "node")
    labelled_sets = attach(
        sets.drop("registers"), _find_components(docs, sets, config), ["node"]
    )
    grouped_sets = materialize_narrow(
        labelled_sets.filter("copies > 1 OR component IS NOT NULL")
    )
    grouped_sets = grouped_sets.withColumn("component", F.coalesce("component", "node"))
    canonical_keys = _materialize_lookup(
        grouped_sets.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    canonical_by_digest = _materialize_lookup(
        attach(grouped_sets, canonical_keys, ["component"]).select("digest", "keeper")
    )
    return attach(sketches, canonical_by_digest, ["digest"]).select(
        *_ROW_KEY, "n_shingles", F.coalesce("keeper", row_key).alias("keeper")
    )


def _materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if it is small enough."""
    return broadcast_if_small(materialize_narrow(rows))


def _find_components(
    docs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that shares an LSH bucket with another."""
    members = materialize_narrow(_get_bucket_members(sets, config))
    centrality = _materialize_lookup(
        members.groupBy("node").agg(F.sum("crowd").alias("centrality"))
    )
    candidate_sets = materialize_narrow(
        having_match(sets, centrality, ["node"], unique=True)
    )
    details = materialize_narrow(_with_shingles(candidate_sets, docs, config.words))

    edges = _verified(_pair_with_bucket_leaders(members, centrality), details, config)
    labels = _materialize_lookup(
        _merge_components(details.selectExpr("node", "node AS component"), edges)
    )

    unresolved_sets = attach(
        details,
        _materialize_lookup(_get_unresolved_nodes(members, labels)),
        ["node"],
        "inner",
    )
    pairs = _cross_component_candidate_pairs(unresolved_sets, config.percent)
    cross_edges = materialize_narrow(_verified(pairs, details, config))
    if cross_edges.isEmpty():
        return labels
    for side in "ab":
        side_labels = labels.withColumnRenamed("node", side)
        cross_edges = (
            attach(cross_edges, side_labels, [side])
            .drop(side)
            .withColumnRenamed("component", side)
        )
    return _materialize_lookup(_merge_components(labels, cross_edges))


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` (``a``, ``b``) and relabel their nodes."""
    merged = connected_components(edges).selectExpr(
        "node AS component", "component AS joined"
    )
    relabelled = attach(labels, merged, ["component"])
    return relabelled.select(
        "node", F.coalesce("joined", "component").alias("component")
    )


def _get_bucket_members(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket size (``crowd``) for buckets with multiple nodes."""
    num_bands, band_width = choose_lsh_bands(config.percent / 100, config.most_missed)
    buckets = [
        F.xxhash64(
            F.lit(band),
            F.substring("registers", 2 * band_width * band + 1, 2 * band_width),
        )
        for band in range(num_bands)
    ]
    members = sets.select(F.explode(F.array(*buckets)).alias("bucket"), "node")
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return attach(members, _materialize_lookup(bucket_sizes), ["bucket"], "inner")


def _with_shingles(sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Add the full ``shingles``, recomputed from one representative document per set."""
    texts = having_match(
        docs, broadcast_if_small(sets.select("first.*")), _ROW_KEY, unique=True
    )
    full_sets = texts.select(shingle_set("text", words).alias("full")).select("full.*")
    return sets.join(full_sets.dropDuplicates(["digest"]), "digest").drop(
        "digest", "first"
    )


def _pair_with_bucket_leaders(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each member with its bucket's leader, the node with the largest sum of bucket sizes."""
    scored_members = attach(members, centrality, ["node"])
    leaders = scored_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("b")
    )
    pairs = attach(members, _materialize_lookup(leaders), ["bucket"]).select(
        F.col("node").alias("a"), "b"
    )
    return pairs.filter("a != b").distinct()


def _get_unresolved_nodes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for members of buckets that span multiple components.

    Buckets of size two are skipped because their only pair has already been compared.
    """
    labelled = attach(members.filter("crowd > 2"), labels, ["node"])
    unresolved_buckets = _materialize_lookup(
        _get_cross_component_keys(labelled, "bucket")
    )
    unresolved_members = having_match(
        labelled, unresolved_buckets, ["bucket"], unique=True
    )
    return unresolved_members.select("node", "component").distinct()


def _cross_component_candidate_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Generate all candidate pairs of ``sets`` from different components by prefix filtering.

    Sets of sizes m <= n match only if they share ``percent / (100 + percent)`` of m + n shingles.
    Their overlap can contain only their rarest shared shingle and those more frequent than it.
    This gives each shingle an upper bound, ``reach``, on the size of a match found through it.
    Set size is part of the join key, so pairs that exceed the bound are never generated.
    """
    set_columns = "node", "component", "size"
    shingles = sets.withColumnRenamed("n_shingles", "size")
    shingles = shingles.select(*set_columns, F.explode("shingles").alias("shingle"))
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "shingle")), asc=False
    )
    prefix_shingles = materialize_narrow(
        attach(
            shingles,
            _get_cross_component_keys(shingles, "shingle"),
            ["shingle"],
            "inner",
        )
        .groupBy(*set_columns)
        .agg(by_frequency_desc["shingle"].alias("shared"))
        .select(*set_columns, F.posexplode("shared").alias("commoner", "shingle"))
        .withColumn(
            "reach", F.expr(f"(commoner + 1L) * {100 + percent} DIV {percent} - size")
        )
        .filter(f"100 * reach >= {percent} * size")
    )

    smaller_sets = prefix_shingles.filter("reach >= size").selectExpr(
        "shingle",
        "size AS b_size",
        "reach AS b_reach",
        "component AS b_component",
        "node AS b",
    )
    join_keys = ["shingle", "b_size", "b_reach", "b_component"]
    candidates = attach(
        prefix_shingles,
        smaller_sets.select(*join_keys).distinct(),
        ["shingle"],
        "inner",
    ).filter(
        "component != b_component AND b_size <= least(size, reach) AND size <= b_reach"
    )
    return (
        attach(candidates, smaller_sets, join_keys, "inner")
        .selectExpr("node AS a", "b")
        .distinct()
    )


def _get_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in multiple components, with their ``count``."""
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    return (
        rows.groupBy(key)
        .agg(spans_components, F.count("*").alias("count"))
        .filter("spans")
        .drop("spans")
    )


def _verified(
    pairs: DataFrame, details: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return matching pairs, joining full sets only to those that pass size and sketch filters."""
    size_columns = ["a_n_shingles", "b_n_shingles"]
    sketches = broadcast_if_small(details.select("node", "n_shingles", "registers"))
    candidates = (
        _join_pair_nodes(materialize_narrow(pairs), sketches)
        .filter(
            _passes_sketch_filter(config, "a_registers", "b_registers", *size_columns)
        )
        .select("a", "b", F.expr(" + ".join(size_columns)).alias("sizes"))
    )
    intersection_size = F.size(F.array_intersect("a_shingles", "b_shingles")).cast(
        "bigint"
    )
    is_match = (100 + config.percent) * intersection_size >= config.percent * F.col(
        "sizes"
    )
    pairs_with_shingles = _join_pair_nodes(
        candidates, details.select("node", "shingles")
    )
    return pairs_with_shingles.filter(is_match).select("a", "b")


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in "ab":
        side_nodes = nodes.toDF(
            side, *(f"{side}_{column}" for column in nodes.columns[1:])
        )
        pairs = attach(pairs, side_nodes, [side], "inner")
    return pairs


def _passes_sketch_filter(
    config: SimilarityConfig, *register_and_size_columns: str
) -> Column:
    threshold = config.percent / 100
    max_miss_rate = config.most_missed

    def may_match(left: pa.Array, right: pa.Array, *sizes: pa.Array) -> pa.Array:
        registers = (
            TextBlock.of(side).data.view("<u2").reshape(-1, REGISTERS)
            for side in (left, right)
        )
        pairs = SketchPairs(*registers, *(side.to_numpy() for side in sizes))
        return pa.array(pairs.may_reach(threshold, max_miss_rate))

    return make_arrow_udf(may_match, "boolean")(*register_and_size_columns)
