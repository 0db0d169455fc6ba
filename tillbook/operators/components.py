"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import attach
from tillbook.session import materialize_narrow


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each node linked to another in ``edges`` (``a``, ``b``).

    A component is identified by an arbitrary one of its nodes. Each iteration maps every node to
    the reachable node with the lowest hash, which contracts the graph by a constant factor whatever
    its shape. Even a long chain therefore takes a logarithmic number of ever cheaper iterations.
    """
    edges = materialize_narrow(_normalize_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize_narrow(_min_reachable_nodes(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize_narrow(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize_narrow(_relabel_nodes(mapping, "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any single batch of edges.

    Edges stay distributed across tasks, so high-degree nodes do not cause skew.
    """

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoint_codes, nodes = pd.factorize(np.concatenate([batch.a, batch.b]))
            hashes = np.empty(len(nodes), np.int64)
            hashes[endpoint_codes] = np.concatenate([batch.hash_a, batch.hash_b])
            hash_order = hashes.argsort()
            nodes = nodes[hash_order]
            hashes = hashes[hash_order]
            a, b = hash_order.argsort()[endpoint_codes].reshape(2, len(batch))

            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame(
                {"node": nodes, "hash": hashes[root], "component": nodes[root]}
            )

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.withColumns(
            {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInPandas(
            find_local_components,
            f"node {node_type}, hash bigint, component {node_type}",
        )
        .groupBy("node")
        .agg(F.min_by("component", "hash").alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
    joined = attach(df, targets, [column])
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
