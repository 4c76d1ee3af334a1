"""Connected components for clustering transitively linked rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.groups import with_row_ids
from citeloom.operators.joins import skew_safe_join
from citeloom.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    tidy,
)

# Contraction stops once at most this many edges (a few megabytes) remain.
MAX_LOCAL_EDGES = 200_000


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    materialized, metrics = materialize_with_metrics(
        canonical_edges.distinct(), edges=F.count("*")
    )
    return materialized, metrics["edges"]


def _relabel(rows: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = skew_safe_join(rows, lookup, [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).drop("_label")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hash_a = F.xxhash64("a", F.lit(seed))
    hash_b = F.xxhash64("b", F.lit(seed))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", "priority").alias("component")
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1).ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def connected_components(
    edges: DataFrame, remainder_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for the nodes of the undirected edges ``(a, b)``. All ids are 64-bit integers.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each iteration shrinks the graph by a constant factor in expectation, regardless of its diameter, and
    needs only an aggregation and lookup joins, so high-degree nodes are not a bottleneck. Each component is
    labelled with the id of one of its nodes.
    """
    edges, n_edges = _distinct_edges(edges)
    contractions = []
    while n_edges > remainder_edges:
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contracted, n_edges = _distinct_edges(
            _relabel(_relabel(edges, "a", representatives), "b", representatives)
        )
        discard(edges)
        edges = contracted
        contractions.append(representatives)
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "node bigint, component bigint"
        )
    )
    discard(edges)
    for representatives in reversed(contractions):
        expanded = materialize(_relabel(representatives, "component", labels))
        discard(labels)
        discard(representatives)
        labels = expanded
    return labels


@tidy
def components_by_tokens(
    tokens: DataFrame, remainder_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for ``(node, token)`` rows, connecting nodes that share a token.

    Nodes that share a token are linked only to the smallest of them, so n nodes produce n - 1 edges, not n^2 / 2.
    """
    hubs = tokens.groupBy("token").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    shared_tokens = hubs.filter("hub < last").select("token", "hub")
    node_hubs = materialize(
        skew_safe_join(tokens, shared_tokens, ["token"]).select("node", "hub")
    )
    initial_labels = materialize(
        node_hubs.groupBy("node").agg(F.min("hub").alias("component"))
    )
    hub_edges = skew_safe_join(node_hubs, initial_labels, ["node"]).selectExpr(
        "hub AS a", "component AS b"
    )
    return _relabel(
        initial_labels, "component", connected_components(hub_edges, remainder_edges)
    )


def with_cluster(nodes: DataFrame, labels: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``cluster`` (the smallest ``key`` in the node's cluster, as a struct) and ``cluster_size``.

    ``nodes`` must have one row per ``node``. Unlabelled nodes form singleton clusters.
    """
    members = materialize(
        _relabel(nodes.withColumn("component", F.col("node")), "component", labels)
    )
    clusters = members.groupBy("component").agg(
        F.min(F.struct(*key)).alias("cluster"), F.count("*").alias("cluster_size")
    )
    return skew_safe_join(members, clusters, ["component"]).drop("node", "component")


@tidy
def cluster_by_tokens(rows: DataFrame, key: Sequence[str], tokens: Column) -> DataFrame:
    """Transitively cluster rows whose ``tokens`` arrays overlap. ``key`` must be unique."""
    nodes = with_row_ids(rows.select(*key, tokens.alias("tokens")), "node")
    labels = components_by_tokens(
        nodes.select("node", F.explode("tokens").alias("token"))
    )
    return with_cluster(nodes.drop("tokens"), labels, key)
