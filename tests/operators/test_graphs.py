import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from citeloom.operators.components import cluster_by_tokens, connected_components
from citeloom.operators.graph import propagate_by_threshold, page_rank, shortest_paths
from tests import brute_force
from tests.support import sort_rows, rows_of

EDGE_SCHEMA = "source bigint, target bigint"


def _random_edges(n_nodes: int, n_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(n_edges)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


@pytest.mark.parametrize("remainder_edges", [30, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, remainder_edges):
    chain = [(2**62 + i, 2**62 + i + 1) for i in range(300)]
    star = [(-1, -i) for i in range(2, 300)]
    edges = chain + star + [(a, b) for a, b in _random_edges(400, 200) if a != b] * 2
    components = {}
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    for node, component in rows_of(connected_components(edges_df, remainder_edges)):
        components.setdefault(component, set()).add(node)
    expected = brute_force.clusters({node for edge in edges for node in edge}, edges)
    assert {
        node: members for members in components.values() for node in members
    } == expected


def test_rows_are_clustered_by_shared_tokens(spark):
    rows = [
        ("d", [1]),
        ("b", [1, 2]),
        ("c", [2, 2]),
        ("a", []),
        ("e", None),
        ("f", [3]),
        ("g", [None]),
        ("h", [None]),
    ]
    df = spark.createDataFrame(rows, "name string, held array<int>")
    clusters = cluster_by_tokens(df, ["name"], F.col("held")).selectExpr(
        "name", "cluster.name AS n", "cluster_size"
    )
    assert rows_of(clusters) == [
        (name, "b", 3) if name in "bcd" else (name, name, 1) for name in "abcdefgh"
    ]


def test_shortest_paths_through_cycles_and_chains(spark):
    edges = (
        _random_edges(30, 40)
        + [(i, i + 1) for i in range(100, 119)]
        + [(119, 100), (5, 5)]
    )
    expected = []
    for start in {source for source, _ in edges}:
        visited, frontier, distance = {start}, {start}, 0
        while frontier:
            frontier, distance = {
                target for source, target in edges if source in frontier
            } - visited, distance + 1
            visited |= frontier
            expected += [(start, target, distance) for target in frontier]
    assert rows_of(
        shortest_paths(spark.createDataFrame(edges, EDGE_SCHEMA))
    ) == sort_rows(expected)


def test_propagation_accumulates_counts_across_iterations_and_ignores_duplicate_edges(
    spark,
):
    edges = [
        (1, 3),
        (2, 3),
        (1, 4),
        (3, 4),
        (3, 5),
        (4, 5),
        (1, 6),
        (1, 6),
        (7, 6),
        (5, 1),
    ]
    result = propagate_by_threshold(
        spark.range(1, 3).toDF("node"),
        spark.createDataFrame(edges, EDGE_SCHEMA),
        threshold=1,
    )
    assert rows_of(result) == [(1, 0), (2, 0), (3, 1), (4, 2), (5, 3)]


@pytest.mark.parametrize("wide_node_edges", [3, 1_000])
def test_page_rank_matches_power_iteration(spark, wide_node_edges):
    edges = sorted({(a, b) for a, b in _random_edges(25, 60) if a != b})
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(30, 1 / 30)
    for _ in range(7):
        expected = 0.15 / 30 + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    scores = page_rank(
        spark.range(30).toDF("node"),
        spark.createDataFrame(edges, EDGE_SCHEMA),
        7,
        0.85,
        wide_node_edges,
    )
    assert dict(rows_of(scores)) == pytest.approx(dict(enumerate(expected)), rel=1e-12)
