"""Iterative algorithms on directed graphs with the edge columns ``source`` and ``target``.

Each iteration is materialized in the shared checkpoint directory, which keeps query plans short and limits
recomputation after an executor failure to the current iteration.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.values import or_zero
from citeloom.operators.groups import with_group_total
from citeloom.operators.joins import broadcast_if_small, union_all
from citeloom.sources.scratch import discard, materialize, materialize_with_metrics

# Nodes with an out-degree above this are excluded from the partitioning by source to avoid skew.
HIGH_DEGREE_THRESHOLD = 1_000_000

# Target minimum and maximum number of edges per partition when partitioning by source.
MIN_PARTITION_EDGES = 50_000
MAX_PARTITION_EDGES = 4_000_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, n_links)``, the shortest path length for each reachable pair of distinct nodes.

    The search depth doubles in each iteration. Only paths of exactly the current depth are extended, so each
    longer shortest path is built from a single split point instead of from every possible one.
    """
    paths = edges.select("source", "target", F.lit(1).alias("n_links"))
    distances, depth = None, 1
    while True:
        paths_by_pair = paths.filter("source != target").groupBy("source", "target")
        materialized, metrics = materialize_with_metrics(
            paths_by_pair.agg(F.min("n_links").alias("n_links")),
            longest=F.max("n_links"),
        )
        if distances is not None:
            discard(distances)
        distances = materialized
        if metrics["longest"] != depth:
            return distances
        frontier = distances.filter(F.col("n_links") == depth).select(
            "source", F.col("target").alias("via")
        )
        extended_paths = frontier.join(
            distances.withColumnRenamed("source", "via"), "via"
        )
        paths = distances.union(
            extended_paths.select("source", "target", F.col("n_links") + depth)
        )
        depth *= 2


def propagate_by_threshold(
    seeds: DataFrame, edges: DataFrame, threshold: int
) -> DataFrame:
    """Return ``(node, step)`` for each activated node, starting with the seeds at step 0.

    A node is activated once more than ``threshold`` active nodes point to it. ``seeds`` must contain distinct
    ``node`` values. Iteration stops when no node is activated, and each step counts only edges from the nodes
    activated in the previous step. The edges are scanned once per step, so pass a materialized table.
    """
    edges = edges.select("source", "target")
    seed_nodes, metrics = materialize_with_metrics(
        seeds.select("node"), nodes=F.count("*")
    )
    state = seed_nodes.select(
        "node", F.lit(0).cast("bigint").alias("votes"), F.lit(0).alias("step")
    )
    step = 0
    while metrics["nodes"]:
        frontier = state.filter(F.col("step") == step).select(
            F.col("node").alias("source")
        )
        step += 1
        votes = edges.join(
            broadcast_if_small(frontier, metrics["nodes"]), "source", "left_semi"
        ).distinct()
        votes_by_node = union_all(
            [state, votes.selectExpr("target AS node", "1 AS votes")]
        ).groupBy("node")
        activation_step = F.coalesce(
            F.min("step"), F.when(F.sum("votes") > threshold, step)
        )
        next_state, metrics = materialize_with_metrics(
            votes_by_node.agg(
                F.sum("votes").alias("votes"), activation_step.alias("step")
            ),
            nodes=F.count_if(F.col("step") == step),
        )
        discard(state)
        state = next_state
    return state.dropna(subset="step").select("node", "step")


def _partition_and_persist(links: DataFrame, n_links: int) -> DataFrame:
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    n_partitions = 1 + max(
        min(n_cores - 1, n_links // MIN_PARTITION_EDGES), n_links // MAX_PARTITION_EDGES
    )
    return (
        links.repartition(n_partitions, "node")
        .sortWithinPartitions("node")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    high_degree_threshold: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Compute PageRank as ``(node, score)`` for distinct nodes and distinct edges between them. Scores sum to 1.

    Each iteration gives all nodes a uniform base score, which includes the mass of dangling nodes, and propagates
    earlier base scores by one hop. It is therefore enough to propagate one unit of mass per node and, at the end,
    weight each hop's result by the base score that has propagated that far. The propagated data shrinks with
    each hop, and the edges are partitioned by source once and never shuffled again.
    """
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))
    edges = materialize(edges.selectExpr("source AS node", "target"))
    links, metrics = materialize_with_metrics(
        with_group_total(edges, ["node"], F.lit(1), "degree"),
        links=F.count("*"),
        widest=or_zero(F.max("degree")),
    )
    discard(edges)
    is_high_degree = F.col("degree") > high_degree_threshold
    cached = _partition_and_persist(links.filter(~is_high_degree), metrics["links"])
    link_subsets = (
        [cached, links.filter(is_high_degree)]
        if metrics["widest"] > high_degree_threshold
        else [cached]
    )

    # Base scores are ordered newest first, so base_scores[i] and hops[i] have both propagated i hops.
    hops = [nodes.select("node", F.lit(1.0).alias("value"))]
    totals = []
    base_scores = [1 / n_nodes]
    incoming_mass = (damping * F.sum(F.col("value") / F.col("degree"))).alias("value")
    try:
        for _ in range(iterations):
            if not totals or totals[-1]:
                contributions = union_all(
                    subset.join(hops[-1], "node") for subset in link_subsets
                )
                hop, metrics = materialize_with_metrics(
                    contributions.groupBy(F.col("target").alias("node")).agg(
                        incoming_mass
                    ),
                    total=or_zero(F.sum("value")),
                )
                hops.append(hop)
                totals.append(metrics["total"])
            base_scores.insert(
                0,
                (1 - sum(base * total for base, total in zip(base_scores, totals)))
                / n_nodes,
            )
    finally:
        cached.unpersist()
    discard(links)
    weighted = union_all(
        hop.withColumn("value", base * F.col("value"))
        for base, hop in zip(base_scores, hops)
    )
    return weighted.groupBy("node").agg(F.sum("value").alias("score"))
