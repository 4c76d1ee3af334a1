"""Size-balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom,
"Balanced label propagation for partitioning massive graphs", 2013).

In each step, a document proposes a move to the shard with which it has the highest total link weight. Neighbours
never move in the same step, so every step reduces the edge cut weight. Moves are approved subject to balance
constraints that keep each shard's size near the mean.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from citeloom.llm.corpus import deduplicate_by_id, select_texts
from citeloom.operators.joins import skew_safe_join, broadcast_if_small, anti_join
from citeloom.operators.ranking import with_row_number, with_running_total
from citeloom.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    tidy,
)

STEPS = 4
TOLERANCE = 0.01
MIN_LINE_BYTES = 50

# Moves are approved in about this many buckets per step, with at least one bucket per pair of shards.
_N_MOVE_BUCKETS = 1 << 14


def build_content_links(
    docs: DataFrame, min_line_bytes: int = MIN_LINE_BYTES
) -> DataFrame:
    """Build ``(a, b, weight)`` links from each document to the first occurrence of its text and of each long line.

    The weight is the number of shared bytes, so a full-text match outweighs all its lines combined. Null texts are
    treated as empty. A text or line shared by n documents produces n - 1 links.
    """
    long_lines = F.filter(
        F.split("text", "\n"), lambda line: F.octet_length(line) >= min_line_bytes
    )
    parts = F.array_append(F.array_distinct(long_lines), F.concat("text", F.lit("\n")))
    occurrences = materialize(
        select_texts(docs)
        .select(F.col("doc_id").alias("a"), F.explode(parts).alias("part"))
        .select(
            "a",
            F.xxhash64("part").alias("hash"),
            F.octet_length("part").alias("weight"),
        )
    )
    shared_hashes = (
        occurrences.groupBy("hash")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b < last")
    )
    return (
        skew_safe_join(occurrences, shared_hashes, ["hash"])
        .filter("a != b")
        .select("a", "b", "weight")
    )


def _symmetrise_links(links: DataFrame) -> DataFrame:
    both_directions = F.array(
        *(
            F.struct(F.col(x).alias("doc_id"), F.col(y).alias("neighbour"))
            for x, y in ("ab", "ba")
        )
    )
    directed = links.filter("a != b AND weight > 0").select(
        F.inline(both_directions), "weight"
    )
    return directed.groupBy("doc_id", "neighbour").agg(F.sum("weight").alias("weight"))


def _assign_initial_shards(
    nodes: DataFrame, total_size: int, edges: DataFrame, n_shards: int
) -> DataFrame:
    """Sort documents by the hash of the smaller id on their heaviest edge, then split them into equal-sized shards."""
    heaviest_edges = edges.groupBy("doc_id").agg(
        F.max_by("neighbour", F.struct("weight", "neighbour")).alias("closest")
    )
    seeded = nodes.join(heaviest_edges, "doc_id", "left").withColumn(
        "seed", F.xxhash64(F.least("doc_id", "closest"))
    )
    relative_midpoint = (F.col("size_so_far") - F.col("size") / 2) / max(total_size, 1)
    shard = F.least(F.floor(relative_midpoint * n_shards), F.lit(n_shards - 1)).cast(
        "int"
    )
    running_totals = with_running_total(
        seeded, ["seed", "doc_id"], "size", "size_so_far"
    )
    return running_totals.select("doc_id", "size", shard.alias("shard"))


def _propose_moves(assignments: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Return ``(doc_id, size, shard, target, gain)`` for moves with positive gain. No two documents are neighbours."""
    targets = assignments.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    weights = (
        skew_safe_join(edges, targets, ["neighbour"])
        .groupBy("doc_id", "target")
        .agg(F.sum("weight").alias("pull"))
    )
    internal_weight = F.sum(
        F.when(F.col("target") == F.col("shard"), F.col("pull")).otherwise(0)
    )
    candidates = materialize(
        weights.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.max_by("target", F.struct("pull", "target")).alias("target"),
            (F.max("pull") - internal_weight).alias("gain"),
        )
        .filter("gain > 0")
    )
    lower_priority = edges.filter(
        F.xxhash64("doc_id", F.lit(step)) < F.xxhash64("neighbour", F.lit(step))
    )
    blocked = skew_safe_join(
        lower_priority,
        candidates.select(F.col("doc_id").alias("neighbour")),
        ["neighbour"],
        "left_semi",
    )
    proposals = materialize(anti_join(candidates, blocked, "doc_id"))
    discard(candidates)
    return proposals


def approve_move_buckets(
    buckets: Sequence[Row], loads: Mapping[int, int], min_load: float, max_load: float
) -> list[Row]:
    """Return the ``(shard, target, size, gain)`` move buckets that can be applied together within the load bounds.

    All buckets start out approved, so that opposing moves offset each other. A shard that would end up out of bounds
    then rejects its buckets with the lowest gain per unit size. A shard already out of bounds may not get worse.
    """
    buckets = sorted(
        buckets, key=lambda bucket: (-bucket.gain / max(bucket.size, 1), tuple(bucket))
    )
    projected_loads = defaultdict(int, loads)
    outgoing = defaultdict(list)
    incoming = defaultdict(list)
    for bucket in buckets:
        projected_loads[bucket.shard] -= bucket.size
        projected_loads[bucket.target] += bucket.size
        outgoing[bucket.shard].append(bucket)
        incoming[bucket.target].append(bucket)
    rejected = set()
    pending_shards = sorted(projected_loads)
    while pending_shards:
        shard = pending_shards.pop()
        is_overloaded = projected_loads[shard] > max(max_load, loads.get(shard, 0))
        if is_overloaded or projected_loads[shard] < min(min_load, loads.get(shard, 0)):
            bucket = (incoming if is_overloaded else outgoing)[shard].pop()
            if bucket not in rejected:
                rejected.add(bucket)
                projected_loads[bucket.shard] += bucket.size
                projected_loads[bucket.target] -= bucket.size
            pending_shards += [bucket.shard, bucket.target]
    return [bucket for bucket in buckets if bucket not in rejected]


def _select_moves(
    assignments: DataFrame, proposals: DataFrame, n_shards: int, tolerance: float
) -> DataFrame | None:
    """Return approved moves as ``(doc_id, target)``, or None if there are none. Only shard and bucket totals are collected."""
    bucket_key = ["shard", "target", "lot"]
    bucketed = proposals.withColumn(
        "lot", F.pmod(F.hash("doc_id"), F.lit(max(1, _N_MOVE_BUCKETS // n_shards**2)))
    )
    buckets = (
        bucketed.groupBy(*bucket_key)
        .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
        .collect()
    )
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    mean_load = sum(loads.values()) / n_shards
    approved = approve_move_buckets(
        buckets, loads, mean_load * (1 - tolerance), mean_load * (1 + tolerance)
    )
    if not approved:
        return None
    approved_df = assignments.sparkSession.createDataFrame(
        [bucket[:3] for bucket in approved], "shard int, target int, lot int"
    )
    return bucketed.join(
        broadcast_if_small(approved_df, len(approved)), bucket_key
    ).select("doc_id", "target")


@tidy
def assign_shards(
    sizes: DataFrame,
    links: DataFrame,
    n_shards: int,
    steps: int = STEPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``(doc_id, size, shard, slot)`` given ``(doc_id, size)`` rows and undirected ``(a, b, weight)`` links.

    Each shard's total size is within ``tolerance`` of the mean, or within one document of it. A linked group that is
    too large for one shard is split. ``slot`` is a document's zero-based position in its shard, ordered by id.

    Rows with a null id are dropped, duplicate ids keep the largest size, and a null size counts as 0. Weights of
    duplicate links are summed, and links with a null or unknown id count towards no shard. On a tie in link weight,
    a document stays in its current shard. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = sizes.select(
        F.col("doc_id").cast("long"),
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
    )
    nodes, metrics = materialize_with_metrics(
        deduplicate_by_id(doc_sizes, content="size"), size=F.sum("size")
    )
    edges = materialize(_symmetrise_links(links))
    assignments = materialize(
        _assign_initial_shards(nodes, metrics["size"] or 0, edges, n_shards)
    )
    discard(nodes)
    for step in range(steps):
        proposals = _propose_moves(assignments, edges, step)
        moves = _select_moves(assignments, proposals, n_shards, tolerance)
        if moves is None:
            break
        updated = assignments.join(moves, "doc_id", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        previous = assignments
        assignments = materialize(updated.drop("target"))
        discard(previous)
        discard(proposals)
    discard(edges)
    return with_row_number(assignments, ["shard"], ["doc_id"], "slot").withColumn(
        "slot", F.col("slot") - 1
    )
