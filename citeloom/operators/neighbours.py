"""Approximate nearest neighbour search by cosine similarity.

As in an inverted file (IVF) index, vectors are partitioned into cells around sampled centroids, and each vector
probes its nearest cells. The number of probes depends on the data, so it is estimated: a full scan finds the
exact neighbours of some sample queries, and enough cells are probed to reach the target recall on them.

Nearby cells form a *region*, the unit of work of a task. Each query vector is sent once to every region in which
it probes cells, producing one result list per region. As the data grows, a region's queries (``seekers``)
increasingly outnumber its candidates (``members``), so a task keeps only the candidates in memory and streams
the queries in batches.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.values import is_finite
from citeloom.functions.vectors import dot, unit
from citeloom.operators.groups import top_n_per_group
from citeloom.operators.joins import skew_safe_join, union_all, with_computed_column
from citeloom.sources.scratch import materialize, materialize_with_metrics

# The centroids are broadcast, so their count is capped: 8 MB at 16 dimensions.
MAX_CELLS = 65_536
MIN_CELL_SIZE = 200
TRIAL_VECTORS = 300

REGION_SIZE = 20_000
MIN_REGIONS = 8

# Approximate upper bounds on the queries and candidates compared in one task.
TILE_QUERIES = 200_000
TILE_CANDIDATES = 50_000

# Number of similarity scores a task holds in memory at once.
_CHUNK_SIZE = 500_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_list_array(values: pa.Array, width: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def top_n_by_dot_product(
    seekers: np.ndarray, members: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and dot products of the top ``n`` rows of ``members`` for each query in ``seekers``."""
    n = min(n, len(members))
    batch_size = max(1, _CHUNK_SIZE // len(members))
    indices, scores = [], []
    for start in range(0, len(seekers), batch_size):
        batch_scores = seekers[start : start + batch_size] @ members.T
        top_indices = np.argpartition(batch_scores, -n, axis=1)[:, -n:]
        order = np.argsort(
            -np.take_along_axis(batch_scores, top_indices, axis=1),
            axis=1,
            kind="stable",
        )
        indices.append(np.take_along_axis(top_indices, order, axis=1))
        scores.append(np.take_along_axis(batch_scores, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(scores)


def _sample_vectors(points: DataFrame, n_points: int, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` vectors deterministically by hashing their ids."""
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(n_points))
    sample = (
        points.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
    )
    return np.array([row.vector for row in sample.select("vector").collect()])


def _order_centroids_by_region(centroids: np.ndarray, n_regions: int) -> np.ndarray:
    """Order the centroids by recursively bisecting them along their first principal component."""
    if n_regions == 1:
        return centroids
    centred = centroids - centroids.mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    halves = np.array_split(
        centroids[np.argsort(centred @ principal_axis, kind="stable")], 2
    )
    return np.concatenate(
        [_order_centroids_by_region(half, n_regions // 2) for half in halves]
    )


def _estimate_n_probes(
    points: DataFrame, centroids: Broadcast, queries: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many of its nearest cells a query must probe to reach the target ``recall``."""

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.array_split(
            queries, 1 + len(queries) * len(centroids.value) // _CHUNK_SIZE
        )
        cell_ranks = np.vstack(
            [
                np.argsort(np.argsort(-chunk @ centroids.value.T)).astype(np.int32)
                for chunk in chunks
            ]
        )
        for batch in batches:
            candidates = to_matrix(batch["vector"])
            indices, cosines = top_n_by_dot_product(queries, candidates, k + 1)
            query_ids = np.repeat(np.arange(len(queries)), indices.shape[1])
            cells = top_n_by_dot_product(
                candidates[indices.ravel()], centroids.value, 1
            )[0].ravel()
            yield pa.record_batch(
                {
                    "trial": query_ids,
                    "cosine": cosines.ravel(),
                    "rank": cell_ranks[query_ids, cells],
                }
            )

    results = points.select("vector").mapInArrow(
        exact_search, "trial bigint, cosine double, rank int"
    )
    # Skip the top result, which is the query vector itself.
    neighbours = top_n_per_group(
        results, ["trial"], [F.desc("cosine"), "rank"], k + 1, "place"
    ).filter("place > 1")
    return math.ceil(neighbours.agg(F.percentile("rank", recall)).first()[0] or 0) + 1


def _runs(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``keys``, yielding each run's key values and a lazy iterator over its batches."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changed = np.any([np.diff(batch[key]) for key in keys], axis=0)
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield batch.slice(start, end - start)

    return groupby(
        filter(len, split_batches()),
        lambda chunk: [chunk[key][0].as_py() for key in keys],
    )


def _search_tile(seekers: pa.RecordBatch, members: pa.Table, n: int) -> pa.RecordBatch:
    """Return the top ``n`` candidates from each query's ``cells``. Unfilled slots have a cosine of -inf.

    ``members`` must be sorted by ``home``, the cell each candidate is assigned to.
    """
    cell_ids = members["home"].to_numpy()
    candidate_ids = members["id"].to_numpy()
    candidates = to_matrix(members["vector"])
    queries = to_matrix(seekers["vector"])
    probes = pa.table(
        {
            "cell": pc.list_flatten(seekers["cells"]),
            "row": pc.list_parent_indices(seekers["cells"]),
        }
    )
    probed_cells, query_indices = (
        column.to_numpy() for column in probes.sort_by("cell").columns
    )

    cosines = np.full((len(queries), n), -np.inf)
    neighbours = np.zeros((len(queries), n), np.int64)
    for cell in np.unique(cell_ids):
        cell_slice = slice(*np.searchsorted(cell_ids, [cell, cell + 1]))
        cell_queries = query_indices[
            slice(*np.searchsorted(probed_cells, [cell, cell + 1]))
        ]
        for rows in np.array_split(
            cell_queries,
            1 + len(cell_queries) * len(cell_ids[cell_slice]) // _CHUNK_SIZE,
        ):
            scores = queries[rows] @ candidates[cell_slice].T
            improves_top_n = scores.max(axis=1) > cosines[rows].min(axis=1)
            rows = rows[improves_top_n]
            scores = scores[improves_top_n]
            all_scores = np.hstack([cosines[rows], scores])
            all_ids = np.hstack(
                [
                    neighbours[rows],
                    np.broadcast_to(candidate_ids[cell_slice], scores.shape),
                ]
            )
            top_n = np.argpartition(all_scores, -n, axis=1)[:, -n:]
            cosines[rows], neighbours[rows] = (
                np.take_along_axis(values, top_n, axis=1)
                for values in (all_scores, all_ids)
            )
    results = pa.StructArray.from_arrays(
        [cosines.ravel(), neighbours.ravel()], ["cosine", "neighbour"]
    )
    return pa.record_batch({"id": seekers["id"], "found": _to_list_array(results, n)})


def _search_tiles(
    assigned: DataFrame,
    cells_per_region: float,
    n: int,
    tile_members: int,
    tile_seekers: int,
) -> DataFrame:
    """Return the top ``n`` candidates for each query and tile it probes. Results may include the query itself."""

    def get_region(cell: Column) -> Column:
        return F.floor(cell / cells_per_region)

    regions = F.posexplode(F.array_distinct(F.transform("cells", get_region))).alias(
        "place", "region"
    )
    probes = assigned.select("*", regions)
    region_splits = probes.groupBy("region").agg(
        F.ceil(F.count_if(F.col("place") == 0) / tile_members).alias("member_parts"),
        F.ceil(F.count("*") / tile_seekers).alias("seeker_parts"),
    )
    region_splits, metrics = materialize_with_metrics(
        region_splits.filter("member_parts > 0"),
        tiles=F.sum(F.col("member_parts") * F.col("seeker_parts")),
    )
    # Safe to broadcast: there are at most MAX_CELLS rows.
    probes = probes.join(F.broadcast(region_splits), "region")

    def assign_tiles(
        df: DataFrame, side: str, other_side: str, cells: Column
    ) -> DataFrame:
        tile_cols = {
            f"{side}_part": F.pmod(F.hash("id"), F.col(f"{side}_parts")),
            f"{other_side}_part": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)
            ),
        }
        # Tiles are few and large, so assign them round-robin; hash partitioning would cause skew.
        partition_id = F.expr(
            "int(region + member_part * seeker_parts + seeker_part) AS turn"
        )
        return df.withColumns(tile_cols).select(
            partition_id, "region", *tile_cols, "id", "vector", cells
        )

    # Each task reads its tiles sequentially, with a tile's candidates sorted before its queries.
    sort_keys = ["region", "member_part", "seeker_part", "seeks"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, candidates = None, None
        for (*tile, is_query), run in _runs(batches, sort_keys):
            if not is_query:
                current_tile, candidates = tile, pa.Table.from_batches(run).sort_by(
                    [("home", "ascending"), ("id", "ascending")]
                )
            elif tile == current_tile:
                yield from (_search_tile(queries, candidates, n) for queries in run)

    cells_in_region = F.filter(
        "cells", lambda cell: get_region(cell) == F.col("region")
    ).alias("cells")
    candidates = assign_tiles(
        probes.filter("place = 0"), "member", "seeker", F.col("cells")[0].alias("home")
    )
    return (
        union_all(
            [candidates, assign_tiles(probes, "seeker", "member", cells_in_region)]
        )
        .repartitionById(metrics["tiles"], "turn")
        .withColumn("seeks", F.isnull("home"))
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            search_partition,
            "id bigint, found array<struct<cosine:double,neighbour:bigint>>",
        )
    )


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    recall: float,
    tile_members: int = TILE_CANDIDATES,
    tile_seekers: int = TILE_QUERIES,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``(id, vector)`` row with a non-zero vector.

    Returns ``(id, neighbour, position, cosine)``, excluding self-matches. Cosine similarities are exact, and
    ``recall`` is the approximate fraction of results that are true nearest neighbours.
    """
    normalized = with_computed_column(
        points.select("id", "vector"), "vector", unit("vector")
    ).dropna()
    normalized, input_stats = materialize_with_metrics(normalized, points=F.count("*"))
    if not input_stats["points"]:
        return normalized.selectExpr(
            "id", "id AS neighbour", "1 AS position", "1D AS cosine"
        )

    # Index at most k + 1 vectors per direction, since no search can return more. The remaining duplicates
    # skip the search because those k + 1 are their nearest neighbours.
    normalized = normalized.withColumn(
        "direction", F.col("vector").cast("array<float>")
    )
    indexed, index_stats = materialize_with_metrics(
        top_n_per_group(normalized, ["direction"], ["id"], k + 1, "copy"),
        points=F.count("*"),
        directions=F.count_if(F.col("copy") == 1),
    )

    n_cells = max(
        1,
        min(
            MAX_CELLS,
            index_stats["directions"] // MIN_CELL_SIZE,
            4 * math.isqrt(index_stats["directions"]),
        ),
    )
    sample = _sample_vectors(
        indexed.filter("copy = 1"), index_stats["directions"], n_cells + TRIAL_VECTORS
    )
    n_regions = 2 ** int(
        math.log2(min(n_cells, max(MIN_REGIONS, index_stats["points"] / REGION_SIZE)))
    )
    centroids = points.sparkSession.sparkContext.broadcast(
        _order_centroids_by_region(sample[:n_cells], n_regions)
    )
    # Each cell contains at least its centroid, so probing k + 1 cells always yields enough candidates.
    n_probes = max(
        k + 1,
        _estimate_n_probes(indexed, centroids, sample[-TRIAL_VECTORS:], k, recall),
    )

    @F.arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        cells = top_n_by_dot_product(to_matrix(vectors), centroids.value, n_probes)[0]
        return _to_list_array(pa.array(cells.ravel(), pa.int32()), cells.shape[1])

    assigned = materialize(
        indexed.select("id", "vector", find_nearest_cells("vector").alias("cells"))
    )
    results = _search_tiles(
        assigned, n_cells / n_regions, k + 1, tile_members, tile_seekers
    )
    if index_stats["points"] < input_stats["points"]:
        representatives = indexed.selectExpr(
            "direction", "id AS neighbour", "vector AS twin"
        )
        duplicates = skew_safe_join(
            normalized.join(indexed, "id", "left_anti"), representatives, ["direction"]
        )
        duplicate_match = F.struct(dot("vector", "twin").alias("cosine"), "neighbour")
        results = results.unionByName(
            duplicates.select("id", F.array(duplicate_match).alias("found"))
        )

    top_results = F.slice(
        F.sort_array(F.flatten(F.collect_list("found")), asc=False), 1, k + 1
    )
    neighbours = F.filter(
        "leading",
        lambda result: is_finite(result["cosine"])
        & (result["neighbour"] != F.col("id")),
    )
    return (
        results.groupBy("id")
        .agg(top_results.alias("leading"))
        .select("id", F.posexplode(F.slice(neighbours, 1, k)).alias("place", "other"))
        .select(
            "id",
            "other.neighbour",
            (F.col("place") + 1).alias("position"),
            "other.cosine",
        )
    )
