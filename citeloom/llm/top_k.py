"""Exact top-k maximum inner product search.

Queries and data are hash-partitioned by id into blocks of bounded size, so duplicate vectors cause no skew.
Each pair of blocks is searched with two cover trees, and Spark merges the per-block results.

Data blocks are searched in waves of increasing size. Each query uses its k-th hit from earlier waves as a lower
bound, which enables pruning from the root node and lets tasks emit only better hits. Because block assignment is
random, a wave yields about ``k * (growth - 1)`` such hits per query, regardless of how many blocks it has.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import concat_ranges
from citeloom.llm.corpus import deduplicate_by_id
from citeloom.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from citeloom.operators.groups import top_n_per_group
from citeloom.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    tidy,
)

BLOCK_ROWS = 8192
WAVE_GROWTH = 8

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise an embedding by mapping each component to ``floor(scale * x)``.

    Return null if the vector is null, contains a null or non-finite component, or has a norm so large that its
    inner products could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    return F.when(
        squared_norm_bound < 2.0**63, F.transform(scaled, lambda x: F.floor(x))
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), dtype=np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    dim = max(1, pc.max(pc.list_value_length(tile["vector"])).as_py())
    queries = tile.filter(pc.field("asks"))
    data = tile.filter(~pc.field("asks")).sort_by("vec_id")
    cutoffs, cutoff_ids = (
        queries[name].fill_null(NO_SCORE).to_numpy() for name in ("floor", "floor_id")
    )
    # Fetch k + 1 hits, since one may be a self-match.
    search = DualTreeSearch(
        *(CoverTree(_to_matrix(side["vector"], dim)) for side in (queries, data)),
        k + 1,
        cutoffs
    )
    query_ids, cutoffs, cutoff_ids = np.repeat(
        [queries["vec_id"].to_numpy(), cutoffs, cutoff_ids], k + 1, axis=1
    )
    vec_ids = data["vec_id"].to_numpy()[search.rows.ravel()]
    scores = search.scores.ravel()
    beats_cutoff = (scores > cutoffs) | (scores == cutoffs) & (vec_ids < cutoff_ids)
    is_hit = beats_cutoff & (scores != NO_SCORE) & (vec_ids != query_ids)
    return pa.table(
        {
            "query_id": query_ids[is_hit],
            "vec_id": vec_ids[is_hit],
            "score": scores[is_hit],
        }
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, range]:
    """Return the valid, deduplicated vectors with their block id in ``block_col``, and the range of block ids."""
    valid = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    valid = deduplicate_by_id(valid, "vec_id", "vector").filter(
        F.forall("vector", lambda x: x.isNotNull())
    )
    materialized, metrics = materialize_with_metrics(valid, rows=F.count("*"))
    n_blocks = max(1, math.ceil(metrics["rows"] / block_rows))
    return materialized.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
    ), range(n_blocks)


def _iter_waves(blocks: range, growth: int) -> Iterator[range]:
    start, end = 0, growth
    while start < len(blocks):
        yield blocks[start:end]
        start, end = end, end * growth


def _search_wave(
    queries: DataFrame, query_blocks: range, data: DataFrame, data_blocks: range, k: int
) -> DataFrame:
    def replicate_to_blocks(df: DataFrame, block_col: str, blocks: range) -> DataFrame:
        return df.withColumn(
            block_col, F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))
        )

    def search(tile: pa.Table) -> pa.Table:
        if len(tile["asks"].unique()) == 2:
            return _search_tile(tile, k)
        return pa.schema(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())
        ).empty_table()

    wave_data = data.filter(
        F.col("data_block").between(data_blocks[0], data_blocks[-1])
    )
    query_rows = replicate_to_blocks(queries, "data_block", data_blocks).withColumn(
        "asks", F.lit(True)
    )
    data_rows = replicate_to_blocks(wave_data, "query_block", query_blocks).withColumn(
        "asks", F.lit(False)
    )
    tiles = query_rows.unionByName(data_rows, allowMissingColumns=True)
    return tiles.groupBy("query_block", "data_block").applyInArrow(search, _HITS_SCHEMA)


@tidy
def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    growth: int = WAVE_GROWTH,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest-scoring rows of ``data`` per query.

    Both DataFrames need a ``vec_id`` and an integer ``vector`` (see `quantise`); other columns are ignored. Rows
    with the query's own id are excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded.
    Rows with a null id, vector or component are dropped, and the rest are deduplicated by id, keeping the
    greatest vector. Empty input produces no rows.
    """
    if growth < 2:
        raise ValueError("growth must be at least 2")
    queries, query_blocks = _assign_blocks(queries, "query_block", block_rows)
    data, data_blocks = _assign_blocks(data, "data_block", block_rows)
    top_hits = data.sparkSession.range(0).selectExpr(
        "id AS query_id", "id AS vec_id", "id AS score", "0 AS rank"
    )
    for wave in _iter_waves(data_blocks, growth):
        kth_hits = (
            top_hits.filter(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "floor_id", "floor")
        )
        hits = _search_wave(
            queries.join(kth_hits, "vec_id", "left"), query_blocks, data, wave, k
        )
        merged = top_n_per_group(
            hits.union(top_hits.drop("rank")),
            ["query_id"],
            [F.desc("score"), "vec_id"],
            k,
            "rank",
        )
        previous_hits = top_hits
        top_hits = materialize(merged)
        discard(previous_hits)
    return top_hits.select("query_id", "rank", "vec_id", "score")
