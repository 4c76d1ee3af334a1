"""Prefilter for zero-cost allocations: a set with H + 1 segments unique to it needs no probing or indexing.

This applies to most sets in a corpus, and identifying them requires only whole-segment signatures.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeloom.llm.arrays import mix64, concat_ranges, run_starts, iter_text_slices
from citeloom.llm.jaccard.blocks import (
    group_into_blocks,
    assign_buckets,
    choose_bucket_count,
    flatten_list_column,
)
from citeloom.llm.jaccard.segments import Segments, Similarity

# Maximum owners shuffled per signature and chunk. More frequent signatures are aggregated map-side.
FREQUENT_SIGNATURE_THRESHOLD = 64

_CHUNK_BYTES = 7 << 20
_INT64_LIST = pa.list_(pa.int64())
_VOTE_COLUMNS = ("owner", "partner", "votes")
_BLOCKS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "signatures": pa.list_(pa.int32()), "holders": _INT64_LIST}
    | dict.fromkeys(_VOTE_COLUMNS, _INT64_LIST)
)


def _vote(signatures: np.ndarray, owner_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Count one vote from each owner of a shared signature for its minimum owner ID. Signatures must be sorted."""
    starts = run_starts(signatures)
    lengths = np.diff(starts, append=len(signatures))
    min_ids = np.minimum.reduceat(owner_ids, starts)
    shared = min_ids != np.maximum.reduceat(owner_ids, starts)
    owners = owner_ids[concat_ranges(starts[shared], lengths[shared])]
    partners = np.repeat(min_ids[shared], lengths[shared])
    pairs = pa.table({"owner": owners, "partner": partners})
    pair_counts = pairs.group_by(["owner", "partner"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {
        name: column.to_numpy()
        for name, column in zip(_VOTE_COLUMNS, pair_counts.columns)
    }


def _signature_blocks(
    chunk: pa.RecordBatch, similarity: Similarity, n_buckets: int
) -> Iterator[dict[str, pa.Array]]:
    parts = []
    for batch in iter_text_slices([chunk]):
        signatures, sets = Segments(batch["text"], similarity).filled()
        parts.append((mix64(signatures), batch["owner"].to_numpy()[sets]))
    signatures, owner_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(signatures)
    signatures, owner_ids = signatures[order], owner_ids[order]

    starts = run_starts(signatures)
    lengths = np.diff(starts, append=len(signatures))
    starts, lengths = (
        starts[lengths > FREQUENT_SIGNATURE_THRESHOLD],
        lengths[lengths > FREQUENT_SIGNATURE_THRESHOLD],
    )
    frequent_rows = concat_ranges(starts, lengths)
    votes = _vote(signatures[frequent_rows], owner_ids[frequent_rows])
    yield group_into_blocks(
        "bucket", assign_buckets(mix64(votes["owner"]), n_buckets), **votes
    )

    # Keep one representative owner per frequent signature. Truncating signatures to 32 bits is safe because a
    # collision can only prevent a set from being pruned.
    owner_ids[starts] = np.minimum.reduceat(
        owner_ids[frequent_rows], run_starts(signatures[frequent_rows])
    )
    signatures, owner_ids = (
        np.delete(values, concat_ranges(starts + 1, lengths - 1))
        for values in (signatures, owner_ids)
    )
    yield group_into_blocks(
        "bucket",
        assign_buckets(signatures, n_buckets),
        signatures=signatures.astype(np.int32),
        holders=owner_ids,
    )


def _count_votes(blocks: pa.Table) -> pa.Table:
    signatures = flatten_list_column(blocks, "signatures")
    owner_ids = flatten_list_column(blocks, "holders")
    order = np.argsort(signatures)
    votes = _vote(signatures[order], owner_ids[order])
    return pa.table(
        {
            name: np.concatenate([votes[name], flatten_list_column(blocks, name)])
            for name in _VOTE_COLUMNS
        }
    )


def count_shared_segments(
    texts: DataFrame, n_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return ``(owner, n_shared, partner)`` for ``(owner, text)`` rows with ``n_shingles`` shingles in total.

    ``n_shared`` is an upper bound on the number of non-empty segments the owner shares with other owners.
    ``partner`` is the most frequent minimum owner ID across those segments. Owners that share none are omitted.
    """
    n_buckets = choose_bucket_count(n_shingles)

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batches, _CHUNK_BYTES):
            for columns in _signature_blocks(chunk, similarity, n_buckets):
                null_columns = {
                    field.name: pa.nulls(len(columns["bucket"]), field.type)
                    for field in _BLOCKS_SCHEMA
                }
                yield pa.record_batch(null_columns | columns, _BLOCKS_SCHEMA)

    blocks = texts.mapInArrow(bucket_signatures, from_arrow_schema(_BLOCKS_SCHEMA))
    votes = blocks.groupBy("bucket").applyInArrow(
        _count_votes, "owner bigint, partner bigint, votes bigint"
    )
    top_partner = F.max_by("partner", F.struct("votes", "partner"))
    return (
        votes.groupBy("owner", "partner")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("owner")
        .agg(F.sum("votes").alias("n_shared"), top_partner.alias("partner"))
    )
