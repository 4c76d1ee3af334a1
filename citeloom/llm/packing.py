"""Packing of documents into training sequences with minimal padding and balanced compute cost."""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from citeloom.llm.corpus import in_small_batches, deduplicate_by_id, select_texts
from citeloom.llm.tokenizer import ENCODER_SLICE_BYTES, Tokenizer
from citeloom.operators.joins import broadcast_if_small
from citeloom.sources.scratch import materialize_with_metrics

CAPACITY = 4096
# A transformer layer of width d costs 24 d^2 n FLOPs for n tokens, plus 4 d n^2 for attention; here d is 1024.
ATTENTION_COST = 1 / (6 * 1024)
GROUP_CHUNKS = 50_000

_ID_BYTES = 4
_CHUNKS_SCHEMA = "doc_id bigint, chunk_start bigint, chunk_length bigint, doc_tokens bigint, ids binary"
_PLACEMENTS_SCHEMA = "doc_id bigint, chunk_start bigint, skipped bigint, length bigint, sequence_id bigint, offset bigint"


def _chunk_documents(
    texts: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens."""
    wordwise = tokenizer.is_wordwise()

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in iter_text_slices(batches, ENCODER_SLICE_BYTES):
            encode = encode or tokenizer.encoder(wordwise)
            ids, offsets = encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            starts = capacity * concat_ranges(0, n_chunks)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "chunk_start": starts,
                    "chunk_length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(
                        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    return texts.mapInArrow(tokenize_and_chunk, _CHUNKS_SCHEMA)


def assign_by_cost(
    lengths: Sequence[int], capacity: int, attention_cost: float
) -> Iterator[tuple[int, ...]]:
    """Bin-pack chunks into sequences, yielding ``(chunk index, tokens skipped, length, sequence, offset)``.

    ``lengths`` must be in descending order. The minimum number of sequences is used, and each chunk is assigned to
    the lowest-cost one with enough space. If none has enough, the chunk is split: its prefix fills the sequence
    with the most free space and the remainder is requeued as a shorter chunk.
    """
    n_sequences = -(-sum(lengths) // capacity)
    costs = [0.0] * n_sequences
    used = [0] * n_sequences
    candidate_heap = [(0.0, sequence) for sequence in range(n_sequences)]
    deferred_heap: list[tuple[int, int]] = []
    pending_chunks = [(-length, chunk) for chunk, length in enumerate(lengths)]
    while pending_chunks:
        neg_length, chunk = heapq.heappop(pending_chunks)
        length = -neg_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            sequence = heapq.heappop(deferred_heap)[1]
            heapq.heappush(candidate_heap, (costs[sequence], sequence))
        while candidate_heap and used[candidate_heap[0][1]] + length > capacity:
            sequence = heapq.heappop(candidate_heap)[1]
            heapq.heappush(deferred_heap, (used[sequence], sequence))
        sequence = heapq.heappop(candidate_heap or deferred_heap)[1]
        piece_length = min(length, capacity - used[sequence])
        yield chunk, lengths[chunk] - length, piece_length, sequence, used[sequence]
        used[sequence] += piece_length
        costs[sequence] += piece_length + attention_cost * piece_length * piece_length
        heapq.heappush(candidate_heap, (costs[sequence], sequence))
        if piece_length < length:
            heapq.heappush(pending_chunks, (piece_length - length, chunk))


def _places(
    chunks: DataFrame, n_groups: int, capacity: int, attention_cost: float
) -> DataFrame:
    """Hash chunks into groups and pack each independently. Groups have similar length distributions, so similar costs."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("chunk_length", "descending"),
                ("doc_id", "ascending"),
                ("chunk_start", "ascending"),
            ]
        )
        placements = assign_by_cost(
            group["chunk_length"].to_pylist(), capacity, attention_cost
        )
        chunk_indices, skipped, length, sequence, offset = np.array(
            list(placements), dtype=np.int64
        ).T
        return pa.table(
            {
                "doc_id": group["doc_id"].take(chunk_indices),
                "chunk_start": group["chunk_start"].take(chunk_indices),
                "skipped": skipped,
                "length": length,
                "sequence_id": sequence * n_groups + group["group"][0].as_py(),
                "offset": offset,
            }
        )

    group = F.pmod(F.xxhash64("doc_id", "chunk_start"), F.lit(n_groups)).alias("group")
    return (
        chunks.select("doc_id", "chunk_start", "chunk_length", group)
        .groupBy("group")
        .applyInArrow(pack_group, _PLACEMENTS_SCHEMA)
    )


@in_small_batches
def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = CAPACITY,
    attention_cost: float = ATTENTION_COST,
    group_chunks: int = GROUP_CHUNKS,
) -> DataFrame:
    """Pack documents, returning ``(doc_id, start, length, doc_tokens, sequence_id, offset, cost, ids)`` per piece.

    ``end_id`` is appended to each document's token ids, so a null or empty text is one token. A piece of n tokens
    has a ``cost`` of ``n + attention_cost * n^2``, and its ``ids`` are little-endian unsigned 32-bit integers.
    Packing is planned from lengths alone, in groups of about ``group_chunks`` chunks, and each group needs less than
    one sequence of padding. Sequence ids are unique but not necessarily consecutive.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the row with the greatest text. Ties
    in length are broken by document id. Empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    chunks, chunk_metrics = materialize_with_metrics(
        _chunk_documents(texts, tokenizer, end_id, capacity), rows=F.count("*")
    )
    n_groups = max(1, math.ceil(chunk_metrics["rows"] / group_chunks))
    plan, plan_metrics = materialize_with_metrics(
        _places(chunks, n_groups, capacity, attention_cost), rows=F.count("*")
    )
    length = F.col("length")
    ids = F.col("ids").substr(
        (F.col("skipped") * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
    )
    return chunks.join(
        broadcast_if_small(plan, plan_metrics["rows"]), ["doc_id", "chunk_start"]
    ).select(
        "doc_id",
        (F.col("chunk_start") + F.col("skipped")).alias("start"),
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        (length + attention_cost * length * length).alias("cost"),
        ids.alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return ``(sequence_id, ids, lengths, cost)``, with padded token ids and piece lengths for the attention mask."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("cost").alias("cost"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )
