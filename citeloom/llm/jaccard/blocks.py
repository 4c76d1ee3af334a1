"""Pack signatures into one row per task and bucket for shuffling; one row per signature costs ten times as much."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.arrays import lengths_to_offsets, run_starts

BUCKET_ENTRIES = 1_000_000
_MIN_BUCKETS = 256


def choose_bucket_count(n_entries: int) -> int:
    """Return a bucket count large enough for each bucket to fit comfortably in a task's memory."""
    return max(_MIN_BUCKETS, n_entries // BUCKET_ENTRIES)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition unsigned 64-bit hashes into buckets, preserving hash order."""
    return (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32


def group_into_blocks(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Group by ``keys``, returning one row per key with the key in column ``name`` and ``columns`` as lists."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    list_columns = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return {name: pa.array(keys[order[starts]])} | list_columns


def flatten_list_column(blocks: pa.Table, column: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(blocks[column]).to_numpy()


def lookup_totals(
    query_keys: np.ndarray, keys: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return each query key's number of occurrences in ``keys``, or the sum of its ``weights`` if given."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    query_order = np.argsort(query_keys)
    cumsum = (
        np.arange(len(keys) + 1)
        if weights is None
        else lengths_to_offsets(weights[order])
    )
    lower, upper = (
        cumsum[np.searchsorted(sorted_keys, query_keys[query_order], side)]
        for side in ("left", "right")
    )
    totals = np.empty(len(query_keys), dtype=np.int64)
    totals[query_order] = upper - lower
    return totals
