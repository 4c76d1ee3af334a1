"""Vectorised text operations on flat byte arrays, so tasks can process a whole batch without looping over words."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices that each cover about ``max_bytes`` of ``texts``. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` of ``text``, since intermediate arrays can be many times larger.

    Python workers are reused across tasks and would otherwise retain their peak memory. To avoid this, Arrow is
    switched to the system allocator, which numpy also uses, and unused memory is released at the end.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        for bounds in slice_bounds(batch["text"], max_bytes):
            yield batch[bounds]
    pa.system_memory_pool().release_unused()


def concat_utf8(texts: pa.Array, prefix: bytes = b"\n") -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, prepending ``prefix`` to each and treating nulls as empty.

    Return the bytes and an array holding the offset of each prefix, followed by the total length.
    """
    binary_type = pa.large_binary()
    encoded = texts.cast(binary_type).fill_null(b"")
    prefixed = pc.binary_join_element_wise(
        pa.scalar(prefix, binary_type), encoded, pa.scalar(b"", binary_type)
    )
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return prefixed.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous spans to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def word_spans(
    data: bytes, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words delimited by any of the ``separators``."""
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), dtype=bool
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1, dtype="<u8", buffer=data + bytes(8), strides=1
    )
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = (
            uint64_view[starts[span_ids] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks ^ mix64(block_offsets)),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
    return mix64(hashes)
