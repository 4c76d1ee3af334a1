"""Hash-based lookup of word n-grams at every position in a batch of texts."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np

from citeloom.llm.arrays import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def _ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), dtype=np.uint64)
    for offset in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _filter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


class NgramIndex:
    """An index from n-grams of ``length`` hashed words to item ids. A shorter item is indexed as a single n-gram."""

    def __init__(self, items: Mapping[int, np.ndarray], length: int):
        ids_by_ngram_size = defaultdict(list)
        for item_id, word_hashes in items.items():
            if len(word_hashes):
                ids_by_ngram_size[min(len(word_hashes), length)].append(item_id)
        # Prefilter that avoids the binary search for most positions.
        self._filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._tables = {}
        for size, group_ids in ids_by_ngram_size.items():
            item_ngrams = [
                np.unique(_ngram_hashes(items[item_id], size)) for item_id in group_ids
            ]
            hashes = np.concatenate(item_ngrams)
            item_ids = np.repeat(group_ids, [len(ngrams) for ngrams in item_ngrams])
            order = np.argsort(hashes)
            self._tables[size] = hashes[order], item_ids[order]
            self._filter[_filter_indices(hashes)] = True

    def find(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a two-row array of match start positions and item ids. Matches never cross one of the ``offsets``."""
        matches = [np.empty((2, 0), dtype=np.int64)]
        for size, (indexed_hashes, item_ids) in self._tables.items():
            hashes = _ngram_hashes(word_hashes, size)
            starts = np.flatnonzero(self._filter[_filter_indices(hashes)])
            starts = starts[
                starts + size <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            lower_bounds = np.searchsorted(indexed_hashes, hashes[starts])
            counts = (
                np.searchsorted(indexed_hashes, hashes[starts], "right") - lower_bounds
            )
            matches.append(
                np.stack(
                    [
                        np.repeat(starts, counts),
                        item_ids[concat_ranges(lower_bounds, counts)],
                    ]
                )
            )
        return np.concatenate(matches, axis=1)
