"""Shingle sets and their segments (Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins", 2015).

Two similar sets differ in at most H shingles, where H depends on their sizes. Shingles are hash-partitioned into
segments, and each segment is allocated 0, 1 or 2 units, H + 1 in total. By the pigeonhole principle, some segment
differs in fewer shingles than its allocation, so its two subsets are either equal or one deletion apart.

The number of segments depends on the size *band*. Each set has a home band determined by its size, and is also
segmented for the band below if that band could contain smaller matching sets.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from citeloom.llm.arrays import (
    hash_spans,
    concat_utf8,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    word_spans,
)

_MIN_BAND = 5
_MIN_SEGMENTS = 16
_SHINGLE_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
# Distinguishes a subset produced by a deletion from an identical whole segment.
_DELETION_SALT = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two texts' ``shingle_words``-word shingles is at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lower-cased. A text with fewer words forms a single shingle.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be between 1/2 and 1, and a shingle needs a word"
            )

    def shingles(self, text: str) -> set[bytes]:
        """Return the text's unhashed shingles, used to verify candidates."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def links(self, n_shared, size, other_size):
        """Return whether sets of these sizes with ``n_shared`` shingles in common meet the threshold."""
        return (
            n_shared * self.threshold.denominator
            >= (size + other_size - n_shared) * self.threshold.numerator
        )

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for matching sets of these sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (sizes + other_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, concatenated, and the hash count per text."""
        data, offsets = concat_utf8(texts)
        starts, ends = word_spans(data)
        n_words = np.diff(np.searchsorted(starts, offsets))
        padding = self.shingle_words - 1
        row_offsets = lengths_to_offsets(n_words + padding)
        word_hashes = np.zeros(row_offsets[-1] + padding, dtype=np.uint64)
        word_hashes[concat_ranges(row_offsets[:-1], n_words)] = hash_spans(
            data.lower(), starts, ends
        )
        rolling = np.zeros(row_offsets[-1], dtype=np.uint64)
        for shift in range(self.shingle_words):
            rolling *= _SHINGLE_HASH_MULTIPLIER
            rolling += word_hashes[shift : shift + row_offsets[-1]]
        counts = np.maximum(n_words - padding, n_words > 0)
        hashes = mix64(rolling[concat_ranges(row_offsets[:-1], counts)])
        text_ids = np.repeat(np.arange(len(texts)), counts)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        distinct = run_starts(hashes, text_ids)
        return hashes[distinct], np.bincount(text_ids[distinct], minlength=len(texts))


class Segments:
    """Segments for a batch of texts. A *stay* is a (set, band) pair, and a *slot* is one segment of such a pair."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        numerator, denominator = similarity.threshold.as_integer_ratio()
        self.hashes, self.sizes = similarity.hashed_sets(texts)
        home_band = _size_band(self.sizes)
        min_band = _size_band(-(-self.sizes * numerator // denominator))
        home_sets = np.flatnonzero(self.sizes)
        lower_band_sets = np.flatnonzero(min_band < home_band)
        self._stay_set = np.concatenate([home_sets, lower_band_sets])
        band = np.concatenate([home_band[home_sets], min_band[lower_band_sets]])
        size = self.sizes[self._stay_set]
        band_max = 1 << band
        self._n_residents = len(home_sets)
        # Each pair is compared in the smaller set's home band, with the larger set as the probe.
        self._to_smaller = similarity.max_difference(size, np.minimum(size, band_max))
        self._to_any = similarity.max_difference(
            size, np.where(size > band_max, band_max, size * denominator // numerator)
        )

        n_slots = np.maximum(
            3 * band_max * (denominator - numerator) // (2 * numerator), _MIN_SEGMENTS
        )
        self._first_slot = lengths_to_offsets(n_slots)
        self._slot_stay = np.repeat(np.arange(len(band)), n_slots)
        self._shingles = self.hashes[
            concat_ranges(lengths_to_offsets(self.sizes)[self._stay_set], size)
        ]
        segment_ids = (self._shingles >> np.uint64(32)).view(np.int64) * np.repeat(
            n_slots, size
        ) >> 32
        self._shingle_slot = segment_ids + np.repeat(self._first_slot[:-1], size)
        runs = run_starts(self._shingle_slot)
        self._filled = self._shingle_slot[runs]
        # Signatures are additive, so deleting a shingle only requires subtracting its hash.
        self._signatures = mix64(concat_ranges(band << 40, n_slots))
        self._signatures[self._filled] += np.add.reduceat(self._shingles, runs)

    def filled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature and set index of each non-empty segment."""
        return self._signatures[self._filled], self.sets_of(self._filled)

    def slack(self) -> np.ndarray:
        """Return a lower bound on the number of non-empty segments each set shares with any matching set."""
        band_slack = (
            np.bincount(self._slot_stay[self._filled], minlength=len(self._stay_set))
            - self._to_any
        )
        slack = self.sizes + 1
        np.minimum.at(slack, self._stay_set, band_slack)
        return slack

    def sets_of(self, slots: np.ndarray) -> np.ndarray:
        return self._stay_set[self._slot_stay[slots]]

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """Return inverted index keys and their set indices, covering segments and their one-deletion neighbourhoods."""
        slots = np.arange(self._first_slot[self._n_residents])
        in_home_band = self._shingle_slot < len(slots)
        keys = np.concatenate(
            [self._signatures[slots], self._deletions()[in_home_band] ^ _DELETION_SALT]
        )
        return keys.view(np.int64), self.sets_of(
            np.concatenate([slots, self._shingle_slot[in_home_band]])
        )

    def lookups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate probe keys, their slots, and a mask of keys needed only if the slot is allocated 2 units."""
        slots = np.arange(len(self._signatures))
        keys = np.concatenate(
            [self._signatures, self._signatures ^ _DELETION_SALT, self._deletions()]
        )
        is_second_unit = np.arange(len(keys)) >= len(slots)
        return (
            keys.view(np.int64),
            np.concatenate([slots, slots, self._shingle_slot]),
            is_second_unit,
        )

    def allocate(
        self, slots: np.ndarray, is_second_unit: np.ndarray, costs: np.ndarray
    ) -> np.ndarray:
        """Return a mask over `lookups` selecting the H + 1 cheapest units per (set, band), by posting list length."""
        n_slots = len(self._signatures)
        unit = slots + n_slots * is_second_unit
        unit_costs = np.bincount(unit, costs, minlength=2 * n_slots)
        # A slot's second unit can only be allocated after its first.
        unit_costs[n_slots:] = np.maximum(unit_costs[n_slots:], unit_costs[:n_slots])
        cost_order = np.lexsort((unit_costs, np.tile(self._slot_stay, 2)))
        allocated = np.zeros(2 * n_slots, dtype=bool)
        allocated[
            cost_order[concat_ranges(2 * self._first_slot[:-1], self._to_smaller + 1)]
        ] = True
        return allocated[unit]

    def _deletions(self) -> np.ndarray:
        return self._signatures[self._shingle_slot] - self._shingles


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, at least ``_MIN_BAND``. Band b covers sizes in (2 ** (b - 1), 2 ** b]."""
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND).astype(np.int64)
