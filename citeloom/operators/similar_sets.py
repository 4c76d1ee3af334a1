"""Near-duplicate set detection using MinHash LSH, verified by exact Jaccard similarity."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.values import set_jaccard
from citeloom.operators.pairs import self_join_within_blocks
from citeloom.sources.scratch import materialize

# Long bands reduce collisions between sets that share only frequent elements, such as "university of" in names.
HASHES_PER_BAND = 9

# Probability of missing a pair exactly at the similarity threshold; it drops quickly above the threshold.
FALSE_NEGATIVE_RATE = 0.001


def _lsh_band_keys(elements_col: str, n_bands: int) -> Column:
    """Compute one LSH key per band. Sets with similarity s share a given key with probability s ** HASHES_PER_BAND."""
    shape = (n_bands, HASHES_PER_BAND, 1)
    multipliers = np.random.default_rng(0).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(hashed_sets: pa.Array) -> pa.Array:
        hashes = hashed_sets.flatten().to_numpy().view(np.uint64)
        offsets = hashed_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        band_keys = [
            np.minimum.reduceat(band * hashes, starts, axis=1).sum(axis=0)
            for band in multipliers
        ]
        flat_keys = np.stack(band_keys, axis=1).view(np.int64).ravel()
        return pa.FixedSizeListArray.from_arrays(pa.array(flat_keys), n_bands).cast(
            pa.list_(pa.int64())
        )

    return compute_band_keys(
        F.transform(elements_col, lambda element: F.xxhash64(element))
    )


def find_similar_pairs(
    sets: DataFrame,
    block_cols: Sequence[str],
    key: str,
    elements_col: str,
    threshold: float,
) -> DataFrame:
    """Return ``(a, b, jaccard)`` for the keys of sets in the same block with similarity of at least ``threshold``.

    ``sets`` must be materialized, with a unique key and non-empty arrays of distinct elements. Deduplicate
    identical sets first: they collide in every band and would produce one candidate pair per band.
    """
    collision_probability = min(threshold**HASHES_PER_BAND, 1 - FALSE_NEGATIVE_RATE)
    n_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log(1 - collision_probability)
    )
    banded = materialize(
        sets.select(
            *block_cols,
            key,
            F.explode(_lsh_band_keys(elements_col, n_bands)).alias("_band"),
        )
    )
    pairs = self_join_within_blocks(banded, [*block_cols, "_band"], key).select(
        F.col("a")[key], F.col("b")[key]
    )
    pairs = pairs.toDF("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(
            sets.select(key, elements_col).toDF(side, f"_set_{side}"), side
        )
    scored = pairs.select("a", "b", set_jaccard("_set_a", "_set_b").alias("jaccard"))
    return scored.filter(F.col("jaccard") >= threshold)
