"""Salted many-to-many joins for jobs that output every pair of rows sharing a key.

The rows of each key are split into salt buckets. Each pair of buckets, a *tile*, is a separate join key, which
spreads the work for hot keys evenly. The partition count is based on the number of output pairs, which cannot
be inferred from the input size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.joins import skew_safe_join
from citeloom.sources.scratch import materialize_with_metrics

TILE_ROWS = 500
PAIRS_PER_TASK = 2_000_000


def _estimate_num_partitions(df: DataFrame, n_pairs: float | None) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        int((n_pairs or 0) / PAIRS_PER_TASK),
    )


def self_join_within_blocks(
    df: DataFrame, block_cols: Sequence[str], key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of rows in a block once, as structs ``a`` (with the greater unique ``key``) and ``b``.

    If ``block_cols`` is empty, the whole table is treated as one block.
    """
    df = df.dropna(subset=[*block_cols, key]).withColumn("_all", F.col(key).isNotNull())
    fields = [name for name in df.columns if name not in (*block_cols, "_all")]
    size = F.col("count")
    block_sizes, metrics = materialize_with_metrics(
        df.groupBy(*block_cols, "_all").count().filter(size > 1),
        pairs=F.sum(size.cast("double") * size / 2),
    )

    n_buckets = F.ceil(size / tile_rows)
    with_sizes = skew_safe_join(df, block_sizes, [*block_cols, "_all"])
    salt = F.pmod(F.xxhash64(key), n_buckets)
    join_keys = [*block_cols, "_stripe_a", "_stripe_b"]
    # Only the tiles on and below the diagonal are built.
    left, right = (
        with_sizes.select(
            *block_cols,
            salt.alias(f"_stripe_{side}"),
            F.explode(F.sequence(first, last)).alias(f"_stripe_{other_side}"),
            F.struct(*fields).alias(side),
        ).repartition(_estimate_num_partitions(df, metrics["pairs"]), *join_keys)
        for side, other_side, first, last in (
            ("a", "b", F.lit(0), salt),
            ("b", "a", salt, n_buckets - 1),
        )
    )
    a, b = F.col("a"), F.col("b")
    a_is_greater = a[key] > b[key]
    pairs = left.join(right, join_keys).filter(
        a_is_greater | (F.col("_stripe_a") != F.col("_stripe_b"))
    )
    greater = F.when(a_is_greater, a).otherwise(b)
    smaller = F.when(a_is_greater, b).otherwise(a)
    return pairs.select(*block_cols, greater.alias("a"), smaller.alias("b"))


def tiled_skew_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Each side is scanned twice."""
    left_counts, right_counts = (
        df.groupBy(key).agg(F.count("*").alias(side))
        for df, side in ((left, "_left"), (right, "_right"))
    )
    key_counts, metrics = materialize_with_metrics(
        left_counts.join(right_counts, key),
        pairs=F.sum(F.col("_left").cast("double") * F.col("_right")),
    )
    join_keys = [key, "_left", "_right"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_cols = {
            side: F.pmod(F.xxhash64(*df.columns), F.ceil(F.col(side) / tile_rows)),
            other_side: F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(other_side) / tile_rows) - 1)
            ),
        }
        n_partitions = _estimate_num_partitions(df, metrics["pairs"])
        return (
            skew_safe_join(df, key_counts, [key])
            .withColumns(salt_cols)
            .repartition(n_partitions, *join_keys)
        )

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )
