"""Join and union helpers shared by the jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At this row count, a table with a few numeric columns takes tens of megabytes in memory.
MAX_BROADCAST_ROWS = 1_000_000


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join (inner, left, semi or anti) so that adaptive query execution can always split hot keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream
    step depends on the join's partitioning. That excludes the most common case, a lookup already aggregated
    by the join key. Adding the hash of the keys to the condition gives the join its own partitioning.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in zip(keys, lookup_keys)
    ]
    # Equal numbers hash equally only if their types match, so use a union to resolve the common key types.
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    left_hash, right_hash = (
        F.hash(
            *(
                F.col(name).cast(field.dataType)
                for name, field in zip(names, key_schema)
            )
        )
        for names in (keys, lookup_keys)
    )
    renamed_lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(renamed_lookup, [*conditions, left_hash == right_hash], how).drop(
        *lookup_keys
    )


def semi_join(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``lookup``. Duplicate lookup keys have no effect."""
    return skew_safe_join(df, lookup.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is null or missing from ``lookup``."""
    return skew_safe_join(df, lookup.select(*keys).distinct(), keys, "left_anti")


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key exists in ``lookup``."""
    flagged_keys = lookup.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return skew_safe_join(df, flagged_keys, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def broadcast_if_small(narrow_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most `MAX_BROADCAST_ROWS`; otherwise the join shuffles as usual."""
    return F.broadcast(narrow_df) if n_rows <= MAX_BROADCAST_ROWS else narrow_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters read its value instead of re-evaluating it."""
    return df.withColumn(output_col, F.explode(F.array(expr)))
