"""Data profiling statistics, each computed in a single pass over the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from citeloom.functions.values import or_zero


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame in the JVM from literal rows, such as the categories of a report."""
    structs = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs))


def fill_missing_counts(
    categories: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``counts`` onto ``categories``, filling missing counts with 0."""
    filled_counts = {name: or_zero(name) for name in counts.columns if name not in keys}
    return categories.join(counts, list(keys), "left").withColumns(filled_counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column.

    ``n_filled`` counts non-null values, ``n_distinct`` distinct values, ``n_repeated`` distinct values that
    occur more than once, and ``n_chars`` the total characters in a string column.
    """
    values = F.array(*(F.col(name).cast("string") for name in df.columns))
    is_not_null = F.col("value").isNotNull()
    frequency = F.col("count")
    counts = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(F.when(is_not_null, frequency)).alias("n_filled"),
            F.count("value").alias("n_distinct"),
            F.count_if(is_not_null & (frequency > 1)).alias("n_repeated"),
            F.sum(F.length("value") * frequency).alias("n_chars"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [
            (index, field.name, isinstance(field.dataType, StringType))
            for index, field in enumerate(df.schema)
        ],
        "place int, column_name string, is_text boolean",
    )
    profile = fill_missing_counts(column_metadata, counts, ["place"])
    return profile.withColumn(
        "n_chars", F.when(F.col("is_text"), F.col("n_chars"))
    ).drop("place", "is_text")


def find_duplicate_values(df: DataFrame) -> DataFrame:
    """Return each column's duplicated non-null values, with their row counts in ``n_rows``."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    return (
        string_df.unpivot([], df.columns, "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def compute_histogram(
    df: DataFrame, value_col: str, bounds: Sequence[int]
) -> DataFrame:
    """Count and sum integers in variable-width buckets, keeping empty buckets.

    ``bounds`` must be ascending. Bucket 1 holds values below the first bound, and the last bucket has no upper
    bound. Each bucket covers the half-open interval ``[lower, upper)``.
    """
    bucket = (
        F.size(F.filter(F.lit(list(bounds)), lambda bound: bound <= F.col(value_col)))
        + 1
    )
    counts = (
        df.dropna(subset=value_col)
        .groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("n_values"), F.sum(value_col).alias("total"))
    )
    intervals = [
        (index, *edges)
        for index, edges in enumerate(zip([None, *bounds], [*bounds, None]), start=1)
    ]
    all_buckets = create_literal_df(
        df.sparkSession, intervals, "bucket int, lower bigint, upper bigint"
    )
    return fill_missing_counts(all_buckets, counts, ["bucket"])
