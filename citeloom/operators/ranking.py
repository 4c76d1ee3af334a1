"""Row numbers, running totals and run aggregation over ordered groups of any size.

A window partitioned by group sorts each group in a single task. These operators instead range-partition on
both the group and sort columns, so a large group spans many partitions. The group-wide window sees only one
summary row per partition and group, and computes the offset from partition-local to group-wide positions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.groups import SortOrder
from citeloom.operators.joins import skew_safe_join
from citeloom.sources.scratch import materialize, tidy


def _sort_into_partitions(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Sort and materialize rows with a partition id (``_slice``) and consecutive per-partition ids (``_row``)."""
    sorted_df = rows.orderBy(*group, *order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    rank_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, optionally, the group size."""
    partitioned = _sort_into_partitions(rows, group, order)
    group_window = Window.partitionBy(*group)
    preceding_count = F.sum("_count").over(group_window.orderBy("_slice")) - F.col(
        "_count"
    )
    offsets = (
        partitioned.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_count"), F.min("_row").alias("_first"))
        .select(
            *group,
            "_slice",
            (preceding_count - F.col("_first") + 1).alias("_offset"),
            F.sum("_count").over(group_window).alias("_size"),
        )
    )
    output_cols = {rank_col: F.col("_row") + F.col("_offset")} | (
        {size: F.col("_size")} if size else {}
    )
    with_offsets = skew_safe_join(
        partitioned, offsets, [*group, "_slice"], nulls_match=True
    )
    return with_offsets.withColumns(output_cols).drop(
        "_slice", "_row", "_offset", "_size"
    )


def with_running_total(
    rows: DataFrame, order: SortOrder, value_col: str, total_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` over the whole table, including the current row."""
    partitioned = _sort_into_partitions(rows, [], order)
    preceding_sum = F.sum("_sum").over(Window.orderBy("_slice")) - F.col("_sum")
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(value_col).alias("_sum"))
        .select("_slice", preceding_sum.alias("_offset"))
    )
    local_sum = F.sum(value_col).over(Window.partitionBy("_slice").orderBy("_row"))
    return (
        partitioned.join(offsets, "_slice")
        .withColumn(total_col, F.col("_offset") + local_sum)
        .drop("_slice", "_row", "_offset")
    )


@tidy
def top_fraction(
    rows: DataFrame,
    group: Sequence[str],
    orders: Mapping[str, SortOrder],
    fraction: Fraction,
    size: str,
) -> DataFrame:
    """Return the rows that rank in the top ``fraction`` of their group under at least one sort order.

    ``orders`` maps each output rank column to its sort order.
    """
    in_top_fraction = F.lit(False)
    for rank_col, order in orders.items():
        rows = with_row_number(rows, group, order, rank_col, size)
        in_top_fraction |= (
            F.col(rank_col) * fraction.denominator <= F.col(size) * fraction.numerator
        )
    return rows.filter(in_top_fraction)


@tidy
def roll_up_runs(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    key: Column,
    firsts: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Aggregate each run of consecutive rows with the same ``key`` into one row (gaps and islands).

    Each output row has its ``run_no`` within the group, the first value of each ``firsts`` column and the total
    of each ``sums`` column. ``order`` must be unique within a group. The input is sorted once, and only the
    per-partition runs are materialized.
    """
    local_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    is_run_start = (F.col("_row") == 1) | ~F.col("_key_before").eqNullSafe(
        F.col("_key")
    )
    partial_runs = materialize(
        rows.repartitionByRange(*group, *order)
        .withColumns({"_slice": F.spark_partition_id(), "_key": key})
        .withColumns(
            {
                "_row": F.row_number().over(local_window),
                "_key_before": F.lag("_key").over(local_window),
            }
        )
        .withColumn(
            "_piece",
            F.count_if(is_run_start).over(
                local_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*group, "_slice", "_piece", "_key")
        .agg(
            *(F.min_by(name, "_row").alias(name) for name in firsts),
            *(F.sum(name).alias(name) for name in sums),
        )
    )

    # A run crosses a partition boundary if a partition's first key equals the previous partition's last key.
    group_window = Window.partitionBy(*group).orderBy("_slice")
    continues_run = F.lag("_slice").over(group_window).isNotNull() & F.lag(
        "_last"
    ).over(group_window).eqNullSafe(F.col("_first"))
    offsets = (
        partial_runs.groupBy(*group, "_slice")
        .agg(
            F.max("_piece").alias("_pieces"),
            F.min_by("_key", "_piece").alias("_first"),
            F.max_by("_key", "_piece").alias("_last"),
        )
        .withColumn("_new_runs", F.col("_pieces") - continues_run.cast("int"))
        .select(
            *group,
            "_slice",
            (F.sum("_new_runs").over(group_window) - F.col("_pieces")).alias("_offset"),
        )
    )
    return (
        skew_safe_join(partial_runs, offsets, [*group, "_slice"], nulls_match=True)
        .groupBy(*group, (F.col("_offset") + F.col("_piece")).alias("run_no"))
        .agg(
            *(F.min_by(name, "_slice").alias(name) for name in firsts),
            *(F.sum(name).alias(name) for name in sums),
        )
    )
