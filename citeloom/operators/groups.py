"""Per-group operations: top-N rows, totals, nested arrays and user-defined functions."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.operators.joins import skew_safe_join
from citeloom.sources.scratch import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]

# Takes rows from one group and the row count of the whole group. Columns use Arrow-backed dtypes, which preserve
# nulls and avoid precision loss in 64-bit ids.
GroupFunction = Callable[[pd.DataFrame, int], pd.DataFrame]


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits below 1,000, Spark applies the group limit in each task before the shuffle, so even a very
    large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. End ``order`` with a unique key for a deterministic result."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical."""
    return first_row_per_group(rows, [key], [key])


def with_row_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id. The result is materialized so that the ids stay stable after executor loss."""
    return materialize(rows.withColumn(id_col, F.monotonically_increasing_id()))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], more_than: int
) -> DataFrame | None:
    """Return the non-null keys with over ``more_than`` rows, materialized, or None if there are none."""
    key_counts = rows.dropna(subset=list(keys)).groupBy(*keys).count()
    hot_keys, metrics = materialize_with_metrics(
        key_counts.filter(F.col("count") > more_than).select(*keys), keys=F.count("*")
    )
    return hot_keys if metrics["keys"] else None


def with_group_total(
    rows: DataFrame, keys: Sequence[str], value: Column | str, total_col: str
) -> DataFrame:
    """Add the group's sum of ``value`` to each row. Null keys are grouped like any other value.

    The input is scanned twice, so pass a materialized DataFrame or a simple aggregate.
    """
    totals = rows.groupBy(*keys).agg(F.sum(value).alias(total_col))
    return skew_safe_join(rows, totals, keys, nulls_match=True)


def with_group_share(
    rows: DataFrame, keys: Sequence[str], value_col: str, share_col: str
) -> DataFrame:
    """Add ``value_col`` as a fraction of its group total, or null if that total is 0."""
    with_totals = with_group_total(rows, keys, value_col, "_total")
    return with_totals.withColumn(share_col, F.try_divide(value_col, "_total")).drop(
        "_total"
    )


def nest_children(
    children: DataFrame, key: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect the child rows of each key into a sorted array of structs, keeping duplicates."""
    return children.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
    )


def _wrap_for_arrow(
    calculation: GroupFunction, schema: str
) -> Callable[[pa.Table, int], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(rows: pa.Table, group_size: int) -> pa.Table:
        result = calculation(rows.to_pandas(types_mapper=pd.ArrowDtype), group_size)
        return pa.Table.from_pandas(result, schema=arrow_schema, preserve_index=False)

    return wrapper


def apply_to_groups(
    rows: DataFrame, keys: Sequence[str], calculation: GroupFunction, schema: str
) -> DataFrame:
    """Apply ``calculation`` once to each whole group. Each group must fit in a task's memory."""
    arrow_func = _wrap_for_arrow(calculation, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: arrow_func(group, len(group)), schema
    )


def apply_to_pieces(
    rows: DataFrame, keys: Sequence[str], calculation: GroupFunction, schema: str
) -> DataFrame:
    """Apply ``calculation`` to each group's rows within each Arrow batch, so groups can be of any size.

    Use this for row-wise calculations, or for partial aggregates that `apply_to_groups` then merges.
    """
    arrow_func = _wrap_for_arrow(calculation, schema)
    columns = rows.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            indexed = batch.append_column("_row", pa.array(np.arange(len(batch))))
            groups = indexed.group_by(
                [*keys, "_group_rows"], use_threads=False
            ).aggregate([("_row", "list")])
            for row_indices, group_size in zip(
                groups["_row_list"], groups["_group_rows"].to_pylist()
            ):
                yield from arrow_func(
                    batch.select(columns).take(row_indices.values), group_size
                ).to_batches()

    return with_group_total(
        materialize(rows), keys, F.lit(1), "_group_rows"
    ).mapInArrow(process_batches, schema)
