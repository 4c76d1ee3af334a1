"""Tests for row numbers, run rollups, shares and grouped operations on groups that span many partitions."""

import random
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from citeloom.operators.groups import (
    apply_to_groups,
    apply_to_pieces,
    first_row_per_group,
    find_hot_keys,
    nest_children,
    with_group_share,
)
from citeloom.operators.ranking import (
    roll_up_runs,
    top_fraction,
    with_row_number,
    with_running_total,
)
from tests.support import sort_rows, rows_of

GROUP_KEYS = ("hot", "cold", None)
SCHEMA = "team string, id int, value int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    keys = rng.choices(GROUP_KEYS, weights=(8, 1, 1), k=600)
    # Repeat one value enough times that its run spans several whole partitions.
    return [
        (key, i, 1 if 100 < i < 450 else rng.choice([1, 1, 2, None]))
        for i, key in enumerate(keys)
    ]


def test_row_numbers_span_partitions(spark, rows, many_partitions):
    expected = []
    for key in GROUP_KEYS:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (-(row[2] or 0), row[1]),
        )
        expected += [
            (*row, row_number, len(group))
            for row_number, row in enumerate(group, start=1)
        ]
    order_by = [F.desc_nulls_last("value"), "id"]
    ranked = with_row_number(
        spark.createDataFrame(rows, SCHEMA), ["team"], order_by, "place", "size"
    )
    assert rows_of(ranked) == sort_rows(expected)


def test_top_fraction_by_either_ordering(spark):
    df = spark.range(14).withColumn("team", F.col("id") < 10)
    orderings = {"rising": ["id"], "falling": [F.desc("id")]}
    top_rows = top_fraction(df, ["team"], orderings, Fraction(1, 5), "size")
    assert rows_of(top_rows, "id", "rising", "falling") == [
        (0, 1, 10),
        (1, 2, 9),
        (8, 9, 2),
        (9, 10, 1),
    ]


def test_rolls_up_consecutive_runs_across_partitions(spark, rows, many_partitions):
    expected = []
    for key in GROUP_KEYS:
        runs = groupby((row for row in rows if row[0] == key), key=lambda row: row[2])
        for run_no, (_, run) in enumerate(runs, start=1):
            ids = [row[1] for row in run]
            expected.append((key, run_no, ids[0], len(ids)))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("n_rows", F.lit(1))
    assert rows_of(
        roll_up_runs(df, ["team"], ["id"], F.col("value"), ["id"], ["n_rows"])
    ) == sort_rows(expected)


def test_first_row_per_group_applies_group_limit_before_shuffle(spark, rows, capsys):
    first_rows = first_row_per_group(
        spark.createDataFrame(rows, SCHEMA), ["team"], [F.desc("id")]
    )
    first_rows.explain()
    assert "1, Partial" in capsys.readouterr().out
    assert rows_of(first_rows) == sort_rows({row[0]: row for row in rows}.values())


def test_group_shares_nesting_and_hot_keys(spark):
    df = spark.createDataFrame(
        [(None, 2, 3), (None, 1, 1), ("idle", 3, 0), ("idle", 3, 0)], SCHEMA
    )
    shares = with_group_share(df, ["team"], "value", "share")
    assert rows_of(shares, "id", "share") == [
        (1, 0.25),
        (2, 0.75),
        (3, None),
        (3, None),
    ]
    assert dict(nest_children(df, "team", ["id"], "ids").collect()) == {
        None: [(1,), (2,)],
        "idle": [(3,), (3,)],
    }
    assert rows_of(find_hot_keys(df, ["team"], more_than=1)) == [("idle",)]
    assert find_hot_keys(df, ["team"], more_than=2) is None


@pytest.mark.parametrize("apply", [apply_to_groups, apply_to_pieces])
def test_groups_are_split_only_by_apply_to_pieces(spark, configure, apply):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    big_id = 2**62 + 1
    df = spark.createDataFrame(
        [("hot", big_id)] * 400 + [(None, None), (None, big_id)],
        "team string, id bigint",
    )

    def add_row_counts(pdf, group_rows):
        return pdf.assign(group_rows=group_rows, piece_rows=len(pdf))

    result = apply(
        df,
        ["team"],
        add_row_counts,
        "team string, id bigint, group_rows bigint, piece_rows int",
    ).collect()
    assert sort_rows(row[:3] for row in result) == [("hot", big_id, 400)] * 400 + [
        (None, big_id, 2),
        (None, None, 2),
    ]
    assert all(row.piece_rows == row.group_rows for row in result) == (
        apply is apply_to_groups
    )


def test_running_totals_span_partitions(spark, many_partitions):
    totals = with_running_total(spark.range(100), ["id"], "id", "total")
    assert sorted(totals.collect()) == [(i, i * (i + 1) // 2) for i in range(100)]
