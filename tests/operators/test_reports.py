"""Tests for column profiles, histograms, evaluation metrics and data quality checks."""

import random

import pytest

from citeloom.operators.checks import DataCheckError, require_unique
from citeloom.operators.metrics import area_under_roc, b_cubed
from citeloom.operators.profiles import (
    compute_histogram,
    profile_columns,
    find_duplicate_values,
)
from tests import brute_force
from tests.support import rows_of


def test_column_profiles_and_duplicate_values(spark):
    df = spark.createDataFrame(
        [(1, "é"), (1, "é"), (2, ""), (None, None)], "number int, text string"
    )
    assert rows_of(profile_columns(df)) == [
        ("number", 4, 3, 2, 1, None),
        ("text", 4, 3, 2, 1, 2),
    ]
    assert rows_of(profile_columns(df.limit(0))) == [
        ("number", 0, 0, 0, 0, None),
        ("text", 0, 0, 0, 0, 0),
    ]
    assert rows_of(find_duplicate_values(df)) == [("number", "1", 2), ("text", "é", 2)]


def test_histogram_keeps_empty_buckets_and_includes_lower_bounds(spark):
    df = spark.createDataFrame([(0,), (1,), (4,), (10,), (99,), (None,)], "value int")
    assert rows_of(compute_histogram(df, "value", [1, 5, 10])) == [
        (1, None, 1, 1, 0),
        (2, 1, 5, 2, 5),
        (3, 5, 10, 0, 0),
        (4, 10, None, 2, 109),
    ]


def test_roc_auc_and_b_cubed_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (0, rng.randrange(10) / 10, rng.choice([0.0, 1.0, None])) for _ in range(200)
    ]
    df = spark.createDataFrame(rows, "trial int, guess double, label double")
    labelled = [row[1:] for row in rows if row[2] is not None]
    auc = area_under_roc(df, "guess", "label").first().area_under_roc
    assert auc == pytest.approx(brute_force.area_under_roc(labelled))
    assert b_cubed(df, ["trial"], "guess", "label").first().f1 == pytest.approx(
        brute_force.b_cubed_f1(labelled)
    )


def test_require_unique_raises_on_duplicate_or_missing_keys(spark):
    require_unique(spark.range(3), "id", expected_rows=3)
    with pytest.raises(DataCheckError, match="only 3 different"):
        require_unique(spark.range(3).union(spark.range(1)), "id")
    with pytest.raises(DataCheckError, match="expected 4"):
        require_unique(spark.range(3), "id", expected_rows=4)
