from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from citeloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    skew_safe_join,
    broadcast_if_small,
    anti_join,
    semi_join,
    with_membership_flag,
)
from citeloom.operators.pairs import tiled_skew_join, self_join_within_blocks
from tests.support import sort_rows, rows_of


def test_membership_joins_with_null_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert rows_of(semi_join(df, lookup_df, "key")) == [(1,), (1,)]
    assert rows_of(anti_join(df, lookup_df, "key")) == [(2,), (None,)]
    flagged = with_membership_flag(df, lookup_df, ["key"], "known")
    assert rows_of(flagged) == [(1, True), (1, True), (2, False), (None, False)]


def test_semi_join_matches_int_and_bigint_keys(spark):
    int_keys = spark.range(3).selectExpr("int(id) AS key")
    assert rows_of(semi_join(int_keys, spark.range(2).toDF("key"), "key")) == [
        (0,),
        (1,),
    ]


def test_skew_safe_join_splits_hot_key_with_aggregated_lookup(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    joined = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined.collect()) == 90_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_broadcast_if_small_respects_row_limit(spark):
    df = spark.range(1)
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS + 1) is df
    assert broadcast_if_small(df, MAX_BROADCAST_ROWS) is not df


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_self_join_within_blocks_distributes_unique_pairs_across_partitions(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [("hot", i) for i in range(60)]
    rows += [("cold", 60), ("cold", 61), ("lone", 62), (None, 63), (None, 64)]
    pairs = self_join_within_blocks(
        spark.createDataFrame(rows, "block string, id int"),
        ["block"],
        "id",
        tile_rows=6,
    )
    actual = rows_of(
        pairs.selectExpr(
            "block", "a.id AS a", "b.id AS b", "spark_partition_id() AS task"
        )
    )
    expected = [
        (block, a, b)
        for (block, b), (other_block, a) in combinations(rows, 2)
        if block and block == other_block
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_tiled_skew_join_matches_inner_join_and_balances_partitions(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    left = spark.range(50).selectExpr(
        "if(id < 40, 0, nullif(id, 45)) AS key", "id % 45 AS a"
    )
    right = spark.range(20, 47).selectExpr(
        "if(id < 40, 0, nullif(id, 45)) AS key", "id AS b"
    )
    actual = rows_of(
        tiled_skew_join(left, right, "key", tile_rows=4).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert sort_rows(row[:3] for row in actual) == rows_of(left.join(right, "key"))
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 2
