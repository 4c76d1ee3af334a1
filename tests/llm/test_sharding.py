import random
from collections import Counter, defaultdict

from pyspark.sql import Row
from pyspark.sql import functions as F

from citeloom.llm.sharding import (
    assign_shards,
    build_content_links,
    approve_move_buckets,
)
from tests.llm.samples import EDGE_CASE_ROWS, by_id, create_documents_df, random_text


def get_shard_loads(assignments) -> Counter:
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in sorted(assignments):
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return loads


def test_opposing_moves_offset_each_other_within_load_limits():
    forward, reverse, low_gain_forward = (
        Row(shard=a, target=b, size=50, gain=gain)
        for a, b, gain in [(0, 1, 9), (1, 0, 1), (0, 1, 2)]
    )
    assert approve_move_buckets(
        [forward, reverse, low_gain_forward], {0: 100, 1: 100}, 95, 105
    ) == [forward, reverse]
    assert approve_move_buckets([forward], {0: 100, 1: 100}, 95, 105) == []
    assert approve_move_buckets(
        [forward, low_gain_forward], {0: 150, 1: 50}, 95, 105
    ) == [forward]


def test_label_propagation_reduces_edge_cut_and_keeps_shards_balanced(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(node % 40, 1200, 40), 1)
        for node in range(1200)
        for _ in range(4)
    ]
    invalid_edges = [(1, None, 1), (None, 1, 1), (2, 2, 5), (3, 9999, 50), (4, 5, None)]
    sizes = spark.createDataFrame(
        [(node, rng.randint(1, 20)) for node in range(1200)], "doc_id long, size long"
    )
    links = spark.createDataFrame(edges + invalid_edges, "a long, b long, weight long")
    edge_cuts = []
    for steps in 0, 4:
        assignments = assign_shards(sizes, links, 4, steps, tolerance=0.02).collect()
        loads, shard_by_doc = get_shard_loads(assignments), {
            row.doc_id: row.shard for row in assignments
        }
        assert len(assignments) == 1200 and all(
            abs(load * 4 / loads.total() - 1) <= 0.02 for load in loads.values()
        )
        edge_cuts.append(sum(shard_by_doc[a] != shard_by_doc[b] for a, b, _ in edges))
    assert edge_cuts[1] < 0.7 * edge_cuts[0]


def test_colocates_duplicates_unless_shard_capacity_is_exceeded(spark, many_partitions):
    rows = [
        (doc_id, random_text(0 if doc_id % 3 == 0 else doc_id % 200 + 1, 30))
        for doc_id in range(900)
    ]
    docs = create_documents_df(spark, rows).withColumn("size", F.length("text"))
    assignments = assign_shards(docs, build_content_links(docs), 8).collect()
    loads = get_shard_loads(assignments)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[rows[row.doc_id][1]].add(row.shard)
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.03 * min(
        loads.values()
    )
    assert (
        len(shards_by_text[random_text(0, 30)]) <= 4
        and sum(len(shards) > 1 for shards in shards_by_text.values()) <= 5
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    for rows in EDGE_CASE_ROWS, []:
        docs = create_documents_df(spark, rows).withColumn("size", F.length("text"))
        assignments = assign_shards(docs, build_content_links(docs), 3).collect()
        assert sorted(row.doc_id for row in assignments) == sorted(by_id(rows))
        assert set(get_shard_loads(assignments)) <= {0, 1, 2}
