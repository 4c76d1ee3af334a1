import random

import numpy as np
import pytest

from citeloom.operators import neighbours
from citeloom.operators.neighbours import find_nearest_neighbours
from citeloom.operators.similar_sets import find_similar_pairs
from tests.support import rows_of


def test_nearest_neighbour_recall_with_random_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(9_000, 16))
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), (-1, [0.0] * 16)]
    vectors_df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    result = find_nearest_neighbours(
        vectors_df, k=5, recall=0.9, tile_members=150, tile_seekers=1_000
    ).toPandas()
    assert result.groupby("id").neighbour.nunique().to_dict() == dict.fromkeys(
        range(9_000), 5
    )
    assert len(result) == 45_000 and not (result.id == result.neighbour).any()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert result.cosine.to_numpy() == pytest.approx(
        (unit_vectors[result.id] * unit_vectors[result.neighbour]).sum(axis=1), abs=1e-9
    )
    kth_cosine = np.array(
        [np.partition(unit_vectors @ query, -6)[-6] for query in unit_vectors]
    )
    hits = result.cosine >= kth_cosine[result.id] - 1e-9
    assert hits[result.id % 3 == 0].all() and hits[result.id % 3 != 0].mean() >= 0.85


@pytest.mark.parametrize(
    "tiles",
    [{}, {"tile_members": 150, "tile_seekers": 1_000}],
    ids=["whole", "divided"],
)
def test_regions_are_searched_one_query_batch_at_a_time(
    spark, configure, monkeypatch, tiles
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    search_calls = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    search_tile = neighbours._search_tile

    def search_tile_spy(queries, candidates, n):
        search_calls.add(1)
        oversized_batches.add(int(len(queries) > 97))
        return search_tile(queries, candidates, n)

    monkeypatch.setattr(neighbours, "_search_tile", search_tile_spy)
    vectors = np.random.default_rng(2).normal(size=(2_000, 16))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    result = (
        find_nearest_neighbours(vectors_df, k=10, recall=0.9, **tiles)
        .toPandas()
        .sort_values(["id", "position"])
    )
    assert search_calls.value > 0 and oversized_batches.value == 0

    # With this few vectors, each query probes every cell, so the search is exact.
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert result.neighbour.tolist() == np.argsort(-cosines)[:, 1:11].ravel().tolist()
    assert result.cosine.to_numpy() == pytest.approx(
        cosines[result.id, result.neighbour], abs=1e-9
    )


def test_tiles_without_candidates_add_no_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(12, 16))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    result = find_nearest_neighbours(
        vectors_df, k=20, recall=0.9, tile_members=1
    ).select("id", "neighbour")
    assert sorted(rows_of(result)) == [
        (a, b) for a in range(12) for b in range(12) if a != b
    ]


def test_nearest_neighbours_with_fewer_than_k_vectors(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, 2.0])], "id bigint, vector array<double>"
    )
    assert rows_of(find_nearest_neighbours(vectors_df, k=10, recall=0.9)) == [
        (1, 2, 1, 0.0),
        (2, 1, 1, 0.0),
    ]


def test_find_similar_pairs_applies_inclusive_jaccard_threshold(spark):
    rng = random.Random(1)
    rows = []
    for group_id in range(300):
        elements = [str(rng.random()) for _ in range(12)]
        rows += [
            ("here", 3 * group_id, elements[:9]),
            ("here", 3 * group_id + 1, elements[1:10]),
        ]
        rows += [
            ("here", 3 * group_id + 2, elements[3:]),
            ("there", -1 - group_id, elements[:9]),
        ]
    sets_df = spark.createDataFrame(
        rows, "place string, id int, elements array<string>"
    )
    actual = rows_of(find_similar_pairs(sets_df, ["place"], "id", "elements", 0.8))
    assert len(actual) == len(set(actual)) >= 297
    assert set(actual) <= {
        (3 * group_id + 1, 3 * group_id, 0.8) for group_id in range(300)
    }
