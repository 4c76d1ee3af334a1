import numpy as np
import pytest
from pyspark.sql import functions as F

from citeloom.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from citeloom.llm.top_k import quantise, top_inner_products
from tests.llm.samples import with_conflicting_columns
from tests.support import evaluate


def generate_clustered_vectors(
    seed: int, n: int, width: int, spread: int
) -> np.ndarray:
    centres = np.random.default_rng(0).integers(-500, 500, (30, width))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(0, 30, n)] + rng.integers(
        -spread, spread + 1, (n, width)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(1, 2000, 3, 40), leaf_points=1)
    for node in np.arange(len(tree.sizes))[:, None]:
        distances = np.linalg.norm(
            tree.points[tree.members(node)] - tree.centres[node], axis=1
        )
        assert distances.max() == pytest.approx(tree.radii[node][0])
        children = tree.descend(node)
        assert sorted(tree.members(children)) == sorted(tree.members(node))
        assert (tree.centres[children[0]] == tree.centres[node]).all()
        sibling_distances = np.linalg.norm(
            tree.centres[children, None] - tree.centres[children], axis=2
        )
        assert (
            sibling_distances[np.triu_indices(len(children), 1)]
            > tree.radii[node] / BASE**2
        ).all()


@pytest.mark.parametrize(
    ("width", "spread", "scale", "scored_share"),
    [(8, 10, 1, 0.25), (8, 0, 1, 0.25), (40, 900, 1, 1), (4, 1, 2_000_001, 1)],
)
def test_search_is_exact_and_prunes_clustered_data(width, spread, scale, scored_share):
    queries = generate_clustered_vectors(1, 2000, width, spread) * scale
    data = generate_clustered_vectors(2, 3000, width, spread) * scale
    search = DualTreeSearch(CoverTree(queries), CoverTree(data), 7)
    scores = queries @ data.T
    expected_rows = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    assert (search.rows == expected_rows).all() and (
        search.scores == np.take_along_axis(scores, expected_rows, 1)
    ).all()
    assert search.n_scored <= scored_share * scores.size


def test_lower_bounds_improve_pruning_without_losing_qualifying_results():
    queries = generate_clustered_vectors(1, 2000, 8, 10)
    data = generate_clustered_vectors(2, 3000, 8, 10)
    other_data = generate_clustered_vectors(3, 3000, 8, 10)
    data[300:] //= 2
    lower_bounds = np.sort(queries @ other_data.T)[:, -20]
    trees = CoverTree(queries), CoverTree(data)
    baseline = DualTreeSearch(*trees, 20)
    bounded = DualTreeSearch(*trees, 20, lower_bounds)
    meets_bound = baseline.scores >= lower_bounds[:, None]
    assert (
        meets_bound.any()
        and (bounded.rows[meets_bound] == baseline.rows[meets_bound]).all()
    )
    assert bounded.n_scored < baseline.n_scored


@pytest.mark.parametrize(
    ("n_rows", "k", "growth"),
    [(0, 3, 8), (3, 20, 8), (300, 5, 8), (300, 5, 2), (300, 150, 2)],
)
def test_blockwise_top_k_matches_brute_force(spark, n_rows, k, growth):
    rng = np.random.default_rng(0)
    vectors = {
        vec_id: (
            [2, 2, 2] if vec_id % 3 == 0 else rng.integers(-2, 3, vec_id % 5).tolist()
        )
        for vec_id in range(n_rows)
    }
    rows = [
        *vectors.items(),
        *list(vectors.items())[:2],
        (None, [9, 9]),
        (-2, None),
        (-4, [9, None]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )
    expected = []
    for query_id in range(0, n_rows, 2):
        ranked = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
        )
        neighbours = [
            (vec_id, -negated_score)
            for negated_score, vec_id in ranked
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:k], 1)
        ]
    actual = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k, block_rows=70, growth=growth
    )
    assert sorted(actual.collect()) == expected


def test_quantise_returns_null_for_invalid_vectors(spark):
    inputs = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    actual = evaluate(
        spark, quantise(F.col("embedding"), 64), "embedding array<float>", inputs
    )
    assert actual == [[32, -1], [], None, None, None, None, None]
