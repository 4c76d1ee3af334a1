import random
from itertools import combinations

import pytest

from citeloom.plans.disambiguation.catalog_blocks import (
    cluster_authorships,
    build_linking_tokens,
)
from citeloom.plans.disambiguation.learning import build_candidate_pairs
from tests import brute_force
from tests.support import sort_rows, rows_of

AUTHORSHIP_SCHEMA = "paper_id bigint, author_id bigint, full_key string, short_key string, affiliation_ids array<bigint>"


def _brute_force_disambiguate(authorships: list[tuple]) -> list[tuple]:
    names_by_paper, blocks = {}, {}
    for paper_id, _, full_key, _, _ in authorships:
        names_by_paper.setdefault(paper_id, set()).add(full_key)
    for paper_id, author_id, full_key, short_key, affiliations in authorships:
        tokens = names_by_paper[paper_id] - {full_key, None} | set(affiliations)
        blocks.setdefault(short_key, []).append(((paper_id, author_id), tokens))
    blocks.pop(None, None)
    edges = [
        (a, b)
        for block in blocks.values()
        for (a, x), (b, y) in combinations(block, 2)
        if x & y
    ]
    clusters = brute_force.clusters([row[:2] for row in authorships], edges)
    return sort_rows(
        (*row, *min(members), len(members)) for row, members in clusters.items()
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_catalog_clusters_match_brute_force(request, tables):
    runs = request.getfixturevalue(tables)
    columns = [column.split()[0] for column in AUTHORSHIP_SCHEMA.split(", ")]
    expected = _brute_force_disambiguate(
        rows_of(runs["catalog_author_rows"].rows, *columns)
    )
    assert (
        rows_of(runs["catalog_name_disambiguation"].rows.drop_columns("short_key"))
        == expected
    )


@pytest.mark.parametrize("large_team", [1, 3])
def test_large_team_optimisation_preserves_clusters(spark, large_team):
    rng = random.Random(large_team)
    authorships = []
    # Use many small groups of papers with disjoint names, so that a missing edge is not masked by another path.
    for paper_id in range(600):
        group_id = paper_id // 4
        for author_id in range(rng.randint(1, 6)):
            short_key = f"{group_id}{rng.choice('abcde')}"
            keys = (
                (None, None)
                if rng.random() < 0.05
                else (short_key + rng.choice("xy"), short_key)
            )
            authorships.append(
                (paper_id, author_id, *keys, [1] if rng.random() < 0.1 else [])
            )
    clustered = cluster_authorships(
        spark.createDataFrame(authorships, AUTHORSHIP_SCHEMA),
        large_team,
        remainder_edges=20,
    )
    actual = clustered.selectExpr(
        "paper_id AS paper", "author_id AS author", "cluster.*", "cluster_size"
    )
    assert rows_of(actual) == _brute_force_disambiguate(authorships)


def test_large_collaboration_generates_about_three_tokens_per_authorship(spark):
    key_exprs = (
        f"'n' || (id % 1000 + id div 1000) AS {key}"
        for key in ("full_key", "short_key")
    )
    empty_affiliations = "array_repeat(id, 0) AS affiliation_ids"
    nodes = spark.range(50_000).selectExpr(
        "id AS node", "id div 1000 AS paper_id", *key_exprs, empty_affiliations
    )
    assert 140_000 < build_linking_tokens(nodes).count() <= 150_000


def test_candidate_pairs_include_all_signatures_with_shared_affiliation(spark):
    rows = [
        (i, "set_a", "jli", f"key{i}", None, [1] if i < 5 else [], [], [])
        for i in range(1, 6)
    ]
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("affiliations", "colleagues", "subject_ids")
    )
    schema = f"record_id long, source string, block string, full_key string, given_name string, {array_fields}"
    pairs = build_candidate_pairs(spark.createDataFrame(rows, schema)).select(
        "b.record_id", "a.record_id"
    )
    assert sorted(pairs.collect()) == list(combinations(range(1, 5), 2))
