"""Tests that the approximate jobs stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from citeloom import jobs
from tests import brute_force
from tests.support import rows_of, run_sql, write_tables


@pytest.fixture(params=["sample", "awkward"])
def runs(request):
    return request.getfixturevalue(request.param)


def test_author_counts(runs):
    sql = "SELECT subject_id, count(DISTINCT author_id) FROM paper_subjects NATURAL JOIN paper_authors GROUP BY 1"
    exact = dict(rows_of(run_sql(sql, runs.data_dir)))
    estimates = dict(rows_of(runs["approx_author_counts"].rows))
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[subject] - n) <= max(2, 0.05 * n) for subject, n in exact.items()
    )


def test_author_counts_merge_idempotently_across_batches(spark, tmp_path):
    def ingest_batch(name: str, paper_id: int, author_ids: range) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / name,
            paper_authors=[
                {"paper_id": paper_id, "author_id": author_id}
                for author_id in author_ids
            ],
            paper_subjects=[{"paper_id": paper_id, "subject_id": 7}] * 2,
        )
        return rows_of(
            jobs.approx_author_counts(
                spark, data_dir, str(tmp_path / "out"), delivery=name
            )
        )

    assert ingest_batch("first", 1, range(10)) == [(7, 10)]
    assert ingest_batch("second", 2, range(5, 20)) == [(7, 20)]
    assert ingest_batch("second", 2, range(5, 20)) == [(7, 20)]


def test_citation_quantiles(runs):
    sql = """
        SELECT pub_year, count(DISTINCT r.paper_id) FROM papers p LEFT JOIN paper_references r ON cited_id = p.paper_id
        WHERE pub_year IS NOT NULL GROUP BY pub_year, p.paper_id"""
    counts_by_year = defaultdict(list)
    for year, n_citing in rows_of(run_sql(sql, runs.data_dir)):
        counts_by_year[year].append(n_citing)
    result = rows_of(runs["approx_citation_quantiles"].rows)
    assert {year: n for year, n, *_ in result} == {
        year: len(counts) for year, counts in counts_by_year.items()
    }
    for year, _, *estimates in result:
        counts = np.array(counts_by_year[year])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in counts
            assert (
                (counts < estimate).mean() - 0.001
                <= quantile
                <= (counts <= estimate).mean() + 0.001
            )


def test_heavy_name_blocks(runs):
    names = rows_of(run_sql("SELECT original_author FROM paper_authors", runs.data_dir))
    block_sizes = Counter(
        filter(None, (brute_force.name_keys(name)[1] for (name,) in names))
    )
    heavy_hitters = {
        key: n for key, n in block_sizes.items() if n >= 0.003 * block_sizes.total()
    }
    assert (
        heavy_hitters
        and dict(rows_of(runs["approx_heavy_name_blocks"].rows)) == heavy_hitters
    )


def test_heavy_name_blocks_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    names = ["Wei Li" if i % 200 == 0 else f"Ann Other{i}" for i in range(120_000)]
    data_dir = write_tables(
        tmp_path, paper_authors=[{"original_author": name} for name in names]
    )
    ((key, estimate),) = rows_of(jobs.approx_heavy_name_blocks(spark, data_dir))
    assert key == "wli" and abs(estimate - 600) <= 0.001 * len(names)


def test_similar_papers(runs):
    vectors = {
        paper_id: np.array(vector) / np.linalg.norm(vector)
        for paper_id, vector in rows_of(
            run_sql("SELECT paper_id, paper_vector FROM papers", runs.data_dir)
        )
        if vector
        and len(vector) == 16
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    matrix = np.array(list(vectors.values()))
    neighbours_by_paper = defaultdict(dict)
    for paper_id, neighbour_id, rank, cosine in rows_of(
        runs["approx_similar_papers"].rows
    ):
        assert cosine == pytest.approx(
            vectors[paper_id] @ vectors[neighbour_id], abs=1e-9
        )
        neighbours_by_paper[paper_id][rank] = (cosine, neighbour_id)
    assert neighbours_by_paper.keys() == vectors.keys()
    hits = 0
    for paper_id, neighbours_by_rank in neighbours_by_paper.items():
        cosines, neighbours = zip(*(neighbours_by_rank[rank] for rank in range(1, 11)))
        assert (
            list(cosines) == sorted(cosines, reverse=True)
            and len(set(neighbours) - {paper_id}) == 10
        )
        hits += sum(
            np.array(cosines) >= np.sort(matrix @ vectors[paper_id])[-11] - 1e-9
        )
    assert hits >= 0.85 * 10 * len(vectors)


def test_organisation_name_matches(runs):
    sql = (
        "SELECT aff_id, country_code, name FROM organisations WHERE country_code <> ''"
    )
    rows = []
    for aff_id, country, name in rows_of(run_sql(sql, runs.data_dir)):
        key = brute_force.name_keys(name)[0] or ""
        rows.append(
            (aff_id, country, {key[start : start + 3] for start in range(len(key) - 2)})
        )
    true_pairs = {
        (min(a, b), max(a, b), len(x & y) / len(x | y))
        for (a, country_a, x), (b, country_b, y) in combinations(rows, 2)
        if country_a == country_b and x and len(x & y) / len(x | y) >= 0.8
    }
    actual = rows_of(runs["approx_org_name_matches"].rows)
    assert len(actual) == len(set(actual)) >= 0.98 * len(true_pairs) > 0
    assert set(actual) <= true_pairs
    assert all(similarity < 1 for *_, similarity in true_pairs - set(actual))
