"""Tests that optimised organisation matching is equivalent to pairing all rows that share a high-frequency name."""

import random

import pytest

from citeloom.plans.organisations.listing import org_list_load
from citeloom.plans.organisations.matching import find_directory_matches
from citeloom.plans.organisations.merging import merged_registry
from citeloom.plans.specification import build_specification_sql
from tests.support import assert_same_rows, run_sql, write_tables

STOCK_ROWS = 12

PAIRS_PER_ID_SQL = """
    SELECT column_name, value, count(*) AS n_pairs FROM (
        SELECT unnest(['directory_id', 'catalog_id']) AS column_name,
               unnest([t.directory_id, coalesce(t.catalog_id, p.catalog_id)::VARCHAR]) AS value
        FROM ({pairs}) JOIN organisations t ON t.aff_id = target_id JOIN organisations p ON p.aff_id = partner_id)
    WHERE value IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(5)

    def make_delimited_values(*frequent_values: str) -> str:
        rare_values = [f"own {rng.randrange(120)}" for _ in range(rng.randrange(3))]
        return "||".join(
            rare_values + [value for value in frequent_values if rng.random() < 0.5]
        )

    rows = [
        {
            "aff_id": f"row {i}",
            "catalog_id": rng.choice([None, rng.randint(1, 150)]),
            "directory_id": rng.choice([None, None, f"dir {rng.randrange(80)}"]),
            "registry_id": rng.choice([None, None, None, f"reg {i}"]),
            "normalized_names": make_delimited_values(
                "central laboratory", "general hospital"
            ),
            "urls": make_delimited_values("portal.example", "sites.example"),
            "page_urls": make_delimited_values("pages.example/list"),
            "country_code": rng.choice(["AA", "AA", "AA", "BB", None]),
        }
        for i in range(300)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), organisations=rows)


@pytest.mark.parametrize("stock_rows", [STOCK_ROWS, 1_000])
def test_candidate_pairs_and_counts_match_spec(spark, crowded_dir, stock_rows):
    matches = find_directory_matches(org_list_load(spark, crowded_dir), stock_rows)
    pairs_sql = build_specification_sql("org_match_candidates")
    assert_same_rows(matches.all_pairs().toArrow(), run_sql(pairs_sql, crowded_dir))
    counts_df = matches.pairs_per_id().filter("n_pairs > 0")
    assert_same_rows(
        counts_df.toArrow(),
        run_sql(PAIRS_PER_ID_SQL.format(pairs=pairs_sql), crowded_dir),
    )


def test_two_pass_merge_matches_spec(spark, crowded_dir):
    registry_df = merged_registry(org_list_load(spark, crowded_dir), STOCK_ROWS)
    assert_same_rows(
        registry_df.toArrow(),
        run_sql(build_specification_sql("org_registry_merge"), crowded_dir),
    )
