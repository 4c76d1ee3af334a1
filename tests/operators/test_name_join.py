import random

import pytest

from citeloom.functions.names import NameKeyColumns
from citeloom.operators.groups import top_n_per_group
from citeloom.operators.name_join import (
    LOOSE,
    STRICT,
    NameJoin,
    NameMatchRule,
    best_match_order,
    with_similarity_metrics,
)
from tests import brute_force
from tests.support import sort_rows, rows_of

LEFT = NameKeyColumns("left_")
RIGHT = NameKeyColumns("right_")


def _generate_name_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate (block, id, full key, short key, person id) rows, skewed toward block 0 and with many near matches."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n_rows):
        name = "".join(rng.choices("abdmtж ", k=rng.randint(0, 11)))
        person_id = rng.choice([None, None, None, str(rng.randrange(40))])
        rows.append(
            (
                rng.choice([0, 0, 0, 0, 1, 2, None]),
                row_id,
                *brute_force.name_keys(name),
                person_id,
            )
        )
    return rows


def _create_names_df(spark, rows: list[tuple], side: str):
    schema = f"block int, {side}_id int, {side}_full_key string, {side}_short_key string, {side}_person string"
    return spark.createDataFrame(rows, schema)


def _is_match(rule: NameMatchRule, left_row: tuple, right_row: tuple) -> bool:
    (block_a, _, full_a, short_a, person_a), (block_b, _, full_b, short_b, person_b) = (
        left_row,
        right_row,
    )
    if block_a is None or block_a != block_b:
        return False
    if person_a and person_a == person_b:
        return True
    if not full_a or not full_b:
        return False
    is_similar = (
        round(brute_force.jaro_winkler(full_a, full_b), 9) > rule.min_similarity
    )
    fuzzy_match = (
        is_similar and brute_force.edit_distance(full_a, full_b) <= rule.max_edits
    )
    soundex_match = brute_force.soundex(full_a) == brute_force.soundex(full_b)
    return short_a == short_b or (
        fuzzy_match and soundex_match
        if rule.needs_both
        else fuzzy_match or soundex_match
    )


def _build_name_join(rule: NameMatchRule, hot_block_threshold: int) -> NameJoin:
    return NameJoin(
        "block",
        rule,
        LEFT,
        RIGHT,
        [("left_person", "right_person")],
        hot_block_threshold,
    )


@pytest.mark.parametrize("crowded_block", [100, 10_000])
@pytest.mark.parametrize("rule", [STRICT, LOOSE])
def test_name_join_matches_brute_force(spark, rule, crowded_block):
    left = _generate_name_rows(1, 300)
    right = _generate_name_rows(2, 300)
    dfs = _create_names_df(spark, left, "left"), _create_names_df(spark, right, "right")
    matches = {
        left_row[1]: [
            right_row[1] for right_row in right if _is_match(rule, left_row, right_row)
        ]
        for left_row in left
    }
    matched = [
        (left_id, right_id)
        for left_id, right_ids in matches.items()
        for right_id in right_ids
    ]
    unmatched = [
        (left_id, None) for left_id, right_ids in matches.items() if not right_ids
    ]
    join = _build_name_join(rule, crowded_block)
    assert rows_of(join.pairs(*dfs), "left_id", "right_id") == sort_rows(matched)
    assert rows_of(join.attach(*dfs), "left_id", "right_id") == sort_rows(
        matched + unmatched
    )


def test_attach_deduplicates_matches_on_selected_columns(spark):
    left = _generate_name_rows(3, 200)
    right = _generate_name_rows(4, 200)
    dfs = _create_names_df(spark, left, "left"), _create_names_df(spark, right, "right")
    expected = [
        (left_row[1], person_id)
        for left_row in left
        for person_id in {
            right_row[4]
            for right_row in right
            if _is_match(STRICT, left_row, right_row)
        }
        or {None}
    ]
    joined = _build_name_join(STRICT, 100).attach(*dfs, only=["right_person"])
    assert rows_of(joined, "left_id", "right_person") == sort_rows(expected)


def test_identical_names_in_hot_block_are_deduplicated_to_top_ranked_row(spark):
    rows = [(0, i, "weili", "wli", None) for i in range(50)]
    pairs = _build_name_join(LOOSE, 10).pairs(
        _create_names_df(spark, rows, "left"),
        _create_names_df(spark, rows, "right"),
        ["right_id"],
    )
    assert rows_of(pairs, "left_id", "right_id") == sort_rows((i, 0) for i in range(50))


def test_best_match_orders_by_edit_distance_then_soundex_then_similarity(spark):
    candidates = ["petor", "pater", "petes", "peterss", "peyterh"]
    pairs = spark.createDataFrame(
        [("peter", key) for key in sorted(candidates)], [LEFT.full, RIGHT.full]
    )
    ranked = top_n_per_group(
        with_similarity_metrics(pairs, LEFT, RIGHT),
        [LEFT.full],
        best_match_order(),
        4,
        "place",
    )
    assert rows_of(ranked, "place", RIGHT.full) == [
        (1, "petor"),
        (2, "pater"),
        (3, "petes"),
        (4, "peyterh"),
    ]
