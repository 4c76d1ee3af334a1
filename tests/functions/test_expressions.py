"""Tests for text, value, vector and claim expressions. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from citeloom.functions import claims, text, values, vectors
from tests.support import evaluate

NAN, INFINITY = float("nan"), float("inf")


def _check(spark, expression, schema: str, cases: list[tuple]) -> None:
    inputs, expected = zip(*cases)
    assert evaluate(spark, expression, schema, inputs) == list(expected)


def test_inverted_index_round_trip(spark):
    rng = random.Random(1)
    texts = [
        rng.choices(["a", "B", "null", "it's", '"é"', "\\", "\n", "{", "山"], k=n)
        for n in (0, 1, 7, 20_000)
    ]
    indexes = [
        json.dumps(
            {
                "InvertedIndex": {
                    word: [i for i, w in enumerate(words) if w == word]
                    for word in set(words)
                }
            }
        )
        for words in texts
    ]
    _check(
        spark,
        text.text_from_index_json("x"),
        "x string",
        list(zip(indexes, map(" ".join, texts))),
    )


def test_inverted_index_handles_gaps_duplicate_positions_and_malformed_json(spark):
    cases = [
        (
            '{"IndexLength":1,"InvertedIndex":{"b":[10,2,2],"a":[2,null],"c":null}}',
            "a b b b",
        ),
        ('{"InvertedIndex":{"a":[0]}', None),
        ('{"InvertedIndex":{"a":[0]}}x', None),
        ('[{"InvertedIndex":{"a":[0]}}]', None),
        ('{"IndexLength":0}', None),
        ("", None),
        (None, None),
    ]
    _check(spark, text.text_from_index_json("x"), "x string", cases)


def test_text_cleaning(spark):
    _check(
        spark,
        text.strip_prefixes("x", "a.b/", "c:"),
        "x string",
        [("a.b/1a.b/c:2", "12"), (None, None)],
    )
    _check(
        spark,
        text.normalise_url("x"),
        "x string",
        [("https://www.A.example/b/", "www.A.exampleb")],
    )
    _check(
        spark,
        text.clean_label("x"),
        "x string",
        [('" École  "X" "', "école  x"), (None, None)],
    )
    _check(
        spark,
        text.split_to_set("x", "||"),
        "x string",
        [("b||||a|||c||b", ["a", "b", "|c"]), (None, [])],
    )


def test_count_phrases(spark):
    phrases = [
        text.Phrase("(a"),
        text.Phrase("review", ignore_case=True, at_start=True),
    ]
    _check(
        spark,
        text.count_phrases("x", phrases),
        "x string",
        [("REVIEW (a)", 2), ("a review (A)", 0)],
    )


def test_parse_catalog_id(spark):
    invalid_ids = [
        "",
        "12.0",
        "12;13",
        "-1",
        "+1",
        "1e3",
        "1" * 19,
        "12\n",
        "\t12",
        "١٢",
        None,
    ]
    cases = [
        (" 012 ", 12),
        ("9" * 18, 10**18 - 1),
        *((raw_id, None) for raw_id in invalid_ids),
    ]
    _check(spark, values.parse_catalog_id("x"), "x string", cases)


def test_sorted_set_and_jaccard(spark):
    _check(
        spark,
        values.sorted_set("x"),
        "x array<string>",
        [(["b", None, "B", "b"], ["B", "b"]), (None, [])],
    )
    cases = [(([1, 1, 2], [2, 3]), 1 / 3), (([1], None), 0.0), (([], None), None)]
    _check(spark, values.jaccard("a", "b"), "a array<int>, b array<int>", cases)


def test_handles_non_finite_numbers_and_invalid_vectors(spark):
    _check(
        spark,
        values.finite_or_zero("x"),
        "x double",
        [(-2.0, -2.0), (NAN, 0.0), (-INFINITY, 0.0), (None, 0.0)],
    )
    invalid_vectors = [None, [], [1.0], [1.0, None], [1.0, NAN], [1.0, INFINITY]]
    _check(
        spark,
        vectors.is_valid_vector("x", 2),
        "x array<double>",
        [([0.0, 0.0], True), *((v, False) for v in invalid_vectors)],
    )


def test_vector_arithmetic(spark):
    pairs = [([3.0, 4.0], [6.0, 8.0]), ([3.0, 4.0], [0.0, 0.0]), (None, [1.0, 0.0])]
    results = F.struct(
        vectors.cosine("a", "b", if_null=0.0, if_zero=-1.0),
        vectors.euclidean_distance("a", "b"),
        vectors.add("a", "b"),
        vectors.blend("a", "b", 0.5, 0.25),
        vectors.unit("b"),
    )
    assert evaluate(spark, results, "a array<double>, b array<double>", pairs) == [
        (pytest.approx(1.0), 5.0, [9.0, 12.0], [3.0, 4.0], [0.6, 0.8]),
        (-1.0, 5.0, [3.0, 4.0], [1.5, 2.0], None),
        (0.0, None, None, [1.0, 0.0], [1.0, 0.0]),
    ]
    cases = [([(1, 2.0), (3, 4.0)], [0.0, 2.0, 0.0, 4.0]), ([], [0.0] * 4)]
    _check(
        spark,
        vectors.to_dense("x", 4),
        "x array<struct<index:int,value:double>>",
        cases,
    )


def test_claim_lookups(spark):
    schema = """x array<struct<
        property:string, position:int, rank:string, main_snak:struct<value_type:string,value:string>>>"""
    raw_claims = [
        ("P31", 1, None, (None, None)),
        ("P31", 2, None, ("entity", '{"id":"Q5"}')),
        ("P1", 1, None, ("string", '{"id":"plain text"}')),
        ("P1", 2, None, ("monolingual", '{"text":"Title"}')),
        ("P2", 1, None, ("time", '{"time":"2020"}')),
    ]
    simplified = claims.simplify_claims("x")
    results = F.struct(
        claims.first_value(simplified, "P31"),
        claims.all_values(simplified, "P1"),
        claims.has_any_property(simplified, ["P2", "P3"]),
        claims.is_instance_of(simplified, ["Q5"]),
    )
    cases = [
        (raw_claims, (None, ['{"id":"plain text"}', "Title"], True, True)),
        ([], (None, [], False, False)),
    ]
    _check(spark, results, schema, cases)
