import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from citeloom.functions.names import (
    character_jaccard,
    jaro_winkler,
    name_keys,
    same_sound,
    with_name_keys,
)
from tests import brute_force
from tests.support import evaluate

EXPECTED_NAME_KEYS = {
    "Mary-Ann  O'Neil": ("maryannoneil", "moneil"),
    " J. R. Müller ": ("jrmuller", "jmuller"),
    "Łukasz Weiß": ("lukaszweiss", "lweiss"),
    "Ǿrsted": ("orsted", "orsted"),
    "Пётр Иванов": ("петриванов", "пиванов"),
    "山田 太郎": ("山田太郎", "山太郎"),
    "𝒜da Byron": ("𝒜dabyron", "𝒜byron"),
    "A\tB": ("a\tb", "a\tb"),
    ". -": (None, None),
    "": (None, None),
    None: (None, None),
}


def _words(alphabet: str, n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(n_words)
    ]


def test_name_keys(spark):
    assert evaluate(
        spark, name_keys("name"), "name string", EXPECTED_NAME_KEYS
    ) == list(EXPECTED_NAME_KEYS.values())
    keyed_df = with_name_keys(
        spark.createDataFrame([(name,) for name in EXPECTED_NAME_KEYS], "name string"),
        "name",
    )
    assert {
        name: tuple(keys) for name, *keys in keyed_df.collect()
    } == EXPECTED_NAME_KEYS


def test_name_keys_are_independent_of_unicode_normalization_form(spark):
    names = _words("abZ  .-’éÅßŁøÆñệЙж한が\n", 2_000, seed=1)
    expected = [brute_force.name_keys(name) for name in names]
    for form in ("NFC", "NFD"):
        normalized_names = [unicodedata.normalize(form, name) for name in names]
        assert (
            evaluate(spark, name_keys("name"), "name string", normalized_names)
            == expected
        )


def test_with_name_keys_preserves_predicate_pushdown(spark, sample_dir, capsys):
    authors = spark.read.parquet(f"{sample_dir}/authors.parquet")
    with_name_keys(authors, "display_name").filter("author_id = 5").explain("formatted")
    assert "EqualTo(author_id,5)" in capsys.readouterr().out


def test_jaro_winkler_matches_known_values(spark):
    expected = {
        ("martha", "marhta"): 0.961,
        ("dwayne", "duane"): 0.84,
        ("dixon", "dicksonx"): 0.813,
        ("abxxxxxx", "abyyyyyy"): 0.5,
        ("", ""): 1.0,
        ("a", ""): 0.0,
        ("a", None): None,
    }
    similarity = F.round(jaro_winkler("a", "b"), 3)
    assert evaluate(spark, similarity, "a string, b string", expected) == list(
        expected.values()
    )


def test_similarity_metrics_match_brute_force_on_random_pairs(spark):
    pairs = list(
        zip(_words("abchwtж𝒜", 3_000, seed=2), _words("abchwtж𝒜", 3_000, seed=3))
    )
    metrics = F.struct(
        jaro_winkler("a", "b"), same_sound("a", "b"), character_jaccard("a", "b")
    )
    for (a, b), (similarity, soundex_match, jaccard) in zip(
        pairs, evaluate(spark, metrics, "a string, b string", pairs)
    ):
        assert similarity == pytest.approx(brute_force.jaro_winkler(a, b))
        assert soundex_match == (brute_force.soundex(a) == brute_force.soundex(b))
        assert jaccard == len(set(a) & set(b)) / len(set(a + b))
