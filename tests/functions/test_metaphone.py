"""Verify Double Metaphone codes against the Apache Commons Codec encoder that ships with Spark."""

import random
import string

import pytest

from citeloom import jobs
from citeloom.functions.metaphone import double_metaphone
from citeloom.plans.specification import build_specification_sql
from tests.support import evaluate, rows_of, run_sql

# Substrings that trigger special encoding rules, used to generate random names.
FRAGMENTS = """
    ach aggi alle anger arac archit ais bacher caesar cc ch chae chia chore cia cz dg eau em en er et ewski ey gh gli gn
    gy ier illo isl jose ll mc mb ogy om oo orches ph ps sc sch sh sheim sio sugar sz tch th tia tion tth ucce ugh umb
    wh wicz witz wr zh zz""".split()


@pytest.fixture(scope="module")
def encode(spark):
    encoder = spark._jvm.org.apache.commons.codec.language.DoubleMetaphone()
    # Commons Codec emits a space for a trailing "j", which has no alternate code.
    return lambda key: tuple(
        encoder.doubleMetaphone(key, alternate).strip() for alternate in (False, True)
    )


def test_matches_known_codes(spark):
    expected = {
        "smith": ("SM0", "XMT"),
        "schmidt": ("XMT", "SMT"),
        "jose": ("HS", "HS"),
        "иван": ("", ""),
    }
    assert evaluate(spark, double_metaphone("key"), "key string", expected) == list(
        expected.values()
    )


def test_matches_commons_codec_on_random_names(spark, encode):
    rng = random.Random(1)
    fragments = [*FRAGMENTS, *string.ascii_lowercase * 2, *"aeiou" * 3, "ж", "7"]
    keys = ["".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(20_000)]
    codes = evaluate(spark, double_metaphone("key"), "key string", keys)
    assert [
        (key, tuple(actual), encode(key))
        for key, actual in zip(keys, codes)
        if actual != encode(key)
    ] == []


def test_compares_name_pairs_by_phonetic_code(spark, sample_dir, encode):
    result = jobs.name_metaphone_pairs(spark, sample_dir).toArrow()
    expected_pairs = run_sql(
        build_specification_sql("name_pair_similarities"), sample_dir
    )
    assert rows_of(result, "key_a", "key_b", "same_sound") == rows_of(
        expected_pairs, "key_a", "key_b", "same_sound"
    )
    for key_a, key_b, *codes, same_primary, same_any, _ in rows_of(result):
        a, b = encode(key_a), encode(key_b)
        assert codes == [*a, *b]
        assert same_primary == (a[0] == b[0] and len(a[0]) > 1)
        assert same_any == any(len(code) > 1 for code in set(a) & set(b))
