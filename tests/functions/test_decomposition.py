import random
import sys
import unicodedata

from pyspark.sql import functions as F

from citeloom.functions.decomposition import strip_accents
from tests.support import evaluate

ASSIGNED_CHARS = [
    c
    for c in map(chr, range(sys.maxunicode + 1))
    if unicodedata.category(c) not in ("Cn", "Co", "Cs")
]
STRIP_ACCENTS_TABLE = dict.fromkeys(range(0x300, 0x370))


def assert_decomposed(spark, texts: list[str]) -> None:
    for text, result in zip(
        texts,
        evaluate(spark, strip_accents(F.col("text")), "text string", texts),
        strict=True,
    ):
        assert result == unicodedata.normalize("NFD", text).translate(
            STRIP_ACCENTS_TABLE
        ), ascii(text)


def test_decomposes_every_assigned_character(spark):
    assert_decomposed(spark, ASSIGNED_CHARS)


def test_sorts_combining_marks_in_canonical_order(spark):
    rng = random.Random(0)
    char_groups = [
        list(filter(predicate, ASSIGNED_CHARS))
        for predicate in (unicodedata.combining, unicodedata.decomposition)
    ]
    char_groups.append("aé \n\x00한가がשׁ\N{COMBINING GRAPHEME JOINER}")
    texts = [
        "".join(map(rng.choice, rng.choices(char_groups, [3, 1, 1], k=10)))
        for _ in range(5_000)
    ]
    assert_decomposed(spark, texts)


def test_handles_null_empty_and_long_texts(spark):
    assert evaluate(spark, strip_accents(F.col("text")), "text string", [None, ""]) == [
        None,
        "",
    ]
    assert_decomposed(
        spark, ["é한" * 10_000, "ب" + "\N{ARABIC SHADDA}\N{ARABIC FATHA}" * 5_000]
    )
