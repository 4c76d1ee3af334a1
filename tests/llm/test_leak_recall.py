"""Measure recall on synthetic leaks injected into text that shares its vocabulary with the benchmark."""

import random
import re

import pytest

from citeloom.llm.corpus import read_corpus_table
from citeloom.llm.decontamination import DEFAULT_RULE, find_leaks
from tests.llm.samples import create_documents_df, random_text


def verbatim(words: list[str], others: list[str], chance: random.Random) -> list[str]:
    return words


def a_fifth_replaced(
    words: list[str], others: list[str], chance: random.Random
) -> list[str]:
    return [
        chance.choice(others) if position % 5 == 2 else word
        for position, word in enumerate(words)
    ]


def a_fifth_left_out(
    words: list[str], others: list[str], chance: random.Random
) -> list[str]:
    return [word for position, word in enumerate(words) if position % 5 != 2]


def padded(words: list[str], others: list[str], chance: random.Random) -> list[str]:
    return [
        f"{word} {chance.choice(others)}" if position % 4 == 2 else word
        for position, word in enumerate(words)
    ]


def shortest_excerpt(
    words: list[str], others: list[str], chance: random.Random
) -> list[str]:
    start = chance.randint(0, max(0, len(words) - DEFAULT_RULE.run_words))
    return words[start : start + DEFAULT_RULE.run_words]


def opening_words(
    words: list[str], others: list[str], chance: random.Random
) -> list[str]:
    return words[:4]


LEAK_TRANSFORMS = [
    verbatim,
    a_fifth_replaced,
    a_fifth_left_out,
    padded,
    shortest_excerpt,
]


@pytest.fixture(scope="module")
def shares_found(spark, sample_dir) -> dict:
    rng = random.Random(0)
    benchmark = read_corpus_table(spark, sample_dir, "benchmark")
    texts = sorted(
        row.text
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
        if row.text
    )
    base_docs = [words for words in map(str.split, texts) if 100 < len(words) < 400]
    items = sorted(benchmark.collect())
    injected_pairs = {}
    for transform in *LEAK_TRANSFORMS, opening_words:
        for item in items:
            base_words = rng.choice(base_docs)
            position = rng.randrange(100)
            injected_pairs.setdefault(transform, set()).add((len(texts), item.item_id))
            texts.append(
                " ".join(
                    base_words[:position]
                    + transform(item.text.split(), base_words, rng)
                    + base_words[position:]
                )
            )
    leaks = find_leaks(create_documents_df(spark, enumerate(texts)), benchmark)
    detected_pairs = {(leak.doc_id, leak.item_id) for leak in leaks.collect()}
    return {
        transform: len(pairs & detected_pairs) / len(pairs)
        for transform, pairs in injected_pairs.items()
    }


@pytest.mark.parametrize("change", LEAK_TRANSFORMS)
def test_recall_meets_threshold(shares_found, change):
    assert shares_found[change] >= (
        1 if change in (verbatim, shortest_excerpt) else 0.95
    )


def test_short_overlap_is_not_flagged(shares_found):
    assert shares_found[opening_words] == 0


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def word_ngrams(text: str) -> list[str]:
    words = reference_tokenize(text)
    length = DEFAULT_RULE.run_words
    return [
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]


def test_detects_all_brute_force_ngram_matches_at_any_position(spark, data_root):
    rng = random.Random(0)
    data_dir = str(data_root / "sf0.1")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    texts = sorted(
        row.text
        for row in read_corpus_table(spark, data_dir, "documents").collect()
        if row.text
    )
    base_docs = [words for words in map(str.split, texts) if 100 < len(words) < 400]
    item_ids_by_ngram = {}
    for item in sorted(benchmark.collect()):
        for ngram in word_ngrams(item.text):
            base_words = rng.choice(base_docs)[:100]
            position = rng.randint(0, 100)
            item_ids_by_ngram.setdefault(ngram, set()).add(item.item_id)
            texts.append(
                " ".join([*base_words[:position], ngram, *base_words[position:]])
            )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for ngram in word_ngrams(text)
        for item_id in item_ids_by_ngram.get(ngram, ())
    }
    leaks = find_leaks(create_documents_df(spark, enumerate(texts)), benchmark)
    n_missed = len(expected - {(leak.doc_id, leak.item_id) for leak in leaks.collect()})
    assert expected
    assert n_missed == 0, f"{n_missed} of {len(expected)} are missed"


@pytest.mark.parametrize(
    "n_words, rest",
    [(8, ""), (12, ""), (13, random_text(1, 19))],
    ids=["short", "longer", "excerpt"],
)
def test_detects_leak_of_common_words_surrounded_by_rare_words(spark, n_words, rest):
    common_words = random_text(0, n_words).split()
    texts = [
        " ".join([random_text(2, 40), *common_words, random_text(3, 40)]),
        *common_words * 300,
    ]
    benchmark = spark.createDataFrame(
        [(7, " ".join([*common_words, rest]))], "item_id long, text string"
    )
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)), benchmark
    ).collect()
    assert [(leak.doc_id, leak.item_id) for leak in leaks] == [(0, 7)]
