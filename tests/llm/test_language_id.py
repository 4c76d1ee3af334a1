import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm.language_id import (
    _sample_per_language,
    identify_languages,
    filter_known_languages,
    train_language_models,
)
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, random_text

ALPHABETS = {"first": "aaabcdeeé", "second": "abbbcddde", "third": "abccceñññ"}
TRAINING_ROWS = [
    (random_text(seed, 30, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(40)
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        create_labelled_df(
            spark,
            [
                *TRAINING_ROWS,
                *TRAINING_ROWS[:9],
                (None, "fourth"),
                ("", "fifth"),
                ("abc", None),
            ],
        )
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_symbol_contexts(sample: str):
        data = b"\xff" * order + sample.encode()
        for position in range(order, len(data)):
            yield data[position], [
                data[position - depth : position] for depth in range(order, -1, -1)
            ]

    counts_by_context = defaultdict(Counter)
    for sample in training_texts:
        for symbol, contexts in iter_symbol_contexts(sample):
            for context in contexts:
                counts_by_context[context][symbol] += 1
    bits = 0.0
    for symbol, contexts in iter_symbol_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            bits -= math.log2((counts[symbol] or len(counts)) / total)
            if symbol in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_implementation(models):
    texts = [
        random_text(99, 40, "abcdeéñ"),
        "",
        "a",
        "XYZ 漢字\x00",
        TRAINING_ROWS[0][0],
    ]
    expected = [
        [
            reference_code_length(
                [sample for sample, label in TRAINING_ROWS if label == lang],
                text,
                models.order,
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_probabilities_sum_to_one_for_each_context(models):
    for context in b"abcd", b"aa a", b"????", b"\xff\xff\xffa":
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-models.trees["first"].bits(ngrams)).sum() == pytest.approx(1)


def test_classifies_held_out_texts_accurately(spark, models):
    texts, langs = zip(
        *(
            (random_text(seed, 25, letters), lang)
            for lang, letters in ALPHABETS.items()
            for seed in range(100, 200)
        )
    )
    predictions = sorted(
        identify_languages(
            create_documents_df(spark, enumerate(texts)), models
        ).collect()
    )
    assert (
        np.mean(
            [
                prediction.lang_pred == lang
                for prediction, lang in zip(predictions, langs)
            ]
        )
        >= 0.97
    )


def test_returns_prediction_for_every_row(spark, models):
    predictions = identify_languages(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 🙂"), (2, "漢")]),
        models,
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        -1,
        -2,
        -3,
        -10,
        1,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(create_documents_df(spark, []), models).count() == 0


def test_breaks_ties_alphabetically(spark):
    identical_models = train_language_models(
        create_labelled_df(spark, [("same text", "b"), ("same text", "a")])
    )
    (prediction,) = identical_models.guess(pa.array(["text"])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("a", 0.5)


def test_filters_out_unknown_languages_and_texts_without_letters(spark, models):
    docs = create_documents_df(
        spark,
        [
            (1, random_text(500, 30, ALPHABETS["third"])),
            (2, "漢字の文章" * 9),
            (3, "123"),
            (4, None),
        ],
    )
    filtered_df = filter_known_languages(docs, models)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]
    untrained_models = train_language_models(create_labelled_df(spark, []))
    assert sorted(
        row.doc_id for row in filter_known_languages(docs, untrained_models).collect()
    ) == [1, 2]


def test_sample_is_bounded_and_includes_every_language(spark):
    sample = _sample_per_language(
        create_labelled_df(spark, [*TRAINING_ROWS, (random_text(1, 300), "rare")]), 4000
    ).collect()
    assert {row.lang for row in sample} == {*ALPHABETS, "rare"}
    assert sum(len(row.text) for row in sample) < 8000
