"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citeloom.llm.crf import LinearChainCRF
from citeloom.llm.personal_data import (
    find_personal_data,
    find_pattern_spans,
    detect_pii_spans,
    redact_spans,
    train_tagger,
)
from citeloom.llm.queries import personal_data_summary
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, random_text

LABELLED_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"


def labelled_line(seed: int) -> tuple[str, list[tuple]]:
    rng = random.Random(seed)
    kind, cue, value = rng.choice(
        [
            ("phone", "", f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"),
            ("name", "Dr. ", random_text(seed, 2).title()),
            ("email", "", " at ".join(random_text(seed, 2).split()) + " dot com"),
            (None, "", f"{rng.randint(1, 9999)} {random_text(seed, 2).title()}"),
        ]
    )
    prefix = f"é{random_text(seed + 1, rng.randint(1, 6))} {cue}"
    return f"{prefix}{value}, {random_text(seed + 2, 4)}.", [
        (kind, len(prefix), len(prefix + value))
    ] * bool(kind)


@pytest.fixture(scope="module")
def labelled(spark):
    edge_case_rows = [
        (None, None),
        ("", []),
        ("no spans", None),
        ("a broken span", [None, ("name", None, 3)]),
    ]
    return spark.createDataFrame(
        [*map(labelled_line, range(300)), *edge_case_rows], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_tagger(labelled)


def reference_pattern_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit << position % 2, 10))
                for position, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+ (", "b.c", "1.", "0255", "256", "1.2.", "4111 1111", "00000"]
        ),
        max_size=16,
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pattern_spans(
        "".join(fragments)
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    model = LinearChainCRF(
        rng.normal(size=(6, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    )
    features = rng.integers(0, 6, (lengths.sum(), 2))
    labels, (marginals, _) = model.decode(features, lengths), model.expectations(
        features, lengths
    )
    for tokens in filter(len, np.split(np.arange(len(features)), np.cumsum(lengths))):
        emission_scores = model.emissions[features[tokens]].sum(axis=1)
        paths = np.array(list(product(range(3), repeat=len(tokens))))
        scores = model.openings[paths[:, 0]] + emission_scores[
            np.arange(len(tokens)), paths
        ].sum(axis=1)
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert labels[tokens].tolist() == paths[scores.argmax()].tolist()
        assert marginals[tokens] == pytest.approx(
            np.average(np.eye(3)[paths], axis=0, weights=np.exp(scores))
        )


def test_tags_held_out_lines_accurately(tagger):
    texts, expected = zip(*map(labelled_line, range(1000, 1400)))
    predicted = tagger.spans(pa.array(texts))
    assert (
        np.mean([predicted.get(row, []) == spans for row, spans in enumerate(expected)])
        >= 0.98
    )


def test_combines_tagger_spans_with_pattern_spans(spark, labelled):
    text = "🙂 bo@example.com or (212) 555-0100\n+1 (212) 555-0101 from 10.0.0.1, 4111 1111 1111 1111; 300.1.1.1"
    (row,) = personal_data_summary(
        create_documents_df(spark, [(1, text)]), labelled
    ).collect()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone, row.n_learnt) == (
        1,
        1,
        1,
        1,
        1,
    )
    assert row.spans == "email:2:16,ip:58:66,card:68:87,phone:20:34,phone:35:52"


def test_returns_result_for_every_row_and_does_not_truncate_long_texts(spark, tagger):
    long_text = random_text(1, 30_000) + " Dr. Ana Bell said"
    actual = find_personal_data(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, long_text), (2, "1" * 200_000)]
        ),
        tagger,
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 2
    assert [tuple(row) for row in actual if row.spans] == [
        (1, [("name", len(long_text) - 13, len(long_text) - 5, True)])
    ]
    assert find_personal_data(create_documents_df(spark, []), tagger).count() == 0


def test_redacts_with_untrained_tagger(spark):
    untrained_tagger = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    docs = create_documents_df(
        spark, enumerate(["é a@10.0.0.1 and 10.0.0.2!", "nothing", "", None])
    )
    redacted_df = docs.orderBy("doc_id").select(
        redact_spans(F.col("text"), detect_pii_spans(F.col("text"), untrained_tagger))
    )
    assert [text for (text,) in redacted_df.collect()] == [
        "é [email] and [ip]!",
        "nothing",
        "",
        None,
    ]


def test_redacts_long_text_with_many_spans(spark):
    untrained_tagger = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    # The email address is synthetic.
    docs = create_documents_df(spark, [(1, "é a@example.org " * 100_000)])
    (redacted_text,) = docs.select(
        redact_spans(F.col("text"), detect_pii_spans(F.col("text"), untrained_tagger))
    ).first()
    assert redacted_text == "é [email] " * 100_000
