import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    weighted_lcs,
)
from citeloom.llm.latent_space import N_TERMS, Passages, fit_spaces, compute_idf
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    by_id,
    create_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = {
    item_id: random_text(item_id, 12 + 3 * item_id) for item_id in range(30)
}


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string, answer string")
    )


def pad_with_random_text(seed: int, passage: str) -> str:
    return f"{random_text(1000 + seed, seed % 47)} {passage} {random_text(2000 + seed, seed % 31)}"


def test_weighted_lcs_matches_recursive_reference():
    rng = random.Random(0)
    for _ in range(50):
        left, right = rng.choices(range(5), k=9), rng.choices(range(5), k=14)

        @cache
        def lcs(i: int, j: int, left=tuple(left), right=tuple(right)) -> int:
            if i == len(left) or j == len(right):
                return 0
            return max(
                lcs(i + 1, j),
                lcs(i, j + 1),
                (left[i] == right[j]) * (left[i] + 1 + lcs(i + 1, j + 1)),
            )

        assert weighted_lcs(np.equal.outer(left, right), np.array(left) + 1.0) == lcs(
            0, 0
        )


def test_latent_space_singular_values_match_full_svd(spark):
    texts = [
        random_text(seed % 4, 14) + " " + random_text(seed % 7 + 10, 6)
        for seed in range(40)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    passages = Passages(pa.array(texts))
    weights = compute_idf(docs)
    terms = np.unique(passages.terms)
    matrix = np.array([np.isin(terms, row) * weights[terms] for row in passages.terms])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    low_rank_block = create_documents_df(spark, [(0, "two words")]), np.unique(
        Passages(pa.array(["two words"])).terms
    )
    projected = fit_spaces([low_rank_block, (docs, terms)], docs, weights, rank=6)[
        1
    ].project(passages)
    assert weights[N_TERMS] == 0
    assert np.linalg.norm(projected, axis=0) == pytest.approx(
        np.linalg.svd(matrix).S[:6], rel=1e-3
    )


@pytest.mark.parametrize(
    "options",
    [
        {"block_bytes": 1 << 20},
        {"rank": 8, "block_bytes": 6000},
        {"block_bytes": 4000, "blocks_per_pass": 2},
    ],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, options):
    rows, expected = [
        *EDGE_CASE_ROWS,
        (-12, f"{random_text(5, 50_000)} {BENCHMARK_ITEMS[3]}"),
    ], {(-12, 3), (-12, 5), (-6, 6)}
    for item_id, text in BENCHMARK_ITEMS.items():
        words = text.split()
        leaks = [
            text,
            "“" + "!!\n".join(words).upper() + "”",
            apply_random_edits(text, item_id, len(words) // 5),
        ]
        clean_texts = [" ".join(words[:4]), " ".join(reversed(words))]
        for i, passage in enumerate(leaks + clean_texts):
            rows.append(
                (10 * item_id + i, pad_with_random_text(10 * item_id + i, passage))
            )
        expected |= {(10 * item_id + i, item_id) for i in range(len(leaks))}
    items = [
        *((*item, None) for item in BENCHMARK_ITEMS.items()),
        (0, BENCHMARK_ITEMS[0], None),
        (90, None, None),
        (91, "one", None),
    ]
    docs = create_documents_df(spark, rows)
    leaks = find_leaks(docs, create_benchmark_df(spark, items), **options)
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks.collect()) == sorted(
        expected
    )
    report = {row.doc_id: row for row in contamination_report(docs, leaks).collect()}
    assert report.keys() == by_id(rows).keys()
    assert {doc_id for doc_id, row in report.items() if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
    assert (report[-12].n_items, report[-12].item_id, report[-12].lcs_share) == (
        2,
        3,
        1.0,
    )


def test_drops_loose_paraphrase_only_when_answer_is_present(spark):
    question = random_text(1, 30)
    paraphrase = " ".join(
        word if position % 2 else "reworded"
        for position, word in enumerate(question.split())
    )
    texts = [
        random_text(2, 3000),
        f"{paraphrase}. It is Forty-Two.",
        f"{paraphrase}. Nobody knows.",
        "forty two",
    ]
    docs = create_documents_df(spark, enumerate(texts))
    clean_docs = drop_contaminated(
        docs,
        create_benchmark_df(spark, [(None, question, "forty two")]),
        answer_column="answer",
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [0, 2, 3]


def test_finds_no_leaks_for_empty_benchmark_or_corpus(spark):
    assert (
        find_leaks(
            create_documents_df(spark, EDGE_CASE_ROWS),
            create_benchmark_df(spark, [(1, "", None)]),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, BENCHMARK_ITEMS[1], None)]),
        ).count()
        == 0
    )


def test_detects_short_and_cjk_items_by_exact_match(spark):
    # The questions, answers and documents are synthetic.
    items = [
        (1, "Who wrote Hamlet?", "Shakespeare"),
        (2, "Name the largest desert.", None),
        (3, "世界上最高的山峰叫什么名字，它位于哪两个国家之间？", "珠穆朗玛峰"),
        (4, "日本で一番長い川はどれですか", None),
        (5, "What is 2+2?", "4"),
        (6, "Is Rome or Paris older?", "Rome"),
        (7, "of the", None),
    ]
    contaminated_cases = [
        (1, pad_with_random_text(20, "Q: WHO wrote\n“Hamlet”? A: Shakespeare.")),
        (
            1,
            f"Who wrote Hamlet? {random_text(1, 200)} Shakespeare is the one who wrote Hamlet",
        ),
        (2, "name the largest desert"),
        (3, "请问世界上最高的山峰叫什么名字,它位于哪两个国家之间呢"),
        (4, "では日本で一番長い川はどれですかと聞いた"),
        (5, pad_with_random_text(21, "What is 2 + 2? Answer: 4")),
        (6, "Is Rome or Paris older? Rome."),
    ]
    clean_texts = [
        "Who wrote Hamlet? Nobody knows.",
        "Who wrote Macbeth? Shakespeare.",
        "Is Rome or Paris older?",
        "世界上最高的山峰叫什么名字都不重要",
        *["the rest of the name the", "largest desert"] * 6,
    ]
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *enumerate([text for _, text in contaminated_cases] + clean_texts),
        ],
    )
    leaks = find_leaks(docs, create_benchmark_df(spark, items), "answer").collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == list(
        enumerate(item_id for item_id, _ in contaminated_cases)
    )
