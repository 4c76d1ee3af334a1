import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citeloom.llm.jaccard.join import (
    count_links,
    drop_near_duplicates,
    similar_documents,
    similar_pairs,
)
from citeloom.llm.jaccard.probing import find_links_between_components
from citeloom.llm.jaccard.segments import Segments, Similarity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    by_id,
    create_documents_df,
    apply_random_edits,
    random_text,
)


def shingle_set(text: str, n: int = 5) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text)
    )
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def all_links(
    shingle_sets: dict[int, set], threshold: Fraction
) -> list[tuple[int, int]]:
    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def connected_components(ids, links) -> dict[int, int]:
    labels = {node: node for node in ids}
    for a, b in links:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def generate_near_duplicates() -> list[str]:
    """Generate near-duplicate texts around the similarity threshold and across size bands.

    Also includes a chain of overlapping texts, one large cluster, and many texts that share a passage.
    """
    texts = []
    for seed, n_words in enumerate([6, 9, 13, 30, 37, 40, 68, 72, 140, 300]):
        base = random_text(seed, n_words)
        texts += [
            base,
            base.upper(),
            *(
                apply_random_edits(base, variant, 1 + variant * n_words // 120)
                for variant in range(5)
            ),
        ]
        texts += [
            " ".join(base.split()[: n_words * percent // 100])
            for percent in (70, 76, 80, 90)
        ]
    chain_words = random_text(20, 300).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 10)]
    texts += [
        apply_random_edits(random_text(21, 100), variant, 1 + variant % 4)
        for variant in range(260)
    ]
    texts += [
        f"{random_text(22, 60)} {random_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(1, 40)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_probe_allocation_has_no_false_negatives(threshold):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{word}" for word in range(size) if rng.random() < 0.9 or word == 0)
        for size in rng.integers(1, 90, 150)
    ]
    shingle_sets = dict(enumerate(shingle_set(text, 1) for text in texts))
    segments = Segments(pa.array(texts), Similarity(threshold, 1))
    assert segments.sizes.tolist() == [
        len(shingles) for shingles in shingle_sets.values()
    ]
    (index_keys, index_sets), (keys, slots, second) = (
        segments.index(),
        segments.lookups(),
    )
    selected = segments.allocate(
        slots, second, rng.integers(0, 3, len(keys)) * (slots % 3)
    )
    probe_keys = keys[selected]
    probe_sets = segments.sets_of(slots[selected])
    filled_keys, filled_sets = segments.filled()
    links = all_links(shingle_sets, threshold)
    slack = segments.slack()
    assert links
    for pair in links:
        smaller, larger = sorted(pair, key=lambda row: len(shingle_sets[row]))
        assert set(probe_keys[probe_sets == larger]) & set(
            index_keys[index_sets == smaller]
        )
        assert (
            len(
                set(filled_keys[filled_sets == smaller])
                & set(filled_keys[filled_sets == larger])
            )
            >= slack[list(pair)].max()
        )


@pytest.mark.parametrize("stripe_shingles", [700, 100_000])
def test_groups_match_brute_force(spark, stripe_shingles):
    rows = [
        *enumerate(generate_near_duplicates()),
        *EDGE_CASE_ROWS,
        (-11, apply_random_edits(EDGE_CASE_ROWS[5][1], 1, 900)),
    ]
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in by_id(rows).items()}
    labels = connected_components(shingle_sets, all_links(shingle_sets, Fraction(3, 4)))
    group_sizes = Counter(labels.values())
    actual = (
        similar_documents(
            create_documents_df(spark, rows), stripe_shingles=stripe_shingles
        )
        .drop("set_id")
        .collect()
    )
    assert sorted(actual) == sorted(
        (node, len(shingle_sets[node]), labels[node], group_sizes[labels[node]])
        for node in shingle_sets
    )


@pytest.mark.parametrize("stripe_shingles", [3_000, 100_000])
def test_pairs_and_link_counts_match_brute_force(spark, stripe_shingles):
    rows = [
        *enumerate(generate_near_duplicates()),
        *EDGE_CASE_ROWS,
        (-11, apply_random_edits(EDGE_CASE_ROWS[5][1], 1, 900)),
    ]
    shingle_sets = {
        doc_id: shingle_set(text) for doc_id, text in sorted(by_id(rows).items())
    }
    set_ids = {
        node: (
            min(other for other in shingle_sets if shingle_sets[other] == shingles)
            if shingles
            else node
        )
        for node, shingles in shingle_sets.items()
    }
    links = all_links(shingle_sets, Fraction(3, 4))
    pairs = similar_pairs(
        create_documents_df(spark, rows), stripe_shingles=stripe_shingles
    )
    assert sorted(pairs.links.collect()) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in links
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    degree = Counter(node for link in links for node in link)
    assert sorted(count_links(pairs).collect()) == [
        (node, len(shingle_sets[node]), set_ids[node], degree[node])
        for node in shingle_sets
    ]


def test_empty_input_returns_no_pairs(spark):
    pairs = similar_pairs(create_documents_df(spark, []))
    assert pairs.links.count() == count_links(pairs).count() == 0


def test_probing_finds_components_without_enumerating_all_pairs(spark):
    texts = dict(enumerate(generate_near_duplicates()))
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    rows = [
        (doc_id, text, len(shingle_sets[doc_id]), doc_id % 3)
        for doc_id, text in texts.items()
    ]
    sets_df = spark.createDataFrame(
        rows, "set_id long, text string, n_shingles long, partner long"
    )
    singletons_df = sets_df.withColumn("component", F.col("set_id"))
    links = find_links_between_components(
        singletons_df, sum(map(len, shingle_sets.values())), Similarity(), 12_000
    ).collect()
    expected = all_links(shingle_sets, Fraction(3, 4))
    assert {tuple(sorted(link)) for link in links} <= set(expected)
    assert connected_components(shingle_sets, links) == connected_components(
        shingle_sets, expected
    )
    assert len(links) < len(expected) / 2


def test_dedup_keeps_first_document_per_group_and_preserves_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (3, random_text(1, 50)),
            (2, random_text(1, 50) + " more"),
            (7, random_text(2, 50)),
            (8, None),
            (9, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 7, 8, 9]


def test_rejects_low_threshold():
    with pytest.raises(ValueError, match="threshold"):
        Similarity(Fraction(1, 3))
