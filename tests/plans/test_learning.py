"""Tests for the ML jobs: held-out quality, reproducibility, and absence of label leakage."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from citeloom import jobs
from citeloom.plans.disambiguation.learning import HELD_OUT_SETS
from citeloom.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_report_rows,
    rows_of,
    run_sql,
    write_table,
)

BROAD_FIELDS_SQL = """
    SELECT paper_id, first(subject_id ORDER BY score DESC, subject_id)
    FROM paper_subjects JOIN catalog_terms ON term_id = subject_id
    WHERE kind = 'subject' AND subject_level = 0 AND isfinite(score) GROUP BY paper_id"""


def _load_person_labels(data_dir: str) -> dict[int, str]:
    sql = "SELECT record_id, person_label FROM author_records WHERE person_label <> ''"
    return dict(rows_of(run_sql(sql, data_dir)))


@pytest.fixture(scope="module")
def relabelled_dir(sample_dir, tmp_path_factory) -> str:
    """Build the sample tables with author records in reverse order and synthetic labels in the held-out sets."""
    data_dir = tmp_path_factory.mktemp("relabelled")
    for table in SCHEMAS.keys() - {"author_records"}:
        (data_dir / f"{table}.parquet").symlink_to(
            Path(sample_dir) / f"{table}.parquet"
        )
    records = pq.read_table(f"{sample_dir}/author_records.parquet").to_pylist()
    for record in records:
        if record["source"] in HELD_OUT_SETS:
            record["person_label"] = str(record["record_id"] % 2)
    write_table(data_dir / "author_records.parquet", "author_records", records[::-1])
    return str(data_dir)


def test_classifier_held_out_auc_is_at_least_baseline(sample):
    pairs = rows_of(
        sample["signature_pair_features"].rows,
        "record_a",
        "record_b",
        "source",
        "score",
    )
    scores = {(a, b): score for a, b, source, score in pairs if source in HELD_OUT_SETS}
    predictions = {
        (a, b): probability
        for a, b, probability in rows_of(sample["same_author_classifier"].rows)
    }
    assert predictions.keys() == scores.keys() and all(
        0 <= probability <= 1 for probability in predictions.values()
    )

    labels = _load_person_labels(sample.data_dir)
    ground_truth = {
        (a, b): labels[a] == labels[b] for a, b in scores if a in labels and b in labels
    }
    model_auc, baseline_auc = (
        brute_force.area_under_roc(
            [(values[pair], is_match) for pair, is_match in ground_truth.items()]
        )
        for values in (predictions, scores)
    )
    assert model_auc >= baseline_auc
    (report,) = read_report_rows(sample.out_dir, "same_author_pairs")
    assert report["area_under_roc"] == pytest.approx(model_auc, abs=1e-3)


def test_clustering_outperforms_block_and_singleton_baselines(sample):
    clustered = rows_of(sample["signature_clustering"].rows)
    labels = _load_person_labels(sample.data_dir)
    labelled = [row for row in clustered if row[0] in labels]
    model_f1 = brute_force.b_cubed_f1(
        [(cluster, labels[record]) for record, _, _, cluster in labelled]
    )
    block_f1 = brute_force.b_cubed_f1(
        [((source, block), labels[record]) for record, source, block, _ in labelled]
    )
    singleton_f1 = brute_force.b_cubed_f1(
        [(record, labels[record]) for record, *_ in labelled]
    )
    assert model_f1 >= max(block_f1, singleton_f1) + 0.02
    (report,) = read_report_rows(sample.out_dir, "signature_clusters")
    assert report["f1"] == pytest.approx(model_f1)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clusters_stay_within_one_block_and_use_min_record_id(request, tables):
    runs = request.getfixturevalue(tables)
    feature_rows = rows_of(
        runs["signature_feature_rows"].rows, "record_id", "source", "block"
    )
    blocks = {
        record: (source, block or record)
        for record, source, block in feature_rows
        if source in HELD_OUT_SETS
    }
    clusters = dict(
        rows_of(runs["signature_clustering"].rows, "record_id", "cluster_id")
    )
    assert clusters.keys() == blocks.keys()
    for record, cluster in clusters.items():
        assert (
            cluster <= record
            and clusters[cluster] == cluster
            and blocks[cluster] == blocks[record]
        )


@pytest.mark.parametrize("name", ["same_author_classifier", "signature_clustering"])
def test_results_are_independent_of_held_out_labels_and_row_order(
    spark, sample, relabelled_dir, name
):
    assert_same_rows(
        jobs.JOBS[name](spark, relabelled_dir).toArrow(), sample[name].rows
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_field_classifier_predicts_nearest_centroid(request, tables):
    runs = request.getfixturevalue(tables)
    labels = dict(rows_of(run_sql(BROAD_FIELDS_SQL, runs.data_dir)))
    valid_vectors_sql = """
        SELECT paper_id, coalesce(pub_year >= 2018, false), paper_vector FROM papers
        WHERE len(paper_vector) = 16 AND len([x FOR x IN paper_vector IF isfinite(x)]) = 16"""
    papers = rows_of(run_sql(valid_vectors_sql, runs.data_dir))
    train_vectors = defaultdict(list)
    for paper_id, held_out, vector in papers:
        if paper_id in labels and not held_out:
            train_vectors[labels[paper_id]].append(vector)
    centroids = {
        label: np.mean(train_vectors[label], axis=0) for label in sorted(train_vectors)
    }
    expected = [
        (
            paper_id,
            labels.get(paper_id),
            min(centroids, key=lambda label: np.linalg.norm(centroids[label] - vector)),
        )
        for paper_id, held_out, vector in papers
        if held_out
    ]
    assert set(rows_of(runs["field_classifier"].rows)) == set(expected)
    (report,) = read_report_rows(runs.out_dir, "field_predictions")
    assert report["accuracy"] == pytest.approx(
        np.mean([label == pred for _, label, pred in expected if label])
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_every_abstract_gets_a_topic_distribution(request, tables):
    runs = request.getfixturevalue(tables)
    result = rows_of(runs["abstract_topic_model"].rows)
    assert {row[0] for row in result} == {
        paper for paper, text in rows_of(runs["abstract_text_rebuild"].rows) if text
    }
    for _, top_topic, weights in result:
        assert (
            len(weights) == 20
            and min(weights) >= 0
            and sum(weights) == pytest.approx(1, abs=1e-6)
        )
        assert top_topic == weights.index(max(weights))
    assert set(pq.read_table(runs.out_dir / "topic_words")["topic"].to_pylist()) == set(
        range(20)
    )


def test_topic_purity_exceeds_majority_field_baseline(sample):
    labels = dict(rows_of(run_sql(BROAD_FIELDS_SQL, sample.data_dir)))
    counts_by_topic = defaultdict(Counter)
    for paper_id, top_topic in rows_of(
        sample["abstract_topic_model"].rows, "paper_id", "top_topic"
    ):
        if paper_id in labels:
            counts_by_topic[top_topic][labels[paper_id]] += 1
    field_counts = sum(counts_by_topic.values(), Counter())
    purity = (
        sum(max(counts.values()) for counts in counts_by_topic.values())
        / field_counts.total()
    )
    assert purity >= max(field_counts.values()) / field_counts.total() + 0.2


def test_topics_are_independent_of_partitioning(spark, sample, configure):
    expected = sample["abstract_topic_model"].rows
    configure(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.files.minPartitionNum": "1"}
    )
    assert_same_rows(
        jobs.abstract_topic_model(spark, sample.data_dir).toArrow(), expected
    )
