"""Tests on small synthetic tables with hand-computed expected results."""

import datetime
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeloom import jobs
from citeloom.operators.checks import DataCheckError
from citeloom.plans.journals.incremental import WeightTable
from citeloom.plans.vectors.topics import Topics, compute_expected_counts
from tests.plans.conftest import JobRunCache
from tests.support import (
    assert_same_rows,
    read_single_file_export,
    rows_of,
    write_tables,
)

DELIVERY_TIMESTAMP = datetime.datetime(2022, 10, 1)


def test_rejects_json_with_trailing_content(spark, tmp_path):
    tails = list(
        enumerate(["", '],"x":[1', ',{}],"x":[1', ',{"_seal":0}]}', "]}", ",", " {}"])
    )
    data_dir = write_tables(
        tmp_path,
        works_dump=[
            {
                "line_no": n,
                "delivered_at": DELIVERY_TIMESTAMP,
                "line": f'{{"id":"W{n}"}}{tail}',
            }
            for n, tail in tails
        ],
        entity_dump=[
            {"line_no": n, "line": f'{{"id":"Q{n}","type":"item"}}{tail},'}
            for n, tail in tails
        ],
        papers=[
            {"paper_id": n, "abstract_index": '{"InvertedIndex":{"a":[0]}}' + tail}
            for n, tail in tails
        ],
    )
    assert rows_of(jobs.works_dump_load(spark, data_dir), "work_id") == [("W0",)]
    assert rows_of(jobs.kb_dump_convert(spark, data_dir), "id") == [("Q0",)]
    assert rows_of(jobs.abstract_text_rebuild(spark, data_dir).dropna()) == [(0, "a")]


def test_journal_aggregation_uses_full_groups_or_merges_partials(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    papers = [
        {"paper_id": paper, "journal_id": "hot" if paper else "cold"}
        for paper in range(50)
    ]
    tags = [{"paper_id": paper, "subject_id": paper % 20} for paper in range(50)]
    data_dir = write_tables(tmp_path, papers=papers, paper_subjects=tags)
    schema = "journal_id string, n bigint"

    def make_agg(metric_fn):
        return lambda pdf, _: pdf[["journal_id"]].head(1).assign(n=metric_fn(pdf))

    subjects_df = jobs.journal_group_rows(
        spark, data_dir, make_agg(lambda pdf: pdf.subject_id.nunique()), schema
    )
    assert rows_of(subjects_df) == [("cold", 1), ("hot", 20)]
    counts_df = jobs.journal_group_rows(
        spark, data_dir, make_agg(len), schema, merge=make_agg(lambda pdf: pdf.n.sum())
    )
    assert rows_of(counts_df) == [("cold", 1), ("hot", 49)]


def test_records_every_batch_and_fails_if_applied_batch_changes(spark, tmp_path):
    papers = [
        {"paper_id": 1, "created_date": datetime.date(2020, 5, 1)},
        {"paper_id": 2},
    ]
    out = str(tmp_path / "out")
    assert (
        jobs.journal_weights_incremental(
            spark, write_tables(tmp_path, papers=papers), out
        ).count()
        == 0
    )
    assert WeightTable(spark, f"{out}/journal_weights").applied() == {
        "2020": 1,
        "undated": 1,
    }
    with pytest.raises(DataCheckError, match="undated"):
        jobs.journal_weights_incremental(
            spark, write_tables(tmp_path, papers=[*papers, {"paper_id": 3}]), out
        )


def test_person_profile_merges_two_author_ids(spark, tmp_path):
    library_authors = [{"name": "Ann Lee", "ids": ["L"]}]
    citations = [(7, 1), (8, 1), (8, 1), (1, 1), (7, 2), (8, 2), (9, 2)]
    data_dir = write_tables(
        tmp_path,
        papers=[
            {"paper_id": paper, "pub_year": year}
            for paper, year in [(1, 2001), (2, 2005), (3, None)]
        ],
        authors=[
            {"author_id": n, "normalized_name": "ann lee", "display_name": f"Ann {n}"}
            for n in (10, 11)
        ],
        paper_authors=[
            {"paper_id": p, "author_id": a}
            for p, a in [(1, 10), (1, 11), (2, 11), (3, 11)]
        ],
        library_papers=[
            {"library_id": "", "catalog_id": "1", "authors": library_authors}
        ],
        paper_references=[
            {"paper_id": citing, "cited_id": cited} for citing, cited in citations
        ],
    )
    runs = JobRunCache(spark, data_dir, tmp_path / "out")
    assert rows_of(runs["person_profiles"].rows) == [
        (10, "Ann 11", [10, 11], ["L"], [], [], 3, 2001, 2005, 5, 2)
    ]
    assert {("library_id", 4, 0, 0), ("library_author_id", 4, 2, 1)} <= set(
        rows_of(runs["author_link_profile"].rows)
    )


def test_topic_training_counts_every_token(spark):
    documents_df = spark.range(3000).selectExpr(
        "array(int(id), 3000, 3000) AS features"
    )
    topics = Topics.from_counts(
        np.arange(3001, dtype=np.int32), np.random.default_rng(0).random((3001, 4))
    )
    assert compute_expected_counts(documents_df, topics).sum(axis=1) == pytest.approx(
        [1] * 3000 + [6000], rel=1e-3
    )


def test_vector_jobs_support_768_dimensional_embeddings(spark, tmp_path):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(2, 768))
    vectors = [
        ((centroids[n % 2] + rng.normal(size=768)) * 10.0 ** (10 * n - 200)).tolist()
        for n in range(40)
    ]
    invalid = {
        "missing": [],
        "wrong_length": [1.0],
        "not_finite": [None] * 768,
        "zero": [0.0] * 768,
    }
    pq.write_table(
        pa.table({"id": range(44), "v": vectors + list(invalid.values())}),
        tmp_path / "delivered",
    )
    rows = jobs.import_model_vectors(
        spark, str(tmp_path / "delivered"), "id", "v", "large", str(tmp_path)
    ).collect()
    assert {row.entity_id: row.status for row in rows} == {
        str(n): s for n, s in enumerate(["ok"] * 40 + [*invalid])
    }
    assert [
        np.linalg.norm(row.unit_vector) for row in rows if row.unit_vector
    ] == pytest.approx([1] * 40)

    data_dir = write_tables(
        tmp_path / "tables",
        papers=[{"paper_id": n, "pub_year": 2000 + n} for n in range(44)],
        library_papers=[
            {"library_id": str(n), "catalog_id": str(n)} for n in range(44)
        ],
        paper_subjects=[
            {"paper_id": n, "subject_id": n % 2, "score": 1.0} for n in range(44)
        ],
        catalog_terms=[
            {"term_id": n, "kind": "subject", "subject_level": 0} for n in range(2)
        ],
    )
    opts = {"model_table": str(tmp_path / "models/large")}
    assert [
        len(row.embedding)
        for row in jobs.paper_embedding_export(spark, data_dir, **opts).collect()
    ] == [768] * 40
    assert sorted(jobs.field_classifier(spark, data_dir, **opts).collect()) == [
        (n, n % 2, n % 2) for n in range(18, 40)
    ]
    neighbours = jobs.approx_similar_papers(spark, data_dir, **opts).collect()
    assert len(neighbours) == 400 and all(
        row.paper_id % 2 == row.neighbour_id % 2 for row in neighbours
    )


def test_merge_preserves_extra_columns(spark, tmp_path):
    shared_fields = {
        "normalized_names": "lab",
        "urls": "lab.example",
        "country_code": "AA",
    }
    rows = [
        {"aff_id": "t", "directory_id": "d", **shared_fields},
        {"aff_id": "p", **shared_fields},
    ]
    data_dir = write_tables(tmp_path, organisations=rows)
    organisations = pq.read_table(tmp_path / "organisations.parquet")
    for name, values in {
        "funders": ["b||a", "c||a"],
        "email": ["", "p@lab.example"],
        "staff": [5, 9],
    }.items():
        organisations = organisations.append_column(name, [values])
    pq.write_table(organisations, tmp_path / "organisations.parquet")
    merged_df = jobs.publish_full_registry(
        spark, data_dir, ["funders"], ["email", "staff"], str(tmp_path / "out")
    )
    assert rows_of(merged_df) == [
        ("t", "_d", 2, None, ["a", "b", "c"], "p@lab.example", 5)
    ]
    assert read_single_file_export(tmp_path / "out/full_registry.csv")[1][-3:] == [
        "a||b||c",
        "p@lab.example",
        "5",
    ]


def test_counts_each_work_once_per_institution(spark, tmp_path):
    def make_author(author_id: str, *institutions: str) -> dict:
        return {
            "author": {"id": author_id},
            "institutions": [{"id": institution} for institution in institutions],
        }

    review = {"systematic": [0], "review": [1]}
    works = [
        {
            "id": "W1",
            "cited_by_count": 4,
            "authorships": [make_author("A", "I1"), make_author("B", "I1", "I2")],
        },
        {
            "id": "W2",
            "is_retracted": True,
            "abstract_inverted_index": review,
            "authorships": [make_author("A", "I1")],
        },
    ]
    lines = [
        {"line_no": n, "delivered_at": DELIVERY_TIMESTAMP, "line": json.dumps(work)}
        for n, work in enumerate(works * 2)
    ]
    expected = [("I1", None, 2, 2, 1, 1, 1, 4), ("I2", None, 1, 1, 1, 0, 0, 4)]
    data_dir = write_tables(tmp_path, works_dump=lines)
    out = str(tmp_path / "out")
    assert rows_of(jobs.works_institution_report(spark, data_dir, out)) == expected
    assert (
        rows_of(jobs.works_institution_report(spark, works_table=f"{out}/works"))
        == expected
    )


def test_entity_table_extracts_match_dump_extracts(spark, awkward, tmp_path):
    expected = awkward["kb_stored_extracts"].rows
    index_df = jobs.kb_stored_extracts(
        spark, out_dir=str(tmp_path), entity_table=str(awkward.out_dir / "entities")
    )
    assert_same_rows(index_df.toArrow(), expected)
    for name in (
        "kb_conferences",
        "kb_countries",
        "kb_journals",
        "kb_organisations",
        "kb_publishers",
    ):
        assert_same_rows(
            pq.read_table(tmp_path / name),
            jobs.JOBS[name](spark, awkward.data_dir).toArrow(),
        )


@pytest.mark.parametrize(
    "names",
    [
        (
            "signature_link_export",
            "works_author_rows",
            "review_phrase_filter",
            "works_dump_load",
        ),
        ("kb_dump_convert", "kb_journals", "kb_claim_values", "kb_entity_extract"),
    ],
)
def test_jobs_sharing_output_dir_parse_dump_once(
    spark, data_root, tmp_path, capsys, names
):
    runs = JobRunCache(spark, str(data_root / "sf0.001"), tmp_path)
    for df in (df for name in names for df in runs[name].frames):
        df.explain("formatted")
    assert (
        len(re.findall("^.*from_json.*$", capsys.readouterr().out, re.MULTILINE)) == 1
    )
