"""Tests for the stages, exports and reports that jobs write to their output directory."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from citeloom import jobs
from citeloom.plans.catalog.load import flat_schema, read_flat_table
from tests.support import (
    assert_same_rows,
    list_part_files,
    only_file_lines,
    read_single_file_export,
    read_report_rows,
    rows_of,
)

MULTIPART_EXPORTS = (
    "publisher_author_link",
    "signature_feature_rows",
    "kb_organisations",
)


def _read_part_lines(folder) -> list[bytes]:
    return [
        line
        for file in list_part_files(folder)
        for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    "job, file, separator",
    [
        ("journal_subject_weights", "journal_subject_weights.csv", ","),
        ("journal_subject_scores", "journal_subject_scores.csv", ","),
        ("papers_by_type_year", "papers_per_type_year.csv", ","),
        ("topic_corpus_expand", "topic_corpus_ids.csv", ","),
        ("topic_corpus_export", "topic_corpus.csv", ","),
        ("topic_corpus_metadata", "topic_metadata.csv", ";"),
        ("org_registry_merge", "registry_full.csv", ","),
        ("org_registry_merge", "registry_basic.csv", ","),
        ("org_case_lookup", "review_cases.csv", ","),
        ("affiliation_match_evaluation", "judged_matches.tsv", "\t"),
    ],
)
def test_delimited_export_writes_result_to_single_file(sample, job, file, separator):
    rows = sample[job].rows
    header, *records = read_single_file_export(sample.out_dir / file, separator)
    columns = [
        field.name
        for field in rows.schema
        if field.name in header and field.type in ("string", "int64")
    ]
    exported = sorted(
        [record[header.index(name)] for name in columns] for record in records
    )
    assert exported == sorted(
        ["" if value is None else str(value) for value in row]
        for row in rows_of(rows, *columns)
    )


@pytest.mark.parametrize(
    "job, files",
    [
        ("top_author_documents", "author_documents.json"),
        ("top_subject_documents", "subject_documents.json"),
        ("publisher_author_link", "publisher_links.json"),
        ("eval_citation_export", "evaluation_citations.json"),
        ("eval_embedding_export", "embeddings_eval_*.json"),
        ("eval_paper_match", "matched_eval_*.json"),
        ("paper_embedding_export", "paper_embeddings.json"),
        ("signature_feature_rows", "signatures.json"),
        ("kb_organisations", "kb_organisations.json"),
        ("kb_entity_extract", "entity.json"),
    ],
)
def test_json_export_has_one_line_per_row(sample, job, files):
    rows = sample[job].rows
    key = rows.column_names[0]
    read_lines = _read_part_lines if job in MULTIPART_EXPORTS else only_file_lines
    lines = [
        line
        for export_dir in sample.out_dir.glob(files)
        for line in read_lines(export_dir)
    ]
    assert sorted(json.loads(line)[key] for line in lines) == sorted(
        rows[key].to_pylist()
    )


def test_heading_facet_is_exported_without_merging_part_files(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.delattr("citeloom.sources.filesystem.SharedPath.join_parts")
    facet_df = jobs.topic_heading_facet(spark, sample_dir, out_dir=str(tmp_path))
    exported_df = spark.read.csv(
        str(tmp_path / "topic_heading_facet.csv"),
        header=True,
        multiLine=True,
        escape='"',
    )
    paper_ids = sorted(str(row.paper_id) for row in facet_df.collect())
    assert paper_ids and exported_df.columns == facet_df.columns
    assert sorted(row.paper_id for row in exported_df.collect()) == paper_ids


def test_weights_export_is_sorted_by_journal_and_descending_weight(sample):
    assert sample["journal_subject_weights"]
    _, *records = read_single_file_export(
        sample.out_dir / "journal_subject_weights.csv"
    )
    sort_keys = [(journal, -float(weight)) for journal, _, _, weight in records]
    assert sort_keys == sorted(sort_keys)


def test_publisher_counts_are_written_in_descending_order(sample):
    assert sample["publisher_venue_counts"]
    for table, count_col in (
        ("papers_per_publisher_venue", "n_papers"),
        ("papers_per_publisher", "publisher_total"),
    ):
        counts = [
            n
            for file in list_part_files(sample.out_dir / table)
            for n in pq.read_table(file)[count_col].to_pylist()
        ]
        assert counts == sorted(counts, reverse=True)


def test_linked_signatures_are_partitioned_and_counted_by_source(sample):
    counts = Counter(sample["signature_link_export"].rows["source"].to_pylist())
    partition_dirs = (sample.out_dir / "linked_signatures.json").glob("source=*")
    assert {path.name for path in partition_dirs} == {
        f"source={source}" for source in counts
    }
    assert {
        row["source"]: row["n_linked"]
        for row in read_report_rows(sample.out_dir, "linked_signatures")
    } == counts


def test_reports_match_job_results(sample):
    identities = sample["identity_graph_rows"].rows
    author_counts = {
        row["linkage"]: row["n_authors"]
        for row in read_report_rows(sample.out_dir, "identity_graph")
    }
    assert (
        author_counts["before"]
        >= author_counts["after"]
        == len(identities["author_id"].unique())
    )

    links = sample["publisher_author_link"].rows
    (coverage,) = read_report_rows(sample.out_dir, "publisher_links")
    assert (
        coverage["n_accounts"]
        >= coverage["n_linked"]
        == len(links["account_id"].unique())
    )

    papers = sample["triplet_paper_subset"].rows
    (counts,) = read_report_rows(sample.out_dir, "triplet_papers")
    sources = pq.read_table(sample.out_dir / "triplet_source_papers")
    assert (counts["n_papers"], counts["n_sources"]) == (len(papers), len(sources))

    id_counts = Counter(
        filter(None, sample["org_registry_merge"].rows["registry_id"].to_pylist())
    )
    duplicates = read_report_rows(sample.out_dir, "repeated_registry_ids")
    reported = {
        row["value"]: row["n_rows"]
        for row in duplicates
        if row["column_name"] == "registry_id"
    }
    assert reported == {value: n for value, n in id_counts.items() if n > 1}


def test_id_conflict_account_and_match_reports_have_correct_counts(sample):
    assert sample["org_directory_merge"]
    pair_counts = Counter(
        sample["org_match_candidates"].rows["directory_id"].to_pylist()
    )
    conflicts = read_report_rows(sample.out_dir, "contested_organisation_ids")
    reported = {
        row["value"]: row["n_pairs"]
        for row in conflicts
        if row["column_name"] == "directory_id"
    }
    assert reported == {value: n for value, n in pair_counts.items() if n > 1}

    person_ids = sample["publisher_account_summary"].rows["person_ids"].to_pylist()
    (report,) = read_report_rows(sample.out_dir, "publisher_accounts")
    assert (report["n_accounts"], report["n_with_person_id"]) == (
        len(person_ids),
        sum(map(bool, person_ids)),
    )

    n_by_id = Counter(
        name
        for name, found in rows_of(
            sample["eval_paper_match"].rows, "list_name", "by_id"
        )
        if found
    )
    assert {
        row["list_name"]: row["n_by_id"]
        for row in read_report_rows(sample.out_dir, "matched")
    } == n_by_id


def test_exports_subject_names_facets_and_citations(sample):
    names = {str(row[0]): row[1] for row in rows_of(sample["subject_alias_merge"].rows)}
    assert {
        row[0]: row[-1]
        for row in read_single_file_export(sample.out_dir / "subject_names.tsv", "\t")
    } == names

    facets = rows_of(
        sample["topic_corpus_facets"].rows, "paper_id", "facet", "facet_id"
    )
    _, *records = read_single_file_export(sample.out_dir / "topic_subject_facet.csv")
    assert sorted(row[:3] for row in records) == sorted(
        list(map(str, row)) for row in facets if row[1] == "subject"
    )

    corpus_ids = set(sample["topic_corpus_expand"].rows["paper_id"].to_pylist())
    references = set(
        rows_of(pq.read_table(f"{sample.data_dir}/paper_references.parquet"))
    )
    header, *records = read_single_file_export(sample.out_dir / "topic_citations.csv")
    citations = {
        (int(row[header.index("paper_id")]), int(row[header.index("cited_id")]))
        for row in records
    }
    citing_ids = {paper for paper, _ in citations}
    assert citations and citing_ids <= corpus_ids and citations <= references
    assert {
        pair for pair in references if pair[0] in citing_ids and pair[0] != pair[1]
    } <= citations


def _has_json_fields(line: str, *fields: str) -> bool:
    try:
        parsed = json.loads(line)
    except ValueError:
        return False
    return isinstance(parsed, dict) and all(
        parsed.get(field) is not None for field in fields
    )


def test_malformed_work_lines_are_quarantined(awkward):
    assert awkward["works_dump_load"]
    lines = rows_of(
        pq.read_table(f"{awkward.data_dir}/works_dump.parquet"), "line_no", "line"
    )
    malformed = [row for row in lines if not _has_json_fields(row[1], "id")]
    assert (
        malformed
        and rows_of(pq.read_table(awkward.out_dir / "rejected_work_lines")) == malformed
    )


def test_malformed_entity_lines_are_quarantined(awkward):
    assert awkward["kb_dump_convert"]
    lines = rows_of(pq.read_table(f"{awkward.data_dir}/entity_dump.parquet"))
    malformed = [
        row
        for row in lines
        if len(row[1]) > 10
        and not _has_json_fields(row[1].removesuffix(","), "id", "type")
    ]
    assert (
        malformed
        and rows_of(pq.read_table(awkward.out_dir / "rejected_entity_lines"))
        == malformed
    )


def test_entity_table_preserves_claim_order_and_values(sample):
    assert sample["kb_dump_convert"]
    lines = dict(rows_of(pq.read_table(f"{sample.data_dir}/entity_dump.parquet")))
    for entity in pq.read_table(sample.out_dir / "entities").to_pylist():
        by_property = (
            json.loads(lines[entity["line_no"]].removesuffix(",")).get("claims") or {}
        )
        source_values = [
            claim["mainsnak"].get("datavalue", {})
            for claims in by_property.values()
            for claim in claims
        ]
        for claim, datavalue in zip(entity["claims"], source_values, strict=True):
            actual = claim["main_snak"]["value"]
            expected = datavalue.get("value")
            assert (
                json.loads(actual) if isinstance(expected, dict) else actual
            ) == expected


def test_sample_loads_as_catalog_and_sampling_is_idempotent(spark, sample, tmp_path):
    expected = sample["venue_sample_export"].rows
    export_dir = sample.out_dir / "sample"
    for table in (
        "papers",
        "authors",
        "paper_authors",
        "paper_references",
        "paper_subjects",
    ):
        df = (
            spark.read.parquet(f"{export_dir}/{table}.parquet")
            .select(*flat_schema(table).names)
            .replace("", None)
        )
        assert len(list_part_files(export_dir / f"{table}.tsv")) == 1
        assert_same_rows(
            read_flat_table(spark, f"{export_dir}/{table}.tsv", table).toArrow(),
            df.toArrow(),
        )
        (tmp_path / f"{table}.parquet").symlink_to(export_dir / f"{table}.parquet")
    (tmp_path / "catalog_terms.parquet").symlink_to(
        f"{sample.data_dir}/catalog_terms.parquet"
    )
    assert_same_rows(jobs.venue_sample_export(spark, str(tmp_path)).toArrow(), expected)
