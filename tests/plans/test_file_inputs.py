"""Tests for jobs that read raw files instead of tables. All file contents are synthetic."""

import datetime
import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from citeloom import jobs
from citeloom.plans.catalog.load import CATALOG_TABLES
from citeloom.plans.catalog.release import RELEASE_SCHEMAS
from citeloom.sources.tables import SCHEMAS, read_table
from tests.support import list_part_files, read_report_rows, rows_of, write_tables


def _file(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def _format_tsv_record(columns: str, **values) -> str:
    return "\t".join(
        str(values.get(name, "")) for name in StructType.fromDDL(columns).names
    )


def test_load_catalog_reads_table_from_multiple_files(spark, tmp_path):
    for table in CATALOG_TABLES:
        _file(tmp_path / f"{table}.tsv/empty")
    _file(
        tmp_path / "authors.tsv/one",
        _format_tsv_record(
            SCHEMAS["authors"], author_id=1, display_name='"A ""B""\t\\\n "'
        ),
    )
    _file(
        tmp_path / "authors.tsv/two.gz",
        _format_tsv_record(SCHEMAS["authors"], author_id=2, created_date="2020-02-29"),
    )
    profile_df = jobs.load_catalog(
        spark, str(tmp_path), str(tmp_path / "out"), line_breaks=True
    )
    assert ("authors", "display_name", 2, 1, 1, 9) in rows_of(profile_df)
    authors_df = read_table(spark, str(tmp_path / "out"), "authors")
    assert rows_of(authors_df, "author_id", "display_name", "created_date") == [
        (1, 'A "B"\t\\\n ', None),
        (2, None, datetime.date(2020, 2, 29)),
    ]


def test_import_release_writes_tables_for_downstream_jobs(spark, tmp_path):
    def write_release_file(table: str, *records: dict, shard: str = "0") -> None:
        _file(
            tmp_path / f"{table}.tsv/{shard}",
            *(
                _format_tsv_record(RELEASE_SCHEMAS[table], **record)
                for record in records
            ),
        )

    index_record = {
        "paper_id": 1,
        "abstract_index": '{"InvertedIndex":{"works":[1],"It":[0]}}',
    }
    write_release_file(
        "papers",
        {"paper_id": 1, "title": '"Unclosed'},
        {"paper_id": 2, "title": "Other"},
    )
    write_release_file("abstract_indexes", index_record)
    write_release_file("abstract_indexes", index_record, shard="1")
    write_release_file(
        "subjects",
        *(
            {"term_id": term_id, "normalized_name": f"s{term_id}"}
            for term_id in range(1, 5)
        ),
    )
    write_release_file(
        "subject_children",
        *({"parent_id": parent_id, "term_id": 4} for parent_id in (3, 1, 2, 2)),
    )
    write_release_file(
        "subject_attributes",
        *({"term_id": 4, "attribute_type": n, "value": f"v{n}"} for n in (2, 3)),
    )
    write_release_file("kb_aliases", {"term_id": 4, "aliases": "four|vier"})
    write_release_file("journals", {"term_id": 9, "issn": "0000-0000"})
    output_dir = str(tmp_path / "out")

    row_counts = dict(rows_of(jobs.import_release(spark, str(tmp_path), output_dir)))
    assert (
        row_counts["papers"],
        row_counts["catalog_terms"],
        row_counts["authors"],
    ) == (2, 5, 0)
    assert rows_of(read_table(spark, output_dir, "papers"), "paper_id", "title") == [
        (1, '"Unclosed'),
        (2, "Other"),
    ]
    assert rows_of(jobs.abstract_text_rebuild(spark, output_dir)) == [
        (1, "It works"),
        (2, None),
    ]
    subject_df = read_table(spark, output_dir, "catalog_terms").filter("term_id = 4")
    detail_columns = ("parent_id", "second_parent_id", "source_pages", "kb_aliases")
    assert rows_of(subject_df, *detail_columns) == [(1, 2, ["v3"], ["four|vier"])]
    rollup_df = jobs.subject_hierarchy_rollup(spark, output_dir)
    assert rows_of(rollup_df, "subject_id", "n_descendants") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


@pytest.mark.parametrize("schema_source", ["declared", "json", "sample"])
def test_load_library_supports_each_schema_source(spark, tmp_path, schema_source):
    records = [
        {
            "library_id": "a",
            "doi": "10.1/AB",
            "pub_year": 2001,
            "study_fields": ["Art", None],
        },
        {"library_id": "b", "doi": "", "study_fields": []},
    ]
    part_file = _file(tmp_path / "dump/part.gz", *map(json.dumps, records))
    _file(tmp_path / "dump/manifest.txt", "part.gz")
    options = {
        "declared": {},
        "json": {"schema_json": StructType.fromDDL(SCHEMAS["library_papers"]).json()},
        "sample": {"sample_file": part_file},
    }
    library_df = jobs.load_library(
        spark, str(tmp_path / "dump"), **options[schema_source]
    )
    assert rows_of(
        library_df, "library_id", "doi", "pub_year", "study_fields", "authors"
    ) == [
        ("a", "10.1/ab", 2001, ["Art", None], None),
        ("b", "", None, [], None),
    ]


def test_load_library_with_all_columns(spark, tmp_path):
    _file(
        tmp_path / "dump/part.gz",
        json.dumps({"library_id": "a", "pids": [{"scheme": "doi", "value": "x"}] * 2}),
    )
    jobs.load_library(
        spark, str(tmp_path / "dump"), str(tmp_path / "out"), all_columns=True
    )
    assert rows_of(
        jobs.multi_id_records(spark, str(tmp_path / "out")), "library_id", "dois"
    ) == [("a", ["x"])]


def test_imported_feed_files_deduplicate_to_latest_version(spark, tmp_path):
    for day in (1, 2):
        record = {
            "id": "https://works.example/W1",
            "updated_date": f"2022-10-0{day}T00:00:00",
            "title": f"v{day}",
        }
        _file(
            tmp_path / f"feed/day={day}/part.gz", json.dumps(record), '{"id":"cut off'
        )
    _file(tmp_path / "feed/manifest", '{"id":"no work"}')
    output_dir = str(tmp_path / "out")
    jobs.import_feed_files(spark, str(tmp_path / "feed"), output_dir)
    assert read_table(spark, output_dir, "works_dump").dropna().count() == 4
    assert rows_of(jobs.works_dump_load(spark, output_dir), "work_id", "title") == [
        ("W1", "v2")
    ]


def test_convert_dump_file_writes_entities_for_downstream_jobs(spark, tmp_path):
    claim = {
        "mainsnak": {
            "property": "P31",
            "datavalue": {"type": "entity", "value": {"id": "Q6256"}},
        }
    }
    country_json = json.dumps(
        {"id": "Q1", "type": "item", "claims": {"P31": [claim]}}
    ).replace("Q6256", "\\u00516256")
    dump_file = _file(
        tmp_path / "dump.json.gz",
        "[",
        f"{country_json},",
        '{"id":"Q2","type":"item"}',
        "]",
    )
    output_dir = str(tmp_path / "out")
    assert rows_of(
        jobs.convert_dump_file(spark, dump_file, output_dir, files=2), "id", "n_claims"
    ) == [("Q1", 1), ("Q2", 0)]
    assert rows_of(jobs.kb_countries(spark, output_dir), "id") == [("Q1",)]
    assert rows_of(jobs.kb_entity_extract(spark, output_dir, entity_id="Q2"), "id") == [
        ("Q2",)
    ]


def test_roll_up_sales_aggregates_consecutive_orders_by_priority(spark, tmp_path):
    sales_file = _file(
        tmp_path / "sales.csv",
        "region,order_key,priority,order_day,units",
        "North,3,H,10/2/2020,4",
        "North,1,h,9/30/2020,1",
        "North,2,H,9/30/2020,2",
        "North,4,L,10/10/2020,",
        "North,5,H,1/1/2021,16",
        "South,6,H,1/1/2021,32",
    )
    assert rows_of(
        jobs.roll_up_sales(spark, sales_file),
        "region",
        "run_no",
        "priority",
        "n_records",
        "units",
    ) == [
        ("North", 1, "h", 3, 7.0),
        ("North", 2, "L", 1, 0.0),
        ("North", 3, "H", 1, 16.0),
        ("South", 1, "H", 1, 32.0),
    ]


def test_roll_up_sales_with_custom_headers_and_extra_columns(spark, tmp_path):
    sales_file = _file(
        tmp_path / "sales.csv",
        "Area,Item,Urgency,Day,Order no.,Sold",
        'North,"nuts, salted",H,1/2/2020,7,3',
    )
    runs_df = jobs.roll_up_sales(
        spark, sales_file, headers=["Area", "Order no.", "Urgency", "Day", "Sold"]
    )
    assert rows_of(runs_df) == [("North", 1, "H", datetime.date(2020, 1, 2), 1, 3.0)]


def test_org_list_load_normalizes_tsv_fields(spark, tmp_path):
    row = _format_tsv_record(
        SCHEMAS["organisations"],
        aff_id="a",
        catalog_id=0,
        urls="https://b.example/||http://a.example/x",
    )
    orgs_df = jobs.org_list_load(spark, "", _file(tmp_path / "list.tsv", row))
    assert rows_of(orgs_df, "aff_id", "catalog_id", "urls", "names") == [
        ("a", None, ["a.examplex", "b.example"], [])
    ]


def test_topic_jobs_read_collection_and_heading_files(spark, tmp_path):
    citations = [
        {"paper_id": citing, "cited_id": cited}
        for citing, cited in [(1, 8), (2, 8), (1, 9), (3, 9)]
    ]
    input_dir = write_tables(tmp_path, paper_references=citations)
    collection_file = _file(
        tmp_path / "topic.csv",
        "entry,abstract,catalog_id",
        'a,"two\nlines",1',
        "b,text, 2",
        "c,,3",
    )
    corpus_df = jobs.topic_corpus_expand(
        spark, input_dir, threshold=1, collection_file=collection_file
    )
    assert rows_of(corpus_df) == [(1, True, 0), (2, True, 0), (8, False, 2)]
    headings_file = _file(
        tmp_path / "headings.tsv", "8\tD1\tLung\t\t\tTrue", "9\tD2\tHeart\t\t\tFalse"
    )
    facet_df = jobs.topic_heading_facet(
        spark, input_dir, headings_file, threshold=1, collection_file=collection_file
    )
    assert rows_of(facet_df) == [(8, "D1", "Lung", None, None, True)]


def test_id_and_triplet_files_filter_library_papers(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, library_papers=[{"library_id": library_id} for library_id in "aabcd"]
    )
    id_file = _file(tmp_path / "ids.txt", "a", "a", "c", "unknown")
    assert rows_of(
        jobs.eval_citation_export(spark, input_dir, id_file=id_file), "library_id"
    ) == [("a",), ("c",)]
    train_file = _file(tmp_path / "train.txt", "a||b|d")
    val_file = _file(tmp_path / "val.txt", "b")
    papers_df = jobs.triplet_paper_subset(
        spark, input_dir, train_file=train_file, val_file=val_file
    )
    assert rows_of(papers_df, "library_id", "is_source", "in_train", "in_val") == [
        ("a", True, True, False),
        ("b", True, True, True),
    ]


def test_document_topic_vectors_reads_vector_and_weight_files(spark, tmp_path):
    topics = [
        {"subject_id": n, "topic_no": n, "topic_vector": [float(n)] * 16}
        for n in (1, 5)
    ]
    row = jobs.document_topic_vectors(
        spark,
        "",
        weights_file=_file(
            tmp_path / "weights.tsv",
            "paper_id\tsubject_id\tscore",
            "7\t1\t0.75",
            "7\t5\t0.25",
        ),
        topics_file=_file(tmp_path / "topics.json", json.dumps(topics, indent=1)),
        vectors_file=_file(
            tmp_path / "own.json",
            json.dumps([{"paper_id": 7, "paper_vector": [-3] * 16}], indent=1),
        ),
    ).first()
    assert row.topic_mean == [2.0] * 16 and row.blend == pytest.approx([-1.0] * 16)
    assert (row.cos_topic_own, row.cos_own_blend) == (-1.0, 1.0)


def test_compare_signature_file_scores_all_pairs_as_single_block(spark, tmp_path):
    lines = (
        json.dumps(
            {"record_id": n, "coauthor_keys": ["x", f"y{n}"], "vector": [1.0, 0.0]}
        )
        for n in range(5)
    )
    pairs_df = jobs.compare_signature_file(
        spark, _file(tmp_path / "signatures.json", *lines)
    )
    expected_score = pytest.approx((1 + 1 + 1 / 3) / 4)
    assert rows_of(pairs_df, "record_a", "record_b", "score") == [
        (a, b, expected_score) for a in range(5) for b in range(a)
    ]


def _read_rejected_lines(output_dir: Path, dataset: str) -> list[str]:
    return sorted(
        pq.read_table(output_dir / "rejected" / dataset)["damaged_line"].to_pylist()
    )


def test_load_catalog_splits_file_into_partitions_and_quarantines_malformed_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    for table in CATALOG_TABLES:
        _file(tmp_path / f"{table}.tsv")
    malformed_lines = ["1\t", "1\t2\t3", "7", "x\t2"]
    _file(
        tmp_path / "paper_references.tsv",
        *(f"{paper_id}\t1" for paper_id in range(1000)),
        *malformed_lines,
    )
    profile_df = jobs.load_catalog(spark, str(tmp_path), str(tmp_path / "out"))
    assert ("paper_references", "paper_id", 1000, 1000, 1000, None) in rows_of(
        profile_df
    )
    assert len(list_part_files(tmp_path / "out/paper_references.parquet")) > 1
    assert (
        _read_rejected_lines(tmp_path / "out", "paper_references.parquet")
        == malformed_lines
    )


def test_release_and_library_loads_quarantine_malformed_lines(spark, tmp_path):
    output_dir = tmp_path / "out"
    _file(
        tmp_path / "papers.tsv",
        _format_tsv_record(RELEASE_SCHEMAS["papers"], paper_id=1),
        "the rest of a title\t2001",
    )
    assert (
        dict(rows_of(jobs.import_release(spark, str(tmp_path), str(output_dir))))[
            "papers"
        ]
        == 1
    )
    assert _read_rejected_lines(output_dir, "release/papers") == [
        "the rest of a title\t2001"
    ]

    malformed_lines = [
        '{"library_id":"b","title":"cut',
        '{"library_id":"c"}],"x":[1',
        '{"title":"no id"}',
    ]
    _file(tmp_path / "dump/part.gz", '{"library_id":"a"}', *malformed_lines)
    assert rows_of(
        jobs.load_library(spark, str(tmp_path / "dump"), str(output_dir)), "library_id"
    ) == [("a",)]
    assert _read_rejected_lines(output_dir, "library_papers.parquet") == malformed_lines


def test_load_author_records_with_and_without_ids(spark, tmp_path):
    output_dir = tmp_path / "out"
    ann_json = '{"first_name":"Ann","library_id":"p","affiliations":["U"]}'
    jobs.load_author_records(
        spark,
        str(output_dir),
        signature_files=[
            _file(
                tmp_path / "hard.json.gz",
                ann_json,
                ann_json,
                '{"first_name":"Bo"}',
                '{"first_name":"cut',
            )
        ],
        publisher_file=_file(
            tmp_path / "authors.csv",
            "first_name,unused,record_id",
            '"Cy, Jr",x,7',
            "Di,x,seven",
        ),
        no_match_file=_file(
            tmp_path / "missed.tsv",
            "record_id\taffiliation\texpected_registry_id",
            "7\tLab\tr1",
        ),
    )
    columns = (
        "record_id",
        "source",
        "first_name",
        "affiliations",
        "expected_registry_id",
        "match_position",
    )
    assert sorted(
        read_table(spark, str(output_dir), "author_records").select(*columns).collect()
    ) == [
        (7, "publisher", "Cy, Jr", ["Lab"], "r1", -2),
        (8, "set_hard", "Bo", None, None, None),
        (9, "set_hard", "Ann", ["U"], None, None),
    ]
    counts_by_source = {
        row["source"]: row["n_records"]
        for row in read_report_rows(output_dir, "author_records")
    }
    assert counts_by_source == {"publisher": 1, "set_hard": 2}
    assert _read_rejected_lines(output_dir, "record_files/set_hard") == [
        '{"first_name":"cut'
    ]
    assert jobs.load_author_records(spark).count() == 0


def test_load_evaluation_lists_preserves_order_and_quarantines_malformed_lines(
    spark, tmp_path
):
    _file(tmp_path / "cite/1.gz", '{"id":"cut', '{"id":"z","authors":[]}')
    _file(
        tmp_path / "cite/2.gz",
        '{"id":"a","title":"the larger file, which Spark reads first"}',
        "{}",
    )
    recommend_file = _file(tmp_path / "recommend.gz", '{"paper_id":"a","year":2001}')
    classify_file = _file(tmp_path / "empty")
    output_dir = Path(
        write_tables(tmp_path / "out", library_papers=[{"library_id": "a"}])
    )
    entries_df = jobs.load_evaluation_lists(
        spark, str(tmp_path / "cite"), recommend_file, classify_file, str(output_dir)
    )
    assert rows_of(
        entries_df, "list_name", "position", "entry", "pub_year", "author_ids"
    ) == [
        ("eval_cite", 1, "z", None, []),
        ("eval_cite", 2, "a", None, None),
        ("eval_cite", 3, None, None, None),
        ("eval_recommend", 1, "a", 2001, None),
    ]
    assert {"list_name": "all", "n_rows": 4, "n_entries": 2} in read_report_rows(
        output_dir, "evaluation_lists"
    )
    assert _read_rejected_lines(output_dir, "evaluation_lines") == ['{"id":"cut']
    assert rows_of(
        jobs.eval_paper_match(spark, str(output_dir)), "entry", "library_id"
    ) == [("a", "a")] * 2 + [("z", None)]
