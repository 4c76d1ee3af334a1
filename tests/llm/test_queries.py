import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from citeloom.llm import queries
from citeloom.plans.specification import build_specification_sql
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def docs(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.nearest_embeddings, queries.deduplicated_lines],
)
def test_query_matches_sql_specification(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir).toArrow(),
        run_sql(build_specification_sql(query.__name__), sample_dir),
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, docs):
    held_out = [
        row
        for row in queries.document_languages(spark, sample_dir).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.95 * len(held_out)


def test_flags_documents_containing_benchmark_items(spark, sample_dir, docs):
    benchmark_texts = [
        text.lower()
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected_ids = {
        doc_id
        for doc_id, row in docs.items()
        if any(item in row["text"].lower() for item in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.contaminated_documents(spark, sample_dir).collect()
        if row.contaminated
    }
    assert expected_ids and flagged_ids == expected_ids


def test_shards_are_balanced_by_byte_size(spark, sample_dir, docs):
    assignments = queries.document_shards(spark, sample_dir).collect()
    loads = Counter()
    for row in assignments:
        text_bytes = docs[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        loads[row.shard] += row.size
    max_doc_size = max(row.size for row in assignments)
    assert len(assignments) == len(docs) and all(
        abs(loads[shard] - loads.total() / 8) <= max_doc_size for shard in range(8)
    )
