"""Test that retries are idempotent: a task that fails after emitting output must not duplicate counts or writes."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from citeloom.llm import queries
from citeloom.llm.corpus import read_corpus_table
from tests.llm.test_personal_data import LABELLED_SCHEMA, labelled_line
from tests.support import assert_same_rows


def inject_transient_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def read_failing_once(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return inject_transient_failure(read_corpus_table(spark, data_dir, name))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.contaminated_documents,
        queries.document_token_counts,
        queries.packed_pieces,
        queries.archived_pages,
        queries.nearest_embeddings,
        queries.deduplicated_lines,
        queries.document_languages,
        queries.document_shards,
    ],
)
def test_result_is_unchanged_by_read_task_retries(spark, data_root, monkeypatch, query):
    data_dir = str(data_root / "sf0.001")
    expected = query(spark, data_dir).toArrow()
    monkeypatch.setattr(queries, "read_corpus_table", read_failing_once)
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_pii_summary_is_unchanged_by_training_and_tagging_task_retries(
    spark, data_root
):
    docs = read_corpus_table(spark, str(data_root / "sf0.001"), "documents")
    labelled_df = spark.createDataFrame(
        list(map(labelled_line, range(100))), LABELLED_SCHEMA
    )
    expected = queries.personal_data_summary(docs, labelled_df).toArrow()
    assert_same_rows(
        queries.personal_data_summary(
            inject_transient_failure(docs), inject_transient_failure(labelled_df)
        ).toArrow(),
        expected,
    )
