"""Tests that streaming results match the batch SQL specifications regardless of arrival order or restarts."""

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from citeloom import jobs
from citeloom.plans.specification import build_specification_sql
from citeloom.streaming.batches import BatchTable
from tests.support import assert_same_rows, rows_of, run_sql, write_table

# Job name -> (source table, sink table, whether the job reads static tables).
STREAMS = {
    "upsert_works": ("works_dump", "current_works", False),
    "monitor_updates": ("works_dump", "daily_updates", False),
    "convert_arriving_entities": ("entity_dump", "class_counts", False),
    "link_arriving_records": ("author_records", "arrived_person_links", True),
    "admit_cited_papers": ("paper_references", "admitted_papers", True),
}


def _fail_after_write(batch: int):
    """Fail after the micro-batch is written but before the stream commits it, forcing a replay on restart."""
    original = BatchTable.write

    def write(self, df, batch_id):
        result = original(self, df, batch_id)
        if batch_id == batch:
            raise RuntimeError("stopped by the test")
        return result

    return mock.patch.object(BatchTable, "write", write)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_spec_with_out_of_order_input_and_batch_replay(
    spark, sample_dir, tmp_path, name
):
    source_table, sink_table, reads_static_tables = STREAMS[name]
    rows = pq.read_table(f"{sample_dir}/{source_table}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    source_dir = tmp_path / "deliveries"
    source_dir.mkdir()
    options = {
        "deliveries_dir": str(source_dir),
        "out_dir": str(tmp_path / "out"),
        "files_per_batch": 1,
    }
    options |= {"data_dir": sample_dir} if reads_static_tables else {}

    for file_index in (0, 1):
        write_table(
            source_dir / f"{file_index}.parquet", source_table, rows[file_index::3]
        )
    with _fail_after_write(batch=1), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        jobs.JOBS[name](spark, **options)
    write_table(source_dir / "2.parquet", source_table, rows[2::3])
    result = jobs.JOBS[name](spark, **options).toArrow()
    assert len(result) > 0
    assert_same_rows(result, run_sql(build_specification_sql(sink_table), sample_dir))


def test_state_partitions_setting_applies_only_to_stream(spark, tmp_path):
    (tmp_path / "deliveries").mkdir()
    write_table(tmp_path / "deliveries/0.parquet", "works_dump", [])
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.monitor_updates(
        spark, str(tmp_path / "deliveries"), str(tmp_path / "out"), state_partitions=2
    )
    assert {
        path.name
        for path in tmp_path.glob("out/checkpoints/daily_updates/state/0/[0-9]*")
    } == {"0", "1"}
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_snapshots_compact_earlier_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    table = BatchTable(
        spark,
        str(tmp_path),
        "key bigint, amount bigint",
        sum_by_key,
        batches_per_snapshot=2,
    )
    assert rows_of(table.read()) == []
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.write(
            spark.range(1).selectExpr("id AS key", f"{10**batch_id}L AS amount"),
            batch_id,
        )
    # An interrupted batch leaves a directory without a _SUCCESS marker.
    (tmp_path / "0000000005-snapshot").mkdir()
    assert rows_of(table.read()) == [(0, 11_111)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "0000000003-snapshot",
        "0000000004-changes",
    }
