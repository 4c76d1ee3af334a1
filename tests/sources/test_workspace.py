from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from citeloom.sources.formats import CSV
from citeloom.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    get_checkpoint_dir,
    tidy,
)
from citeloom.sources.workspace import Workspace
from tests.support import only_file_lines, write_tables


def test_scratch_tables_persist_in_checkpoint_dir_until_discarded(spark):
    scratch_df, metrics = materialize_with_metrics(spark.range(5), total=F.sum("id"))
    table_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
    assert metrics == {"total": 10} and table_dir.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    discard(scratch_df)
    assert not table_dir.exists() and table_dir.parent.exists()


def test_discard_ignores_published_tables_and_derived_dataframes(spark, tmp_path):
    published_df = Workspace(spark, None, str(tmp_path)).store("table", spark.range(3))
    derived_df = materialize(spark.range(3)).select("id")
    for df in (published_df, derived_df):
        discard(df)
        assert df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_stage_is_rebuilt_only_when_inputs_or_parameters_change(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")

    def count_stage_rows(num_rows: int, **parameters) -> int:
        workspace = Workspace(spark, data_dir, str(tmp_path / "out"), **parameters)
        return workspace.stage("numbers", lambda: spark.range(num_rows)).count()

    assert (count_stage_rows(1), count_stage_rows(2), count_stage_rows(3, limit=5)) == (
        1,
        1,
        3,
    )
    write_tables(tmp_path / "tables", authors=[{"author_id": 1}])
    assert count_stage_rows(4, limit=5) == 4


@pytest.mark.parametrize("concatenating", [False, True])
def test_export_writes_single_sorted_file_with_one_header(
    spark, tmp_path, many_partitions, concatenating
):
    # RawLocalFileSystem has no checksums, so it supports concat like HDFS.
    raw_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    out_dir = tmp_path / "with space"
    try:
        for key in raw_conf if concatenating else ():
            hadoop_conf.set(key, raw_conf[key])
        for num_rows in 100, 3, 0:
            Workspace(spark, None, str(out_dir)).export(
                "numbers.csv", spark.range(num_rows), CSV, [F.desc("id")]
            )
            assert only_file_lines(out_dir / "numbers.csv") == [
                "id",
                *map(str, reversed(range(num_rows))),
            ]
    finally:
        for key in raw_conf:
            hadoop_conf.unset(key)


def test_tidy_deletes_unreferenced_scratch_tables(spark):
    existing_df = materialize(spark.range(2))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())

    @tidy
    def inner():
        return materialize(materialize(existing_df))

    @tidy
    def outer():
        first_df, second_df = Workspace(spark, None).side_by_side(inner, inner)
        return materialize(first_df).union(second_df)

    assert (
        outer().count(),
        existing_df.count(),
        len(set(checkpoint_dir.iterdir()) - existing_paths),
    ) == (4, 2, 2)


def test_partitioned_export_overwrites_all_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for partition_value in ("old", "new"):
        df = spark.range(1).withColumn("part", F.lit(partition_value))
        Workspace(spark, None, str(tmp_path)).export_partitioned("export", df, "part")
    assert [path.name for path in (tmp_path / "export").glob("part=*")] == ["part=new"]


def test_concurrent_steps_preserve_order_and_propagate_local_properties_and_errors(
    spark,
):
    workspace = Workspace(spark, None)
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    assert workspace.side_by_side(
        spark.range(3).count, lambda: sc.getLocalProperty("owner")
    ) == [3, "caller"]
    sc.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        workspace.side_by_side(spark.range(3).count, lambda: 1 / 0)
