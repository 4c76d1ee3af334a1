import inspect
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from citeloom.jobs import JOBS
from tests.awkward import write_edge_case_tables
from tests.support import write_tables


@dataclass
class JobRun:
    """A job's collected result and every DataFrame it wrote or returned."""

    rows: pa.Table
    frames: list[DataFrame]


class JobRunCache(dict):
    """Run each job on first access and cache the result. All jobs share the same input tables and output directory."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: Path):
        super().__init__()
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir

    def __missing__(self, name: str) -> JobRun:
        options = (
            {"out_dir": str(self.out_dir)}
            if "out_dir" in inspect.signature(JOBS[name]).parameters
            else {}
        )
        with mock.patch.object(
            DataFrameWriter,
            "__init__",
            autospec=True,
            side_effect=DataFrameWriter.__init__,
        ) as spy:
            result = JOBS[name](self.spark, self.data_dir, **options)
        self[name] = JobRun(
            result.toArrow(), [result, *(call.args[1] for call in spy.call_args_list)]
        )
        return self[name]


@pytest.fixture(scope="session")
def sample(spark, sample_dir, tmp_path_factory) -> JobRunCache:
    return JobRunCache(spark, sample_dir, tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def awkward(spark, data_root, tmp_path_factory) -> JobRunCache:
    base_dir = tmp_path_factory.mktemp("awkward")
    return JobRunCache(
        spark,
        write_edge_case_tables(data_root / "sf0.001", base_dir / "tables"),
        base_dir / "out",
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> JobRunCache:
    base_dir = tmp_path_factory.mktemp("empty")
    return JobRunCache(spark, write_tables(base_dir / "tables"), base_dir / "out")
