"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a DataFrame there as Parquet truncates its lineage. The table survives executor loss, supports column
pruning, and has size statistics that Spark uses to decide whether to broadcast it.
"""

import tempfile
import uuid
import weakref
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from citeloom.sources.filesystem import TemporaryFolder

# Intermediate tables are mostly ids and keys, for which dictionary encoding doubles write time and saves no space.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}

_folders_by_df: weakref.WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    weakref.WeakKeyDictionary()
)
_scoped_folders: ContextVar[dict[str, TemporaryFolder]] = ContextVar(
    "scratch tables of the innermost tidy call"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeloom-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> tuple[str, TemporaryFolder]:
    path = f"{get_checkpoint_dir(spark)}/citeloom-{uuid.uuid4().hex}"
    return path, TemporaryFolder(spark, path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _create_temp_folder(spark)[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary Parquet table, and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path, folder = _create_temp_folder(spark)
    rows.write.options(**PLAIN_ENCODING).mode("append").parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _folders_by_df[materialized] = _scoped_folders.get({})[path.rpartition("/")[2]] = (
        folder
    )
    return materialized


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute the given aggregate metrics in the same pass.

    Task retries are not double-counted, because the metrics are collected by the write tasks.
    """
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def discard(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`. This is a no-op for any other DataFrame."""
    folder = _folders_by_df.pop(df, None)
    if folder:
        folder.remove()


def tidy(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function so that the tables it materializes are deleted on return, unless its result reads them."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        created_folders: dict[str, TemporaryFolder] = {}
        token = _scoped_folders.set(created_folders)
        try:
            result = build(*args, **kwargs)
        finally:
            _scoped_folders.reset(token)
        referenced_names = (
            {file.split("/")[-2] for file in result.inputFiles()}
            if created_folders
            else ()
        )
        for name, folder in created_folders.items():
            if name in referenced_names:
                _scoped_folders.get({})[name] = folder
            else:
                folder.remove()
        return result

    return wrapper
