"""I/O for a single job run: read input tables, and write stages, results, exports and reports."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citeloom.sources.filesystem import SharedPath
from citeloom.sources.formats import CORRUPT_RECORD_COLUMN, TextFormat
from citeloom.sources.scratch import PLAIN_ENCODING, create_scratch_folder, tidy
from citeloom.sources.tables import SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Workspace:
    """A run's input and output directories, plus the extra files and parameters that its stages depend on.

    Without ``out_dir``, output goes to a shared scratch directory that is deleted when the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        out_dir: str | None = None,
        files: Sequence[str | None] = (),
        **parameters,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._out_dir = out_dir
        self._files = [str(file) for file in files if file]
        self._parameters = parameters
        self._stages: dict[str, DataFrame] = {}
        self._folder = out_dir
        self._folder_lock = Lock()

    def path(self, name: str) -> str:
        with self._folder_lock:
            self._folder = self._folder or create_scratch_folder(self.spark)
        return f"{self._folder}/{name}"

    def side_by_side(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently and return their results in order.

        This lets one step's tasks use the cores that another leaves idle.
        """
        with ThreadPoolExecutor(len(steps)) as pool:
            futures = [
                pool.submit(
                    copy_context().run, inheritable_thread_target(self.spark)(step)
                )
                for step in steps
            ]
        return [future.result() for future in futures]

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    def store(
        self, name: str, rows: DataFrame, files: int | None = None, **options: str
    ) -> DataFrame:
        """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it."""
        (rows.repartition(files) if files else rows).write.options(**options).mode(
            "overwrite"
        ).parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def store_intact(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the valid rows from a validating reader, and quarantine corrupt ones under ``rejected/<name>``.

        The source files are scanned a second time only if they contain corrupt records.
        """
        observation = Observation()
        is_corrupt = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
        observed = rows.observe(
            observation, F.count(CORRUPT_RECORD_COLUMN).alias("damaged")
        )
        valid_rows = self.store(
            name, observed.filter(~is_corrupt).drop(CORRUPT_RECORD_COLUMN)
        )
        if n_corrupt := observation.get["damaged"]:
            log.warning("%d damaged lines of %s are set aside", n_corrupt, name)
        if n_corrupt or self._out_dir:
            self.store(
                f"rejected/{name}",
                rows.filter(is_corrupt) if n_corrupt else rows.limit(0),
            )
        return valid_rows

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint a step of a long job so that an interrupted run can resume from it.

        ``build`` is skipped if a previous run completed the stage with the same inputs and parameters.
        """
        completed = self.completed_stage(name)
        return (
            tidy(lambda: self.store_stage(name, build(), **PLAIN_ENCODING))()
            if completed is None
            else completed
        )

    def store_stage(
        self, name: str, rows: DataFrame, files: int | None = None, **options: str
    ) -> DataFrame:
        """Write a table and mark it as a completed stage, which later jobs with the same ``out_dir`` can reuse."""
        self._stages[name] = self.store(name, rows, files, **options)
        if self._out_dir:
            self._marker(name).write()
        return self._stages[name]

    def completed_stage(self, name: str) -> DataFrame | None:
        """Return the stage if this or a previous run completed it with the same inputs and parameters, else None."""
        if name not in self._stages and self._out_dir and self._marker(name).exists():
            log.info("continuing from the stored stage %s", name)
            self._stages[name] = self.spark.read.parquet(self.path(name))
        return self._stages.get(name)

    def _marker(self, name: str) -> SharedPath:
        return SharedPath(
            self.spark, self.path(f"{name}/_COMPLETE_{self._inputs_digest}")
        )

    @cached_property
    def _inputs_digest(self) -> str:
        names = [table_path(self.data_dir, table) for table in SCHEMAS] + self._files
        paths = {name: SharedPath(self.spark, name) for name in names}
        file_stats = [
            (name, path.size(), path.modified())
            for name, path in paths.items()
            if path.exists()
        ]
        state = (file_stats, sorted(self._parameters.items()))
        return hashlib.sha256(repr(state).encode()).hexdigest()[:16]

    def export(
        self,
        name: str,
        rows: DataFrame,
        text_format: TextFormat,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Export rows to a directory with a single text file, overwriting any previous export.

        Rows are sorted and formatted in parallel; only the finished part files are concatenated.
        """
        writer = text_format.writer(rows.orderBy(*order) if order else rows)
        writer.options(header=False, **_NO_SUCCESS_MARKER).mode("overwrite").save(
            self.path(name)
        )
        file_name = f"part-00000.{name.rpartition('.')[2]}"
        SharedPath(self.spark, self.path(name)).join_parts(
            file_name, text_format.heading(rows.columns).encode()
        )
        SharedPath(self.spark, self.path(f"{name}/_SUCCESS")).write()

    def export_parts(self, name: str, rows: DataFrame, text_format: TextFormat) -> None:
        """Export rows to a directory with one text file per task, overwriting any previous export."""
        text_format.writer(rows).mode("overwrite").save(self.path(name))

    def export_partitioned(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> None:
        """Export JSON Lines in parallel, partitioned by ``partition_col``, overwriting all existing partitions."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(partition_col).json(self.path(name))

    def report(self, name: str, metrics: DataFrame) -> None:
        """Write run metrics as JSON Lines under ``reports``, and log the first rows."""
        path = self.path(f"reports/{name}")
        metrics.write.mode("overwrite").json(path, ignoreNullFields=False)
        if log.isEnabledFor(logging.INFO):
            for row in self.spark.read.text(path).take(20):
                log.info("%s: %s", name, row.value)
