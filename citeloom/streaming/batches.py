"""Streaming file sources, and tables that micro-batches update exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeloom.sources.filesystem import SharedPath
from citeloom.sources.tables import SCHEMAS

FILES_PER_BATCH = 1_000
BATCHES_PER_SNAPSHOT = 32

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_table_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the declared schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark skips files modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)


def process_available(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` on every available micro-batch. The last batch may be replayed after a restart.

    ``state_partitions`` is fixed when the query first starts, and each partition writes one file per batch. It
    defaults to the session's number of shuffle partitions.
    """
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir
    )
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
    try:
        query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)
    query.awaitTermination()


class BatchTable:
    """A Parquet table with one directory per batch. Writes are idempotent: a replayed batch overwrites its directory.

    ``merge`` combines rows that share a key, for example by keeping the latest or summing counts. The table is
    merge-on-read, so the cost of a write depends only on the size of the batch. Periodically a batch writes a full
    merged snapshot, after which earlier directories are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._batches_per_snapshot = batches_per_snapshot

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append or upsert the rows of a batch, and return the data written for it."""
        padded_id = f"{batch_id:010d}"
        suffix = "changes"
        if self._merge and (batch_id + 1) % self._batches_per_snapshot == 0:
            suffix = "snapshot"
            df = df.unionByName(self._parts(before=padded_id))
        batch_dir = f"{self._path}/{padded_id}-{suffix}"
        (self._merge(df) if self._merge else df).write.mode("overwrite").parquet(
            batch_dir
        )
        return self._spark.read.schema(self._schema).parquet(batch_dir)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self._merge(self._parts()) if self._merge else self._parts()

    def _parts(self, before: str | None = None) -> DataFrame:
        batch_dirs = []
        for name in reversed(SharedPath(self._spark, self._path).children()):
            batch_dir = f"{self._path}/{name}"
            if (before is None or name < before) and SharedPath(
                self._spark, f"{batch_dir}/_SUCCESS"
            ).exists():
                batch_dirs.append(batch_dir)
                if name.endswith("snapshot"):
                    break
        return self._spark.read.schema(self._schema).parquet(*batch_dirs)
