"""Helpers for reading corpus tables, deduplicating rows by ID and limiting the Arrow batch size."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.joins import broadcast_if_small
from citeloom.sources.scratch import materialize_with_metrics
from citeloom.sources.tables import ensure_parallelism, table_path

BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``benchmark``, ``pages`` or ``embeddings``."""
    return ensure_parallelism(spark.read.parquet(table_path(data_dir, table_name)))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate by key, keeping the row with the greatest ``content``.

    The key column alone is checked for duplicates first, so full rows are not shuffled if keys are already unique.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    if (
        not keyed_df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .count()
    ):
        return keyed_df
    sort_key = F.struct(F.col(content).isNotNull(), content)
    return (
        keyed_df.groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``, preserving the schema and column order."""
    excluded_ids, metrics = materialize_with_metrics(
        excluded_docs.select("doc_id"), rows=F.count("*")
    )
    return docs.join(
        broadcast_if_small(excluded_ids, metrics["rows"]),
        docs["doc_id"] == excluded_ids["doc_id"],
        "left_anti",
    )


def in_small_batches(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a document operator to cap the Arrow batches sent to Python at ``BATCH_BYTES`` during the call.

    Several copies of each batch are held in off-heap memory, and the default limit is 64 MB per batch.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        previous_limit = conf.get(_BATCH_BYTES_CONFIG_KEY)
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.set(_BATCH_BYTES_CONFIG_KEY, previous_limit)

    return wrapper
