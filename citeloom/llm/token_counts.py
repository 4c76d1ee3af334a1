"""Token counting with a content-addressed cache, so that the same tokenizer never encodes a text twice."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.arrays import iter_text_slices
from citeloom.llm.corpus import in_small_batches, select_texts
from citeloom.llm.tokenizer import ENCODER_SLICE_BYTES, Tokenizer
from citeloom.operators.joins import skew_safe_join, broadcast_if_small
from citeloom.sources.filesystem import SharedPath
from citeloom.sources.scratch import (
    PLAIN_ENCODING,
    discard,
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

_COUNTS_SCHEMA = "content_digest binary, n_tokens bigint"


class TokenCountCache:
    """Cached token counts for one tokenizer version, stored as a partition of an append-only Parquet table."""

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: Tokenizer):
        self._spark = spark
        self._path = f"{cache_dir}/tokenizer_digest={tokenizer.version_digest()}"

    def counts(self) -> DataFrame:
        """Return one row per content digest, deduplicating entries appended by multiple runs."""
        if not SharedPath(self._spark, self._path).exists():
            return self._spark.range(0).selectExpr(
                "binary(NULL) AS content_digest", "id AS n_tokens"
            )
        cached_counts = self._spark.read.schema(_COUNTS_SCHEMA).parquet(self._path)
        return cached_counts.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, counts: DataFrame) -> None:
        counts.write.options(**PLAIN_ENCODING).mode("append").parquet(self._path)


def _encode(texts: DataFrame, tokenizer: Tokenizer, wordwise: bool) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in iter_text_slices(batches, ENCODER_SLICE_BYTES):
            encode = encode or tokenizer.encoder(wordwise)
            _, offsets = encode(batch["text"])
            yield pa.record_batch(
                {
                    "content_digest": batch["content_digest"],
                    "n_tokens": np.diff(offsets),
                }
            )

    return texts.mapInArrow(count_batch_tokens, _COUNTS_SCHEMA)


@in_small_batches
def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, cache_dir: str | None = None
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, encoding only distinct texts missing from the cache.

    Normalisation never changes the token count: a null text is treated as empty, and whitespace is collapsed if
    the tokenizer ignores it. New counts are appended to ``cache_dir``; if it is not set, a new temporary cache is
    used, which lasts for the lifetime of the application. Ids are passed through, so they may be null or duplicated.
    Empty input returns no rows.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(spark, cache_dir or create_scratch_folder(spark), tokenizer)
    wordwise = tokenizer.is_wordwise()
    normalised = (
        F.regexp_replace("text", r"\s{2,}|[\t-\r]", " ") if wordwise else F.col("text")
    )
    texts = (
        select_texts(docs)
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            normalised.alias("text"),
        )
        .withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    )
    digests = materialize(texts.drop("text"))
    cache_lookup = (
        digests.select("content_digest")
        .distinct()
        .join(cache.counts(), "content_digest", "left")
    )
    misses, metrics = materialize_with_metrics(
        cache_lookup.filter("n_tokens IS NULL").drop("n_tokens"), rows=F.count("*")
    )
    if metrics["rows"]:
        # Catalyst pushes a broadcast semi join below the aggregate, so few texts are shuffled when the cache is warm.
        distinct_texts = texts.groupBy("content_digest").agg(
            F.first("text").alias("text")
        )
        uncached_texts = distinct_texts.join(
            broadcast_if_small(misses, metrics["rows"]), "content_digest", "left_semi"
        )
        cache.append(_encode(uncached_texts, tokenizer, wordwise))
    discard(misses)
    return skew_safe_join(digests, cache.counts(), ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )
