"""Pipeline that converts raw documents into training sequences.

The stages are language filtering, line deduplication, near-duplicate removal, benchmark decontamination and
sequence packing. Each stage's output is materialized in the shared directory and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm.corpus import read_corpus_table
from citeloom.llm.decontamination import drop_contaminated
from citeloom.llm.jaccard.join import drop_near_duplicates
from citeloom.llm.language_id import filter_known_languages, train_language_models
from citeloom.llm.line_dedup import drop_repeated_lines
from citeloom.llm.queries import packed_piece_digests
from citeloom.sources.scratch import discard, materialize


def select_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID models on the ``lang`` labels and drop documents that match none or contain no letters."""
    return filter_known_languages(docs, train_language_models(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``.

    Documents left with only whitespace and rows with a null ID are dropped. For duplicate IDs, the row with the
    lexicographically greatest text is kept.
    """
    deduplicated = drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Nothing is dropped if the table is empty."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a training sequence."""
    return packed_piece_digests(docs)


STAGES = [
    ("language_id", select_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
