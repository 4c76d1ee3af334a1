"""Streaming job that adds papers to the topic corpus based on citations from its core papers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.plans.corpus.topic import (
    CITATION_THRESHOLD,
    TopicCorpus,
    count_citing_papers,
)
from citeloom.sources.scratch import materialize
from citeloom.streaming.batches import (
    FILES_PER_BATCH,
    BatchTable,
    process_available,
    read_table_stream,
)


def admit_cited_papers(
    spark: SparkSession,
    data_dir: str,
    deliveries_dir: str,
    out_dir: str | None = None,
    threshold: int = CITATION_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the table of non-core papers cited by more than ``threshold`` core papers.

    Only citations from core papers are kept in streaming state.
    """
    corpus = TopicCorpus(spark, data_dir, out_dir, threshold)
    core_ids = materialize(corpus.core.select("paper_id").distinct())
    # Counts increase monotonically, so the maximum is the latest value.
    admitted_table = BatchTable(
        spark,
        corpus.work.path("admitted_papers"),
        "paper_id bigint, n_citing bigint",
        merge=lambda counts: counts.groupBy("paper_id").agg(
            F.max("n_citing").alias("n_citing")
        ),
    )
    reference_stream = read_table_stream(
        spark, deliveries_dir, "paper_references", files_per_batch
    )
    core_references = reference_stream.join(
        core_ids, "paper_id", "left_semi"
    ).dropDuplicates()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Exclude core papers after aggregating: a streaming join cannot split partitions skewed by highly cited papers.
        admitted_table.write(
            batch_df.filter(F.col("n_citing") > threshold).join(
                core_ids, "paper_id", "left_anti"
            ),
            batch_id,
        )

    checkpoint_dir = corpus.work.path("checkpoints/admitted_papers")
    process_available(
        count_citing_papers(core_references),
        checkpoint_dir,
        process_batch,
        "update",
        state_partitions,
    )
    return admitted_table.read()
