"""Streaming job that incrementally converts a knowledge-base dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.claims import INSTANCE_OF, all_values, simplify_claims
from citeloom.plans.knowledge.dump import parse_nested_entities
from citeloom.sources.workspace import Workspace
from citeloom.streaming.batches import (
    FILES_PER_BATCH,
    BatchTable,
    process_available,
    read_table_stream,
)


def _explode_class_memberships(entities: DataFrame) -> DataFrame:
    class_claims = F.filter("claims", lambda claim: claim["property"] == INSTANCE_OF)
    class_ids = F.array_distinct(all_values(simplify_claims(class_claims), INSTANCE_OF))
    return entities.select(
        F.explode(class_ids).alias("class_id"),
        F.lit(1).alias("n_entities"),
        F.size("claims").alias("n_claims"),
    )


def _sum_class_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("class_id").agg(
        *(F.sum(name).alias(name) for name in ("n_entities", "n_claims"))
    )


def convert_arriving_entities(
    spark: SparkSession,
    deliveries_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming entities to the nested table and return the running counts per class."""
    workspace = Workspace(spark, None, out_dir)
    entity_stream = parse_nested_entities(
        read_table_stream(spark, deliveries_dir, "entity_dump", files_per_batch)
    )
    entities_table = BatchTable(
        spark, workspace.path("arrived_entities"), entity_stream.schema
    )
    counts_table = BatchTable(
        spark,
        workspace.path("class_counts"),
        "class_id string, n_entities bigint, n_claims bigint",
        merge=_sum_class_counts,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.write(
            _explode_class_memberships(entities_table.write(batch_df, batch_id)),
            batch_id,
        )

    process_available(
        entity_stream, workspace.path("checkpoints/arrived_entities"), process_batch
    )
    return counts_table.read()
