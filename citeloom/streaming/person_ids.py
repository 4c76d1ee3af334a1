"""Streaming job that links person ID registry records to the catalog."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.joins import semi_join
from citeloom.operators.name_join import STRICT, NameJoin
from citeloom.plans.authors.catalog_links import CATALOG_NAME
from citeloom.plans.authors.records import (
    RECORD_NAME,
    is_person_id_record,
    get_person_id_records,
)
from citeloom.plans.authors.rows import catalog_stage
from citeloom.sources.scratch import discard, materialize
from citeloom.sources.workspace import Workspace
from citeloom.streaming.batches import (
    FILES_PER_BATCH,
    BatchTable,
    process_available,
    read_table_stream,
)

LINK_SCHEMA = "record_id bigint, paper_id bigint, author_id bigint, person_id string"


def link_arriving_records(
    spark: SparkSession,
    data_dir: str,
    deliveries_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Link each new record to catalog authors by DOI and strict name match.

    The static catalog side of the join is prepared once. Records are deduplicated on ``record_id`` without a
    watermark, so duplicates are dropped no matter how late they arrive.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    catalog = catalog_stage(workspace)
    links_table = BatchTable(spark, workspace.path("arrived_person_links"), LINK_SCHEMA)
    name_join = NameJoin("doi", STRICT, CATALOG_NAME, RECORD_NAME)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so Spark knows the batch size and can broadcast a small one, avoiding a catalog shuffle.
        records = materialize(get_person_id_records(batch_df))
        pairs = name_join.probed_pairs(semi_join(catalog, records, "doi"), records)
        links_table.write(
            pairs.select("record_id", "paper_id", "author_id", "person_id"), batch_id
        )
        discard(records)

    record_stream = read_table_stream(
        spark, deliveries_dir, "author_records", files_per_batch
    )
    deduplicated = record_stream.filter(is_person_id_record()).dropDuplicates(
        ["record_id"]
    )
    process_available(
        deduplicated,
        workspace.path("checkpoints/arrived_person_links"),
        process_batch,
        state_partitions=state_partitions,
    )
    return links_table.read()
