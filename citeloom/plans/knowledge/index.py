"""Build all extracts from one converted entity table and index the extracted entities."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import sorted_set, sorted_set_agg
from citeloom.operators.joins import union_all
from citeloom.plans.knowledge import extracts
from citeloom.plans.knowledge.dump import (
    convert_dump,
    may_reference_ids,
    extract_entity_facts,
)
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

# Role -> (output table name, function that builds the table).
ROLES = {
    "conference": ("kb_conferences", extracts.conferences),
    "country": ("kb_countries", extracts.countries),
    "journal": ("kb_journals", extracts.journals),
    "organisation": ("kb_organisations", extracts.organisations),
    "publisher": ("kb_publishers", extracts.publishers),
}
_ROLE_FILTER_IDS = (
    *extracts.CONFERENCE_CLASSES,
    *extracts.COUNTRY_CLASSES,
    *extracts.JOURNAL_CLASSES,
    *extracts.JOURNAL_ID_PROPERTIES,
    *extracts.ORGANISATION_ID_PROPERTIES,
    *extracts.PUBLISHER_CLASSES,
)


@tidy
def kb_stored_extracts(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    entity_table: str | None = None,
) -> DataFrame:
    """Convert the dump once, write all five extracts from the entity table, and index the entities in them.

    Pass an already converted ``entity_table`` instead of ``data_dir`` to skip reading the dump.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entities = (
        spark.read.parquet(entity_table)
        if entity_table
        else workspace.completed_stage("entities")
    )
    if entities is None:
        entities = convert_dump(workspace, workspace.table("entity_dump"))
    candidates = entities.filter(may_reference_ids(_ROLE_FILTER_IDS))
    facts = materialize(extract_entity_facts(candidates))
    tables = workspace.side_by_side(
        *(
            partial(workspace.store, name, extract(facts))
            for name, extract in ROLES.values()
        )
    )
    entity_roles = union_all(
        table.select("line_no", F.lit(role).alias("role"))
        for role, table in zip(ROLES, tables)
    )
    summaries = candidates.select(
        "line_no",
        "id",
        F.col("labels")["en"].alias("label_en"),
        F.col("descriptions")["en"].alias("description_en"),
        sorted_set("sitelinks.site").alias("sites"),
        sorted_set("claims.property").alias("properties"),
        F.size(F.filter("claims", lambda claim: F.size(claim["references"]) > 0)).alias(
            "n_sourced_claims"
        ),
    )
    roles_by_entity = entity_roles.groupBy("line_no").agg(
        sorted_set_agg("role").alias("roles")
    )
    return summaries.join(roles_by_entity, "line_no").select(
        "line_no", "id", "roles", *summaries.columns[2:]
    )
