"""Load the organisation list as typed rows, report missing ids and propose backfills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from citeloom.functions.text import normalise_url, split_to_set
from citeloom.functions.values import (
    is_present,
    null_if_zero,
    or_empty,
    sorted_set_agg,
    text_or_null,
)
from citeloom.operators.joins import skew_safe_join, with_membership_flag
from citeloom.operators.ranking import with_row_number
from citeloom.plans.knowledge import extracts
from citeloom.sources.formats import HEADERLESS_TSV
from citeloom.sources.tables import SCHEMAS, read_table
from citeloom.sources.workspace import Workspace

LIST_SEPARATOR = "||"
SOURCE_IDS = ("catalog_id", "directory_id", "registry_id")
ARRAY_COLUMNS = ("names", "urls", "pages", "acronyms", "kb_ids")
DETAIL_COLUMNS = ("city", "country_code", "latitude", "longitude", "paper_count")


def normalize_rows(
    raw_df: DataFrame,
    extra_array_columns: Sequence[str] = (),
    extra_scalar_columns: Sequence[str] = (),
) -> DataFrame:
    """Split delimited lists into sorted, distinct arrays and replace empty strings and 0 with null."""
    delimited_columns = (
        "normalized_names",
        normalise_url("urls"),
        "page_urls",
        "acronyms",
        "kb_ids",
    )

    def null_if_missing(name: str) -> Column:
        data_type = raw_df.schema[name].dataType
        if isinstance(data_type, NumericType):
            return null_if_zero(name).alias(name)
        return (
            text_or_null(name).alias(name)
            if isinstance(data_type, StringType)
            else F.col(name)
        )

    return raw_df.select(
        "aff_id",
        *map(null_if_missing, (*SOURCE_IDS, "name")),
        *(
            split_to_set(column, LIST_SEPARATOR).alias(name)
            for name, column in zip(ARRAY_COLUMNS, delimited_columns)
        ),
        *map(null_if_missing, DETAIL_COLUMNS),
        *(
            split_to_set(name, LIST_SEPARATOR).alias(name)
            for name in extra_array_columns
        ),
        *map(null_if_missing, extra_scalar_columns),
    )


def org_list_load(
    spark: SparkSession, data_dir: str, list_file: str | None = None
) -> DataFrame:
    """Load the organisation list as typed rows from its table or from a headerless TSV file."""
    if list_file:
        return normalize_rows(
            HEADERLESS_TSV.read(spark, list_file, SCHEMAS["organisations"])
        )
    return normalize_rows(read_table(spark, data_dir, "organisations"))


def org_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations by paper count within each missing-id category, for curators to review."""
    has_catalog_id, has_directory_id, has_registry_id = (
        F.col(name).isNotNull() for name in SOURCE_IDS
    )
    gap_type = (
        F.when(has_catalog_id & ~has_directory_id & ~has_registry_id, "catalog_only")
        .when(has_directory_id & ~has_registry_id, "no_registry")
        .when(
            has_registry_id & ~has_directory_id & (F.size("kb_ids") > 0), "no_directory"
        )
    )
    classified = org_list_load(spark, data_dir).select(
        "aff_id", gap_type.alias("gap"), "name", "paper_count"
    )
    order_by = [F.desc_nulls_last("paper_count"), "aff_id"]
    ranked = with_row_number(
        classified.dropna(subset="gap"), ["gap"], order_by, "position"
    )
    return ranked.select("aff_id", "gap", "position", "name", "paper_count")


def org_id_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose a missing registry id when the knowledge base maps the row's directory id to exactly one."""
    entities = extracts.read_entities(
        Workspace(spark, data_dir, out_dir), extracts.PROPERTIES["registry_id"]
    )
    registry_lookup = (
        extracts.organisations(entities)
        .filter(is_present("directory_id") & is_present("registry_id"))
        .groupBy(F.col("directory_id").alias("directory_key"))
        .agg(sorted_set_agg("registry_id").alias("candidates"))
    )
    orgs = org_list_load(spark, data_dir)
    orgs_to_backfill = orgs.filter(
        F.col("directory_id").isNotNull() & F.col("registry_id").isNull()
    )
    keyed_orgs = orgs_to_backfill.select(
        "aff_id", "directory_id", F.lower("directory_id").alias("directory_key")
    )
    proposals = skew_safe_join(
        keyed_orgs, registry_lookup, ["directory_key"], "left"
    ).select(
        "aff_id",
        "directory_id",
        or_empty("candidates").alias("candidates"),
        F.when(F.size("candidates") == 1, F.get("candidates", 0)).alias("registry_id"),
    )
    return with_membership_flag(proposals, orgs, ["registry_id"], "already_listed")
