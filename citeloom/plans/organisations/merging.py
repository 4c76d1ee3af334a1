"""Merge matched organisation rows into a consolidated registry and audit the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.text import Phrase, count_phrases
from citeloom.functions.values import sorted_set
from citeloom.operators.joins import anti_join, union_all, with_membership_flag
from citeloom.operators.profiles import profile_columns, find_duplicate_values
from citeloom.plans.organisations.listing import (
    LIST_SEPARATOR,
    SOURCE_IDS,
    org_list_load,
    normalize_rows,
)
from citeloom.plans.organisations.matching import (
    CATALOG_PASS,
    ROLES,
    STOCK_ROWS,
    Matches,
    find_directory_matches,
)
from citeloom.sources.formats import CSV
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.tables import table_path
from citeloom.sources.workspace import Workspace

ID_COLUMNS = ("aff_id", *SOURCE_IDS)
BASIC_COLUMNS = (*ID_COLUMNS, "name", "acronyms", "country_code", "paper_count")

# Sentinel position reported by the affiliation matcher when it finds no match.
NO_MATCH = -2


def _get_array_columns(df: DataFrame) -> list[str]:
    return [name for name, column_type in df.dtypes if column_type.startswith("array")]


def _serialize_arrays(registry: DataFrame) -> DataFrame:
    return registry.withColumns(
        {
            name: F.array_join(name, LIST_SEPARATOR)
            for name in _get_array_columns(registry)
        }
    )


def _merged_columns(df: DataFrame) -> list[Column]:
    """Build columns that merge the ``target`` and ``partner`` structs, unioning arrays and preferring target values."""

    def coalesce_field(name: str) -> Column:
        return F.coalesce(f"target.{name}", f"partner.{name}")

    catalog_id = F.coalesce(coalesce_field("catalog_id").cast("string"), F.lit(""))
    merge_rules = {
        "aff_id": F.concat_ws(
            "_",
            catalog_id,
            coalesce_field("directory_id"),
            coalesce_field("registry_id"),
        ),
        "n_sources": F.col("target.n_sources") + F.col("partner.n_sources"),
        "name": F.col("target.name"),
        **{
            name: sorted_set(F.concat(f"target.{name}", f"partner.{name}"))
            for name in _get_array_columns(df)
        },
    }
    first_cols = ["lead_id", "aff_id", "n_sources"]
    return [
        merge_rules.get(c, coalesce_field(c)).alias(c)
        for c in first_cols + df.drop(*first_cols).columns
    ]


def merge_best_matches(matches: Matches) -> DataFrame:
    """Merge the best pair per value of the pass's ``lead`` column into one row, leaving other rows unchanged."""
    best_pairs = pairs = materialize(matches.best_pairs())
    for role in ROLES:
        role_df = matches.rows.select(
            F.col("lead_id").alias(f"{role}_id"), F.struct("*").alias(role)
        )
        pairs = pairs.join(role_df, f"{role}_id")
    matched_ids = best_pairs.select(
        F.explode(F.array("target_id", "partner_id")).alias("lead_id")
    )
    return pairs.select(*_merged_columns(matches.rows)).unionByName(
        anti_join(matches.rows, matched_ids, "lead_id")
    )


@tidy
def merged_registry(listed: DataFrame, stock_rows: int = STOCK_ROWS) -> DataFrame:
    """Run both merge passes on the typed list. ``lead_id`` is the original id of a row or, if merged, its target."""
    return merge_best_matches(
        Matches(
            merge_best_matches(find_directory_matches(listed, stock_rows)),
            CATALOG_PASS,
            stock_rows,
        )
    )


@tidy
def org_directory_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each directory organisation that lacks a registry id with its best match; report ids in multiple pairs."""
    workspace = Workspace(spark, data_dir, out_dir)
    matches = find_directory_matches(org_list_load(spark, data_dir))
    merged, _ = workspace.side_by_side(
        lambda: merge_best_matches(matches),
        lambda: workspace.report(
            "contested_organisation_ids",
            matches.pairs_per_id().filter(F.col("n_pairs") > 1),
        ),
    )
    return merged


@tidy
def org_registry_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both merge passes, publish the full and basic registry, and report duplicate ids."""
    workspace = Workspace(spark, data_dir, out_dir)
    registry = workspace.store(
        "registry", merged_registry(org_list_load(spark, data_dir))
    )
    serialized = _serialize_arrays(registry)
    workspace.side_by_side(
        lambda: workspace.export("registry_full.csv", serialized, CSV),
        lambda: workspace.export(
            "registry_basic.csv", serialized.select(*BASIC_COLUMNS), CSV
        ),
        lambda: workspace.report(
            "repeated_registry_ids", find_duplicate_values(registry.select(*ID_COLUMNS))
        ),
    )
    return registry


@tidy
def merge_full_records(
    work: Workspace,
    raw: DataFrame,
    further_lists: Sequence[str],
    further_values: Sequence[str],
) -> DataFrame:
    """Build and publish the registry from raw rows. Extra columns are merged but not used for matching."""
    registry = work.store(
        "full_registry",
        merged_registry(normalize_rows(raw, further_lists, further_values)),
    )
    work.export("full_registry.csv", _serialize_arrays(registry), CSV)
    return registry.select(
        "lead_id", "aff_id", "n_sources", "name", *further_lists, *further_values
    )


@tidy
def publish_full_registry(
    spark: SparkSession,
    data_dir: str,
    further_lists: Sequence[str],
    further_values: Sequence[str],
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the merged registry with extra columns from the organisation table, such as funder ids or postcodes.

    ``further_lists`` columns are ``||``-delimited and are unioned. ``further_values`` prefer the target's value.
    """
    raw = spark.read.parquet(table_path(data_dir, "organisations"))
    return merge_full_records(
        Workspace(spark, data_dir, out_dir), raw, further_lists, further_values
    )


@tidy
def org_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated, distinct and duplicate values in each id column, before and after merging."""
    orgs = org_list_load(spark, data_dir)
    return union_all(
        profile_columns(df.select(*ID_COLUMNS)).select(
            F.lit(stage).alias("stage"),
            F.col("column_name").alias("id_column"),
            "n_rows",
            "n_filled",
            "n_distinct",
            "n_repeated",
        )
        for stage, df in (("input", orgs), ("merged", merged_registry(orgs)))
    )


@tidy
def org_case_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    phrases: Sequence[str] = ("hospital of b",),
    names: Sequence[str] = ("central laboratory",),
    registry_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Export the merged rows that match a phrase within a name, an exact name or a given registry id.

    ``registry_ids`` defaults to the expected ids that the affiliation matcher missed entirely.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if registry_ids is None:
        unmatched = workspace.table("author_records").filter(
            F.col("match_position") == NO_MATCH
        )
        lookup_ids = unmatched.select(
            F.col("expected_registry_id").alias("registry_id")
        )
    else:
        lookup_ids = spark.createDataFrame(
            [(value,) for value in registry_ids], "registry_id string"
        )
    search_phrases = [Phrase(phrase) for phrase in phrases]
    registry = with_membership_flag(
        merged_registry(org_list_load(spark, data_dir)),
        lookup_ids,
        ["registry_id"],
        "by_id",
    )
    flagged = registry.select(
        "lead_id",
        "aff_id",
        "name",
        F.exists("names", lambda name: count_phrases(name, search_phrases) > 0).alias(
            "by_phrase"
        ),
        F.exists("names", lambda name: name.isin(list(names))).alias("by_name"),
        "by_id",
    )
    cases = workspace.store(
        "review_cases", flagged.filter("by_phrase OR by_name OR by_id")
    )
    workspace.export("review_cases.csv", cases, CSV)
    return cases
