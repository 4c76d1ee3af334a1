"""Resolve affiliation strings to organisations and evaluate an external affiliation matcher."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.names import with_name_keys
from citeloom.functions.text import split_to_set
from citeloom.functions.values import is_present, sorted_set_agg
from citeloom.operators.graph import shortest_paths
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import skew_safe_join, with_membership_flag
from citeloom.plans.organisations.listing import org_list_load
from citeloom.sources.formats import TSV
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.tables import read_table
from citeloom.sources.workspace import Workspace

MATCH_FLAGS = ("exact_match", "parent_match", "any_match")

# SQL condition for each summary count. match_position is the zero-based rank of the expected organisation in
# the matcher's results; it is -1 if the matcher returned only other organisations and -2 if it returned none.
COUNT_CONDITIONS = {
    "n_exact_first": "exact_match OR match_position = 0",
    "n_parent": "parent_match",
    "n_any": "any_match",
    "n_lower": "match_position > 0",
    "n_ranked": "match_position >= 0",
    "n_not_exact": "match_position = -1 AND NOT exact_match",
    "n_wrong": "match_position = -1 AND NOT exact_match AND NOT any_match",
    "n_unresolved": "match_position = -2",
}


def _ids(*columns: str) -> Column:
    """Parse ``|``-delimited columns into one set of registry ids, dropping the "null" placeholder for missing ids."""
    return F.array_remove(split_to_set(F.concat_ws("|", *columns), "|"), "null")


def get_registry_entries(organisations: DataFrame) -> DataFrame:
    """Return one row per registry id, keeping the row with the lowest ``aff_id``."""
    entries = first_row_per_group(
        organisations.filter(is_present("registry_id")), ["registry_id"], ["aff_id"]
    )
    return entries.select("registry_id", "name", "new_registry_id", "parent_ids")


def _with_parent_names(entries: DataFrame) -> DataFrame:
    parent_names = (
        entries.select("registry_id", F.explode(_ids("parent_ids")).alias("parent"))
        .join(entries.select(F.col("registry_id").alias("parent"), "name"), "parent")
        .groupBy("registry_id")
        .agg(F.array_join(sorted_set_agg("name"), "|").alias("parent_names"))
    )
    return entries.join(parent_names, "registry_id", "left")


def evaluate_matches(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Join matcher results to their ``expected`` and ``found`` registry entries and add the `MATCH_FLAGS` columns."""
    match_results = records.dropna(subset="match_position").select(
        "record_id", "match_position", "expected_registry_id", "found_registry_ids"
    )
    match_results = match_results.distinct()
    for side, join_key in (
        ("expected", "expected_registry_id"),
        ("found", "found_registry_ids"),
    ):
        registry_lookup = entries.select(
            F.col("registry_id").alias(join_key), F.struct("*").alias(side)
        )
        match_results = skew_safe_join(
            match_results, registry_lookup, [join_key], "left"
        )
    return match_results.withColumns(
        {
            "exact_match": F.arrays_overlap(
                _ids("found_registry_ids"), _ids("expected.new_registry_id")
            ),
            "parent_match": F.arrays_overlap(
                _ids("found.parent_ids"), _ids("expected.parent_ids")
            ),
            "any_match": F.arrays_overlap(
                _ids("found.registry_id", "found.parent_ids"),
                _ids("expected.new_registry_id", "expected.parent_ids"),
            ),
        }
    )


@tidy
def affiliation_match_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag each matcher result as matching exactly, at parent level or at either level, and export the results."""
    workspace = Workspace(spark, data_dir, out_dir)
    entries = _with_parent_names(
        materialize(get_registry_entries(workspace.table("organisations")))
    )
    detail_columns = {
        f"{side}_{field}": F.col(f"{side}.{field}")
        for side in ("expected", "found")
        for field in ("name", "parent_ids", "parent_names")
    }
    evaluated = evaluate_matches(
        workspace.table("author_records"), entries
    ).withColumns(detail_columns)
    evaluated = workspace.store("judged_matches", evaluated.drop("expected", "found"))
    workspace.export("judged_matches.tsv", evaluated, TSV)
    return evaluated.select(
        "record_id", "match_position", "expected_name", "found_name", *MATCH_FLAGS
    )


def affiliation_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the matcher's evaluation results into a single row of counts."""
    load_table = Workspace(spark, data_dir).table
    evaluated = evaluate_matches(
        load_table("author_records"), get_registry_entries(load_table("organisations"))
    )
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in COUNT_CONDITIONS.items()
    )
    return evaluated.agg(F.count("*").alias("n_records"), *count_exprs)


@tidy
def org_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the registry's parent links to find all ancestors, so matches can be evaluated at any level."""
    registry_orgs = read_table(spark, data_dir, "organisations").filter(
        is_present("registry_id")
    )
    edges = registry_orgs.select(
        F.col("registry_id").alias("source"),
        F.explode(_ids("parent_ids")).alias("target"),
    )
    children = edges.select(F.col("source").alias("target"))
    return with_membership_flag(
        shortest_paths(edges), children, ["target"], "has_parent"
    ).selectExpr(
        "source AS registry_id",
        "target AS ancestor_id",
        "n_links",
        "NOT has_parent AS is_root",
    )


def affiliation_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unresolved affiliation strings and resolve those whose segments match exactly one organisation.

    The min and max candidate ids distinguish zero, one and multiple matches without collecting candidate lists.
    """
    catalog_orgs = org_list_load(spark, data_dir).dropna(subset="catalog_id")
    candidates = (
        with_name_keys(
            catalog_orgs.select("catalog_id", F.explode("names").alias("name")), "name"
        )
        .groupBy("full_key")
        .agg(F.min("catalog_id").alias("lowest"), F.max("catalog_id").alias("highest"))
    )
    segments = (
        read_table(spark, data_dir, "paper_authors")
        .filter(F.col("affiliation_id").isNull() & is_present("original_affiliation"))
        .groupBy("original_affiliation")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("piece", F.explode(F.split("original_affiliation", "[,;]")))
    )
    min_id, max_id = F.min("lowest"), F.max("highest")
    status = (
        F.when(min_id == max_id, "resolved")
        .when(min_id < max_id, "ambiguous")
        .otherwise("unknown")
    )
    return (
        skew_safe_join(
            with_name_keys(segments, "piece"), candidates, ["full_key"], "left"
        )
        .groupBy("original_affiliation", "n_rows")
        .agg(
            status.alias("status"), F.when(min_id == max_id, min_id).alias("catalog_id")
        )
    )
