"""Link a publisher's author accounts to authors in the catalog and the works feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import (
    normalise_doi,
    is_present,
    or_false,
    sorted_set_agg,
)
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import anti_join, semi_join, with_membership_flag
from citeloom.operators.name_join import (
    LOOSE_FOR_EXTERNAL_FILES,
    NameJoin,
    best_match_order,
    with_similarity_metrics,
)
from citeloom.plans.authors.catalog_links import RECORD_NAME_JOIN, person_links_stage
from citeloom.plans.authors.records import (
    RECORD_NAME,
    get_account_records,
    get_publisher_records,
)
from citeloom.plans.authors.works_links import (
    WORKS_NAME,
    WORKS_AUTHORSHIP_KEY,
    works_links_stage,
)
from citeloom.sources.formats import JSON_LINES
from citeloom.sources.scratch import tidy
from citeloom.sources.workspace import Workspace


def link_accounts_to_authors(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the best works author per DOI and account, ranked by person id match and then name similarity."""
    person_id_cols = ("record_person_id", "person_id")
    authors = links.select(
        "doi",
        *WORKS_AUTHORSHIP_KEY,
        "author_id",
        "library_author_id",
        "person_id",
        WORKS_NAME.full,
        WORKS_NAME.short,
    )
    name_join = NameJoin(
        "doi",
        LOOSE_FOR_EXTERNAL_FILES,
        RECORD_NAME,
        WORKS_NAME,
        or_equal=[person_id_cols],
    )
    pairs = with_similarity_metrics(
        name_join.pairs(accounts, authors, WORKS_AUTHORSHIP_KEY),
        RECORD_NAME,
        WORKS_NAME,
    ).withColumn(
        "same_person_id", or_false(F.col("record_person_id") == F.col("person_id"))
    )
    order_by = [
        F.desc("same_person_id"),
        *best_match_order(),
        "record_id",
        *WORKS_AUTHORSHIP_KEY,
    ]
    return first_row_per_group(pairs, ["doi", "account_id"], order_by).select(
        "doi",
        "account_id",
        "record_id",
        *WORKS_AUTHORSHIP_KEY,
        "author_id",
        "library_author_id",
        "same_person_id",
    )


@tidy
def publisher_author_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link publisher accounts to works authors by DOI, export the links and report account coverage."""
    workspace = Workspace(spark, data_dir, out_dir)
    records = workspace.table("author_records")
    links = workspace.store(
        "publisher_links",
        link_accounts_to_authors(
            get_account_records(records), works_links_stage(workspace)
        ),
    )
    accounts = (
        get_publisher_records(records)
        .filter(is_present("account_id"))
        .select("account_id")
        .distinct()
    )
    coverage = with_membership_flag(accounts, links, ["account_id"], "linked")
    metrics = coverage.agg(
        F.count("*").alias("n_accounts"), F.count_if("linked").alias("n_linked")
    )
    workspace.side_by_side(
        lambda: workspace.export_parts("publisher_links.json", links, JSON_LINES),
        lambda: workspace.report("publisher_links", metrics),
    )
    return links


def publisher_account_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the catalog, library and person ids matched to each account by DOI and name."""
    workspace = Workspace(spark, data_dir, out_dir)
    pairs = RECORD_NAME_JOIN.pairs(
        person_links_stage(workspace),
        get_account_records(workspace.table("author_records")),
    )
    id_cols = ("author_id", "library_author_id", "person_id")
    summary = pairs.groupBy("account_id").agg(
        F.count("*").alias("n_pairs"),
        F.count("library_author_id").alias("n_with_library_author"),
        F.count("person_id").alias("n_with_person_id"),
        *(sorted_set_agg(id_col).alias(f"{id_col}s") for id_col in id_cols),
    )
    summary = workspace.store("publisher_accounts", summary)
    metrics = (
        F.count_if(F.size(f"{id_col}s") > 0).alias(f"n_with_{id_col}")
        for id_col in id_cols
    )
    workspace.report(
        "publisher_accounts", summary.agg(F.count("*").alias("n_accounts"), *metrics)
    )
    return summary


def publisher_unmatched_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the publisher records whose DOI is missing or matches no catalog paper with known authors."""
    workspace = Workspace(spark, data_dir, out_dir)
    authorships = workspace.table("paper_authors").join(
        workspace.table("authors"), "author_id", "left_semi"
    )
    papers = workspace.table("papers").select(
        "paper_id", normalise_doi("doi").alias("doi_key")
    )
    records = get_publisher_records(workspace.table("author_records")).select(
        "record_id", "account_id", "doi"
    )
    keyed_records = records.withColumn("doi_key", normalise_doi("doi"))
    reason = F.when(F.col("doi_key").isNull(), "no_doi").otherwise("unknown_doi")
    unmatched = anti_join(
        keyed_records, semi_join(papers, authorships, "paper_id"), "doi_key"
    )
    return workspace.store(
        "publisher_unmatched",
        unmatched.select(*records.columns, reason.alias("reason")).distinct(),
    )
