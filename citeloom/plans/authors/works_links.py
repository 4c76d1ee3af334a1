"""Link works feed authors to library authors, and labelled signatures to both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.names import NameKeyColumns, with_name_keys
from citeloom.functions.values import normalise_doi, parse_catalog_id
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import (
    skew_safe_join,
    anti_join,
    semi_join,
    with_membership_flag,
)
from citeloom.operators.name_join import (
    LOOSE,
    LOOSE_FOR_EXTERNAL_FILES,
    NameJoin,
    NameMatchRule,
    best_match_order,
    with_similarity_metrics,
)
from citeloom.plans.authors.records import RECORD_NAME, record_name, get_signatures
from citeloom.plans.authors.rows import library_stage, works_stage
from citeloom.plans.works.feed import current_works, works_table_stage
from citeloom.sources.scratch import materialize
from citeloom.sources.workspace import Workspace

WORKS_NAME = NameKeyColumns()
LIBRARY_NAME = NameKeyColumns("library_")
WORKS_AUTHORSHIP_KEY = ["work_id", "position"]
LIBRARY_AUTHORSHIP_KEY = ["library_id", "library_position"]


def find_library_candidates(
    works_df: DataFrame, library_df: DataFrame, blocking_key: str, stage: int
) -> DataFrame:
    """Left join works authors to library authors on ``blocking_key`` using loose name matching."""
    library_df = library_df.select(
        blocking_key,
        "library_id",
        "library_author_id",
        *(
            F.col(name).alias(f"library_{name}")
            for name in ("position", "name", "full_key", "short_key")
        ),
    )
    pairs = NameJoin(blocking_key, LOOSE, WORKS_NAME, LIBRARY_NAME).attach(
        works_df, library_df, LIBRARY_AUTHORSHIP_KEY
    )
    is_matched = F.col("library_id").isNotNull()
    return with_similarity_metrics(pairs, WORKS_NAME, LIBRARY_NAME).withColumn(
        "stage", F.when(is_matched, stage)
    )


def works_links_stage(workspace: Workspace) -> DataFrame:
    """Stage the best-matching library author for each work and author id, with the name keys of both sides."""

    def select_best_links() -> DataFrame:
        works_df, library_df = workspace.side_by_side(
            lambda: works_stage(workspace), lambda: library_stage(workspace)
        )
        by_id = workspace.stage(
            "candidates_by_id",
            lambda: find_library_candidates(works_df, library_df, "catalog_id", 1),
        )
        unmatched = by_id.filter(F.col("stage").isNull()).select(*works_df.columns)
        by_doi = workspace.stage(
            "candidates_by_doi",
            lambda: find_library_candidates(unmatched, library_df, "doi", 2),
        )
        # An unmatched row has a null distance, so it is selected only if its author has no candidates.
        order_by = [*best_match_order(), "position", *LIBRARY_AUTHORSHIP_KEY]
        return first_row_per_group(
            by_id.dropna(subset="stage").unionByName(by_doi),
            ["work_id", "author_id"],
            order_by,
        )

    return workspace.stage("works_library_links", select_best_links)


def works_library_author_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link works authors to their best library name match by catalog id (stage 1), falling back to DOI (stage 2)."""
    return works_links_stage(Workspace(spark, data_dir, out_dir)).select(
        *WORKS_AUTHORSHIP_KEY,
        "author_id",
        "doi",
        "person_id",
        "name",
        "stage",
        *LIBRARY_AUTHORSHIP_KEY,
        "library_author_id",
        "library_name",
        "distance",
    )


def works_library_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the works with authors that match a library paper by DOI, by catalog id and by either."""
    workspace = Workspace(spark, data_dir, out_dir)
    works = current_works(workspace, ["doi", "catalog_id", "n_authors"]).filter(
        "n_authors > 0"
    )
    library_papers = workspace.table("library_papers").filter(F.size("authors") > 0)
    library_keys = library_papers.select(
        normalise_doi("doi").alias("doi"),
        parse_catalog_id("catalog_id").alias("catalog_id"),
    )
    for join_key in ("doi", "catalog_id"):
        works = with_membership_flag(works, library_keys, [join_key], f"by_{join_key}")
    return works.agg(
        F.count("*").alias("n_works"),
        F.count("doi").alias("n_with_doi"),
        F.count("catalog_id").alias("n_with_catalog_id"),
        F.count_if("by_doi").alias("n_by_doi"),
        F.count_if("by_catalog_id").alias("n_by_catalog_id"),
        F.count_if(F.col("by_doi") | F.col("by_catalog_id")).alias("n_by_either"),
    )


def find_signature_candidates(
    signatures: DataFrame,
    links: DataFrame,
    rule: NameMatchRule = LOOSE_FOR_EXTERNAL_FILES,
) -> DataFrame:
    """Join signatures to the linked authors of the same library paper whose library name matches under ``rule``."""
    keyed_signatures = with_name_keys(signatures, record_name(), RECORD_NAME).select(
        "record_id", "source", "library_id", RECORD_NAME.full, RECORD_NAME.short
    )
    authors = links.select(
        "library_id",
        *WORKS_AUTHORSHIP_KEY,
        "author_id",
        "library_author_id",
        LIBRARY_NAME.full,
        LIBRARY_NAME.short,
    )
    name_join = NameJoin("library_id", rule, RECORD_NAME, LIBRARY_NAME)
    return with_similarity_metrics(
        name_join.pairs(keyed_signatures, authors, WORKS_AUTHORSHIP_KEY),
        RECORD_NAME,
        LIBRARY_NAME,
    )


def _signature_candidates_stage(workspace: Workspace) -> DataFrame:
    return workspace.stage(
        "signature_candidates",
        lambda: find_signature_candidates(
            get_signatures(workspace.table("author_records")),
            works_links_stage(workspace),
        ),
    )


def link_signatures_to_authors(workspace: Workspace) -> DataFrame:
    """Return the best-matching linked author for each signature that has a candidate."""
    return first_row_per_group(
        _signature_candidates_stage(workspace),
        ["record_id"],
        [*best_match_order(), *WORKS_AUTHORSHIP_KEY],
    )


def signature_link_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match labelled signatures to linked authors, add title, abstract and vector, and export partitioned by source."""
    workspace = Workspace(spark, data_dir, out_dir)
    texts = works_table_stage(workspace).select(
        "work_id", "catalog_id", "title", "abstract"
    )
    candidates = _signature_candidates_stage(workspace)
    best_matches = link_signatures_to_authors(workspace)
    vectors = workspace.table("papers").selectExpr(
        "paper_id AS catalog_id", "paper_vector AS vector"
    )
    enriched = skew_safe_join(best_matches, texts, ["work_id"]).join(
        vectors, "catalog_id", "left"
    )
    id_cols = (
        "record_id",
        "source",
        "library_id",
        *WORKS_AUTHORSHIP_KEY,
        "author_id",
        "library_author_id",
    )
    linked = workspace.store(
        "linked_signatures", enriched.select(*id_cols, "title", "abstract", "vector")
    )

    metrics = F.count("*").alias("n_candidates"), F.count_distinct("record_id").alias(
        "n_linked"
    )
    workspace.side_by_side(
        lambda: workspace.export_partitioned(
            "linked_signatures.json", linked, "source"
        ),
        lambda: workspace.report(
            "linked_signatures", candidates.groupBy("source").agg(*metrics)
        ),
    )
    return linked


def signature_coverage_gap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the signatures on papers with no linked signature, and flag whether each paper is in the library."""
    workspace = Workspace(spark, data_dir, out_dir)
    signatures = get_signatures(workspace.table("author_records")).dropna(
        subset="library_id"
    )
    unmatched = anti_join(
        signatures, _signature_candidates_stage(workspace), "library_id"
    )
    flagged = with_membership_flag(
        unmatched, workspace.table("library_papers"), ["library_id"], "in_library"
    )
    return flagged.select("record_id", "source", "library_id", "in_library")


def signature_near_misses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_similarity: float = 0.5,
    max_edits: int = 5,
) -> DataFrame:
    """Rematch unlinked signatures with a relaxed rule to show which matches the default thresholds reject.

    Returns one row per unlinked signature with its best match under the relaxed rule, or nulls if there is none.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    unlinked = anti_join(
        get_signatures(workspace.table("author_records")),
        _signature_candidates_stage(workspace),
        "record_id",
    )
    unlinked = materialize(
        unlinked.select("record_id", "source", "library_id", "first_name", "last_name")
    )
    relaxed_rule = NameMatchRule(min_similarity, max_edits, needs_both=False)
    candidates = find_signature_candidates(
        unlinked,
        semi_join(works_links_stage(workspace), unlinked, "library_id"),
        relaxed_rule,
    )
    best_matches = first_row_per_group(
        candidates, ["record_id"], [*best_match_order(), *WORKS_AUTHORSHIP_KEY]
    ).select(
        "record_id",
        *WORKS_AUTHORSHIP_KEY,
        RECORD_NAME.full,
        LIBRARY_NAME.full,
        "distance",
        "similarity",
    )
    return unlinked.select("record_id", "source", "library_id").join(
        best_matches, "record_id", "left"
    )
