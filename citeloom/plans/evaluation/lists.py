"""Match, enrich and export the evaluation lists, whose entries are library ids that are often stale."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import (
    flatten_arrays,
    parse_catalog_id,
    is_present,
    or_false,
)
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import skew_safe_join, semi_join
from citeloom.operators.profiles import create_literal_df, fill_missing_counts
from citeloom.plans.catalog.terms import get_subjects
from citeloom.plans.library.records import deduplicate_papers
from citeloom.plans.subjects.tags import with_subject_sets
from citeloom.plans.vectors.documents import compute_topic_distributions, get_topic_tags
from citeloom.sources.formats import JSON_LINES, read_lines
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

EVALUATION_LISTS = ("eval_cite", "eval_recommend", "eval_classify")
ENTRY_KEY = ["list_name", "entry"]
ENTRY_FIELDS = ("title", "abstract", "pub_year", "author_ids")
MATCH_FIELDS = (
    "by_id",
    "library_id",
    "catalog_id",
    "doi",
    "venue",
    "author_names",
    "subject_names",
)


def filter_evaluation_entries(paper_lists: DataFrame) -> DataFrame:
    return paper_lists.filter(F.col("list_name").isin(*EVALUATION_LISTS)).dropna(
        subset="entry"
    )


def _match_preference_order() -> list[Column]:
    return [F.desc_nulls_last("catalog_id"), F.asc("library_id")]


def match_to_library(entries: DataFrame, library: DataFrame) -> DataFrame:
    """Return the preferred ``library_id`` per entry, among papers matching by id or by title, year and author.

    The library is deduplicated on the composite join key of title, year and author id, so a common title such as
    "Editorial" causes no join fan-out.
    """
    papers_by_id = semi_join(
        library, entries.selectExpr("entry AS library_id"), "library_id"
    )
    id_matches = entries.join(
        papers_by_id.select("library_id", "catalog_id").distinct(),
        F.expr("entry = library_id"),
    )

    join_keys = ["title", "pub_year", "author_id"]
    entry_authors = entries.withColumns(
        {"title": F.lower("title"), "author_id": F.explode("author_ids")}
    )
    normalized_library = library.withColumn("title", F.lower("title"))
    paper_authors = semi_join(
        normalized_library,
        entries.withColumn("title", F.lower("title")),
        "title",
        "pub_year",
    ).select(
        "library_id",
        "catalog_id",
        "title",
        "pub_year",
        F.explode(flatten_arrays(F.col("authors.ids"))).alias("author_id"),
    )
    title_matches = skew_safe_join(
        entry_authors,
        first_row_per_group(paper_authors, join_keys, _match_preference_order()),
        join_keys,
    )

    candidate_cols = (*ENTRY_KEY, "library_id", "catalog_id")
    candidates = id_matches.select(*candidate_cols).union(
        title_matches.select(*candidate_cols)
    )
    return first_row_per_group(candidates, ENTRY_KEY, _match_preference_order())


def build_enriched_entries(workspace: Workspace) -> DataFrame:
    """Return one row per list and entry, with the list's `ENTRY_FIELDS` and the `MATCH_FIELDS`."""
    first_rows = first_row_per_group(
        filter_evaluation_entries(workspace.table("paper_lists")), ENTRY_KEY, ["row_no"]
    )
    entries = materialize(first_rows.select(*ENTRY_KEY, *ENTRY_FIELDS))
    library = workspace.table("library_papers")
    matches = materialize(
        match_to_library(entries, library).withColumn(
            "paper_id", parse_catalog_id("catalog_id")
        )
    )
    details = deduplicate_papers(semi_join(library, matches, "library_id")).select(
        "library_id",
        F.lower("doi").alias("doi"),
        "venue",
        F.col("authors.name").alias("author_names"),
    )
    enriched = skew_safe_join(
        entries.join(matches, ENTRY_KEY, "left"), details, ["library_id"], "left"
    )
    tags = semi_join(workspace.table("paper_subjects"), matches, "paper_id")
    tags = tags.join(workspace.table("papers"), "paper_id", "left_semi")
    return (
        with_subject_sets(
            enriched, tags, workspace.table("catalog_terms"), repeated=True
        )
        .withColumn("by_id", or_false(F.col("library_id") == F.col("entry")))
        .select(*ENTRY_KEY, *ENTRY_FIELDS, *MATCH_FIELDS)
    )


def _build_export_tasks(
    workspace: Workspace, prefix: str, df: DataFrame
) -> list[Callable[[], None]]:
    return [
        partial(
            workspace.export,
            f"{prefix}_{list_name}.json",
            df.filter(F.col("list_name") == list_name),
            JSON_LINES,
        )
        for list_name in EVALUATION_LISTS
    ]


@tidy
def eval_paper_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match the evaluation papers to the library, add the catalog's subjects, and export each list."""
    workspace = Workspace(spark, data_dir, out_dir)
    enriched = workspace.store("matched", build_enriched_entries(workspace))
    metrics = enriched.groupBy("list_name").agg(
        F.count("*").alias("n_entries"),
        F.count_if("by_id").alias("n_by_id"),
        (F.count("library_id") - F.count_if("by_id")).alias("n_by_title"),
    )
    workspace.side_by_side(
        *_build_export_tasks(workspace, "matched", enriched),
        lambda: workspace.report("matched", metrics),
    )
    return enriched.drop(*ENTRY_FIELDS)


@tidy
def eval_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries with each enriched field populated, per list and for the union of the lists (``all``)."""
    coverage_checks = {
        "n_matched": F.col("library_id").isNotNull(),
        "n_with_authors": F.size("author_names") > 0,
        "n_with_venue": is_present("venue"),
        "n_with_subjects": F.size("subject_names") > 0,
    }
    counts = (
        build_enriched_entries(Workspace(spark, data_dir))
        .withColumn("list_name", F.explode(F.array("list_name", F.lit("all"))))
        .groupBy(*ENTRY_KEY)
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in coverage_checks.items()
            )
        )
        .groupBy("list_name")
        .agg(
            F.count("*").alias("n_entries"),
            *(F.count_if(name).alias(name) for name in coverage_checks),
        )
    )
    all_groups = create_literal_df(
        spark, [(name,) for name in (*EVALUATION_LISTS, "all")], "list_name string"
    )
    return fill_missing_counts(all_groups, counts, ["list_name"])


def eval_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per list and subject name, keeping only subjects with more than one entry in that list."""
    return (
        build_enriched_entries(Workspace(spark, data_dir))
        .select("list_name", F.explode("subject_names").alias("subject_name"))
        .groupBy("list_name", "subject_name")
        .agg(F.count("*").alias("n_entries"))
        .filter(F.col("n_entries") > 1)
    )


def eval_citation_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    id_file: str | None = None,
) -> DataFrame:
    """Export title, abstract and citations of the evaluation papers, or of those in ``id_file`` (one id per line)."""
    workspace = Workspace(spark, data_dir, out_dir)
    if id_file:
        requested_ids = read_lines(spark, id_file, "library_id")
    else:
        requested_ids = filter_evaluation_entries(
            workspace.table("paper_lists")
        ).selectExpr("entry AS library_id")
    papers = deduplicate_papers(
        semi_join(workspace.table("library_papers"), requested_ids, "library_id")
    )
    citations = papers.select(
        "library_id", "title", "abstract", "in_citations", "out_citations"
    )
    citations = workspace.store("evaluation_citations", citations)
    workspace.export("evaluation_citations.json", citations, JSON_LINES)
    return citations


@tidy
def eval_embedding_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each evaluation paper's unit-length topic distribution as its embedding, one file per list."""
    workspace = Workspace(spark, data_dir, out_dir)
    entries = filter_evaluation_entries(workspace.table("paper_lists")).select(
        "row_no", *ENTRY_KEY, F.trim("entry").alias("library_id")
    )
    library = semi_join(workspace.table("library_papers"), entries, "library_id")
    id_mapping = library.select(
        "library_id", parse_catalog_id("catalog_id").alias("paper_id")
    ).distinct()
    entries = materialize(skew_safe_join(entries, id_mapping, ["library_id"]))
    topics = get_subjects(workspace.table("catalog_terms"))
    tags = get_topic_tags(
        semi_join(workspace.table("paper_subjects"), entries, "paper_id"), topics
    )
    entry_vectors = skew_safe_join(
        entries, compute_topic_distributions(tags), ["paper_id"]
    )
    embeddings = workspace.store(
        "embeddings", entry_vectors.select("row_no", *ENTRY_KEY, "embedding")
    )
    workspace.side_by_side(*_build_export_tasks(workspace, "embeddings", embeddings))
    return embeddings
