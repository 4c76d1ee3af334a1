"""Build authorship rows from the catalog, library and works feed, with the name keys needed for linkage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.names import name_keys, with_name_keys
from citeloom.functions.text import strip_prefixes
from citeloom.functions.values import (
    normalise_doi,
    parse_catalog_id,
    sorted_set,
    sorted_set_agg,
    text_or_null,
)
from citeloom.operators.joins import skew_safe_join
from citeloom.plans.library.records import deduplicate_papers
from citeloom.plans.subjects.tags import with_subject_sets
from citeloom.plans.works.feed import PERSON_PREFIX, WORK_PREFIX, current_works
from citeloom.sources.workspace import Workspace


def build_catalog_authorships(
    papers: DataFrame, authors: DataFrame, paper_authors: DataFrame
) -> DataFrame:
    """Return one row per known paper and known author, with the DOI, name keys and affiliations."""
    author_names = with_name_keys(authors, "normalized_name").select(
        "author_id", F.col("display_name").alias("name"), "full_key", "short_key"
    )
    return (
        paper_authors.groupBy("paper_id", "author_id")
        .agg(sorted_set_agg("affiliation_id").alias("affiliation_ids"))
        .join(author_names, "author_id")
        .join(papers.select("paper_id", normalise_doi("doi").alias("doi")), "paper_id")
        .select(
            "paper_id",
            "author_id",
            "doi",
            "name",
            "full_key",
            "short_key",
            "affiliation_ids",
        )
    )


def build_library_authorships(library_papers: DataFrame) -> DataFrame:
    """Return one row per library paper and author position."""
    papers_with_authors = deduplicate_papers(
        library_papers.filter(F.size("authors") > 0)
    ).select(
        "library_id",
        normalise_doi("doi").alias("doi"),
        parse_catalog_id("catalog_id").alias("catalog_id"),
        sorted_set("study_fields").alias("study_fields"),
        "authors",
    )
    authors = papers_with_authors.select(
        "*", F.posexplode("authors").alias("place", "author")
    )
    return with_name_keys(authors, "author.name").select(
        "library_id",
        (F.col("place") + 1).alias("position"),
        "doi",
        "catalog_id",
        "study_fields",
        "author.name",
        "full_key",
        "short_key",
        text_or_null(F.array_join("author.ids", "")).alias("library_author_id"),
    )


def _works_author_struct(authorship: Column) -> Column:
    author = authorship["author"]
    institution_ids = F.transform(
        authorship["institutions"]["id"], lambda uri: strip_prefixes(uri, WORK_PREFIX)
    )
    return F.struct(
        strip_prefixes(author["id"], WORK_PREFIX).alias("author_id"),
        strip_prefixes(author["person_id"], PERSON_PREFIX).alias("person_id"),
        author["display_name"].alias("name"),
        name_keys(author["display_name"]).alias("keys"),
        sorted_set(institution_ids).alias("institution_ids"),
    )


def _concept_names(level: int) -> Column:
    return sorted_set(
        F.filter("concepts", lambda concept: concept["level"] == level)["display_name"]
    )


def build_works_authorships(works: DataFrame) -> DataFrame:
    """Return one row per work and author position. Sets are built with array functions to avoid a shuffle."""
    work_level_cols = {
        "coauthor_ids": sorted_set("authors.author_id"),
        "coauthor_short_keys": sorted_set("authors.keys.short_key"),
        "level0_names": _concept_names(0),
        "level1_names": _concept_names(1),
    }
    return (
        works.withColumn("authors", F.transform("authorships", _works_author_struct))
        .withColumns(work_level_cols)
        .select("*", F.posexplode("authors").alias("place", "author"))
        .select(
            "work_id",
            (F.col("place") + 1).alias("position"),
            "doi",
            "catalog_id",
            "author.author_id",
            "author.person_id",
            "author.name",
            "author.keys.full_key",
            "author.keys.short_key",
            "author.institution_ids",
            *work_level_cols,
        )
    )


def _read_latest_works(workspace: Workspace) -> DataFrame:
    return current_works(workspace, ["doi", "catalog_id", "authorships", "concepts"])


def catalog_stage(workspace: Workspace) -> DataFrame:
    tables = ("papers", "authors", "paper_authors")
    return workspace.stage(
        "catalog_authorships",
        lambda: build_catalog_authorships(*map(workspace.table, tables)),
    )


def library_stage(workspace: Workspace) -> DataFrame:
    return workspace.stage(
        "library_authorships",
        lambda: build_library_authorships(workspace.table("library_papers")).drop(
            "study_fields"
        ),
    )


def works_stage(workspace: Workspace) -> DataFrame:
    """Stage works authorships without the co-author lists, which grow quadratically with a work's author count."""
    id_cols = ("work_id", "position", "doi", "catalog_id", "author_id", "person_id")
    return workspace.stage(
        "works_authorships",
        lambda: build_works_authorships(_read_latest_works(workspace)).select(
            *id_cols, "name", "full_key", "short_key"
        ),
    )


def catalog_author_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one row per catalog paper and author, with name keys, affiliations, co-authors and subjects."""
    workspace = Workspace(spark, data_dir, out_dir)
    authorships = catalog_stage(workspace)
    coauthors = authorships.groupBy("paper_id").agg(
        sorted_set_agg("author_id").alias("coauthor_ids"),
        sorted_set_agg("full_key").alias("coauthor_keys"),
    )
    paper_context = with_subject_sets(
        coauthors, workspace.table("paper_subjects"), workspace.table("catalog_terms")
    )
    enriched = skew_safe_join(
        authorships, paper_context.drop("subject_names"), ["paper_id"]
    )
    return workspace.store("catalog_author_rows", enriched)


def library_author_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one row per library paper and author, with name keys."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.store(
        "library_author_rows",
        build_library_authorships(workspace.table("library_papers")),
    )


def works_author_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one row per current work and author, with unprefixed ids, name keys, institutions and co-authors."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.store(
        "works_author_rows", build_works_authorships(_read_latest_works(workspace))
    )
