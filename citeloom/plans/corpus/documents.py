"""Denormalised paper documents with authors, subjects, venue and abstract."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.groups import nest_children
from citeloom.operators.joins import broadcast_if_small
from citeloom.plans.catalog.abstracts import with_abstract
from citeloom.plans.catalog.terms import get_subjects, with_venues
from citeloom.sources.formats import JSON_LINES
from citeloom.sources.tables import ensure_parallelism
from citeloom.sources.workspace import Workspace

AUTHOR_FIELDS = ("author_id", "display_name", "paper_count")
SUBJECT_FIELDS = ("subject_id", "normalized_name", "subject_level", "paper_count")
PAPER_FIELDS = ("paper_id", "normalized_title", "doi", "pub_year")


def get_top_entity_paper_ids(
    entities: DataFrame,
    links: DataFrame,
    key: str,
    above: int,
    below: int,
    how_many: int,
) -> DataFrame:
    """Return the distinct paper ids linked to the top entities by ``paper_count``, within exclusive bounds."""
    n_papers = F.col("paper_count")
    top_entities = (
        entities.filter((n_papers > above) & (n_papers < below))
        .orderBy(n_papers.desc(), key)
        .limit(how_many)
    )
    matched_links = links.join(
        broadcast_if_small(top_entities.select(key), how_many), key, "left_semi"
    )
    return matched_links.select("paper_id").distinct()


def build_documents(
    workspace: Workspace, name: str, get_paper_ids: Callable[[], DataFrame]
) -> DataFrame:
    """Store and export a document for each selected paper that has authors, subjects and an abstract."""
    paper_ids = workspace.stage(f"{name}_paper_ids", get_paper_ids)
    terms = workspace.table("catalog_terms")

    def stage_nested(
        column: str, link_table: str, entities: DataFrame, fields: tuple[str, ...]
    ) -> DataFrame:
        links = workspace.table(link_table).join(paper_ids, "paper_id", "left_semi")
        return workspace.stage(
            f"{name}_{column}",
            lambda: nest_children(
                links.join(entities, fields[0]), "paper_id", fields, column
            ),
        )

    author_lists, subject_lists = workspace.side_by_side(
        lambda: stage_nested(
            "authors", "paper_authors", workspace.table("authors"), AUTHOR_FIELDS
        ),
        lambda: stage_nested(
            "subjects", "paper_subjects", get_subjects(terms), SUBJECT_FIELDS
        ),
    )
    papers = with_abstract(
        ensure_parallelism(workspace.table("papers")).join(
            paper_ids, "paper_id", "left_semi"
        )
    )
    documents = (
        with_venues(
            papers,
            terms,
            {"journal_name": "display_name"},
            {"conference_name": "display_name"},
        )
        .dropna(subset="abstract")
        .join(author_lists, "paper_id")
        .join(subject_lists, "paper_id")
        .select(
            *PAPER_FIELDS,
            "journal_name",
            "conference_name",
            "authors",
            "subjects",
            "abstract",
        )
    )
    documents = workspace.store(name, documents)
    workspace.export(f"{name}.json", documents, JSON_LINES)
    return documents


def top_author_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    above: int = 100,
    below: int = 500,
    how_many: int = 5_000,
) -> DataFrame:
    """Build documents for the papers of the most prolific authors within a plausible range of paper counts."""
    limits = {"above": above, "below": below, "how_many": how_many}
    workspace = Workspace(spark, data_dir, out_dir, **limits)
    return build_documents(
        workspace,
        "author_documents",
        lambda: get_top_entity_paper_ids(
            workspace.table("authors"),
            workspace.table("paper_authors"),
            "author_id",
            **limits,
        ),
    )


def top_subject_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    above: int = 1_000,
    below: int = 4_000,
    how_many: int = 100,
) -> DataFrame:
    """Build documents for the papers of the largest mid-sized subjects, excluding the top two hierarchy levels."""
    limits = {"above": above, "below": below, "how_many": how_many}
    workspace = Workspace(spark, data_dir, out_dir, **limits)
    narrow_subjects = get_subjects(workspace.table("catalog_terms")).filter(
        F.col("subject_level") > 1
    )
    return build_documents(
        workspace,
        "subject_documents",
        lambda: get_top_entity_paper_ids(
            narrow_subjects, workspace.table("paper_subjects"), "subject_id", **limits
        ),
    )
