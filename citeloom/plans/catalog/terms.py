"""Helpers for the terms table, which holds subjects, journals and conferences."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.values import parse_catalog_id


def filter_terms_by_kind(terms: DataFrame, kind: str) -> DataFrame:
    return terms.filter(F.col("kind") == kind)


def get_subjects(terms: DataFrame) -> DataFrame:
    """Return the subject terms, with ``term_id`` renamed to ``subject_id``."""
    return filter_terms_by_kind(terms, "subject").withColumnRenamed(
        "term_id", "subject_id"
    )


def with_venues(
    papers: DataFrame,
    terms: DataFrame,
    journal_cols: Mapping[str, str],
    conference_cols: Mapping[str, str],
) -> DataFrame:
    """Add journal and conference attributes to each paper, null where there is no match.

    ``journal_cols`` and ``conference_cols`` map output column names to columns of the terms table.
    """

    def build_lookup(kind: str, columns: Mapping[str, str]) -> DataFrame:
        aliased_cols = (F.col(source).alias(name) for name, source in columns.items())
        return filter_terms_by_kind(terms, kind).select(
            F.col("term_id").alias(f"_{kind}"), *aliased_cols
        )

    return (
        papers.join(
            build_lookup("journal", journal_cols),
            parse_catalog_id("journal_id") == F.col("_journal"),
            "left",
        )
        .join(
            build_lookup("conference", conference_cols),
            F.col("conference_id") == F.col("_conference"),
            "left",
        )
        .drop("_journal", "_conference")
    )
