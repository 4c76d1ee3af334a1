"""Merge subject aliases and find duplicate source pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.text import split_to_set
from citeloom.functions.values import sorted_set_agg
from citeloom.operators.checks import require_unique
from citeloom.plans.catalog.load import flat_schema
from citeloom.plans.catalog.terms import get_subjects, filter_terms_by_kind
from citeloom.sources.formats import HEADERLESS_TSV
from citeloom.sources.tables import read_table
from citeloom.sources.workspace import Workspace


def merge_names(source_cols: Sequence[str]) -> Column:
    """Return the sorted, distinct names from string or array columns with ``|``-delimited values."""
    return split_to_set(F.concat_ws("|", *source_cols), "|")


def subject_alias_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export subjects with their normalized name and both alias sources merged into one list."""
    workspace = Workspace(spark, data_dir, out_dir)
    subjects = filter_terms_by_kind(workspace.table("catalog_terms"), "subject")
    merged = subjects.withColumn(
        "names", merge_names(["kb_aliases", "thesaurus_aliases", "normalized_name"])
    )
    subject_names = workspace.store(
        "subject_names",
        merged.select(
            *flat_schema("catalog_terms").names,
            F.array_join("names", "||").alias("all_names"),
            F.size("names").alias("n_names"),
        ),
    )
    require_unique(subject_names, "term_id", expected_rows=subjects.count())
    workspace.export("subject_names.tsv", subject_names.drop("n_names"), HEADERLESS_TSV)
    return subject_names.select(
        F.col("term_id").alias("subject_id"), "all_names", "n_names"
    )


def shared_subject_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source pages that are listed more than once, a sign of duplicate subjects."""
    return (
        get_subjects(read_table(spark, data_dir, "catalog_terms"))
        .select("subject_id", F.explode("source_pages").alias("page"))
        .dropna(subset="page")
        .groupBy("page")
        .agg(
            F.count("*").alias("n_uses"),
            sorted_set_agg("subject_id").alias("subject_ids"),
        )
        .filter(F.col("n_uses") > 1)
    )
