"""Build journal subject profiles from the subject tags of each journal's papers.

Journals are keyed by the exact ``journal_id`` string; papers without one are excluded.
"""

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import finite_or_zero, is_present
from citeloom.operators.groups import (
    GroupFunction,
    apply_to_groups,
    apply_to_pieces,
    with_group_share,
)
from citeloom.operators.ranking import top_fraction
from citeloom.sources.formats import CSV
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.tables import read_table
from citeloom.sources.workspace import Workspace

TOP_FRACTION = Fraction(1, 5)

TAG_SCHEMA = "journal_id string, paper_id bigint, subject_id bigint, paper_rank int, pub_year int"


def filter_journal_papers(papers: DataFrame) -> DataFrame:
    return papers.filter(is_present("journal_id"))


def select_top_papers(
    papers: DataFrame, fraction: Fraction = TOP_FRACTION
) -> DataFrame:
    """Return the papers in each journal's top ``fraction`` by rank or by recency."""
    orderings = {
        "rank_position": [F.asc_nulls_first("paper_rank"), "paper_id"],
        "recency_position": [F.desc_nulls_last("pub_year"), "paper_id"],
    }
    journal_papers = filter_journal_papers(papers).select(
        "paper_id", "journal_id", "paper_rank", "pub_year"
    )
    top_papers = top_fraction(
        journal_papers, ["journal_id"], orderings, fraction, size="n_papers"
    )
    return top_papers.select("paper_id", "journal_id", "n_papers", *orderings)


def compute_subject_weights(papers: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute each subject's share of the tags on a journal's papers."""
    journal_tags = filter_journal_papers(papers).join(tags, "paper_id")
    counts = journal_tags.groupBy("journal_id", "subject_id").agg(
        F.count("*").alias("n_tags")
    )
    return with_group_share(counts, ["journal_id"], "n_tags", "weight")


def compute_subject_scores(papers: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute each subject's share of a journal's total tag score. Null and non-finite scores are treated as 0."""
    score_sums = (
        filter_journal_papers(papers)
        .join(tags, "paper_id")
        .groupBy("journal_id", "subject_id")
        .agg(
            F.count("*").alias("n_tags"),
            F.sum(finite_or_zero("score")).alias("score_sum"),
        )
    )
    return with_group_share(
        materialize(score_sums), ["journal_id"], "score_sum", "normalized_score"
    )


def journal_top_papers(
    spark: SparkSession, data_dir: str, fraction: Fraction = TOP_FRACTION
) -> DataFrame:
    """Return the papers in each journal's top ``fraction`` (a fifth by default) by rank or by recency."""
    return select_top_papers(read_table(spark, data_dir, "papers"), fraction)


@tidy
def journal_subject_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: Fraction = TOP_FRACTION,
) -> DataFrame:
    """Profile each journal by the subjects of its best-ranked and most recent papers."""
    workspace = Workspace(spark, data_dir, out_dir)
    top_papers = select_top_papers(workspace.table("papers"), fraction)
    weights = workspace.store(
        "journal_subject_weights",
        compute_subject_weights(top_papers, workspace.table("paper_subjects")),
    )
    workspace.export(
        "journal_subject_weights.csv",
        weights,
        CSV,
        ["journal_id", F.desc("weight"), "subject_id"],
    )
    return weights


@tidy
def journal_subject_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each journal by the scores of the subject tags on all its papers."""
    workspace = Workspace(spark, data_dir, out_dir)
    scores = compute_subject_scores(
        workspace.table("papers"), workspace.table("paper_subjects")
    )
    scores = workspace.store("journal_subject_scores", scores)
    sort_order = ["journal_id", F.desc("normalized_score"), "subject_id"]
    workspace.export("journal_subject_scores.csv", scores, CSV, sort_order)
    return scores


def with_group_rows(rows: pd.DataFrame, group_rows: int) -> pd.DataFrame:
    """Add the group size to every row. This is the default calculation for `journal_group_rows`."""
    return rows.assign(group_rows=group_rows)


def journal_group_rows(
    spark: SparkSession,
    data_dir: str,
    calculation: GroupFunction | None = None,
    schema: str = f"{TAG_SCHEMA}, group_rows bigint",
    row_wise: bool = False,
    merge: GroupFunction | None = None,
) -> DataFrame:
    """Apply a pandas function to each journal's tags, joined with their papers' rank and year.

    ``calculation`` receives all of a journal's rows with `TAG_SCHEMA` and returns rows matching ``schema``. For
    journals too large for one task, set ``row_wise`` or pass a ``merge`` function that combines a journal's partial
    results; each journal is then processed in chunks. By default every row is returned with its group size.
    """
    papers = filter_journal_papers(read_table(spark, data_dir, "papers"))
    tags = papers.join(read_table(spark, data_dir, "paper_subjects"), "paper_id")
    rows = tags.select("journal_id", "paper_id", "subject_id", "paper_rank", "pub_year")
    if calculation and not row_wise and not merge:
        return apply_to_groups(rows, ["journal_id"], calculation, schema)
    results = apply_to_pieces(
        rows, ["journal_id"], calculation or with_group_rows, schema
    )
    return apply_to_groups(results, ["journal_id"], merge, schema) if merge else results
