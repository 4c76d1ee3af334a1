"""A catalog sample containing the papers of selected venues and their related records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import parse_catalog_id, is_present, or_zero
from citeloom.operators.groups import top_n_per_group
from citeloom.operators.joins import semi_join, union_all
from citeloom.plans.catalog.load import flat_schema
from citeloom.sources.formats import HEADERLESS_TSV
from citeloom.sources.workspace import Workspace

# Default number of top-ranked venues to sample for each kind.
TOP_VENUE_COUNTS = {"journal": 8, "conference": 4}

# Child tables of papers, mapped to their row count column in the summary.
DEPENDENT_TABLES = {
    "paper_references": "n_references",
    "paper_subjects": "n_subjects",
    "paper_authors": "n_author_rows",
}


def get_top_venue_ids(terms: DataFrame) -> tuple[list[int], ...]:
    """Return the ids of the top-ranked venues as ``(journal_ids, conference_ids)``."""
    venues = terms.filter(F.col("kind").isin(*TOP_VENUE_COUNTS)).select(
        "kind", "term_id", "term_rank"
    )
    order = [F.asc_nulls_last("term_rank"), "term_id"]
    top_venues = top_n_per_group(
        venues, ["kind"], order, max(TOP_VENUE_COUNTS.values()), "place"
    ).collect()
    return tuple(
        [
            venue.term_id
            for venue in top_venues
            if venue.kind == kind and venue.place <= limit
        ]
        for kind, limit in TOP_VENUE_COUNTS.items()
    )


def _summarize_sample(sample: dict[str, DataFrame]) -> DataFrame:
    matched_authorships = sample["paper_authors"].join(
        sample["authors"], "author_id", "left_semi"
    )
    metric_dfs = {metric: sample[table] for table, metric in DEPENDENT_TABLES.items()}
    metric_dfs["n_authors"] = matched_authorships.select(
        "paper_id", "author_id"
    ).distinct()
    indicators = union_all(
        df.select("paper_id", F.lit(1).alias(metric))
        for metric, df in metric_dfs.items()
    )
    counts = indicators.groupBy("paper_id").agg(
        *(F.count(metric).alias(metric) for metric in metric_dfs)
    )
    papers = sample["papers"].select(
        "paper_id", is_present("abstract_index").alias("has_abstract")
    )
    return papers.join(counts, "paper_id", "left").withColumns(
        {name: or_zero(name) for name in metric_dfs}
    )


def venue_sample_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    journal_ids: Sequence[int] = (),
    conference_ids: Sequence[int] = (),
    after_year: int = 2000,
) -> DataFrame:
    """Export a consistent sample for the given venues (default: top-ranked) and count related records per paper.

    The sample is written in the catalog's TSV format, and as Parquet tables for downstream jobs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if not journal_ids and not conference_ids:
        journal_ids, conference_ids = get_top_venue_ids(
            workspace.table("catalog_terms")
        )
    in_venue = parse_catalog_id("journal_id").isin(list(journal_ids)) | F.col(
        "conference_id"
    ).isin(list(conference_ids))
    sample = {}

    def store_sample(table: str, df: DataFrame) -> None:
        sample[table] = workspace.store(f"sample/{table}.parquet", df)

    store_sample(
        "papers",
        workspace.table("papers").filter(in_venue & (F.col("pub_year") > after_year)),
    )
    child_dfs = {
        name: workspace.table(name).join(sample["papers"], "paper_id", "left_semi")
        for name in DEPENDENT_TABLES
    }
    workspace.side_by_side(
        *(partial(store_sample, name, df) for name, df in child_dfs.items())
    )
    store_sample(
        "authors",
        semi_join(workspace.table("authors"), sample["paper_authors"], "author_id"),
    )

    exports = {
        table: df.select(*flat_schema(table).names) for table, df in sample.items()
    }
    papers_with_abstract = sample["papers"].filter(is_present("abstract_index"))
    exports["abstract_indexes"] = papers_with_abstract.select(
        "paper_id", "abstract_index"
    )
    workspace.side_by_side(
        *(
            partial(workspace.export, f"sample/{name}.tsv", df, HEADERLESS_TSV)
            for name, df in exports.items()
        )
    )
    return _summarize_sample(sample)
