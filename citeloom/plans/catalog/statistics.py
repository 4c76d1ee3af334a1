"""Summary statistics and referential integrity checks for a catalog release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import (
    parse_catalog_id,
    null_if_zero,
    or_zero,
    text_or_null,
)
from citeloom.operators.groups import with_group_total
from citeloom.operators.joins import skew_safe_join, union_all, with_membership_flag
from citeloom.operators.profiles import create_literal_df, fill_missing_counts
from citeloom.sources.formats import CSV
from citeloom.sources.tables import read_table
from citeloom.sources.workspace import Workspace

# Each table's foreign key columns, mapped to the kind of entity they reference.
FOREIGN_KEYS = {
    "paper_authors": {
        "paper_id": "paper",
        "author_id": "author",
        "affiliation_id": "organisation",
    },
    "paper_references": {"paper_id": "paper", "cited_id": "paper"},
    "paper_subjects": {"paper_id": "paper", "subject_id": "subject"},
    "papers": {"journal_id": "journal", "conference_id": "conference"},
}


def papers_by_type_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    after_year: int = 2011,
) -> DataFrame:
    """Count non-patent publications after ``after_year`` by year and document type, and export the counts."""
    workspace = Workspace(spark, data_dir, out_dir)
    recent_papers = workspace.table("papers").filter(
        (F.col("pub_year") > after_year) & (F.col("doc_type") != "Patent")
    )
    counts = recent_papers.groupBy("pub_year", "doc_type").agg(
        F.count("*").alias("n_papers")
    )
    counts = workspace.store(
        "papers_by_type_year",
        with_group_total(counts, ["pub_year"], "n_papers", "year_total"),
    )
    per_year = counts.select(
        "pub_year", F.col("year_total").alias("n_papers")
    ).distinct()
    workspace.side_by_side(
        lambda: workspace.export(
            "papers_per_year.csv", per_year, CSV, order=["pub_year"]
        ),
        lambda: workspace.export(
            "papers_per_type_year.csv",
            counts.drop("year_total"),
            CSV,
            order=["pub_year", "doc_type"],
        ),
    )
    return counts


def references_by_doc_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paper count, outgoing citation count and min/max paper rank per document type."""
    reference_counts = (
        read_table(spark, data_dir, "paper_references").groupBy("paper_id").count()
    )
    return (
        read_table(spark, data_dir, "papers")
        .join(reference_counts, "paper_id", "left")
        .groupBy("doc_type")
        .agg(
            F.count("*").alias("n_papers"),
            or_zero(F.sum("count")).alias("n_references"),
            F.min("paper_rank").alias("min_rank"),
            F.max("paper_rank").alias("max_rank"),
        )
    )


def publisher_venue_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count papers by publisher and by publisher and venue. Names stay unnormalised to expose spelling variants."""
    workspace = Workspace(spark, data_dir, out_dir)
    group_cols = ("publisher", "conference_id", "journal_id")
    # Most counts are tied, so also sort by the grouping keys; otherwise all tied rows would land in one partition.
    counts = (
        workspace.table("papers")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_papers"))
    )
    per_venue = workspace.store(
        "papers_per_publisher_venue", counts.orderBy(F.desc("n_papers"), *group_cols)
    )
    totals = per_venue.groupBy("publisher").agg(
        F.sum("n_papers").alias("publisher_total")
    )
    per_publisher = workspace.store(
        "papers_per_publisher", totals.orderBy(F.desc("publisher_total"), "publisher")
    )
    return skew_safe_join(per_venue, per_publisher, ["publisher"], nulls_match=True)


def _count_foreign_key_values(table: str, df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in a table's foreign key columns in a single scan."""
    dtypes = dict(df.dtypes)

    def build_key_struct(name: str, kind: str) -> Column:
        is_string = dtypes[name] == "string"
        return F.struct(
            F.lit(f"{table}.{name}").alias("link"),
            F.lit(kind).alias("kind"),
            (parse_catalog_id(name) if is_string else F.col(name)).alias("id"),
            (text_or_null(name) if is_string else F.lit(None).cast("string")).alias(
                "text"
            ),
        )

    unpivoted = df.select(
        F.inline(
            F.array(
                *(
                    build_key_struct(name, kind)
                    for name, kind in FOREIGN_KEYS[table].items()
                )
            )
        )
    )
    return unpivoted.groupBy("link", "kind", "id", "text").count()


def catalog_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting the dangling rows and distinct values of each foreign key."""
    get_table = Workspace(spark, data_dir).table
    is_referenced_kind = F.col("kind").isin("subject", "journal", "conference")
    referenced_keys = union_all(
        [
            get_table("papers").selectExpr("'paper' AS kind", "paper_id AS id"),
            get_table("authors").selectExpr("'author' AS kind", "author_id AS id"),
            get_table("catalog_terms")
            .filter(is_referenced_kind)
            .selectExpr("kind", "term_id AS id"),
            get_table("organisations").select(
                F.lit("organisation").alias("kind"),
                null_if_zero("catalog_id").alias("id"),
            ),
        ]
    )
    value_counts = union_all(
        _count_foreign_key_values(name, get_table(name)) for name in FOREIGN_KEYS
    )
    is_populated = F.col("id").isNotNull() | F.col("text").isNotNull()
    row_count = F.col("count")
    is_dangling = is_populated & ~F.col("has_target")
    counts = (
        with_membership_flag(
            value_counts, referenced_keys, ["kind", "id"], "has_target"
        )
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(is_populated, row_count)).alias("n_filled"),
            F.sum(F.when(is_dangling, row_count)).alias("n_dangling"),
            F.count_if(is_dangling).alias("n_dangling_values"),
        )
    )
    foreign_key_names = [
        (f"{name}.{column}",)
        for name, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    return fill_missing_counts(
        create_literal_df(spark, foreign_key_names, "link string"), counts, ["link"]
    )
