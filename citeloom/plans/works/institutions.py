"""Publication metrics per institution, computed from the stored table of latest works."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import or_zero
from citeloom.operators.groups import with_group_total
from citeloom.operators.joins import with_membership_flag
from citeloom.plans.authors.rows import build_works_authorships
from citeloom.plans.works.feed import works_table_stage
from citeloom.plans.works.screening import find_review_studies
from citeloom.sources.workspace import Workspace

INSTITUTION_YEAR_KEY = ["institution_id", "publication_year"]


def aggregate_by_institution_year(
    works: DataFrame, authorships: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate metrics by institution and year, counting a work once even if it has several affiliated authors."""
    work_facts = works.select(
        "work_id", "publication_year", "is_retracted", "cited_by_count"
    )
    affiliations = authorships.select(
        "work_id", "author_id", F.explode("institution_ids").alias("institution_id")
    )
    work_institutions = with_group_total(
        affiliations.drop("author_id").distinct(),
        ["work_id"],
        F.lit(1),
        "n_institutions",
    )
    per_work = work_institutions.join(
        with_membership_flag(work_facts, reviews, ["work_id"], "is_review"), "work_id"
    )
    per_author = (
        affiliations.join(work_facts, "work_id")
        .select(*INSTITUTION_YEAR_KEY, "author_id")
        .distinct()
    )
    return (
        per_work.unionByName(per_author, allowMissingColumns=True)
        .groupBy(*INSTITUTION_YEAR_KEY)
        .agg(
            F.count("work_id").alias("n_works"),
            F.count("author_id").alias("n_authors"),
            F.count_if(F.col("n_institutions") > 1).alias("n_joint"),
            F.count_if("is_review").alias("n_reviews"),
            F.count_if("is_retracted").alias("n_retracted"),
            F.sum(or_zero("cited_by_count")).alias("n_citations"),
        )
    )


def works_institution_report(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    works_table: str | None = None,
) -> DataFrame:
    """Load the feed once, write its authorships and review studies, and aggregate by institution and year.

    Pass an existing ``works_table`` instead of ``data_dir`` to skip reading the feed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    works = (
        spark.read.parquet(works_table) if works_table else works_table_stage(workspace)
    )
    authorships, reviews = workspace.side_by_side(
        lambda: workspace.store("works_author_rows", build_works_authorships(works)),
        lambda: workspace.store("review_studies", find_review_studies(works)),
    )
    return aggregate_by_institution_year(works, authorships, reviews)
