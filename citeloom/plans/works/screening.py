"""Screen the latest version of each work for retractions and review studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.text import Phrase, count_phrases
from citeloom.plans.works.feed import get_latest_versions, current_works, read_works
from citeloom.sources.workspace import Workspace

# Phrases in an abstract that identify the paper as an evidence or review study.
REVIEW_PHRASES = (
    Phrase("evidence review", ignore_case=True),
    Phrase(
        "evidence reports agency for healthcare research and quality", ignore_case=True
    ),
    Phrase("cochrane collaboration", ignore_case=True),
    Phrase("cochrane review", ignore_case=True, at_start=True),
    Phrase("(evidence synthesis"),
    Phrase("systematic review"),
    Phrase("systematic overview)"),
    Phrase("ystematic literature review"),
    Phrase("systematically reviewed"),
    Phrase("systematically review"),
    Phrase("systemic review"),
)


def _with_phrase_count(works: DataFrame, phrases: Sequence[Phrase]) -> DataFrame:
    return works.withColumn("n_phrases", count_phrases("abstract", phrases)).drop(
        "abstract"
    )


def _filter_reviews(works: DataFrame) -> DataFrame:
    return works.filter(F.col("n_phrases") > 0).select(
        "work_id", "title", "publication_year", "n_phrases"
    )


def find_review_studies(
    works: DataFrame, phrases: Sequence[Phrase] = REVIEW_PHRASES
) -> DataFrame:
    """Filter already deduplicated ``works`` to those whose abstract contains at least one of the phrases."""
    return _filter_reviews(_with_phrase_count(works, phrases))


def review_phrase_filter(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[Phrase] = REVIEW_PHRASES,
    out_dir: str | None = None,
) -> DataFrame:
    """Select the works whose latest abstract contains at least one of the phrases."""
    workspace = Workspace(spark, data_dir, out_dir)
    if (staged := workspace.completed_stage("works")) is not None:
        return find_review_studies(staged, phrases)
    # Count phrases first to keep the abstracts out of the deduplication shuffle.
    versions = read_works(workspace, ["title", "publication_year", "abstract"])
    return _filter_reviews(get_latest_versions(_with_phrase_count(versions, phrases)))


def retractions_by_venue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the works whose latest version is retracted, per venue."""
    works = current_works(
        Workspace(spark, data_dir, out_dir), ["venue", "is_retracted"]
    )
    return (
        works.filter("is_retracted")
        .groupBy("venue")
        .agg(F.count("*").alias("n_retracted"))
    )
