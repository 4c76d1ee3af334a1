"""Compare vector models by their ranking accuracy on the training and validation triplets."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import parse_catalog_id
from citeloom.functions.vectors import dot, unit, valid_vector_or_null
from citeloom.operators.joins import skew_safe_join
from citeloom.operators.profiles import create_literal_df, fill_missing_counts
from citeloom.plans.catalog.terms import get_subjects
from citeloom.plans.evaluation.triplets import get_triplet_papers, read_triplet_lines
from citeloom.plans.vectors.documents import (
    DOCUMENT_VECTORS,
    build_document_vectors,
    get_topic_tags,
)
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

MODELS = {"library": "embedding", **DOCUMENT_VECTORS}
ROLES = ("source", "cited", "other")

# Margins within this tolerance are treated as ties.
TIE_TOLERANCE = 1e-9


def _get_unit_vectors(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Return the unit vectors of each library paper in the triplets, in `MODELS` order."""
    paper_id = parse_catalog_id("catalog_id").alias("paper_id")
    library = workspace.table("library_papers").select(
        "library_id", paper_id, "embedding"
    )
    papers = get_triplet_papers(lines, library).withColumn(
        "embedding", valid_vector_or_null("embedding")
    )
    tags = get_topic_tags(
        workspace.table("paper_subjects"),
        get_subjects(workspace.table("catalog_terms")),
    )
    vectors = skew_safe_join(
        papers,
        build_document_vectors(tags, workspace.table("papers")),
        ["paper_id"],
        "left",
    )
    return materialize(
        vectors.select(
            "library_id", F.array(*map(unit, MODELS.values())).alias("directions")
        )
    )


def _triplet_margin(model_index: int) -> Column:
    source, cited, other = (F.col(f"{role}_directions")[model_index] for role in ROLES)
    return dot(source, cited) - dot(source, other)


@tidy
def triplet_vector_evaluation(
    spark: SparkSession,
    data_dir: str,
    train_file: str | None = None,
    val_file: str | None = None,
) -> DataFrame:
    """Count how often each vector model ranks the cited paper closer to the source paper than the negative example.

    Triplets are deduplicated, and a model scores a triplet only if all three papers have a non-zero vector.
    """
    workspace = Workspace(spark, data_dir)
    lines = read_triplet_lines(workspace, train_file, val_file)
    id_cols = (
        F.split_part("entry", F.lit("|"), F.lit(pos)).alias(role)
        for pos, role in enumerate(ROLES, start=1)
    )
    triplets = (
        lines.select("list_name", *id_cols).filter(F.least(*ROLES) != "").distinct()
    )
    unit_vectors = _get_unit_vectors(workspace, lines)
    for role in ROLES:
        triplets = triplets.join(
            unit_vectors.toDF(role, f"{role}_directions"), role, "left"
        )
    margins = [
        _triplet_margin(model_index).alias(model)
        for model_index, model in enumerate(MODELS)
    ]
    counts = (
        triplets.unpivot("list_name", margins, "model", "margin")
        .groupBy("list_name", "model")
        .agg(
            F.count("*").alias("n_triplets"),
            F.count("margin").alias("n_scored"),
            F.count_if(F.col("margin") > TIE_TOLERANCE).alias("n_right"),
            F.sum("margin").alias("margins"),
        )
    )
    all_groups = create_literal_df(
        spark, list(product(("train", "val"), MODELS)), "list_name string, model string"
    )
    metrics = {
        "accuracy": F.try_divide("n_right", "n_scored"),
        "mean_margin": F.try_divide("margins", "n_scored"),
    }
    return (
        fill_missing_counts(all_groups, counts, ["list_name", "model"])
        .withColumns(metrics)
        .drop("margins")
    )
