"""Evaluate paper vectors by how well they predict a paper's top-level field."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import is_finite, or_false
from citeloom.operators.checks import DataCheckError
from citeloom.operators.groups import first_row_per_group, nest_children
from citeloom.operators.neighbours import to_matrix
from citeloom.plans.catalog.terms import get_subjects
from citeloom.plans.vectors.models import with_model_vectors
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

# Limit model size: one centroid per field is sent to every task. A catalog has a few dozen top-level fields.
MAX_FIELDS = 5_000


def assign_field_labels(tags: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each paper's highest-scoring level 0 subject as its ``label_id``."""
    top_level_subjects = get_subjects(terms).filter(F.col("subject_level") == 0)
    scored_tags = tags.filter(is_finite("score")).join(
        top_level_subjects, "subject_id", "left_semi"
    )
    best_tags = first_row_per_group(
        scored_tags, ["paper_id"], [F.desc("score"), "subject_id"]
    )
    return best_tags.selectExpr("paper_id", "subject_id AS label_id")


def fit_nearest_centroid(train_df: DataFrame) -> Column:
    """Fit a nearest-centroid classifier and return a column that predicts the label from ``paper_vector``.

    The classifier has no hyperparameters, so its accuracy reflects vector quality rather than tuning.
    """
    elements = train_df.select(
        "label_id", F.posexplode("paper_vector").alias("place", "value")
    )
    means = elements.groupBy("label_id", "place").agg(F.avg("value").alias("mean"))
    centroids_df = nest_children(
        means, "label_id", ["place", "mean"], "elements"
    ).select("label_id", "elements.mean")
    centroid_rows = centroids_df.orderBy("label_id").take(MAX_FIELDS + 1)
    if len(centroid_rows) > MAX_FIELDS:
        raise DataCheckError(
            f"more than {MAX_FIELDS} subjects claim to be broad fields"
        )
    if not centroid_rows:
        return F.lit(None).cast("bigint")
    labels, centroids = (np.array(values) for values in zip(*centroid_rows))

    @F.arrow_udf("bigint")
    def predict(vectors: pa.Array) -> pa.Array:
        scores = to_matrix(vectors) @ centroids.T - (centroids**2).sum(axis=1) / 2
        return pa.array(labels[scores.argmax(axis=1)])

    return predict("paper_vector")


@tidy
def field_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_from: int = 2018,
    model_table: str | None = None,
) -> DataFrame:
    """Train a top-level field classifier on older papers, predict on newer held-out papers, and report accuracy.

    Vectors come from the catalog or, if given, an imported ``model_table`` keyed by paper id.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    papers = with_model_vectors(
        workspace.table("papers"), "paper_id", "paper_vector", model_table
    )
    papers = papers.select(
        "paper_id",
        "paper_vector",
        or_false(F.col("pub_year") >= held_out_from).alias("held_out"),
    )
    labels = assign_field_labels(
        workspace.table("paper_subjects"), workspace.table("catalog_terms")
    )
    papers = materialize(papers.join(labels, "paper_id", "left"))

    predicted_label = fit_nearest_centroid(
        papers.filter("NOT held_out").dropna(subset="label_id")
    )
    predictions = papers.filter("held_out").select(
        "paper_id", "label_id", predicted_label.alias("predicted_id")
    )
    predictions = workspace.store("field_predictions", predictions)
    accuracy = F.avg((F.col("label_id") == F.col("predicted_id")).cast("int")).alias(
        "accuracy"
    )
    workspace.report(
        "field_predictions",
        predictions.agg(F.count("label_id").alias("n_labelled"), accuracy),
    )
    return predictions
