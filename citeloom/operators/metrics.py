"""Evaluation metrics for classification and clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.groups import with_group_total
from citeloom.sources.scratch import materialize

ROC_DECIMALS = 4


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> DataFrame:
    """Return one row with the ROC AUC and the counts of positives (label 1) and negatives (label 0).

    Rows are first counted by probability rounded to `ROC_DECIMALS`, so the curve has at most 10,001 points.
    """
    class_counts = (
        df.dropna(subset=label_col)
        .groupBy(F.round(probability_col, ROC_DECIMALS).alias("level"))
        .agg(
            F.sum(label_col).alias("positives"),
            F.sum(1 - F.col(label_col)).alias("negatives"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - F.col("negatives") / 2
    )
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return class_counts.withColumn("beaten", negatives_below).agg(
        n_positive.cast("bigint").alias("n_positive"),
        n_negative.cast("bigint").alias("n_negative"),
        F.try_divide(
            F.sum(F.col("positives") * F.col("beaten")), n_positive * n_negative
        ).alias("area_under_roc"),
    )


def b_cubed(
    df: DataFrame, trial_cols: Sequence[str], cluster_col: str, label_col: str
) -> DataFrame:
    """Compute B-cubed ``precision``, ``recall`` and ``f1`` over the labelled rows, grouped by ``trial_cols``."""
    contingency = materialize(
        df.dropna(subset=label_col).groupBy(*trial_cols, cluster_col, label_col).count()
    )
    contingency = with_group_total(
        contingency, [*trial_cols, cluster_col], "count", "in_cluster"
    )
    contingency = with_group_total(
        contingency, [*trial_cols, label_col], "count", "with_label"
    )
    correct_pairs = F.col("count").cast("double") * F.col("count")
    precision, recall = (
        F.sum(correct_pairs / F.col(total)) / F.sum("count")
        for total in ("in_cluster", "with_label")
    )
    f1 = 2 * precision * recall / (precision + recall)
    return contingency.groupBy(*trial_cols).agg(
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1")
    )
