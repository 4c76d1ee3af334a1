"""Train a same-author classifier on the labelled signature sets and use it to cluster signatures."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import or_zero
from citeloom.operators.components import connected_components, with_cluster
from citeloom.operators.groups import with_row_ids
from citeloom.operators.metrics import area_under_roc, b_cubed
from citeloom.operators.pairs import self_join_within_blocks
from citeloom.plans.disambiguation.features import (
    BLOCKING_KEY,
    PAIR_FEATURES,
    build_block_pairs,
    prepare_for_comparison,
    signatures_stage,
    with_pair_features,
)
from citeloom.sources.scratch import materialize, materialize_with_metrics, tidy
from citeloom.sources.workspace import Workspace

HELD_OUT_SETS = ("set_f", "set_g")

# Training features are quantized to this step, so any number of pairs aggregates to a small set of weighted examples.
INPUT_STEP = 0.05

# Candidate probability thresholds for linking two signatures.
THRESHOLDS = (0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 0.98)
DEFAULT_THRESHOLD = 0.5


def _model_features() -> Column:
    """Build the feature array from the pair features plus overlap, missing-value and name-match indicators."""
    given_a = F.col("a.given_name")
    given_b = F.col("b.given_name")
    has_full_given_names = (F.length(given_a) > 1) & (F.length(given_b) > 1)
    features = [
        *map(F.col, PAIR_FEATURES),
        F.col("jaccard_affiliations") > 0,
        F.col("jaccard_affiliations") == 0,
        F.col("cosine").isNull(),
        F.arrays_overlap("a.colleagues", "b.colleagues"),
        has_full_given_names & (F.col("a.full_key") == F.col("b.full_key")),
        has_full_given_names & (given_a == given_b),
        has_full_given_names & (given_a != given_b),
    ]
    # The transform also keeps these out of the pair features' codegen method, which is near the JVM method size limit.
    return F.transform(
        F.array(*(feature.cast("double") for feature in features)), or_zero
    )


def _build_examples(pairs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert pairs to model ``inputs``, with a ``label`` where both signatures are labelled."""
    same_person = (F.col("a.person_label") == F.col("b.person_label")).cast("double")
    return pairs.select(
        *extra_cols,
        "score",
        _model_features().alias("inputs"),
        same_person.alias("label"),
    )


def _fit(examples: DataFrame, model_path: str) -> LogisticRegressionModel | None:
    """Fit and save a logistic regression and return the reloaded model, or None if either class has no examples."""
    quantized = F.transform(
        "inputs", lambda value: F.rint(value / INPUT_STEP) * INPUT_STEP
    ).alias("inputs")
    weighted, label_range = materialize_with_metrics(
        examples.dropna(subset="label").groupBy(quantized, "label").count(),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if label_range["lowest"] == label_range["highest"]:
        return None
    estimator = LogisticRegression(
        regParam=0.001,
        maxIter=30,
        tol=1e-4,
        weightCol="count",
        probabilityCol="chances",
    )
    estimator.fit(
        weighted.withColumn("features", array_to_vector("inputs"))
    ).write().overwrite().save(model_path)
    return LogisticRegressionModel.load(model_path)


def _with_probability(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add the predicted ``probability``, falling back to the combined score if there is no model."""
    if model is None:
        return examples.withColumn("probability", F.round("score", 9))
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    return scored.withColumn("probability", F.round(vector_to_array("chances")[1], 6))


@tidy
def same_author_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out: Sequence[str] = HELD_OUT_SETS,
) -> DataFrame:
    """Train a same-author classifier on signature pairs within each block, and score the held-out pairs."""
    workspace = Workspace(spark, data_dir, out_dir)
    signatures = signatures_stage(workspace)
    is_held_out = F.col("source").isin(list(held_out))
    train_signatures = signatures.filter(~is_held_out).dropna(subset="person_label")
    model, held_out_examples = workspace.side_by_side(
        lambda: _fit(
            _build_examples(build_block_pairs(train_signatures)),
            workspace.path("same_author_model"),
        ),
        lambda: _build_examples(
            build_block_pairs(signatures.filter(is_held_out)), "record_a", "record_b"
        ),
    )
    scored = _with_probability(held_out_examples, model).select(
        "record_a", "record_b", "probability", "label"
    )
    scored = workspace.store("same_author_pairs", scored)
    workspace.report(
        "same_author_pairs", area_under_roc(scored, "probability", "label")
    )
    return scored.drop("label")


def build_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return pairs in a block that share a full name key, given name, affiliation, colleague or subject.

    The pairs are computed with a tiled self-join.
    """
    matches = (
        F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("full_key", "given_name")
    )
    overlaps = (
        F.arrays_overlap(f"a.{name}", f"b.{name}")
        for name in ("affiliations", "colleagues", "subject_ids")
    )
    return self_join_within_blocks(signatures, BLOCKING_KEY, "record_id").filter(
        reduce(operator.or_, [*matches, *overlaps])
    )


def _cluster_by_threshold(signatures: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    """Assign each signature a ``cluster_id`` per ``threshold``, using a single graph with one layer per threshold."""
    layers = F.posexplode(F.lit(list(THRESHOLDS))).alias("layer", "threshold")

    def node_id(row_col: str) -> Column:
        return F.col(row_col) * len(THRESHOLDS) + F.col("layer")

    edges = scored_pairs.select("*", layers).filter("probability >= threshold")
    components = connected_components(
        edges.select(node_id("row_a").alias("a"), node_id("row_b").alias("b"))
    )
    nodes = signatures.select("row", "record_id", *BLOCKING_KEY, "person_label", layers)
    clustered = with_cluster(
        nodes.withColumn("node", node_id("row")), components, ["record_id"]
    )
    return clustered.withColumn("cluster_id", F.col("cluster.record_id"))


@tidy
def signature_clustering(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out: Sequence[str] = HELD_OUT_SETS,
) -> DataFrame:
    """Cluster the held-out signatures by author, and report B-cubed metrics.

    Signatures are linked when their predicted probability reaches a threshold. The threshold is chosen to
    maximize B-cubed F1 on the training sets.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    signatures = with_row_ids(
        prepare_for_comparison(signatures_stage(workspace)), "row"
    )
    row_ids = F.col("a.row").alias("row_a"), F.col("b.row").alias("row_b")
    examples = materialize(
        _build_examples(
            with_pair_features(build_candidate_pairs(signatures)), "source", *row_ids
        )
    )
    is_held_out = F.col("source").isin(list(held_out))
    model = _fit(examples.filter(~is_held_out), workspace.path("clustering_model"))
    clustered = _cluster_by_threshold(signatures, _with_probability(examples, model))
    clustered = clustered.withColumn("held_out", is_held_out)

    metrics = materialize(
        b_cubed(clustered, ["held_out", "threshold"], "cluster_id", "person_label")
    )
    best = (
        metrics.filter("NOT held_out")
        .orderBy(F.round("f1", 9).desc(), F.desc("threshold"))
        .first()
    )
    is_selected = F.col("held_out") & (
        F.col("threshold") == (best.threshold if best else DEFAULT_THRESHOLD)
    )
    workspace.report("signature_clusters", metrics.filter(is_selected))
    return workspace.store(
        "signature_clusters",
        clustered.filter(is_selected).select("record_id", *BLOCKING_KEY, "cluster_id"),
    )
