"""Build document vectors from weighted topics and compare them with external models."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions import vectors
from citeloom.functions.values import parse_catalog_id, is_finite
from citeloom.operators.joins import skew_safe_join
from citeloom.plans.catalog.terms import get_subjects
from citeloom.plans.library.records import deduplicate_papers
from citeloom.plans.vectors.models import with_model_vectors
from citeloom.sources.formats import JSON_LINES, MULTI_LINE_JSON, TSV
from citeloom.sources.tables import SCHEMAS
from citeloom.sources.workspace import Workspace

# Topic indices are zero-based; topic 0 is not used.
N_TOPICS = 600

# Weights of the topic mean and the paper's own vector in the blended vector.
TOPIC_BLEND_WEIGHT = 0.4
PAPER_BLEND_WEIGHT = 0.6

TOPIC_FILE_SCHEMA = "subject_id bigint, topic_no int, topic_vector array<double>"
VECTOR_FILE_SCHEMA = "paper_id bigint, paper_vector array<double>"

DOCUMENT_VECTORS = {"topic": "topic_mean", "own": "own_vector", "blend": "blend"}


def get_topic_tags(tags: DataFrame, topics: DataFrame) -> DataFrame:
    """Join tags with a finite, positive score to topics with a valid index and vector."""
    is_valid = F.col("topic_no").between(1, N_TOPICS - 1) & vectors.is_valid_vector(
        "topic_vector"
    )
    scored_tags = tags.filter((F.col("score") > 0) & is_finite("score"))
    return scored_tags.join(
        topics.filter(is_valid).select("subject_id", "topic_no", "topic_vector"),
        "subject_id",
    )


def compute_topic_distributions(tags: DataFrame) -> DataFrame:
    """Build a dense, L2-normalized ``embedding`` of each paper's topic scores from the output of `get_topic_tags`."""
    entry = F.struct(F.col("topic_no").alias("index"), F.col("score").alias("value"))
    sparse = (
        tags.groupBy("paper_id", "topic_no")
        .agg(F.sum("score").alias("score"))
        .groupBy("paper_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("length", vectors.norm("entries.value"))
    )
    normalized = F.transform(
        "entries", lambda e: e.withField("value", e["value"] / F.col("length"))
    )
    return sparse.select(
        "paper_id", vectors.to_dense(normalized, N_TOPICS).alias("embedding")
    )


def build_document_vectors(tags: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the weighted mean topic vector, paper vector and their blend for each paper from `get_topic_tags`."""
    topic_means = tags.groupBy("paper_id").agg(
        vectors.weighted_mean_agg("topic_vector", "score").alias("topic_mean")
    )
    paper_vectors = papers.select(
        "paper_id", vectors.valid_vector_or_null("paper_vector").alias("own_vector")
    )
    blend = vectors.blend(
        "topic_mean", "own_vector", TOPIC_BLEND_WEIGHT, PAPER_BLEND_WEIGHT
    )
    return topic_means.join(paper_vectors, "paper_id", "left").withColumn(
        "blend", blend
    )


def document_topic_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights_file: str | None = None,
    topics_file: str | None = None,
    vectors_file: str | None = None,
) -> DataFrame:
    """Store each paper's topic vector, own vector and blend, with their pairwise cosine similarities.

    Each input can be read from a file instead: weights as TSV with a header and the ``paper_subjects`` schema,
    and topics (`TOPIC_FILE_SCHEMA`) and paper vectors (`VECTOR_FILE_SCHEMA`) as JSON arrays.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tags = (
        TSV.read(spark, weights_file, SCHEMAS["paper_subjects"])
        if weights_file
        else workspace.table("paper_subjects")
    )
    if topics_file:
        topics = MULTI_LINE_JSON.read(spark, topics_file, TOPIC_FILE_SCHEMA)
    else:
        topics = get_subjects(workspace.table("catalog_terms"))
    papers = (
        MULTI_LINE_JSON.read(spark, vectors_file, VECTOR_FILE_SCHEMA)
        if vectors_file
        else workspace.table("papers")
    )
    cosines = {
        f"cos_{a}_{b}": F.round(
            vectors.cosine(DOCUMENT_VECTORS[a], DOCUMENT_VECTORS[b], if_null=0.0), 2
        )
        for a, b in combinations(DOCUMENT_VECTORS, 2)
    }
    return workspace.store(
        "document_vectors",
        build_document_vectors(get_topic_tags(tags, topics), papers).withColumns(
            cosines
        ),
    )


def _get_library_embeddings(
    library: DataFrame, model_table: str | None = None
) -> DataFrame:
    papers = deduplicate_papers(
        with_model_vectors(library, "library_id", "embedding", model_table)
    )
    return papers.select(
        "library_id", parse_catalog_id("catalog_id").alias("paper_id"), "embedding"
    )


def vector_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the library's embedding of each paper with the paper's topic, own and blended vectors."""
    workspace = Workspace(spark, data_dir, out_dir)
    tags = get_topic_tags(
        workspace.table("paper_subjects"),
        get_subjects(workspace.table("catalog_terms")),
    )
    embeddings = _get_library_embeddings(workspace.table("library_papers"))
    joined = skew_safe_join(
        embeddings,
        build_document_vectors(tags, workspace.table("papers")),
        ["paper_id"],
        "left",
    )
    comparison = joined.select(
        "library_id",
        F.when(F.col("topic_mean").isNotNull(), F.col("paper_id")).alias("paper_id"),
        *(
            vectors.cosine("embedding", vector_col, if_null=0.0, if_zero=-1.0).alias(
                f"cos_{name}"
            )
            for name, vector_col in DOCUMENT_VECTORS.items()
        ),
        vectors.euclidean_distance("embedding", "own_vector").alias("distance_own"),
        vectors.add("embedding", "own_vector").alias("sum_own"),
    )
    return workspace.store("vector_model_comparison", comparison)


def paper_embedding_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_table: str | None = None,
) -> DataFrame:
    """Export library embeddings with catalog metadata, skipping those the model did not populate.

    Embeddings come from the library table or, if given, an imported ``model_table`` keyed by library id.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    library = workspace.table("library_papers")
    embeddings = _get_library_embeddings(
        library if model_table else library.filter(F.array_max("embedding") != 0),
        model_table,
    )
    joined = embeddings.join(workspace.table("papers"), "paper_id")
    result = workspace.store(
        "paper_embeddings",
        joined.select("library_id", "paper_id", "title", "pub_year", "embedding"),
    )
    workspace.export("paper_embeddings.json", result, JSON_LINES)
    return result
