"""Feature extraction and pairwise similarity for labelled signatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.names import normalise_name, full_key, with_name_keys
from citeloom.functions.values import (
    parse_catalog_id,
    or_empty,
    or_zero,
    set_jaccard,
    sorted_set,
    text_or_null,
)
from citeloom.functions.vectors import DIMENSIONS, dot, norm, valid_vector_or_null
from citeloom.operators.joins import skew_safe_join, semi_join
from citeloom.operators.pairs import self_join_within_blocks
from citeloom.plans.authors.records import record_name, get_signatures
from citeloom.plans.library.records import deduplicate_papers
from citeloom.plans.subjects.tags import with_subject_sets
from citeloom.sources.formats import JSON_LINES
from citeloom.sources.scratch import materialize, materialize_with_metrics, tidy
from citeloom.sources.workspace import Workspace

BLOCKING_KEY = ["source", "block"]

# Maps each Jaccard similarity feature to the set column it compares.
JACCARD_FEATURES = {
    "jaccard_affiliations": "affiliations",
    "jaccard_coauthors": "coauthor_keys",
    "jaccard_level0": "level0_ids",
    "jaccard_level1": "level1_ids",
    "jaccard_subjects": "subject_ids",
}
SIGNATURE_COLUMNS = ("record_id", *BLOCKING_KEY, *JACCARD_FEATURES.values(), "vector")
TRAINING_COLUMNS = ("full_key", "given_name", "colleagues", "person_label")
PAIR_FEATURES = (*JACCARD_FEATURES, "cosine")

SIGNATURE_FILE_SCHEMA = """
    record_id bigint, affiliations array<string>, coauthor_keys array<string>, level0_ids array<bigint>,
    level1_ids array<bigint>, subject_ids array<bigint>, vector array<double>"""


def _build_signature_features(workspace: Workspace) -> DataFrame:
    signatures = materialize(
        with_name_keys(
            get_signatures(workspace.table("author_records")), record_name()
        ).select(
            "record_id",
            "source",
            F.col("short_key").alias("block"),
            "full_key",
            F.substring_index(F.trim(normalise_name("first_name")), " ", 1).alias(
                "given_name"
            ),
            text_or_null("person_label").alias("person_label"),
            sorted_set("affiliations").alias("affiliations"),
            "library_id",
        )
    )
    # The library and catalog are much larger than the signatures, so filter them with semi joins before any shuffle.
    papers = materialize(
        deduplicate_papers(
            semi_join(workspace.table("library_papers"), signatures, "library_id")
        ).select(
            "library_id",
            parse_catalog_id("catalog_id").alias("paper_id"),
            sorted_set(F.transform("authors.name", lambda name: full_key(name))).alias(
                "coauthor_keys"
            ),
        )
    )
    catalog_papers = semi_join(workspace.table("papers"), papers, "paper_id")
    paper_features = with_subject_sets(
        catalog_papers.select(
            "paper_id", valid_vector_or_null("paper_vector").alias("vector")
        ),
        semi_join(workspace.table("paper_subjects"), papers, "paper_id"),
        workspace.table("catalog_terms"),
    )
    enriched = skew_safe_join(
        signatures.join(papers, "library_id", "left"),
        paper_features,
        ["paper_id"],
        "left",
    )
    return (
        enriched.withColumns(
            {
                name: or_empty(name)
                for name in ("coauthor_keys", "level0_ids", "level1_ids")
            }
        )
        .withColumn("subject_ids", sorted_set(F.concat("level0_ids", "level1_ids")))
        .withColumn("colleagues", F.array_remove("coauthor_keys", F.col("full_key")))
        .select(*SIGNATURE_COLUMNS, *TRAINING_COLUMNS)
    )


def signatures_stage(workspace: Workspace) -> DataFrame:
    """Return the staged signatures with `SIGNATURE_COLUMNS` and `TRAINING_COLUMNS`."""
    return workspace.stage("signatures", lambda: _build_signature_features(workspace))


def prepare_for_comparison(signatures: DataFrame) -> DataFrame:
    """Prepare signatures for pairwise comparison, adding the vector norm as ``length``.

    String arrays are converted to arrays of 64-bit hashes, which are much cheaper to intersect.
    """
    string_array_cols = [
        name
        for name, column_type in signatures.dtypes
        if column_type == "array<string>"
    ]
    hashed_cols = {
        name: F.transform(name, lambda text: F.xxhash64(text))
        for name in string_array_cols
    }
    return signatures.withColumns({**hashed_cols, "length": norm("vector")})


def with_pair_features(
    pairs: DataFrame, dimensions: int | None = DIMENSIONS
) -> DataFrame:
    """Add record ids, `PAIR_FEATURES` and a combined ``score`` to each pair.

    The struct columns ``a`` and ``b`` must hold rows from `prepare_for_comparison`.
    """
    features = {
        "record_a": F.col("a.record_id"),
        "record_b": F.col("b.record_id"),
        **{
            name: set_jaccard(f"a.{column}", f"b.{column}")
            for name, column in JACCARD_FEATURES.items()
        },
        "cosine": F.try_divide(
            dot("a.vector", "b.vector", dimensions),
            F.col("a.length") * F.col("b.length"),
        ),
    }
    score = (
        1
        + or_zero("cosine")
        + or_zero("jaccard_coauthors")
        + or_zero("jaccard_subjects")
    ) / 4
    return pairs.withColumns(features).withColumn("score", score)


def build_block_pairs(signatures: DataFrame) -> DataFrame:
    """Pair signatures that share a labelled dataset and short name key, and compute their similarity features."""
    return with_pair_features(
        self_join_within_blocks(
            prepare_for_comparison(signatures), BLOCKING_KEY, "record_id"
        )
    )


def signature_feature_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each signature with its affiliations, co-authors, subjects and paper vector."""
    workspace = Workspace(spark, data_dir, out_dir)
    signatures = signatures_stage(workspace).select(*SIGNATURE_COLUMNS)
    workspace.export_parts("signatures.json", signatures, JSON_LINES)
    return signatures


@tidy
def signature_pair_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the similarity features and the combined score of every signature pair in a name block."""
    workspace = Workspace(spark, data_dir, out_dir)
    pairs = build_block_pairs(signatures_stage(workspace).drop(*TRAINING_COLUMNS))
    return workspace.store(
        "signature_pairs",
        pairs.select("record_a", "record_b", *BLOCKING_KEY, *PAIR_FEATURES, "score"),
    )


def compare_signature_file(
    spark: SparkSession, signature_file: str, out_dir: str | None = None
) -> DataFrame:
    """Store the features of every signature pair in a JSON Lines file, treating the file as a single block."""
    set_cols = {name: sorted_set(name) for name in JACCARD_FEATURES.values()}
    vector_size = F.size("vector")
    signatures, metrics = materialize_with_metrics(
        prepare_for_comparison(
            JSON_LINES.read(spark, signature_file, SIGNATURE_FILE_SCHEMA).withColumns(
                set_cols
            )
        ),
        common_size=F.when(
            F.min(vector_size) == F.max(vector_size), F.min(vector_size)
        ),
    )
    pairs = with_pair_features(
        self_join_within_blocks(signatures, [], "record_id"), metrics["common_size"]
    ).drop("a", "b")
    return Workspace(spark, None, out_dir).store("signature_file_pairs", pairs)
