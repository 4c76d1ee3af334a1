"""Aggregate subject tags by paper and by subject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import or_empty, or_zero, sorted_set_agg
from citeloom.operators.graph import shortest_paths
from citeloom.operators.joins import skew_safe_join
from citeloom.plans.catalog.terms import get_subjects
from citeloom.sources.filesystem import SharedPath
from citeloom.sources.scratch import tidy
from citeloom.sources.tables import read_table, table_path
from citeloom.sources.workspace import Workspace

SUBJECT_SETS = ("level0_ids", "level1_ids", "deep_ids", "subject_names")


def with_subject_sets(
    df: DataFrame, tags: DataFrame, terms: DataFrame, repeated: bool = False
) -> DataFrame:
    """Add the sorted `SUBJECT_SETS` arrays for each ``paper_id``, using empty arrays for papers with no subjects.

    Unknown subjects are dropped, so array size is bounded by the vocabulary. Set ``repeated`` if ``df`` has
    duplicate paper ids; an extra shuffle then lets Spark split skewed join keys.
    """
    level = F.col("subject_level")
    subject_id = F.col("subject_id")
    subject_sets = (
        tags.join(get_subjects(terms), "subject_id")
        .groupBy("paper_id")
        .agg(
            sorted_set_agg(F.when(level == 0, subject_id)).alias("level0_ids"),
            sorted_set_agg(F.when(level == 1, subject_id)).alias("level1_ids"),
            sorted_set_agg(F.when(level > 1, subject_id)).alias("deep_ids"),
            sorted_set_agg("normalized_name").alias("subject_names"),
        )
    )
    joined = (
        skew_safe_join(df, subject_sets, ["paper_id"], "left")
        if repeated
        else df.join(subject_sets, "paper_id", "left")
    )
    return joined.withColumns({name: or_empty(name) for name in SUBJECT_SETS})


def paper_subject_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each paper's subjects as id sets by level (0, 1, deeper) and as a set of names."""
    workspace = Workspace(spark, data_dir, out_dir)
    papers = workspace.table("papers").select("paper_id")
    levels = with_subject_sets(
        papers, workspace.table("paper_subjects"), workspace.table("catalog_terms")
    )
    return workspace.store("paper_subject_levels", levels)


def get_zero_score_tags(tags: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the zero-score tags joined to their subjects."""
    return tags.filter(F.col("score") == 0).join(get_subjects(terms), "subject_id")


def zero_scores_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zero-score tags and distinct affected papers per subject level."""
    load_table = Workspace(spark, data_dir).table
    return (
        get_zero_score_tags(load_table("paper_subjects"), load_table("catalog_terms"))
        .groupBy("subject_level")
        .agg(
            F.count("*").alias("n_tags"), F.count_distinct("paper_id").alias("n_papers")
        )
    )


def zero_score_papers(
    spark: SparkSession, data_dir: str, subject_id: int | None = None
) -> DataFrame:
    """List papers with a zero-score tag for ``subject_id``, which defaults to the subject with the most such tags."""
    load_table = Workspace(spark, data_dir).table
    tags = get_zero_score_tags(
        load_table("paper_subjects"), load_table("catalog_terms")
    )
    if subject_id is None:
        top_subject = (
            tags.groupBy("subject_id")
            .count()
            .orderBy(F.desc("count"), "subject_id")
            .first()
        )
        subject_id = top_subject.subject_id if top_subject else None
    return (
        tags.filter(F.col("subject_id") == F.lit(subject_id))
        .groupBy("paper_id", "subject_id", F.col("display_name").alias("subject_name"))
        .agg(F.count("*").alias("n_tags"))
        .join(load_table("papers").select("paper_id", "title", "pub_year"), "paper_id")
    )


@tidy
def subject_hierarchy_rollup(
    spark: SparkSession, data_dir: str, links_table: str | None = None
) -> DataFrame:
    """Count each subject's descendants, directly tagged papers, and papers tagged with it or any descendant.

    The term table holds up to two parents per subject. Additional edges are read from ``links_table``, which
    defaults to an imported release's ``subject_children`` table if one exists in ``data_dir``.
    """
    subjects = get_subjects(read_table(spark, data_dir, "catalog_terms"))
    subject_ids = subjects.select("subject_id")
    edges = subjects.select(
        "subject_id", F.explode(F.array("parent_id", "second_parent_id"))
    )
    default_path = table_path(data_dir, "subject_children")
    if links_table or SharedPath(spark, default_path).exists():
        extra_edges = spark.read.parquet(links_table or default_path).selectExpr(
            "term_id AS subject_id", "parent_id"
        )
        edges = edges.union(extra_edges.join(subject_ids, "subject_id"))
    parents = edges.toDF("source", "target")
    ancestors = shortest_paths(
        parents.join(subject_ids.toDF("target"), "target", "left_semi")
    )
    descendant_counts = ancestors.groupBy(F.col("target").alias("subject_id")).agg(
        F.count("*").alias("n_descendants")
    )

    ancestors_or_self = ancestors.select("source", "target").union(
        subject_ids.select("subject_id", "subject_id")
    )
    paper_counts = (
        read_table(spark, data_dir, "paper_subjects")
        .join(ancestors_or_self, F.col("subject_id") == F.col("source"))
        .groupBy("paper_id", "target")
        .agg(F.bool_or(F.col("source") == F.col("target")).alias("direct"))
        .groupBy(F.col("target").alias("subject_id"))
        .agg(F.count_if("direct").alias("n_direct"), F.count("*").alias("n_total"))
    )
    rolled_up = subject_ids.join(descendant_counts, "subject_id", "left").join(
        paper_counts, "subject_id", "left"
    )
    return rolled_up.withColumns(
        {name: or_zero(name) for name in ("n_descendants", "n_direct", "n_total")}
    )
