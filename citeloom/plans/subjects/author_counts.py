"""Approximate distinct author counts per subject, using HyperLogLog sketches merged across deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.joins import skew_safe_join
from citeloom.sources.workspace import Workspace

# HyperLogLog sketches with 2 ** 14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_author_sketches(authorships: DataFrame, tags: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of author ids per subject.

    Authors are pre-aggregated per paper, so the join scales with the number of tags rather than authors times tags.
    """
    paper_sketches = authorships.groupBy("paper_id").agg(
        F.hll_sketch_agg("author_id", SKETCH_PRECISION).alias("sketch")
    )
    tagged = skew_safe_join(
        tags.select("paper_id", "subject_id").distinct(), paper_sketches, ["paper_id"]
    )
    return tagged.groupBy("subject_id").agg(F.hll_union_agg("sketch").alias("sketch"))


def approx_author_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "initial",
) -> DataFrame:
    """Write a delivery's sketches to ``out_dir`` and estimate distinct authors per subject across all deliveries.

    A delivery must contain complete papers, with all their authors and tags. Loading a delivery is idempotent.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    sketches = build_author_sketches(
        workspace.table("paper_authors"), workspace.table("paper_subjects")
    )
    workspace.store(f"author_sketches/delivery={delivery}", sketches)
    return (
        spark.read.schema(sketches.schema)
        .parquet(workspace.path("author_sketches"))
        .groupBy("subject_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_authors"))
    )
