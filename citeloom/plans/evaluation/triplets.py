"""Training and validation triplets: a source paper (anchor), a paper it cites (positive) and a negative example."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import is_present, or_empty
from citeloom.operators.joins import skew_safe_join, union_all
from citeloom.plans.library.records import deduplicate_papers
from citeloom.sources.formats import read_lines
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace


def read_triplet_lines(
    workspace: Workspace, train_file: str | None = None, val_file: str | None = None
) -> DataFrame:
    """Read each split's ``source|cited|other`` lines from its file if given, otherwise from ``paper_lists``."""

    def read_split(split_name: str, path: str | None) -> DataFrame:
        if path:
            return read_lines(workspace.spark, path, "entry").withColumn(
                "list_name", F.lit(split_name)
            )
        return (
            workspace.table("paper_lists")
            .filter(F.col("list_name") == split_name)
            .select("entry", "list_name")
        )

    return union_all([read_split("train", train_file), read_split("val", val_file)])


def get_triplet_papers(lines: DataFrame, library: DataFrame) -> DataFrame:
    """Return the library papers referenced by the triplets, with flags for source role and split membership."""
    exploded_ids = F.posexplode(F.slice(F.split("entry", r"\|"), 1, 3)).alias(
        "place", "library_id"
    )
    paper_flags = (
        lines.select("list_name", exploded_ids)
        .filter(is_present("library_id"))
        .groupBy("library_id")
        .agg(
            F.bool_or(F.col("place") == 0).alias("is_source"),
            F.bool_or(F.col("list_name") == "train").alias("in_train"),
            F.bool_or(F.col("list_name") == "val").alias("in_val"),
        )
    )
    return deduplicate_papers(
        skew_safe_join(library, materialize(paper_flags), ["library_id"])
    )


@tidy
def triplet_paper_subset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_file: str | None = None,
    val_file: str | None = None,
) -> DataFrame:
    """Store the full records of all papers in the triplets, plus a separate table of the source papers."""
    workspace = Workspace(spark, data_dir, out_dir)
    lines = read_triplet_lines(workspace, train_file, val_file)
    papers = workspace.store(
        "triplet_papers", get_triplet_papers(lines, workspace.table("library_papers"))
    )
    has_catalog_id = is_present("catalog_id")
    metrics = papers.agg(
        F.count("*").alias("n_papers"),
        F.count_if(has_catalog_id).alias("n_papers_with_catalog_id"),
        F.count_if("is_source").alias("n_sources"),
        F.count_if(F.col("is_source") & has_catalog_id).alias(
            "n_sources_with_catalog_id"
        ),
    )
    workspace.side_by_side(
        lambda: workspace.store("triplet_source_papers", papers.filter("is_source")),
        lambda: workspace.report("triplet_papers", metrics),
    )
    return papers.select(
        "library_id",
        "is_source",
        "in_train",
        "in_val",
        "title",
        "catalog_id",
        "pub_year",
    )


def triplet_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source papers and summarize their citation counts overall, by year and by study field."""
    workspace = Workspace(spark, data_dir)
    sources = get_triplet_papers(
        read_triplet_lines(workspace), workspace.table("library_papers")
    ).filter("is_source")

    def group_key(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))

    year = F.coalesce(F.col("pub_year").cast("string"), F.lit("unknown"))
    field_keys = F.transform(
        F.array_compact(or_empty("study_fields")),
        lambda field: group_key("field", field),
    )
    group_keys = F.concat(
        F.array(group_key("all", F.lit("all")), group_key("year", year)), field_keys
    )
    citation_counts = (
        F.size(f"{direction}_citations").alias(direction) for direction in ("in", "out")
    )
    metrics = (
        agg_func(direction).alias(f"{name}_{direction}")
        for direction in ("in", "out")
        for name, agg_func in (("avg", F.avg), ("min", F.min), ("max", F.max))
    )
    exploded = sources.select(F.inline(group_keys), *citation_counts)
    return exploded.groupBy("dimension", "value").agg(
        F.count("*").alias("n_papers"), *metrics
    )
