"""Build person profiles and evaluate how well each author id scheme disambiguates authors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.functions.values import is_present, or_empty, or_zero, sorted_set_agg
from citeloom.operators.groups import first_row_per_group, with_group_total
from citeloom.operators.joins import skew_safe_join
from citeloom.plans.authors.catalog_links import identity_clusters, person_links_stage
from citeloom.plans.authors.records import RECORD_NAME, get_signatures
from citeloom.plans.authors.rows import catalog_stage
from citeloom.plans.authors.works_links import link_signatures_to_authors
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

ID_KINDS = ("author_id", "library_author_id", "person_id")
SCHEMES = {
    "works": "author_id",
    "library": "library_author_id",
    "name": RECORD_NAME.short,
}


def compute_citation_metrics(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Compute ``n_citations`` and ``h_index`` per ``cluster_id`` from a histogram of its papers' citation counts."""
    citations = references.filter("paper_id != cited_id").distinct()
    citation_counts = citations.groupBy(F.col("cited_id").alias("paper_id")).agg(
        F.count("*").alias("citations")
    )
    histogram = (
        skew_safe_join(papers, citation_counts, ["paper_id"])
        .groupBy("cluster_id", "citations")
        .count()
    )
    cumulative_papers = F.sum("count").over(
        Window.partitionBy("cluster_id").orderBy(F.desc("citations"))
    )
    return (
        histogram.withColumn("h", F.least("citations", cumulative_papers))
        .groupBy("cluster_id")
        .agg(
            F.sum(F.col("citations") * F.col("count")).alias("n_citations"),
            F.max("h").cast("int").alias("h_index"),
        )
    )


@tidy
def person_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a profile for each author id cluster with its name, ids, affiliations, papers, citations and h-index.

    The name comes from the author id with the most papers. A paper listed under multiple ids is counted once.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    links = person_links_stage(workspace)
    members = materialize(identity_clusters(links).select("author_id", "cluster_id"))
    authorships = materialize(
        catalog_stage(workspace)
        .drop("doi", "full_key", "short_key")
        .join(members, "author_id")
    )
    papers = materialize(authorships.select("cluster_id", "paper_id").distinct())

    paper_counts = authorships.groupBy("cluster_id", "author_id", "name").count()
    profiles = first_row_per_group(
        paper_counts, ["cluster_id"], [F.desc("count"), "author_id"]
    ).select("cluster_id", "name")
    affiliations = authorships.select(
        "cluster_id", F.explode("affiliation_ids").alias("id")
    )
    year_aggs = F.min("pub_year").alias("first_year"), F.max("pub_year").alias(
        "last_year"
    )
    id_aggs = (sorted_set_agg(id_col).alias(f"{id_col}s") for id_col in ID_KINDS)
    for details in (
        links.join(members, "author_id").groupBy("cluster_id").agg(*id_aggs),
        affiliations.groupBy("cluster_id").agg(
            sorted_set_agg("id").alias("affiliation_ids")
        ),
        papers.join(workspace.table("papers"), "paper_id")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n_papers"), *year_aggs),
        compute_citation_metrics(papers, workspace.table("paper_references")),
    ):
        profiles = profiles.join(details, "cluster_id", "left")
    metrics = {name: or_zero(name) for name in ("n_citations", "h_index")}
    return profiles.withColumns(
        {"affiliation_ids": or_empty("affiliation_ids"), **metrics}
    )


def compute_clustering_metrics(contingency_table: DataFrame) -> DataFrame:
    """Compute counts and B-cubed metrics per source and scheme from the ``count`` per ``group`` and ``person``."""
    evaluation_key = ["source", "scheme"]
    overlap = F.col("count")
    for side in "group", "person":
        contingency_table = with_group_total(
            contingency_table, [*evaluation_key, side], "count", f"{side}_size"
        )

    def count_split_clusters(side: str) -> Column:
        return F.count_distinct(F.when(overlap < F.col(f"{side}_size"), F.col(side)))

    def compute_b_cubed(side: str) -> Column:
        return F.sum(overlap / F.col(f"{side}_size") * overlap) / F.sum(overlap)

    precision = compute_b_cubed("group")
    recall = compute_b_cubed("person")
    return contingency_table.groupBy(*evaluation_key).agg(
        F.sum(overlap).alias("n_signatures"),
        F.count_distinct("person").alias("n_persons"),
        F.count_distinct("group").alias("n_groups"),
        count_split_clusters("group").alias("n_mixed_groups"),
        count_split_clusters("person").alias("n_split_persons"),
        precision.alias("b3_precision"),
        recall.alias("b3_recall"),
        (2 * precision * recall / (precision + recall)).alias("b3_f1"),
    )


@tidy
def author_id_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate works author ids, library author ids and plain name keys against the labelled signatures.

    A signature with no id in a scheme is treated as a singleton cluster.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    signatures = get_signatures(
        workspace.table("author_records").filter(is_present("person_label"))
    )
    linked = link_signatures_to_authors(workspace).join(
        signatures.selectExpr("record_id", "person_label AS person"), "record_id"
    )
    scheme_cols = [F.col(name).alias(scheme) for scheme, name in SCHEMES.items()]
    group_key = F.struct(
        "value", F.when(F.col("value").isNull(), F.col("record_id"))
    ).alias("group")
    assignments = linked.unpivot(
        ["source", "record_id", "person"], scheme_cols, "scheme", "value"
    )
    return compute_clustering_metrics(
        materialize(
            assignments.groupBy("source", "scheme", group_key, "person").count()
        )
    )
