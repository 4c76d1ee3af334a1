"""Metrics computed from the citation graph."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeloom.functions.values import or_zero
from citeloom.operators.graph import page_rank
from citeloom.sources.scratch import tidy
from citeloom.sources.tables import read_table

PERCENTILES = (50, 90, 99)


@tidy
def citation_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each paper's PageRank, ignoring duplicate edges, self-loops and edges to or from unknown papers."""
    papers = read_table(spark, data_dir, "papers").select(
        F.col("paper_id").alias("node")
    )
    edges = (
        read_table(spark, data_dir, "paper_references")
        .selectExpr("paper_id AS source", "cited_id AS target")
        .filter("source != target")
        .join(papers.toDF("source"), "source", "left_semi")
        .join(papers.toDF("target"), "target", "left_semi")
        .distinct()
    )
    return page_rank(papers, edges, iterations, damping).withColumnRenamed(
        "node", "paper_id"
    )


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of citation counts per publication year.

    Citation counts have low cardinality, so each year is aggregated into a frequency table. This is smaller
    than a quantile sketch and gives exact results.
    """
    citations = read_table(spark, data_dir, "paper_references").distinct()
    counts = citations.groupBy(F.col("cited_id").alias("paper_id")).agg(
        F.count("*").alias("n_citing")
    )
    window = Window.partitionBy("pub_year")

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("at_most") >= percent * F.col("n_papers")
        return F.min(F.when(reaches_percentile, F.col("n_citing"))).alias(f"p{percent}")

    return (
        read_table(spark, data_dir, "papers")
        .dropna(subset="pub_year")
        .join(counts, "paper_id", "left")
        .groupBy("pub_year", or_zero("n_citing").alias("n_citing"))
        .count()
        .withColumns(
            {
                "at_most": F.sum("count").over(window.orderBy("n_citing")),
                "n_papers": F.sum("count").over(window),
            }
        )
        .groupBy("pub_year", "n_papers")
        .agg(*map(percentile, PERCENTILES))
    )
