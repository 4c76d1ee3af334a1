"""Vector similarity search over papers."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.neighbours import find_nearest_neighbours
from citeloom.plans.vectors.models import with_model_vectors
from citeloom.sources.scratch import tidy
from citeloom.sources.tables import read_table


@tidy
def approx_similar_papers(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    recall: float = 0.92,
    model_table: str | None = None,
) -> DataFrame:
    """Find each paper's ``k`` approximate nearest neighbours, targeting the given ``recall``.

    Uses the catalog's vectors by default, or those of an imported ``model_table`` joined on paper id.
    """
    papers = with_model_vectors(
        read_table(spark, data_dir, "papers"), "paper_id", "paper_vector", model_table
    )
    vectors = papers.selectExpr("paper_id AS id", "paper_vector AS vector")
    return find_nearest_neighbours(vectors, k, recall).toDF(
        "paper_id", "neighbour_id", "position", "cosine"
    )
