"""Rebuild abstracts from the catalog's inverted indexes."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.text import text_from_index_json
from citeloom.operators.joins import with_computed_column
from citeloom.sources.tables import read_table, ensure_parallelism


def with_abstract(papers: DataFrame) -> DataFrame:
    """Replace ``abstract_index`` with a plain-text ``abstract`` column."""
    return with_computed_column(
        papers, "abstract", text_from_index_json("abstract_index")
    ).drop("abstract_index")


def abstract_text_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every paper's abstract, returning null where the index is missing or malformed."""
    return with_abstract(
        ensure_parallelism(
            read_table(spark, data_dir, "papers").select("paper_id", "abstract_index")
        )
    )
