"""Load the evaluation lists from JSON files into the ``paper_lists`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.joins import union_all
from citeloom.operators.ranking import with_row_number
from citeloom.plans.evaluation.lists import EVALUATION_LISTS
from citeloom.sources.formats import parse_json_lines
from citeloom.sources.scratch import tidy
from citeloom.sources.workspace import Workspace

LIST_RECORD_SCHEMA = """
    id string, paper_id string, title string, abstract string, year int, authors array<string>,
    cited_by array<string>, references array<string>"""

_LINE_ORDER = ["file", "block", "line_no"]


def _read_ordered_lines(spark: SparkSession, list_name: str, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.lit(list_name).alias("list_name"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


@tidy
def load_evaluation_lists(
    spark: SparkSession,
    cite_file: str,
    recommend_file: str,
    classify_file: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the ``paper_lists`` input table from the three evaluation lists, and report row and entry counts.

    Each list is plain or compressed JSON Lines matching `LIST_RECORD_SCHEMA`, in one file or in part files ordered
    by name. The entry id is read from ``id`` or ``paper_id``. Malformed lines are quarantined, and ``position``
    numbers the valid lines within each list.
    """
    workspace = Workspace(spark, None, out_dir)
    list_paths = zip(EVALUATION_LISTS, (cite_file, recommend_file, classify_file))
    lines = union_all(
        _read_ordered_lines(spark, list_name, path) for list_name, path in list_paths
    )
    valid_records = workspace.store_intact(
        "evaluation_lines", parse_json_lines(lines, LIST_RECORD_SCHEMA)
    )
    list_number = F.array_position(F.lit(list(EVALUATION_LISTS)), F.col("list_name"))
    rows = with_row_number(
        valid_records, ["list_name"], _LINE_ORDER, "position"
    ).select(
        ((F.col("position") - 1) * len(EVALUATION_LISTS) + list_number).alias("row_no"),
        "list_name",
        "position",
        F.coalesce("id", "paper_id").alias("entry"),
        "title",
        "abstract",
        F.col("year").alias("pub_year"),
        F.col("authors").alias("author_ids"),
        F.col("cited_by").alias("in_citations"),
        F.col("references").alias("out_citations"),
    )
    paper_lists = workspace.store("paper_lists.parquet", rows)
    metrics = F.count("*").alias("n_rows"), F.count_distinct("entry").alias("n_entries")
    workspace.report(
        "evaluation_lists",
        paper_lists.rollup("list_name").agg(*metrics).fillna({"list_name": "all"}),
    )
    return paper_lists.drop("row_no")
