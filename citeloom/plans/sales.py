"""Aggregate consecutive sales records with the same order priority (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import finite_or_zero
from citeloom.operators.ranking import roll_up_runs
from citeloom.sources.formats import CSV, Paths

SALES_COLUMNS = {
    "region": "string",
    "order_key": "bigint",
    "priority": "string",
    "order_day": "date",
    "units": "double",
}
DATE_FORMAT = "M/d/yyyy"


def read_sales(
    spark: SparkSession, sales_file: Paths, headers: Sequence[str], multi_line: bool
) -> DataFrame:
    """Read the CSV columns in ``headers`` with the names and types of `SALES_COLUMNS`, ignoring other columns."""
    types = dict(zip(headers, SALES_COLUMNS.values(), strict=True))
    file_headers = CSV.read(spark, sales_file, multiLine=False).columns
    schema = ", ".join(
        f"`{header}` {types.get(header, 'string')}" for header in file_headers
    )
    sales = CSV.read(
        spark, sales_file, schema, dateFormat=DATE_FORMAT, multiLine=multi_line
    )
    return sales.select(*(f"`{header}`" for header in headers)).toDF(*SALES_COLUMNS)


def compute_priority_runs(sales: DataFrame) -> DataFrame:
    """Return one row per run of equal priority (case-insensitive), ordering each region by day and order key."""
    orders = sales.groupBy("region", "order_day", "order_key", "priority").agg(
        F.count("*").alias("n_records"), F.sum(finite_or_zero("units")).alias("units")
    )
    runs = roll_up_runs(
        orders,
        group=["region"],
        order=["order_day", "order_key", "priority"],
        key=F.lower("priority"),
        firsts=["priority", "order_day"],
        sums=["n_records", "units"],
    )
    return runs.withColumnRenamed("order_day", "first_day")


def roll_up_sales(
    spark: SparkSession,
    sales_file: str,
    headers: Sequence[str] = tuple(SALES_COLUMNS),
    multi_line: bool = False,
) -> DataFrame:
    """Read a sales file and merge consecutive records of equal priority within each region.

    ``headers`` name the file's columns for region, order key, priority, day and units. ``multi_line`` allows line
    breaks inside values, but makes files unsplittable, so each is read by a single task.
    """
    return compute_priority_runs(read_sales(spark, sales_file, headers, multi_line))
