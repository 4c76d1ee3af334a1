"""Load, filter and profile the library's paper records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeloom.functions.values import (
    flatten_arrays,
    normalise_doi,
    parse_catalog_id,
    sorted_set,
    text_or_null,
)
from citeloom.operators.groups import deduplicate_by_key
from citeloom.operators.profiles import profile_columns
from citeloom.sources.formats import (
    CORRUPT_RECORD_COLUMN,
    parse_json_lines,
    read_lines,
    schema_from_json,
    schema_from_sample,
)
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import SCHEMAS, read_table
from citeloom.sources.workspace import Workspace

PROJECTION = (
    "library_id",
    "title",
    "doi",
    "catalog_id",
    "pub_year",
    "venue",
    "abstract",
    "study_fields",
    "authors",
    "in_citations",
    "out_citations",
)


def deduplicate_papers(records: DataFrame) -> DataFrame:
    """Deduplicate papers by ``library_id``. Records with the same id are copies; filter before calling this."""
    return deduplicate_by_key(records, "library_id")


def load_library(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str | None = None,
    schema_json: str | None = None,
    sample_file: str | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Load a directory of gzipped JSON Lines and write the bibliographic columns as Parquet, lowercasing DOIs.

    Other files in the directory are ignored. If the dump's schema differs from the declared one, pass it as
    ``schema_json`` or infer it from ``sample_file``. ``all_columns`` also keeps the persistent ids and
    embeddings, which some other jobs read. Malformed lines and records without an id are quarantined.
    """
    if schema_json:
        schema = schema_from_json(schema_json)
    else:
        schema = (
            schema_from_sample(spark, sample_file)
            if sample_file
            else SCHEMAS["library_papers"]
        )
    records = parse_json_lines(
        read_lines(spark, dump_dir, pathGlobFilter="*.gz"), schema, "library_id"
    )
    declared_schema = StructType.fromDDL(SCHEMAS["library_papers"])
    target_schema = StructType(
        [
            declared_schema[name]
            for name in (declared_schema.names if all_columns else PROJECTION)
        ]
    )
    projected = records.to(
        target_schema.add(CORRUPT_RECORD_COLUMN, "string")
    ).withColumn("doi", F.lower("doi"))
    return Workspace(spark, None, out_dir).store_intact(
        "library_papers.parquet", projected
    )


def multi_id_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers with multiple persistent ids, including at least one DOI."""
    has_multiple_ids_with_doi = (F.size("pids") > 1) & F.array_contains(
        "pids.scheme", "doi"
    )
    return deduplicate_papers(
        read_table(spark, data_dir, "library_papers").filter(has_multiple_ids_with_doi)
    ).select(
        "library_id",
        "title",
        F.size("pids").alias("n_pids"),
        sorted_set("pids.scheme").alias("schemes"),
        sorted_set(F.filter("pids", lambda pid: pid["scheme"] == "doi")["value"]).alias(
            "dois"
        ),
    )


def library_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated, distinct and duplicate values of the library's join keys.

    The ``author_id`` counts cover all author ids listed on the papers; the others use one row per paper.
    """
    ids = read_table(spark, data_dir, "library_papers").select(
        "library_id",
        normalise_doi("doi").alias("doi"),
        parse_catalog_id("catalog_id").alias("catalog_id"),
        flatten_arrays(F.col("authors.ids")).alias("author_ids"),
    )
    papers = materialize(deduplicate_papers(ids))
    authors = papers.select(
        F.explode(F.transform("author_ids", text_or_null)).alias("author_id")
    )
    return (
        profile_columns(papers.drop("author_ids"))
        .union(profile_columns(authors))
        .drop("n_chars")
    )
