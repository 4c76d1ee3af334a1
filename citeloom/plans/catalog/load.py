"""Load the catalog from headerless TSV files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from citeloom.operators.joins import union_all
from citeloom.operators.profiles import profile_columns
from citeloom.sources.formats import HEADERLESS_TSV, DelimitedFormat, Paths
from citeloom.sources.tables import SCHEMAS, ensure_parallelism
from citeloom.sources.workspace import Workspace

# Required key columns per table. A row missing any of them is malformed.
CATALOG_KEYS = {
    "papers": ["paper_id"],
    "authors": ["author_id"],
    "paper_authors": ["paper_id", "author_id"],
    "paper_references": ["paper_id", "cited_id"],
    "paper_subjects": ["paper_id", "subject_id"],
    "catalog_terms": ["term_id"],
}
CATALOG_TABLES = tuple(CATALOG_KEYS)


def flat_schema(table: str) -> StructType:
    """Return a table's text file schema, which excludes array columns."""
    fields = StructType.fromDDL(SCHEMAS[table])
    return StructType(
        [field for field in fields if not isinstance(field.dataType, ArrayType)]
    )


def read_flat_table(
    spark: SparkSession,
    paths: Paths,
    table: str,
    text_format: DelimitedFormat = HEADERLESS_TSV,
) -> DataFrame:
    """Read one table from any number of files or directories, using its declared schema."""
    return text_format.read(spark, paths, flat_schema(table))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, populated values, distinct values and characters for every column of every table."""
    profile_cols = ("column_name", "n_rows", "n_filled", "n_distinct", "n_chars")
    return union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), *profile_cols)
        for name, df in tables.items()
    )


def load_catalog(
    spark: SparkSession,
    files_dir: str,
    out_dir: str | None = None,
    quoted: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Load the catalog from ``<files_dir>/<table>.tsv`` and profile the loaded tables.

    Each path is a file or a directory. Tables are written as Parquet for downstream jobs, and malformed records
    are quarantined. Even a single file is read in parallel, unless ``line_breaks`` allows multiline values.
    """
    workspace = Workspace(spark, None, out_dir)
    text_format = DelimitedFormat(
        "\t", header=False, quoted=quoted, line_breaks=line_breaks
    )

    def load_table(table: str) -> DataFrame:
        df = text_format.read_checked(
            spark, f"{files_dir}/{table}.tsv", flat_schema(table), CATALOG_KEYS[table]
        )
        return workspace.store_intact(
            f"{table}.parquet", ensure_parallelism(df) if line_breaks else df
        )

    loaded_dfs = workspace.side_by_side(
        *(partial(load_table, table) for table in CATALOG_TABLES)
    )
    return profile_tables(dict(zip(CATALOG_TABLES, loaded_dfs)))
