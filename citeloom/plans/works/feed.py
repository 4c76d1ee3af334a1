"""Parse the works feed and deduplicate it to the latest version of each work."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.text import (
    INVERTED_INDEX,
    parse_json_object,
    strip_prefixes,
    text_from_index,
)
from citeloom.functions.values import normalise_doi, length_or_zero
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import with_computed_column
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import ensure_parallelism
from citeloom.sources.workspace import Workspace

# URL prefixes of the ids in the feed.
WORK_PREFIX = "https://works.example/"
DOI_PREFIX = "https://doi.example/"
PERSON_PREFIX = "https://person.example/"

AUTHORSHIPS_TYPE = """array<struct<
    author_position:string,
    author:struct<id:string,display_name:string,person_id:string>,
    institutions:array<struct<id:string,display_name:string,country_code:string>>>>"""

# Output column -> (source JSON field, field type, optional transform).
COLUMN_SPECS = {
    "doi": (
        "doi",
        "string",
        lambda doi: normalise_doi(strip_prefixes(doi, DOI_PREFIX)),
    ),
    "catalog_id": ("ids", "struct<catalog:bigint>", lambda ids: ids["catalog"]),
    "title": ("title", "string", None),
    "publication_year": ("publication_year", "bigint", None),
    "venue": (
        "host_venue",
        "struct<display_name:string>",
        lambda venue: venue["display_name"],
    ),
    "is_retracted": ("is_retracted", "boolean", None),
    "cited_by_count": ("cited_by_count", "bigint", None),
    "n_authors": ("authorships", AUTHORSHIPS_TYPE, length_or_zero),
    "abstract": (
        "abstract_inverted_index",
        INVERTED_INDEX,
        lambda i: F.coalesce(text_from_index(i), F.lit("")),
    ),
    "authorships": ("authorships", AUTHORSHIPS_TYPE, None),
    "concepts": (
        "concepts",
        "array<struct<display_name:string,level:bigint,score:double>>",
        None,
    ),
}


def latest_version_order() -> list[Column]:
    """Return the sort order that puts a work's latest version first."""
    return [F.desc_nulls_last("updated_date"), F.desc("line_no")]


def parse_works(
    lines: DataFrame, columns: Sequence[str] = tuple(COLUMN_SPECS)
) -> DataFrame:
    """Parse ``line`` into ``work_id``, ``updated_date`` and the requested columns, skipping other JSON fields.

    A line that is not a complete JSON object with an id gets a null ``work_id`` and is kept in ``rejected_line``.
    """
    fields = {"id": "string", "updated_date": "string"} | dict(
        COLUMN_SPECS[name][:2] for name in columns
    )
    fields_ddl = ",".join(
        f"{field}:{field_type}" for field, field_type in fields.items()
    )
    work = F.col("_work")

    def build_column(name: str) -> Column:
        field, _, transform = COLUMN_SPECS[name]
        return (transform(work[field]) if transform else work[field]).alias(name)

    return with_computed_column(
        lines, "_work", parse_json_object("line", f"struct<{fields_ddl}>")
    ).select(
        strip_prefixes(work["id"], WORK_PREFIX).alias("work_id"),
        *(name for name in lines.columns if name != "line"),
        work["updated_date"].alias("updated_date"),
        *map(build_column, columns),
        F.when(work["id"].isNull(), F.col("line")).alias("rejected_line"),
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("work_id").isNotNull()).drop("rejected_line")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("work_id").isNull()).select(
        "line_no", F.col("rejected_line").alias("line")
    )


def get_latest_versions(parsed: DataFrame) -> DataFrame:
    return first_row_per_group(
        get_valid_records(parsed), ["work_id"], latest_version_order()
    )


def read_works(
    workspace: Workspace, columns: Sequence[str] = tuple(COLUMN_SPECS)
) -> DataFrame:
    """Read and parse every line of the feed."""
    return parse_works(
        ensure_parallelism(workspace.table("works_dump").select("line_no", "line")),
        columns,
    )


def works_table_stage(workspace: Workspace) -> DataFrame:
    """Return the latest works with all `COLUMN_SPECS` columns, scanning the feed once and quarantining corrupt lines."""

    def load_works() -> DataFrame:
        parsed = materialize(read_works(workspace))
        workspace.store("rejected_work_lines", get_rejected_lines(parsed))
        return get_latest_versions(parsed)

    return workspace.stage("works", load_works)


def current_works(workspace: Workspace, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` of the latest works from the completed stage, or else parse only those columns from the feed."""
    staged = workspace.completed_stage("works")
    return (
        get_latest_versions(read_works(workspace, columns))
        if staged is None
        else staged
    ).select("work_id", *columns)


def import_feed_files(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str | None = None,
    pattern: str = "*.gz",
) -> DataFrame:
    """Recursively ingest the feed files under ``dump_dir`` into the ``works_dump`` input table, one row per line.

    ``delivered_at`` is the modification time of the source file.
    """
    lines = spark.read.text(
        dump_dir, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.convert_timezone(
            None, F.lit("UTC"), "_metadata.file_modification_time"
        ).alias("delivered_at"),
        F.col("value").alias("line"),
    )
    return Workspace(spark, None, out_dir).store("works_dump.parquet", lines)


def works_dump_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each work with its reconstructed abstract, and quarantine corrupt lines.

    The written table also includes the nested ``authorships`` and ``concepts`` columns. Later jobs with the same
    ``out_dir`` read it instead of the feed.
    """
    return works_table_stage(Workspace(spark, data_dir, out_dir)).drop(
        "authorships", "concepts"
    )
