"""Load external author files into the ``author_records`` table."""

from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeloom.functions.values import is_present
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import union_all
from citeloom.operators.ranking import with_row_number
from citeloom.sources.formats import (
    CSV,
    TSV,
    DelimitedFormat,
    parse_json_lines,
    read_lines,
)
from citeloom.sources.scratch import materialize_with_metrics, tidy
from citeloom.sources.tables import SCHEMAS
from citeloom.sources.workspace import Workspace

_BASE_SCHEMA = "record_id bigint, first_name string, last_name string"
REGISTER_SCHEMA = f"{_BASE_SCHEMA}, doi string, person_id string"
SIGNATURE_SCHEMA = f"{_BASE_SCHEMA}, library_id string, affiliations array<string>, person_label string"
PUBLISHER_SCHEMA = f"{REGISTER_SCHEMA}, account_id string"
TRIAL_SCHEMA = """
    record_id bigint, affiliation string, expected_registry_id string, found_registry_ids string, match_position int"""

# The match position implied by each type of matcher result file. For "ranked_lower" it is read from the file.
TRIAL_POSITIONS = {
    "as_expected": 0,
    "other_match": -1,
    "no_match": -2,
    "ranked_lower": None,
}


def parse_signature_source(file: str) -> str:
    """Derive a labelled set's name from its file name: ``a.json.gz`` and ``set_a.json`` both map to ``set_a``."""
    return "set_" + PurePosixPath(file).name.partition(".")[0].removeprefix("set_")


def _load_json(work: Workspace, source: str, file: str, columns: str) -> DataFrame:
    records = work.store_intact(
        f"record_files/{source}",
        parse_json_lines(read_lines(work.spark, file), columns),
    )
    return records.withColumn("source", F.lit(source))


def _load_by_header(
    work: Workspace,
    kind: str,
    file: str | None,
    text_format: DelimitedFormat,
    columns: str,
) -> DataFrame:
    """Load a delimited file, matching ``columns`` by header name and filling missing columns with nulls."""
    target_schema = StructType.fromDDL(columns)
    headers = (
        text_format.read(work.spark, file, multiLine=False).columns if file else []
    )
    if not headers:
        return work.spark.range(0).to(target_schema)
    column_types = {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    file_schema = ", ".join(
        f"`{header}` {column_types.get(header, 'string')}" for header in headers
    )
    return work.store_intact(
        f"record_files/{kind}", text_format.read_checked(work.spark, file, file_schema)
    ).to(target_schema)


def _load_trials(work: Workspace, kind: str, file: str | None) -> DataFrame:
    return _load_by_header(work, kind, file, TSV, TRIAL_SCHEMA).select(
        "record_id",
        F.when(is_present("affiliation"), F.array("affiliation")).alias("affiliations"),
        "expected_registry_id",
        "found_registry_ids",
        F.coalesce(F.lit(TRIAL_POSITIONS[kind]), "match_position").alias(
            "match_position"
        ),
    )


def _load_publisher(
    work: Workspace, file: str | None, trial_files: Sequence[str | None]
) -> DataFrame:
    authors, *trials = work.side_by_side(
        partial(_load_by_header, work, "publisher", file, CSV, PUBLISHER_SCHEMA),
        *(
            partial(_load_trials, work, kind, trial_file)
            for kind, trial_file in zip(TRIAL_POSITIONS, trial_files)
        ),
    )
    merged = authors.distinct().join(union_all(trials).distinct(), "record_id", "full")
    return merged.withColumn("source", F.lit("publisher"))


def _with_unique_ids(records: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the first record in sort order, and fill null ids sequentially after the max id."""
    records, id_metrics = materialize_with_metrics(
        records.distinct(),
        highest=F.max("record_id"),
        missing=F.count_if(F.col("record_id").isNull()),
    )
    deduplicated = first_row_per_group(
        records.dropna(subset="record_id"), ["record_id"], records.columns
    )
    if not id_metrics["missing"]:
        return deduplicated
    numbered = with_row_number(
        records.filter("record_id IS NULL"), [], records.columns, "record_id"
    )
    return deduplicated.unionByName(
        numbered.withColumn(
            "record_id", F.col("record_id") + (id_metrics["highest"] or 0)
        )
    )


@tidy
def load_author_records(
    spark: SparkSession,
    out_dir: str | None = None,
    register_file: str | None = None,
    signature_files: Sequence[str] = (),
    publisher_file: str | None = None,
    as_expected_file: str | None = None,
    other_match_file: str | None = None,
    no_match_file: str | None = None,
    ranked_lower_file: str | None = None,
) -> DataFrame:
    """Build the ``author_records`` input table from the files provided, and report record counts per source.

    The person-id register and the labelled signatures are JSON Lines; the publisher file is CSV with a header.
    The last four files are affiliation matcher results, one TSV with a header per outcome. Results are joined to
    publisher records on ``record_id``, and unmatched results become separate records. Duplicates are removed,
    missing ids are generated, and malformed lines are quarantined.
    """
    files_by_source = {parse_signature_source(file): file for file in signature_files}
    if len(files_by_source) < len(signature_files):
        raise ValueError("each signature file needs a name of its own")
    work = Workspace(spark, None, out_dir)
    trial_files = as_expected_file, other_match_file, no_match_file, ranked_lower_file
    loaders = [
        partial(_load_json, work, source, file, SIGNATURE_SCHEMA)
        for source, file in files_by_source.items()
    ]
    if register_file:
        loaders.append(
            partial(_load_json, work, "person_file", register_file, REGISTER_SCHEMA)
        )
    raw_records = union_all(
        work.side_by_side(
            partial(_load_publisher, work, publisher_file, trial_files), *loaders
        )
    )
    conformed_records = raw_records.to(StructType.fromDDL(SCHEMAS["author_records"]))
    records = work.store("author_records.parquet", _with_unique_ids(conformed_records))
    work.report(
        "author_records", records.groupBy("source").agg(F.count("*").alias("n_records"))
    )
    return records
