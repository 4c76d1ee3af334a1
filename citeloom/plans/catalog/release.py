"""Import a full catalog release, which has more tables and columns than the jobs use as input."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.groups import first_row_per_group, top_n_per_group
from citeloom.operators.joins import union_all
from citeloom.plans.catalog.load import CATALOG_KEYS
from citeloom.sources.filesystem import SharedPath
from citeloom.sources.formats import DelimitedFormat
from citeloom.sources.tables import SCHEMAS
from citeloom.sources.workspace import Workspace

_TERM_SCHEMA = (
    "term_id bigint, term_rank int, normalized_name string, display_name string"
)
_COUNTS_SCHEMA = "paper_count bigint, paper_family_count bigint, citation_count bigint, created_date date"
_ALIASES_SCHEMA = (
    "term_id bigint, name string, paper_count bigint, page string, aliases string"
)

# Schema of each kind of release file, with columns in file order.
RELEASE_SCHEMAS = {
    "papers": """
        paper_id bigint, paper_rank int, doi string, doc_type string, normalized_title string, title string,
        book_title string, pub_year int, pub_date string, online_date string, publisher string, journal_id string,
        conference_id bigint, conference_instance_id bigint, volume string, issue string, first_page string,
        last_page string, reference_count bigint, citation_count bigint, estimated_citations bigint,
        original_venue string, family_id string, created_date date""",
    "abstract_indexes": "paper_id bigint, abstract_index string",
    "authors": f"""
        author_id bigint, author_rank int, normalized_name string, display_name string,
        last_affiliation_id bigint, {_COUNTS_SCHEMA}""",
    "paper_authors": """
        paper_id bigint, author_id bigint, affiliation_id bigint, author_seq int, original_author string,
        original_affiliation string""",
    "paper_references": "paper_id bigint, cited_id bigint",
    "paper_subjects": "paper_id bigint, subject_id bigint, score double",
    "paper_headings": SCHEMAS["paper_headings"],
    "subjects": f"{_TERM_SCHEMA}, main_type string, subject_level int, {_COUNTS_SCHEMA}",
    "subject_children": "parent_id bigint, term_id bigint",
    "subject_attributes": "term_id bigint, attribute_type int, value string",
    "kb_aliases": _ALIASES_SCHEMA,
    "thesaurus_aliases": _ALIASES_SCHEMA,
    "journals": f"{_TERM_SCHEMA}, issn string, publisher string, web_page string, {_COUNTS_SCHEMA}",
    "conferences": f"{_TERM_SCHEMA}, {_COUNTS_SCHEMA}",
}

# The attribute_type of subject attributes that hold a source page.
SOURCE_PAGE = 3

_PASSTHROUGH_TABLES = (
    "authors",
    "paper_authors",
    "paper_references",
    "paper_subjects",
    "paper_headings",
    "subject_children",
)


def join_abstract_indexes(papers: DataFrame, indexes: DataFrame) -> DataFrame:
    """Left join each paper to its longest abstract index, since shards may contain duplicates."""
    longest = first_row_per_group(
        indexes, ["paper_id"], [F.length("abstract_index").desc(), "abstract_index"]
    )
    return papers.join(longest, "paper_id", "left")


def assemble_terms(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union subjects (with their two lowest parent ids, source pages and aliases), journals and conferences."""
    edges = sources["subject_children"].dropna().distinct()
    parents = top_n_per_group(edges, ["term_id"], ["parent_id"], 2, "place").groupBy(
        "term_id"
    )
    attribute_dfs = [
        parents.agg(
            F.min("parent_id").alias("parent_id"),
            F.min(F.when(F.col("place") == 2, F.col("parent_id"))).alias(
                "second_parent_id"
            ),
        )
    ]
    pages = sources["subject_attributes"].filter(F.col("attribute_type") == SOURCE_PAGE)
    for output_col, df, value_col in (
        ("source_pages", pages, "value"),
        ("kb_aliases", sources["kb_aliases"], "aliases"),
        ("thesaurus_aliases", sources["thesaurus_aliases"], "aliases"),
    ):
        attribute_dfs.append(
            df.groupBy("term_id").agg(
                F.sort_array(F.collect_list(value_col)).alias(output_col)
            )
        )
    subjects = sources["subjects"]
    for attribute_df in attribute_dfs:
        subjects = subjects.join(attribute_df, "term_id", "left")
    terms_by_kind = {
        "subject": subjects,
        "journal": sources["journals"],
        "conference": sources["conferences"],
    }
    return union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in terms_by_kind.items()
    )


def import_release(
    spark: SparkSession,
    release_dir: str,
    out_dir: str | None = None,
    has_family_rank: bool = False,
    quoted: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Convert the ``<release_dir>/<kind>.tsv`` files to the catalog's input tables and return their row counts.

    Each path is a file or a directory of shards matching one of the `RELEASE_SCHEMAS`; only papers is required.
    Set ``has_family_rank`` for later releases, where ``family_rank`` follows ``family_id``. The output tables keep
    all source columns, and ``subject_children`` keeps all edges, even for subjects with more than two parents.
    Malformed records are quarantined.
    """
    schemas = dict(RELEASE_SCHEMAS)
    if has_family_rank:
        schemas["papers"] = schemas["papers"].replace(
            "family_id string", "family_id string, family_rank int"
        )
    workspace = Workspace(spark, None, out_dir)
    text_format = DelimitedFormat(
        "\t", header=False, quoted=quoted, line_breaks=line_breaks
    )

    def load_source(kind: str) -> DataFrame:
        path = f"{release_dir}/{kind}.tsv"
        output_name = (
            f"{kind}.parquet" if kind in _PASSTHROUGH_TABLES else f"release/{kind}"
        )
        if kind != "papers" and not SharedPath(spark, path).exists():
            return workspace.store(
                output_name, text_format.read(spark, [], schemas[kind])
            )
        keys = CATALOG_KEYS.get(kind, schemas[kind].split()[:1])
        return workspace.store_intact(
            output_name, text_format.read_checked(spark, path, schemas[kind], keys)
        )

    sources = dict(
        zip(
            schemas,
            workspace.side_by_side(*(partial(load_source, kind) for kind in schemas)),
        )
    )
    papers, terms = workspace.side_by_side(
        lambda: workspace.store(
            "papers.parquet",
            join_abstract_indexes(sources["papers"], sources["abstract_indexes"]),
        ),
        lambda: workspace.store("catalog_terms.parquet", assemble_terms(sources)),
    )
    tables = {"papers": papers, "catalog_terms": terms} | {
        kind: sources[kind] for kind in _PASSTHROUGH_TABLES
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
