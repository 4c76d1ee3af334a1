"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "papers": """
        paper_id bigint, paper_rank int, doi string, doc_type string, normalized_title string, title string,
        pub_year int, pub_date string, publisher string, journal_id string, conference_id bigint,
        created_date date, abstract_index string, paper_vector array<double>""",
    "authors": """
        author_id bigint, author_rank int, normalized_name string, display_name string,
        last_affiliation_id bigint, paper_count bigint, created_date date""",
    "paper_authors": """
        paper_id bigint, author_id bigint, affiliation_id bigint, author_seq int, original_author string,
        original_affiliation string""",
    "paper_references": "paper_id bigint, cited_id bigint",
    "paper_subjects": "paper_id bigint, subject_id bigint, score double",
    "paper_headings": """
        paper_id bigint, descriptor_id string, descriptor string, qualifier_id string, qualifier string,
        is_major_topic boolean""",
    "catalog_terms": """
        term_id bigint, kind string, term_rank int, normalized_name string, display_name string,
        paper_count bigint, issn string, subject_level int, parent_id bigint, second_parent_id bigint,
        source_pages array<string>, kb_aliases array<string>, thesaurus_aliases array<string>, topic_no int,
        topic_vector array<double>""",
    "library_papers": """
        library_id string, title string, doi string, catalog_id string, pub_year int, venue string,
        abstract string, study_fields array<string>, authors array<struct<name:string,ids:array<string>>>,
        pids array<struct<scheme:string,value:string>>, in_citations array<string>,
        out_citations array<string>, embedding array<double>""",
    "works_dump": "line_no bigint, delivered_at timestamp_ntz, line string",
    "entity_dump": "line_no bigint, line string",
    "organisations": """
        aff_id string, catalog_id bigint, directory_id string, registry_id string, kb_ids string, name string,
        normalized_names string, acronyms string, urls string, page_urls string, city string,
        country_code string, latitude double, longitude double, paper_count bigint, new_registry_id string,
        parent_ids string""",
    "author_records": """
        record_id bigint, source string, doi string, library_id string, first_name string, last_name string,
        person_id string, account_id string, affiliations array<string>, person_label string,
        expected_registry_id string, found_registry_ids string, match_position int""",
    "paper_lists": """
        row_no bigint, list_name string, entry string, catalog_id string, doi string, title string,
        abstract string, pub_year int, author_ids array<string>""",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table (a Parquet file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row work, such as parsing JSON.

    Shuffles only if the input file count is below half the core count; larger tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < len(df.inputFiles()) < parallelism / 2
        else df
    )
