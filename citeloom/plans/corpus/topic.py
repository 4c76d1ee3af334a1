"""Build a corpus from a topical collection: its *core* papers plus the external papers they frequently cite."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import parse_catalog_id, is_present, or_zero
from citeloom.operators.checks import require_unique
from citeloom.operators.graph import propagate_by_threshold
from citeloom.operators.joins import anti_join, semi_join, union_all
from citeloom.operators.profiles import compute_histogram
from citeloom.plans.catalog.abstracts import with_abstract
from citeloom.plans.catalog.release import RELEASE_SCHEMAS
from citeloom.plans.catalog.terms import get_subjects, with_venues
from citeloom.sources.formats import CSV, RAW_TSV, SEMICOLON_CSV
from citeloom.sources.scratch import tidy
from citeloom.sources.workspace import Workspace

# An external paper is added to the corpus when more than this many corpus papers cite it.
CITATION_THRESHOLD = 20

HISTOGRAM_BOUNDS = (1, 2, 3, 4, 10, 20, 30, 40, *range(50, 501, 50), 1000, 2000, 5000)


def read_collection(
    workspace: Workspace, collection_file: str | None = None
) -> DataFrame:
    """Read the collection rows that have an abstract, parsing ``catalog_id`` into a nullable ``paper_id``."""
    if collection_file:
        df = CSV.read(workspace.spark, collection_file)
    else:
        df = workspace.table("paper_lists").filter(F.col("list_name") == "topic")
    return df.filter(is_present("abstract")).withColumn(
        "paper_id", parse_catalog_id("catalog_id")
    )


def count_citing_papers(citations: DataFrame) -> DataFrame:
    return citations.groupBy(F.col("cited_id").alias("paper_id")).agg(
        F.count("*").alias("n_citing")
    )


class TopicCorpus:
    """Lazily built datasets for one topic corpus."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        threshold: int = CITATION_THRESHOLD,
        collection_file: str | None = None,
    ):
        self.work = Workspace(
            spark, data_dir, out_dir, files=[collection_file], threshold=threshold
        )
        self.threshold = threshold
        self.listed = read_collection(self.work, collection_file)

    @cached_property
    def core(self) -> DataFrame:
        """Core paper ids and their collection entries, staged so that their size determines the join strategy."""
        entries_with_id = self.listed.dropna(subset="paper_id")
        return self.work.stage(
            "topic_core", lambda: entries_with_id.select("paper_id", "entry").distinct()
        )

    def citations(self) -> DataFrame:
        """Return the distinct outgoing citations of the core papers."""
        return semi_join(
            self.work.table("paper_references"), self.core, "paper_id"
        ).distinct()

    def expand(self, citations: DataFrame) -> DataFrame:
        """Return one row per corpus paper id, with ``in_core`` and the number of core papers that cite it."""
        return (
            union_all(
                [
                    self.core.select("paper_id", F.lit(True).alias("in_core")),
                    count_citing_papers(citations),
                ]
            )
            .groupBy("paper_id")
            .agg(
                (F.count("in_core") > 0).alias("in_core"),
                or_zero(F.sum("n_citing")).alias("n_citing"),
            )
            .filter(F.col("in_core") | (F.col("n_citing") > self.threshold))
        )

    @cached_property
    def ids(self) -> DataFrame:
        return self.work.stage(
            "topic_corpus_ids", lambda: self.expand(self.citations())
        )

    def rows_of(self, table: str) -> DataFrame:
        """Filter a catalog table to the papers in the corpus."""
        return self.work.table(table).join(self.ids, "paper_id", "left_semi")


def topic_corpus_expand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = CITATION_THRESHOLD,
    collection_file: str | None = None,
) -> DataFrame:
    """Expand the core by one hop to frequently cited papers, and export its citations and the corpus ids.

    ``collection_file`` is a CSV file with the columns ``entry``, ``catalog_id`` and ``abstract``. If given, it
    overrides the topic list.
    """
    corpus = TopicCorpus(spark, data_dir, out_dir, threshold, collection_file)
    citations = corpus.work.stage("topic_citations", corpus.citations)
    ids = corpus.work.stage("topic_corpus_ids", lambda: corpus.expand(citations))
    corpus.work.side_by_side(
        lambda: corpus.work.export("topic_citations.csv", citations, CSV),
        lambda: corpus.work.export("topic_corpus_ids.csv", ids, CSV),
    )
    return ids


def topic_corpus_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = CITATION_THRESHOLD,
    collection_file: str | None = None,
) -> DataFrame:
    """Export the corpus papers found in the catalog, with venue attributes and plain-text abstracts."""
    corpus = TopicCorpus(spark, data_dir, out_dir, threshold, collection_file)
    workspace = corpus.work
    paper_cols = (
        "paper_id",
        "paper_rank",
        "doi",
        "doc_type",
        "normalized_title",
        "pub_year",
        "publisher",
    )
    corpus_df = corpus.rows_of("papers")
    papers, abstracts = workspace.side_by_side(
        lambda: workspace.stage(
            "topic_papers",
            lambda: corpus_df.select(*paper_cols, "journal_id", "conference_id"),
        ),
        lambda: workspace.stage(
            "topic_abstracts",
            lambda: with_abstract(corpus_df.select("paper_id", "abstract_index")),
        ),
    )
    journal_cols = {
        "journal_name": "normalized_name",
        "issn": "issn",
        "journal_rank": "term_rank",
    }
    conference_cols = {
        "conference_name": "normalized_name",
        "conference_rank": "term_rank",
    }
    joined = with_venues(
        papers, workspace.table("catalog_terms"), journal_cols, conference_cols
    )
    enriched = joined.select(*paper_cols, *journal_cols, *conference_cols).join(
        abstracts, "paper_id", "left"
    )
    result = workspace.store("topic_corpus", enriched)
    require_unique(result, "paper_id")
    workspace.export("topic_corpus.csv", result, CSV)
    return result


def topic_corpus_metadata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = CITATION_THRESHOLD,
) -> DataFrame:
    """Join collection metadata with catalog metadata, keeping unmatched rows from both sides."""
    corpus = TopicCorpus(spark, data_dir, out_dir, threshold)
    collection_cols = ("row_no", "entry", "title", "doi")
    collection = corpus.listed.select(
        *collection_cols, F.col("paper_id").alias("named_id")
    )
    papers = corpus.rows_of("papers").select(
        "paper_id",
        "normalized_title",
        "doc_type",
        "pub_year",
        "publisher",
        "paper_rank",
    )
    # Use a left join plus an anti join, since Spark cannot split skewed partitions in a full outer join.
    joined = collection.join(
        papers, F.col("named_id") == F.col("paper_id"), "left"
    ).drop("named_id")
    metadata = corpus.work.store(
        "topic_metadata",
        union_all([joined, anti_join(papers, corpus.core, "paper_id")]),
    )
    corpus.work.export("topic_metadata.csv", metadata, SEMICOLON_CSV)
    return metadata


def topic_corpus_facets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: int = CITATION_THRESHOLD,
    collection_file: str | None = None,
) -> DataFrame:
    """Export the subject tags of all corpus papers and store the authorships of the core papers."""
    corpus = TopicCorpus(spark, data_dir, out_dir, threshold, collection_file)
    workspace = corpus.work
    tags = corpus.rows_of("paper_subjects").join(
        get_subjects(workspace.table("catalog_terms")), "subject_id"
    )
    subject_facet = workspace.store(
        "topic_subject_facet",
        tags.selectExpr(
            "paper_id",
            "'subject' AS facet",
            "subject_id AS facet_id",
            "normalized_name AS name",
            "subject_level",
            "score",
        ),
    )
    workspace.export("topic_subject_facet.csv", subject_facet, CSV)
    authorships = semi_join(workspace.table("paper_authors"), corpus.core, "paper_id")
    author_facet = workspace.store(
        "topic_author_facet",
        authorships.selectExpr(
            "paper_id", "'author' AS facet", "author_id AS facet_id"
        ),
    )
    return union_all([subject_facet, author_facet])


def topic_heading_facet(
    spark: SparkSession,
    data_dir: str,
    headings_file: str | None = None,
    out_dir: str | None = None,
    threshold: int = CITATION_THRESHOLD,
    collection_file: str | None = None,
) -> DataFrame:
    """Export the medical subject headings of the corpus papers, read from the catalog table or a release file."""
    corpus = TopicCorpus(spark, data_dir, out_dir, threshold, collection_file)
    if headings_file:
        headings = RAW_TSV.read(spark, headings_file, RELEASE_SCHEMAS["paper_headings"])
    else:
        headings = corpus.work.table("paper_headings")
    facet = corpus.work.store(
        "topic_heading_facet", headings.join(corpus.ids, "paper_id", "left_semi")
    )
    corpus.work.export_parts("topic_heading_facet.csv", facet, CSV)
    return facet


def topic_citation_histogram(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = HISTOGRAM_BOUNDS
) -> DataFrame:
    """Compute a histogram of citations from the core per cited paper, to help tune the expansion threshold."""
    counts = count_citing_papers(TopicCorpus(spark, data_dir).citations())
    return compute_histogram(counts, "n_citing", bounds).selectExpr(
        "bucket", "lower AS from_count", "upper AS to_count", "n_values AS n_papers"
    )


@tidy
def topic_corpus_closure(
    spark: SparkSession, data_dir: str, threshold: int = CITATION_THRESHOLD
) -> DataFrame:
    """Expand the corpus iteratively until it converges, also counting citations from newly added papers."""
    workspace = Workspace(spark, data_dir)
    seeds = (
        read_collection(workspace).selectExpr("paper_id AS node").dropna().distinct()
    )
    edges = workspace.table("paper_references").selectExpr(
        "paper_id AS source", "cited_id AS target"
    )
    return propagate_by_threshold(seeds, edges, threshold).toDF(
        "paper_id", "added_round"
    )
