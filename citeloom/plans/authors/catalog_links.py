"""Link catalog authors to library authors and registered person ids.

Each step is persisted as a stage. Jobs with the same ``out_dir`` share these stages, and an interrupted run
resumes from the first missing stage.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.names import NameKeyColumns
from citeloom.functions.values import or_false, or_zero, text_or_null
from citeloom.operators.components import components_by_tokens, with_cluster
from citeloom.operators.joins import skew_safe_join, union_all
from citeloom.operators.name_join import STRICT, NameJoin
from citeloom.operators.profiles import profile_columns
from citeloom.plans.authors.records import RECORD_NAME, get_person_id_records
from citeloom.plans.authors.rows import catalog_stage, library_stage
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

CATALOG_NAME = NameKeyColumns()
LIBRARY_NAME = NameKeyColumns("library_")
AUTHORSHIP_KEY = ["paper_id", "author_id"]

# A record joins to a link with the same DOI if its name matches the catalog name or has the library's short key.
RECORD_NAME_JOIN = NameJoin(
    "doi",
    STRICT,
    CATALOG_NAME,
    RECORD_NAME,
    or_equal=[(LIBRARY_NAME.short, RECORD_NAME.short)],
)


def find_candidate_links(catalog_df: DataFrame, library_df: DataFrame) -> DataFrame:
    """Left join catalog authorships to library authors of the same paper using strict name matching."""
    catalog_df = catalog_df.select(*AUTHORSHIP_KEY, "doi", "full_key", "short_key")
    library_df = library_df.dropna(subset=["catalog_id", "full_key"]).select(
        F.col("catalog_id").alias("paper_id"),
        "library_id",
        "library_author_id",
        *(
            F.col(name).alias(f"library_{name}")
            for name in ("doi", "name", "short_key", "full_key")
        ),
    )
    return NameJoin("paper_id", STRICT, CATALOG_NAME, LIBRARY_NAME).attach(
        catalog_df, library_df, only=library_df.columns[1:]
    )


def prune_links(links: DataFrame) -> DataFrame:
    """Drop inexact name matches for authorships that have multiple links."""
    ambiguous = (
        links.dropna(subset="library_id")
        .groupBy(*AUTHORSHIP_KEY)
        .count()
        .filter(F.col("count") > 1)
    )
    is_inexact = or_false(F.col(CATALOG_NAME.full) != F.col(LIBRARY_NAME.full))
    unambiguous_inexact = skew_safe_join(
        links.filter(is_inexact), ambiguous, AUTHORSHIP_KEY, "left_anti"
    )
    return (
        links.filter(~is_inexact)
        .unionByName(unambiguous_inexact)
        .drop(LIBRARY_NAME.full)
    )


def with_person_ids(
    links: DataFrame, records: DataFrame, doi: str = "doi"
) -> DataFrame:
    """Left join registered person ids by name and the column named by ``doi``, one row per link and person id."""
    return replace(RECORD_NAME_JOIN, block=doi).attach(
        links, records.withColumnRenamed("doi", doi), only=["person_id"]
    )


def filter_conflicting_dois(links: DataFrame) -> DataFrame:
    return links.filter(F.col("doi") != F.col("library_doi"))


def library_links_stage(workspace: Workspace) -> DataFrame:
    def build_candidates() -> DataFrame:
        return find_candidate_links(
            *workspace.side_by_side(
                lambda: catalog_stage(workspace), lambda: library_stage(workspace)
            )
        )

    return workspace.stage(
        "catalog_library_links",
        lambda: prune_links(
            workspace.stage("catalog_library_candidates", build_candidates)
        ),
    )


def _stage_links_and_person_records(workspace: Workspace) -> list[DataFrame]:
    def build_person_records() -> DataFrame:
        return (
            get_person_id_records(workspace.table("author_records"))
            .drop("record_id")
            .distinct()
        )

    return workspace.side_by_side(
        lambda: library_links_stage(workspace),
        lambda: workspace.stage("person_id_records", build_person_records),
    )


def person_links_stage(workspace: Workspace) -> DataFrame:
    return workspace.stage(
        "person_id_links",
        lambda: with_person_ids(*_stage_links_and_person_records(workspace)),
    )


def catalog_library_author_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link catalog authors to library authors of the same paper by name, and prune ambiguous inexact matches."""
    return library_links_stage(Workspace(spark, data_dir, out_dir))


def person_id_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attach registered person ids to the linked authors by DOI and name, keeping unmatched authors."""
    return person_links_stage(Workspace(spark, data_dir, out_dir))


def person_id_link_other_doi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up additional person ids by the library DOI where it differs from the catalog DOI."""
    workspace = Workspace(spark, data_dir, out_dir)
    links, person_records = _stage_links_and_person_records(workspace)
    person_links = with_person_ids(
        filter_conflicting_dois(links), person_records, doi="library_doi"
    )
    return workspace.store("person_id_links_other_doi", person_links)


def doi_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the linked papers whose catalog and library DOIs differ."""
    return (
        filter_conflicting_dois(
            library_links_stage(Workspace(spark, data_dir, out_dir))
        )
        .groupBy("paper_id", "library_id", "doi", "library_doi")
        .agg(F.count_distinct("author_id").alias("n_authors"))
    )


def author_link_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the completeness and cardinality of each id column in the linked author table."""
    links = person_links_stage(Workspace(spark, data_dir, out_dir))
    text_cols = (
        text_or_null(name).alias(name)
        for name in ("doi", "library_id", "library_author_id", "person_id")
    )
    ids = links.select(*AUTHORSHIP_KEY, *text_cols)
    return profile_columns(ids).select(
        "column_name", "n_rows", "n_filled", "n_distinct"
    )


def identity_graph_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full catalog linkage and store every authorship row with its library and person ids."""
    workspace = Workspace(spark, data_dir, out_dir)
    authorships = workspace.table("paper_authors").select(
        *AUTHORSHIP_KEY, "affiliation_id", "author_seq"
    )
    ids = person_links_stage(workspace).select(
        *AUTHORSHIP_KEY, "library_id", "library_author_id", "person_id"
    )
    identities = workspace.store(
        "identity_graph", authorships.join(ids, AUTHORSHIP_KEY)
    )
    before_and_after = union_all(
        df.select(F.lit(phase).alias("linkage"), *AUTHORSHIP_KEY)
        for phase, df in (("before", authorships), ("after", identities))
    )
    metrics = F.count_distinct("paper_id").alias("n_papers"), F.count_distinct(
        "author_id"
    ).alias("n_authors")
    workspace.report(
        "identity_graph", before_and_after.groupBy("linkage").agg(*metrics)
    )
    return identities


@tidy
def identity_clusters(links: DataFrame) -> DataFrame:
    """Cluster author ids into connected components by shared library author ids and person ids."""
    nodes = links.withColumn("node", F.col("author_id"))
    external_ids = nodes.unpivot(
        "node", ["library_author_id", "person_id"], "kind", "id"
    ).dropna(subset="id")
    external_ids = materialize(external_ids.distinct())
    labels = components_by_tokens(
        external_ids.select("node", F.struct("kind", "id").alias("token"))
    )
    members = with_cluster(
        nodes.select("node", "author_id").distinct(), labels, ["author_id"]
    ).select(
        "author_id", F.col("cluster.author_id").alias("cluster_id"), "cluster_size"
    )
    person_id_counts = (
        external_ids.filter(F.col("kind") == "person_id")
        .join(members, F.col("node") == F.col("author_id"))
        .groupBy("cluster_id")
        .agg(F.count_distinct("id").alias("n_person_ids"))
    )
    members_with_counts = skew_safe_join(
        members, person_id_counts, ["cluster_id"], "left"
    )
    return members_with_counts.withColumn("n_person_ids", or_zero("n_person_ids"))


@tidy
def author_identity_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster catalog author ids by person. Multiple person ids in a cluster indicate a possible false merge."""
    return identity_clusters(person_links_stage(Workspace(spark, data_dir, out_dir)))
