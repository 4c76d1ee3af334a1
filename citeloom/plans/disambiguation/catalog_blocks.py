"""Disambiguate authors across the catalog by clustering authorships within name blocks.

Two authorships with the same short key are linked if they share an affiliation or a co-author (``colleague``,
the full key of another author of the paper). Each authorship emits a token per affiliation and co-author.
Clusters are the connected components over shared tokens, which avoids pairwise comparison within a block.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.components import (
    MAX_LOCAL_EDGES,
    components_by_tokens,
    with_cluster,
)
from citeloom.operators.groups import (
    first_row_per_group,
    find_hot_keys,
    top_n_per_group,
    with_group_total,
    with_row_ids,
)
from citeloom.operators.joins import skew_safe_join, semi_join, union_all
from citeloom.plans.authors.rows import build_catalog_authorships
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.workspace import Workspace

# Papers with at most this many authors use a direct self-join to generate co-author pairs.
LARGE_TEAM_THRESHOLD = 100


def _with_coauthors(authorships: DataFrame, team_members: DataFrame) -> DataFrame:
    """Pair each authorship with every co-author listed for its paper in ``team_members``."""
    pairs = skew_safe_join(authorships, team_members, ["paper_id"])
    return pairs.filter("colleague != full_key").select(
        "node", "short_key", "colleague"
    )


def _tokens(coauthors: DataFrame) -> DataFrame:
    return coauthors.select(
        "node", F.concat_ws(" ", "short_key", "colleague").alias("token")
    )


def _get_team_members(authorships: DataFrame) -> DataFrame:
    """Return each paper's distinct author keys, with each key's paper count in the input as ``n_papers``."""
    members = authorships.selectExpr("paper_id", "full_key AS colleague").distinct()
    return materialize(with_group_total(members, ["colleague"], F.lit(1), "n_papers"))


def _select_team_representatives(members: DataFrame) -> DataFrame:
    """Select each paper's three most frequent authors. Three suffice, as at most two are the authors being linked."""
    return top_n_per_group(
        members, ["paper_id"], [F.desc("n_papers"), "colleague"], 3, "place"
    ).drop("place")


def _select_large_team_coauthors(
    authorships: DataFrame, members: DataFrame, small_pairs: DataFrame
) -> DataFrame:
    """Return a pruned set of large-team co-author pairs that yields the same clusters as the full set."""
    # A collaboration's most frequent authors link nearly all of its authorships. Only name blocks that are
    # still split across clusters are joined to all co-authors.
    seed_pairs = materialize(
        _with_coauthors(authorships, _select_team_representatives(members))
    )
    clustered = authorships.join(
        components_by_tokens(_tokens(seed_pairs)), "node", "left"
    )
    cluster = F.coalesce("component", "node")
    split_blocks = (
        clustered.groupBy("short_key")
        .agg((F.min(cluster) < F.max(cluster)).alias("divided"))
        .filter("divided")
    )
    unresolved = semi_join(authorships, split_blocks, "short_key")
    large_pairs = seed_pairs.union(
        _with_coauthors(unresolved, members.filter("n_papers > 1"))
    )

    # Linking to small teams only needs the pairs that those teams emit. Authors of a paper who share a short key
    # are already linked, so two representatives with different full keys are enough.
    name_variants = first_row_per_group(
        authorships, ["paper_id", "short_key", "full_key"], ["node"]
    )
    representatives = top_n_per_group(
        name_variants, ["paper_id", "short_key"], ["full_key"], 2, "place"
    )
    candidates = small_pairs.select("short_key", "colleague").join(
        members.select("colleague"), "colleague", "left_semi"
    )
    matches = representatives.join(candidates.distinct(), "short_key").join(
        members, ["paper_id", "colleague"], "left_semi"
    )
    return large_pairs.union(
        matches.filter("colleague != full_key").select(*large_pairs.columns)
    )


def build_linking_tokens(
    nodes: DataFrame, large_team: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Build the ``(node, token)`` rows that link authorships, pruning names and co-authors that cannot add a link."""
    keyed = nodes.dropna(subset="short_key")
    ambiguous = materialize(
        semi_join(
            keyed, keyed.groupBy("short_key").count().filter("count > 1"), "short_key"
        )
    )
    members = _get_team_members(keyed)
    hot_keys = find_hot_keys(keyed, ["paper_id"], large_team)
    linking_members = members.filter("n_papers > 1").union(
        _select_team_representatives(members).filter("n_papers = 1")
    )
    small_team_nodes = (
        ambiguous
        if hot_keys is None
        else ambiguous.join(hot_keys, "paper_id", "left_anti")
    )
    coauthors = _with_coauthors(small_team_nodes, linking_members)
    if hot_keys is not None:
        large_team_nodes, teams = (
            df.join(hot_keys, "paper_id", "left_semi") for df in (ambiguous, keyed)
        )
        coauthors = materialize(coauthors)
        coauthors = coauthors.union(
            _select_large_team_coauthors(
                large_team_nodes, _get_team_members(teams), coauthors
            )
        )

    # Name keys never contain a space or "#", so co-author and affiliation tokens cannot collide.
    affiliations = ambiguous.withColumn("affiliation_id", F.explode("affiliation_ids"))
    affiliation_tokens = affiliations.select(
        "node", F.concat_ws("#", "short_key", "affiliation_id").alias("token")
    )
    return union_all([_tokens(coauthors), affiliation_tokens])


@tidy
def cluster_authorships(
    authorships: DataFrame,
    large_team: int = LARGE_TEAM_THRESHOLD,
    remainder_edges: int = MAX_LOCAL_EDGES,
) -> DataFrame:
    """Add ``cluster`` (the ids of the cluster's first row) and ``cluster_size`` to catalog authorships."""
    nodes = with_row_ids(authorships.drop("doi", "name"), "node")
    labels = components_by_tokens(
        materialize(build_linking_tokens(nodes, large_team)), remainder_edges
    )
    return with_cluster(
        nodes.select("node", "paper_id", "author_id", "short_key"),
        labels,
        ["paper_id", "author_id"],
    )


@tidy
def catalog_name_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all authorships within their name blocks by shared affiliations and co-authors."""
    get_table = Workspace(spark, data_dir).table
    authorships = build_catalog_authorships(
        get_table("papers"), get_table("authors"), get_table("paper_authors")
    )
    return cluster_authorships(authorships).selectExpr(
        "paper_id",
        "author_id",
        "short_key",
        "cluster.paper_id AS cluster_paper_id",
        "cluster.author_id AS cluster_author_id",
        "cluster_size",
    )
