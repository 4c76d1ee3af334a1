"""Entity resolution for the organisation list: find rows that describe the same institution.

Two rows match if they have the same country and share a name and an address. Most names and addresses occur in
only a few rows, which are joined directly. Hot keys, such as "central laboratory" or a portal's address, occur
in so many rows that joining on them would be quadratic. For two rows that share only hot keys, the match and its
score depend only on their *outlines*: signatures made up of a row's hot keys and array sizes. Comparing distinct
outlines instead of those rows therefore loses no matches. Outlines are compared with a tiled join, and each tile
emits only its best pairs or its totals.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import or_false, or_zero, sorted_set_agg
from citeloom.operators.components import cluster_by_tokens
from citeloom.operators.groups import first_row_per_group, find_hot_keys
from citeloom.operators.joins import skew_safe_join, union_all
from citeloom.operators.pairs import tiled_skew_join
from citeloom.operators.ranking import with_row_number
from citeloom.plans.organisations.listing import SOURCE_IDS, org_list_load
from citeloom.sources.scratch import materialize, tidy

SCORED_ARRAY_COLUMNS = ("names", "urls", "pages")
SCORE_DECIMALS = 9
ROLES = ("target", "partner")

# A name or address is a hot key if it occurs in more than this many rows within one country.
STOCK_ROWS = 200

_ELEMENT_KEY = ["country_code", "kind", "element"]
# Pack the score and outline number into one 64-bit integer so Spark can take the maximum without sorting the pairs.
_NUMBER_BITS = 31


@dataclass(frozen=True)
class MatchPass:
    """Rules for one matching pass. Targets have ``lead`` set and all of ``lacking`` null; partners have no ``lead``."""

    lead: str
    lacking: tuple[str, ...]
    addresses: tuple[str, ...]

    def role(self) -> Column:
        return F.when(F.col(self.lead).isNull(), "partner").when(
            F.coalesce(*self.lacking).isNull(), "target"
        )

    def accepts(self, suffix: str) -> Column:
        """Check whether the structs ``target_<suffix>`` and ``partner_<suffix>`` share a name and an address."""
        return (_n_shared(suffix, "names") > 0) & (
            sum(_n_shared(suffix, field) for field in self.addresses) > 0
        )


DIRECTORY_PASS = MatchPass(
    "directory_id", lacking=("registry_id",), addresses=("urls",)
)
CATALOG_PASS = MatchPass(
    "catalog_id", lacking=("directory_id", "registry_id"), addresses=("urls", "pages")
)


def _n_shared(suffix: str, field: str) -> Column:
    return F.size(
        F.array_intersect(f"target_{suffix}.{field}", f"partner_{suffix}.{field}")
    )


def _score(suffix: str) -> Column:
    """Sum the Jaccard similarities of the `SCORED_ARRAY_COLUMNS`."""

    def jaccard(field: str) -> Column:
        overlap = _n_shared(suffix, field)
        return or_zero(
            F.try_divide(
                overlap,
                sum(F.col(f"{role}_{suffix}.sizes.{field}") for role in ROLES)
                - overlap,
            )
        )

    return sum(map(jaccard, SCORED_ARRAY_COLUMNS)).alias("score")


def _match_tokens(address_cols: tuple[str, ...]) -> Column:
    """Build a token for each combination of address type, country, name and address. Rows sharing a token match."""
    country = F.col("country_code")

    def build_tokens(column: str) -> Column:
        return F.flatten(
            F.transform(
                "names",
                lambda name: F.transform(
                    column, lambda a: F.array(F.lit(column), country, name, a)
                ),
            )
        )

    return F.when(
        country.isNotNull(), F.concat(*map(build_tokens, address_cols))
    ).otherwise(F.array())


def _split_by_role(rows: DataFrame, *shared_cols: str) -> list[DataFrame]:
    """Split rows into targets and partners, prefixing every column except ``shared_cols`` with the role."""
    role_cols = [name for name in rows.columns if name not in ("role", *shared_cols)]
    return [
        rows.filter(F.col("role") == role).selectExpr(
            *shared_cols, *(f"{name} AS {role}_{name}" for name in role_cols)
        )
        for role in ROLES
    ]


class Matches:
    """Matching target-partner pairs for one pass. Input rows must have a unique ``lead_id``."""

    def __init__(
        self,
        rows: DataFrame,
        match_pass: MatchPass,
        hot_key_threshold: int = STOCK_ROWS,
    ):
        self.rows = materialize(rows)
        self._pass = match_pass
        sizes = F.struct(
            *(F.size(column).alias(column) for column in SCORED_ARRAY_COLUMNS)
        ).alias("sizes")
        candidates = self.rows.dropna(subset="country_code").select(
            match_pass.role().alias("role"),
            F.col("lead_id").alias("id"),
            "directory_id",
            "catalog_id",
            F.struct("country_code", *SCORED_ARRAY_COLUMNS, sizes).alias("lists"),
        )
        candidates = candidates.dropna(subset="role")
        elements = (
            candidates.select("role", "id", "lists.*")
            .unpivot(
                ["role", "id", "country_code", "sizes"],
                list(SCORED_ARRAY_COLUMNS),
                "kind",
                "element",
            )
            .withColumn("element", F.explode("element"))
        )
        hot_keys = find_hot_keys(elements, _ELEMENT_KEY, hot_key_threshold)
        self._distinct_outlines = None
        if hot_keys is not None:
            outlines = self._outlines(
                elements.join(hot_keys, _ELEMENT_KEY, "left_semi")
            )
            candidates = materialize(candidates.join(outlines, "id", "left"))
            elements = elements.join(hot_keys, _ELEMENT_KEY, "left_anti")
            self._distinct_outlines = materialize(self._count_outlines(candidates))
        self._targets, self._partners = _split_by_role(candidates)
        self._direct_pairs = self._pair_directly(elements)

    @staticmethod
    def _outlines(hot_elements: DataFrame) -> DataFrame:
        aggs = (
            sorted_set_agg(F.when(F.col("kind") == kind, F.col("element"))).alias(kind)
            for kind in SCORED_ARRAY_COLUMNS
        )
        per_row = hot_elements.groupBy("id", "country_code", "sizes").agg(*aggs)
        return per_row.select(
            "id",
            F.struct("country_code", *SCORED_ARRAY_COLUMNS, "sizes").alias("outline"),
        )

    def _count_outlines(self, candidates: DataFrame) -> DataFrame:
        outlines = (
            candidates.dropna(subset="outline")
            .groupBy("role", "outline")
            .agg(
                F.min("id").alias("first"),
                F.count("*").alias("rows"),
                F.count_if(F.col("catalog_id").isNull()).alias("uncatalogued"),
            )
        )
        tokens = F.transform(
            _match_tokens(self._pass.addresses), lambda token: F.xxhash64(token)
        )
        with_tokens = outlines.select("*", "outline.*").select(
            *outlines.columns, tokens.alias("tokens")
        )
        return with_row_number(with_tokens, ["role"], ["first"], "number")

    @cached_property
    def _outline_pairs(self) -> DataFrame:
        """Matching outline pairs, deduplicated by keeping only the lowest shared token. Never materialized."""
        exploded = self._distinct_outlines.withColumn("token", F.explode("tokens"))
        min_shared_token = F.array_min(
            F.array_intersect("target_tokens", "partner_tokens")
        )
        return tiled_skew_join(*_split_by_role(exploded, "token"), "token").filter(
            F.col("token") == min_shared_token
        )

    def _best_outlines(self) -> DataFrame:
        """Return the highest ``score`` per ``target_outline`` and the lowest ``partner_id`` with that score."""
        scaled_score = F.floor(_score("outline") * 10**SCORE_DECIMALS + 0.5)
        packed_key = F.shiftleft(scaled_score, _NUMBER_BITS) - F.col("partner_number")
        best = self._outline_pairs.groupBy("target_number").agg(
            F.pmod(-F.max(packed_key), F.lit(1 << _NUMBER_BITS)).alias("partner_number")
        )
        targets, partners = _split_by_role(self._distinct_outlines)
        joined = skew_safe_join(
            best.join(targets, "target_number"), partners, ["partner_number"]
        )
        return joined.select(
            "target_outline",
            F.col("partner_first").alias("partner_id"),
            _score("outline"),
        )

    def _pair_directly(self, elements: DataFrame) -> DataFrame:
        targets, partners = _split_by_role(elements.drop("sizes"), *_ELEMENT_KEY)
        candidate_pairs = (
            targets.join(partners, _ELEMENT_KEY)
            .select("target_id", "partner_id")
            .distinct()
        )
        joined = candidate_pairs.join(self._targets, "target_id").join(
            self._partners, "partner_id"
        )
        return joined.filter(self._pass.accepts("lists"))

    def _beyond_outlines(self) -> DataFrame:
        """Return the direct pairs not already covered by a matching outline pair."""
        if self._distinct_outlines is None:
            return self._direct_pairs
        return self._direct_pairs.filter(~or_false(self._pass.accepts("outline")))

    def best_pairs(self) -> DataFrame:
        """Return the top-scoring ``target_id`` and ``partner_id`` per ``lead`` value; ties go to the lowest ids."""
        score_desc = F.round("score", SCORE_DECIMALS).desc()
        lead_col = f"target_{self._pass.lead}"
        candidates = self._direct_pairs.select(
            lead_col, "target_id", "partner_id", _score("lists")
        )
        if self._distinct_outlines is not None:
            # A pair that scores higher than its outlines also shares a non-hot key, so it is already a direct pair.
            outline_matches = skew_safe_join(
                self._targets, self._best_outlines(), ["target_outline"]
            )
            candidates = candidates.union(outline_matches.select(*candidates.columns))
        return first_row_per_group(
            candidates, [lead_col], [score_desc, "target_id", "partner_id"]
        ).select("target_id", "partner_id")

    def all_pairs(self) -> DataFrame:
        """Return every matching pair with its ``score`` and the target's ``directory_id``."""
        pair_dfs = [self._beyond_outlines()]
        if self._distinct_outlines is not None:
            outline_pairs = self._outline_pairs.select(
                "target_outline", "partner_outline"
            )
            matched_targets = skew_safe_join(
                self._targets, outline_pairs, ["target_outline"]
            )
            pair_dfs.append(
                tiled_skew_join(matched_targets, self._partners, "partner_outline")
            )
        directory_id = F.col("target_directory_id").alias("directory_id")
        return union_all(pair_dfs).select(
            "target_id", "partner_id", directory_id, _score("lists")
        )

    def pairs_per_id(self) -> DataFrame:
        """For each directory id and catalog id, count the pairs whose merged row would have that id."""
        count_dfs = [
            self._beyond_outlines().select(
                "target_directory_id",
                F.coalesce("target_catalog_id", "partner_catalog_id"),
                F.lit(1),
            )
        ]
        if self._distinct_outlines is not None:
            per_target = self._outline_pairs.groupBy("target_outline").agg(
                F.sum("partner_rows").alias("n")
            )
            targets = skew_safe_join(self._targets, per_target, ["target_outline"])
            count_dfs.append(
                targets.select("target_directory_id", "target_catalog_id", "n")
            )
            # The merged row uses the partner's catalog id only when the target's is null.
            per_partner = self._outline_pairs.groupBy("partner_outline").agg(
                F.sum("target_uncatalogued").alias("n")
            )
            partners = skew_safe_join(self._partners, per_partner, ["partner_outline"])
            count_dfs.append(partners.select(F.lit(None), "partner_catalog_id", "n"))
        return (
            union_all(
                df.toDF("directory_id", "catalog_id", "n_pairs") for df in count_dfs
            )
            .withColumn("catalog_id", F.col("catalog_id").cast("string"))
            .unpivot("n_pairs", ["directory_id", "catalog_id"], "column_name", "value")
            .dropna(subset="value")
            .groupBy("column_name", "value")
            .agg(F.sum("n_pairs").alias("n_pairs"))
        )


def find_directory_matches(
    orgs: DataFrame, hot_key_threshold: int = STOCK_ROWS
) -> Matches:
    """Run the first matching pass on typed, unmerged organisation rows."""
    return Matches(
        orgs.withColumns({"lead_id": F.col("aff_id"), "n_sources": F.lit(1)}),
        DIRECTORY_PASS,
        hot_key_threshold,
    )


def org_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each directory row that lacks a registry id with every matching row from another source."""
    return find_directory_matches(org_list_load(spark, data_dir)).all_pairs()


@tidy
def org_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows into connected components linked by shared ids or by matching names and addresses."""
    id_tokens = (
        F.when(F.col(c).isNotNull(), F.array(F.lit(c), F.col(c).cast("string")))
        for c in SOURCE_IDS
    )
    tokens = F.concat(
        F.array_compact(F.array(*id_tokens)), _match_tokens(("urls", "pages"))
    )
    clusters = cluster_by_tokens(org_list_load(spark, data_dir), ["aff_id"], tokens)
    return clusters.select(
        "aff_id", F.col("cluster.aff_id").alias("cluster_id"), "cluster_size"
    )
