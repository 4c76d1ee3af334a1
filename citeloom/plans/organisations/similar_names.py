"""Fuzzy matching of organisation names by trigram similarity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.names import with_name_keys
from citeloom.functions.values import is_present, sorted_set
from citeloom.operators.groups import deduplicate_by_key
from citeloom.operators.pairs import tiled_skew_join, self_join_within_blocks
from citeloom.operators.similar_sets import find_similar_pairs
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.tables import read_table


def trigrams(key_col: str) -> Column:
    """Return the sorted, distinct character trigrams of a key, which must have at least three characters."""
    starts = F.sequence(F.lit(1), F.length(key_col) - 2)
    return sorted_set(
        F.transform(starts, lambda start: F.col(key_col).substr(start, F.lit(3)))
    )


@tidy
def approx_org_name_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Pair rows in the same country whose name trigrams have a Jaccard similarity of at least ``threshold``.

    There are no false positives, and exact matches are always found. For other pairs, the false negative rate is
    about 0.1% at the threshold itself.
    """
    with_country = read_table(spark, data_dir, "organisations").filter(
        is_present("country_code")
    )
    with_keys = with_name_keys(with_country, "name").filter(F.length("full_key") >= 3)
    orgs = materialize(
        with_keys.select(
            "aff_id", "country_code", trigrams("full_key").alias("trigrams")
        ).withColumn("spelling", F.md5(F.to_json(F.struct("country_code", "trigrams"))))
    )
    ids_by_spelling = orgs.select("spelling", "aff_id")
    exact_pairs = self_join_within_blocks(
        ids_by_spelling, ["spelling"], "aff_id"
    ).selectExpr("a.aff_id", "b.aff_id", "1D")

    spellings = materialize(deduplicate_by_key(orgs.drop("aff_id"), "spelling"))
    similar_pairs = find_similar_pairs(
        spellings, ["country_code"], "spelling", "trigrams", threshold
    )
    with_left_ids = materialize(
        similar_pairs.join(ids_by_spelling.toDF("a", "row_a"), "a").drop("a")
    )
    return (
        tiled_skew_join(with_left_ids, ids_by_spelling.toDF("b", "row_b"), "b")
        .select("row_a", "row_b", "jaccard")
        .union(exact_pairs)
        .selectExpr(
            "least(row_a, row_b) AS aff_id_a",
            "greatest(row_a, row_b) AS aff_id_b",
            "jaccard",
        )
    )
