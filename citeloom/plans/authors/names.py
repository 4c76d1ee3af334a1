"""Name keys, name similarity metrics and block size statistics."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.metaphone import double_metaphone
from citeloom.functions.names import (
    NameKeyColumns,
    character_jaccard,
    jaro_winkler,
    same_sound,
    with_name_keys,
)
from citeloom.functions.values import or_zero
from citeloom.operators.name_join import LOOSE, LOOSE_FOR_EXTERNAL_FILES, STRICT
from citeloom.operators.profiles import compute_histogram
from citeloom.plans.authors.rows import build_catalog_authorships
from citeloom.sources.scratch import materialize_with_metrics
from citeloom.sources.tables import read_table
from citeloom.sources.workspace import Workspace

BLOCK_SIZE_BOUNDS = (0, 1_000, 10_000, 50_000, 100_000, 200_000)

# Per-task sketches are merged in this many groups so that no single task has to read them all.
SKETCH_GROUPS = 500


def author_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full and short keys of every catalog author's display name."""
    authors = with_name_keys(read_table(spark, data_dir, "authors"), "display_name")
    return authors.select("author_id", "full_key", "short_key")


def get_name_key_pairs(paper_authors: DataFrame, authors: DataFrame) -> DataFrame:
    """Return distinct full key pairs: ``key_a`` for the name printed on a paper, ``key_b`` for the catalog name."""
    printed = with_name_keys(
        paper_authors.select("author_id", "original_author").distinct(),
        "original_author",
    )
    registered = with_name_keys(authors, "display_name")
    return (
        printed.select("author_id", F.col("full_key").alias("key_a"))
        .join(
            registered.select("author_id", F.col("full_key").alias("key_b")),
            "author_id",
        )
        .select("key_a", "key_b")
        .dropna()
        .distinct()
    )


def name_pair_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similarity metrics between printed and registered names to help tune match thresholds."""
    load_table = Workspace(spark, data_dir).table
    metric_fns = {
        "distance": F.levenshtein,
        "jaro_winkler": jaro_winkler,
        "same_sound": same_sound,
        "char_jaccard": character_jaccard,
    }
    pairs = get_name_key_pairs(load_table("paper_authors"), load_table("authors"))
    return pairs.withColumns(
        {name: metric_fn("key_a", "key_b") for name, metric_fn in metric_fns.items()}
    )


def name_metaphone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare printed and registered names by their Double Metaphone codes, with Soundex for reference.

    ``same_primary`` compares the primary codes and ``same_any`` compares all four. Codes shorter than two
    characters never match, such as the empty code of a name in a non-Latin script.
    """
    load_table = Workspace(spark, data_dir).table
    pairs = get_name_key_pairs(load_table("paper_authors"), load_table("authors"))

    def codes_match(*code_types: str) -> Column:
        codes_a, codes_b = (
            F.array(*(f"{side}.{code_type}" for code_type in code_types))
            for side in "ab"
        )
        return F.exists(
            F.array_intersect(codes_a, codes_b), lambda code: F.length(code) > 1
        )

    encoded_pairs = pairs.withColumn("a", double_metaphone("key_a")).withColumn(
        "b",
        F.when(F.col("key_a") == F.col("key_b"), F.col("a")).otherwise(
            double_metaphone("key_b")
        ),
    )
    return encoded_pairs.select(
        "key_a",
        "key_b",
        *(
            F.col(f"{side}.{code_type}").alias(f"{code_type}_{side}")
            for side in "ab"
            for code_type in ("primary", "alternate")
        ),
        codes_match("primary").alias("same_primary"),
        codes_match("primary", "alternate").alias("same_any"),
        same_sound("key_a", "key_b").alias("same_sound"),
    )


def name_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positive and negative name pairs that each matching rule accepts, to help choose a rule.

    A positive pair is a printed name and its author's registered name. A negative pair uses the registered name
    of the paper's next author instead.
    """
    load_table = Workspace(spark, data_dir).table
    printed = NameKeyColumns("printed_")
    registered = NameKeyColumns("registered_")
    positions = (
        load_table("paper_authors")
        .dropna(subset=["author_seq", "original_author"])
        .groupBy("paper_id", "author_seq")
    )
    positions = positions.agg(
        F.min(F.struct("author_id", "original_author")).alias("row")
    ).select("*", "row.*")
    next_authors = positions.selectExpr(
        "paper_id", "author_seq - 1L AS author_seq", "author_id AS next_id"
    )
    examples = (
        positions.join(next_authors, ["paper_id", "author_seq"], "left")
        .select(
            "original_author",
            F.posexplode(F.array("author_id", F.nullif("next_id", "author_id"))),
        )
        .selectExpr("original_author", "pos = 0 AS is_right", "col AS author_id")
        .distinct()
    )
    pairs = (
        with_name_keys(examples, "original_author", printed)
        .join(
            with_name_keys(load_table("authors"), "display_name", registered),
            "author_id",
        )
        .dropna(subset=[printed.full, registered.full])
    )
    rules = {
        "short_key": F.col(printed.short) == F.col(registered.short),
        "strict": STRICT.matches(printed, registered),
        "loose_outside": LOOSE_FOR_EXTERNAL_FILES.matches(printed, registered),
        "loose": LOOSE.matches(printed, registered),
    }
    is_positive = F.col("is_right")
    is_accepted = F.col("accepted")
    predictions = pairs.withColumns(rules).unpivot(
        "is_right", list(rules), "rule", "accepted"
    )
    return predictions.groupBy("rule").agg(
        F.count_if(is_positive).alias("n_right"),
        F.count_if(is_positive & is_accepted).alias("n_right_accepted"),
        F.count_if(~is_positive).alias("n_wrong"),
        F.count_if(~is_positive & is_accepted).alias("n_wrong_accepted"),
    )


def name_block_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block authorships by short key and compute a histogram of block sizes to estimate disambiguation cost.

    Both bin bounds are exclusive: a block whose size equals a bound is not counted.
    """
    load_table = Workspace(spark, data_dir).table
    authorships = build_catalog_authorships(
        load_table("papers"), load_table("authors"), load_table("paper_authors")
    )
    block_sizes = authorships.dropna(subset="short_key").groupBy("short_key").count()
    return (
        compute_histogram(
            block_sizes.filter(~F.col("count").isin(*BLOCK_SIZE_BOUNDS)),
            "count",
            BLOCK_SIZE_BOUNDS,
        )
        .dropna(subset="lower")
        .selectExpr(
            "lower AS size_above",
            "upper AS size_below",
            "n_values AS n_blocks",
            "total AS n_rows",
        )
    )


def approx_heavy_name_blocks(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find heavy hitters: short keys that account for roughly ``min_share`` or more of all authorships.

    Each task keeps one fixed-size frequent-items sketch, which avoids shuffling the names. The error of each count
    is less than a quarter of ``min_share`` times the total number of authorships.
    """
    authorships = with_name_keys(
        read_table(spark, data_dir, "paper_authors"), "original_author"
    )
    # A key outside a group's top k has under 1 / top_k of its rows; sketch error is at most 3.5 / max_items_tracked.
    top_k = math.ceil(6 / min_share)
    max_items_tracked = 10 * top_k
    top_keys_by_group, metrics = materialize_with_metrics(
        authorships.dropna(subset="short_key")
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("n_keys"),
            F.expr(f"approx_top_k(short_key, {top_k}, {max_items_tracked}) AS leading"),
        ),
        keys=or_zero(F.sum("n_keys")),
    )
    return (
        top_keys_by_group.select(F.inline("leading").alias("short_key", "n_rows"))
        .groupBy("short_key")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_rows") >= min_share * metrics["keys"])
    )
