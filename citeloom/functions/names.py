"""Match keys and similarity measures for personal names."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.decomposition import strip_accents
from citeloom.functions.values import (
    ColumnOrName,
    to_column,
    jaccard,
    let,
    text_or_null,
)

# Characters stripped from names in addition to accents: punctuation, backslashes and three hyphen variants.
IGNORED_CHARACTERS = r"""[<>:´,’./'";(){}!@#$%^&+*\\\-‐–]"""

# ASCII transliterations for letters that have no canonical decomposition.
TRANSLITERATIONS = {
    "ß": "ss",
    "ð": "d",
    "æ": "ae",
    "ø": "o",
    "þ": "th",
    "œ": "oe",
    "ƒ": "f",
    "ł": "l",
}

# Winkler prefix bonus: weight per common prefix character, maximum prefix length, and the Jaro score to exceed.
PREFIX_WEIGHT = 0.1
PREFIX_LENGTH = 4
PREFIX_THRESHOLD = 0.7

# Similarities are rounded to this precision so equal fractions compare equal despite floating-point error.
SIMILARITY_DECIMALS = 9

# Sentinel for an already matched character. It never occurs in name keys or any Unicode-normalised text.
_MATCHED_MARKER = "\N{COMBINING GRAVE TONE MARK}"


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase a name and strip accents and punctuation, preserving spaces and non-Latin letters."""
    name = to_column(name)
    lowered = F.lower(name)
    unaccented = strip_accents(lowered)
    for letter, replacement in TRANSLITERATIONS.items():
        unaccented = F.replace(unaccented, F.lit(letter), F.lit(replacement))
    has_non_ascii = F.octet_length(name) > F.length(name)
    return F.regexp_replace(
        F.when(has_non_ascii, unaccented).otherwise(lowered), IGNORED_CHARACTERS, ""
    )


def _full_key(folded: Column) -> Column:
    return text_or_null(F.replace(folded, F.lit(" ")))


def _short_key(folded: Column) -> Column:
    return F.regexp_replace(text_or_null(F.trim(folded)), "(?s)^(.).* ", "$1")


def full_key(name: ColumnOrName) -> Column:
    """Return the normalised name with spaces removed, or null if the result is empty."""
    return let(normalise_name(name), _full_key)


def short_key(name: ColumnOrName) -> Column:
    """Return the normalised name's first initial plus last word, or its only word; null if it is blank."""
    return let(normalise_name(name), _short_key)


def name_keys(name: ColumnOrName) -> Column:
    """Return the full and short keys as a struct, for use on names nested in arrays."""
    return let(
        normalise_name(name),
        lambda folded: F.struct(
            _full_key(folded).alias("full_key"), _short_key(folded).alias("short_key")
        ),
    )


@dataclass(frozen=True)
class NameKeyColumns:
    """Column names for a pair of name keys: ``<prefix>full_key`` and ``<prefix>short_key``."""

    prefix: str = ""

    @property
    def full(self) -> str:
        return f"{self.prefix}full_key"

    @property
    def short(self) -> str:
        return f"{self.prefix}short_key"


def with_name_keys(
    df: DataFrame, name: ColumnOrName, key_columns: NameKeyColumns = NameKeyColumns()
) -> DataFrame:
    """Add the full and short key columns, normalising the name only once."""
    folded = F.col("_folded")
    return (
        df.withColumn("_folded", normalise_name(name))
        .withColumns(
            {key_columns.full: _full_key(folded), key_columns.short: _short_key(folded)}
        )
        .drop("_folded")
    )


def same_sound(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Check whether two keys have the same Soundex code. Keys not starting with a Latin letter are compared as is."""
    return F.soundex(a) == F.soundex(b)


def character_jaccard(a: ColumnOrName, b: ColumnOrName) -> Column:
    return jaccard(F.split(a, ""), F.split(b, ""))


def _jaro(a: Column, b: Column) -> Column:
    one = F.lit(1)
    length_a = F.length(a)
    length_b = F.length(b)

    def match_next(state: Column, position: Column) -> Column:
        char = a.substr(position, one)
        match_position = F.position(
            char, state["free"], F.greatest(position - state["reach"], one)
        )
        next_state = F.struct(
            state["reach"].alias("reach"),
            F.overlay(state["free"], F.lit(_MATCHED_MARKER), match_position).alias(
                "free"
            ),
            F.concat(state["matched"], char).alias("matched"),
        )
        return F.when(
            match_position.between(1, position + state["reach"]), next_state
        ).otherwise(state)

    def compute_similarity(state: Column) -> Column:
        matches = F.length(state["matched"])
        matched_in_b = F.filter(
            F.split(b, ""),
            lambda _, i: state["free"].substr(i + 1, one) == _MATCHED_MARKER,
        )
        out_of_order = F.size(
            F.filter(
                matched_in_b, lambda c, i: state["matched"].substr(i + 1, one) != c
            )
        )
        in_order = matches - F.shiftright(out_of_order, 1)
        mean = (matches / length_a + matches / length_b + in_order / matches) / 3
        return F.when(matches == 0, 0.0).otherwise(mean)

    match_window = F.greatest(
        F.shiftright(F.greatest(length_a, length_b), 1) - 1, F.lit(0)
    )
    initial_state = F.struct(
        match_window.alias("reach"), b.alias("free"), F.lit("").alias("matched")
    )
    return F.aggregate(
        F.sequence(one, length_a), initial_state, match_next, compute_similarity
    )


def jaro_winkler(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute Jaro-Winkler similarity over code points; null if either input is null.

    This is a native expression rather than a UDF, so it can be used in a join condition, where it is evaluated
    only for pairs that cheaper predicates have not short-circuited.
    """
    a, b = to_column(a), to_column(b)
    common_prefix_length = sum(
        (a.substr(1, n) == b.substr(1, n)).cast("int")
        for n in range(1, PREFIX_LENGTH + 1)
    )

    def apply_prefix_bonus(jaro: Column) -> Column:
        above_threshold = F.round(jaro, SIMILARITY_DECIMALS) > PREFIX_THRESHOLD
        return F.when(
            above_threshold, jaro + common_prefix_length * PREFIX_WEIGHT * (1 - jaro)
        ).otherwise(jaro)

    length_product = F.length(a).cast("bigint") * F.length(b)
    return (
        F.when(a == b, 1.0)
        .when(length_product == 0, 0.0)
        .when(length_product > 0, let(_jaro(a, b), apply_prefix_bonus))
    )


def rounded_jaro_winkler(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return Jaro-Winkler similarity rounded for threshold comparisons and sorting."""
    return F.round(jaro_winkler(a, b), SIMILARITY_DECIMALS)
