"""Fuzzy joins on personal names that share a blocking key, such as a paper id or a DOI.

Most blocks contain only a few names, so they use an equi-join on the blocking key with the match rule as a
residual condition. In large blocks, each way two names can match is expressed as a *probe key*, a value that both
names share. Joining on the blocking key and probe key distributes the block across the cluster and finds the
same pairs without an all-pairs comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.names import NameKeyColumns, rounded_jaro_winkler, same_sound
from citeloom.operators.groups import SortOrder, first_row_per_group, find_hot_keys
from citeloom.operators.joins import skew_safe_join, union_all

# Up to this block size, comparing all pairs of names is cheaper than shuffling their probe keys.
LARGE_BLOCK_THRESHOLD = 1_000


@dataclass(frozen=True)
class NameMatchRule:
    """Criteria for matching two names: equal short keys, or similar spelling and phonetics of the full keys.

    Spellings are close if their edit distance is at most ``max_edits`` and their Jaro-Winkler similarity exceeds
    ``min_similarity``. ``needs_both`` requires both a spelling and a phonetic match; otherwise either is enough.
    """

    min_similarity: float
    max_edits: int
    needs_both: bool

    def close_spelling(self, a: NameKeyColumns, b: NameKeyColumns) -> Column:
        within_max_edits = F.levenshtein(a.full, b.full, self.max_edits) >= 0
        return within_max_edits & (
            rounded_jaro_winkler(a.full, b.full) > self.min_similarity
        )

    def matches(self, a: NameKeyColumns, b: NameKeyColumns) -> Column:
        phonetic = same_sound(a.full, b.full)
        spelling = self.close_spelling(a, b)
        return (F.col(a.short) == F.col(b.short)) | (
            phonetic & spelling if self.needs_both else phonetic | spelling
        )


STRICT = NameMatchRule(min_similarity=0.82, max_edits=2, needs_both=True)
LOOSE = NameMatchRule(min_similarity=0.70, max_edits=3, needs_both=False)
LOOSE_FOR_EXTERNAL_FILES = NameMatchRule(
    min_similarity=0.75, max_edits=3, needs_both=False
)


def with_similarity_metrics(
    pairs: DataFrame, a: NameKeyColumns, b: NameKeyColumns
) -> DataFrame:
    """Add the similarity metrics that `best_match_order` sorts by."""
    return pairs.withColumns(
        {
            "distance": F.levenshtein(a.full, b.full),
            "same_sound": same_sound(a.full, b.full),
            "similarity": rounded_jaro_winkler(a.full, b.full),
        }
    )


def best_match_order() -> list[Column]:
    return [F.asc_nulls_last("distance"), F.desc("same_sound"), F.desc("similarity")]


@dataclass(frozen=True)
class NameJoin:
    """A fuzzy join of rows with the same ``block`` value and matching names.

    The block column must be the only column common to both sides. ``or_equal`` lists additional (left, right)
    string columns whose equality is sufficient for a match.

    Callers that keep only the best match can pass their tie-break order as ``tie_breakers``. In large blocks,
    right rows with identical names are then deduplicated before the join, keeping the first in that order.
    """

    block: str
    rule: NameMatchRule
    left: NameKeyColumns
    right: NameKeyColumns
    or_equal: Sequence[tuple[str, str]] = ()
    crowded_block: int = LARGE_BLOCK_THRESHOLD

    def pairs(
        self, left: DataFrame, right: DataFrame, tie_breakers: SortOrder = ()
    ) -> DataFrame:
        """Inner join each left row once to each matching right row. The right rows must be distinct."""
        large_blocks = find_hot_keys(right, [self.block], self.crowded_block)
        return union_all(self._parts(left, right, "inner", large_blocks, tie_breakers))

    def attach(
        self,
        left: DataFrame,
        right: DataFrame,
        tie_breakers: SortOrder = (),
        only: Sequence[str] = (),
    ) -> DataFrame:
        """Left outer join on matching names. The left rows must be distinct.

        If ``only`` is given, add just those right columns and deduplicate the matches on them.
        """
        # Counting both sides keeps hot keys out of the small blocks, so they can be deduplicated in place.
        blocks = left.select(self.block).union(right.select(self.block))
        large_blocks = find_hot_keys(blocks, [self.block], self.crowded_block)
        has_block_key = F.col(self.block).isNotNull()
        parts = self._parts(
            left.filter(has_block_key), right, "left", large_blocks, tie_breakers
        )
        if only:
            parts = [part.select(*left.columns, *only).distinct() for part in parts]
        return union_all([*parts, left.filter(~has_block_key)])

    def probed_pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner join distinct rows using probe keys for every block, which avoids computing block sizes."""
        return (
            self._by_keys(left, right)
            if self.rule.needs_both
            else self._by_segments(left, right)
        )

    def _parts(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str,
        large_blocks: DataFrame | None,
        tie_breakers: SortOrder,
    ) -> list[DataFrame]:
        if large_blocks is None:
            return [self._directly(left, right, how)]
        small_block_dfs = (
            df.join(large_blocks, self.block, "left_anti") for df in (left, right)
        )
        large_block_dfs = (
            df.join(large_blocks, self.block, "left_semi") for df in (left, right)
        )
        return [
            self._directly(*small_block_dfs, how),
            self._name_by_name(*large_block_dfs, how, tie_breakers),
        ]

    def _name_by_name(
        self, left: DataFrame, right: DataFrame, how: str, tie_breakers: SortOrder
    ) -> DataFrame:
        """Match each distinct left name once per block, then join the matches back to the left rows."""
        left_keys, right_keys = (
            [self.block, name_cols.full, *dict.fromkeys(equality_cols)]
            for name_cols, equality_cols in zip(
                (self.left, self.right), zip(*self._equalities())
            )
        )
        if tie_breakers:
            right = first_row_per_group(right, right_keys, tie_breakers)
        matches = self.probed_pairs(left.select(*left_keys).distinct(), right)
        return skew_safe_join(left, matches, left_keys, how, nulls_match=True)

    def _equalities(self) -> list[tuple[str, str]]:
        return [(self.left.short, self.right.short), *self.or_equal]

    def _matches(self) -> Column:
        condition = self.rule.matches(self.left, self.right)
        for left_col, right_col in self.or_equal:
            condition = (F.col(left_col) == F.col(right_col)) | condition
        return condition

    def _keys(self, side: int, name_cols: NameKeyColumns) -> Column:
        """Return an array of the exact-match keys followed by the Soundex code."""
        return F.array(
            *(pair[side] for pair in self._equalities()), F.soundex(name_cols.full)
        )

    def _directly(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        condition = (F.col(self.block) == F.col("_block")) & self._matches()
        return left.join(
            right.withColumnRenamed(self.block, "_block"), condition, how
        ).drop("_block")

    def _by_keys(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join on exact-match and Soundex keys. To avoid duplicates, keep each pair only for its first shared key."""
        key_index = F.col("_leg")
        condition = self.rule.close_spelling(self.left, self.right)
        for index, (left_col, right_col) in reversed(
            list(enumerate(self._equalities()))
        ):
            condition = F.when(
                F.col(left_col) == F.col(right_col), key_index == index
            ).otherwise(condition)
        left = left.select(
            "*", F.posexplode(self._keys(0, self.left)).alias("_leg", "_probe")
        )
        right = right.select(
            "*", F.posexplode(self._keys(1, self.right)).alias("_leg", "_probe")
        )
        return (
            left.join(right, [self.block, "_leg", "_probe"])
            .filter(condition)
            .drop("_leg", "_probe")
        )

    def _by_segments(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join on keys and Pass-Join segments. Every match shares a key or, if within ``max_edits``, a segment."""
        max_edits = self.rule.max_edits
        probe_keys = F.array_union(
            self._keys(0, self.left), _probe_segments(F.col(self.left.full), max_edits)
        )
        index_keys = F.array_union(
            self._keys(1, self.right),
            _index_segments(F.col(self.right.full), max_edits),
        )
        return (
            left.withColumn("_probe", F.explode(probe_keys))
            .join(
                right.withColumn("_probe", F.explode(index_keys)),
                [self.block, "_probe"],
            )
            .filter(self._matches())
            .drop("_probe")
            .distinct()
        )


# If a key is split into k + 1 segments, at least one is unchanged after k edits and stays near its original
# position (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 2011). Keys too short to split are indexed by character
# instead, since the similarity is 0 without a common character.


def _segment(
    key: Column, length: Column, segment_index: Column, shift: Column, max_edits: int
) -> Column:
    """Build a probe key from the substring of ``key`` offset by ``shift`` from a segment of a key of ``length``."""
    start = F.floor(length * segment_index / (max_edits + 1))
    end = F.floor(length * (segment_index + 1) / (max_edits + 1))
    substring = key.substr((start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.concat_ws(" ", length, segment_index, substring)


def _index_segments(key: Column, max_edits: int) -> Column:
    length = F.length(key)
    segments = F.transform(
        F.lit(list(range(max_edits + 1))),
        lambda i: _segment(key, length, i, F.lit(0), max_edits),
    )
    return (
        F.when(length > max_edits, segments)
        .when(length > 0, F.split(key, ""))
        .otherwise(F.array())
    )


def _probe_segments(key: Column, max_edits: int) -> Column:
    # At least one unchanged segment has no more edits than segments on each side, which bounds the shifts to try.
    probe_specs = ", ".join(
        f"named_struct('longer', {length_diff}, 'number', {segment_index}, 'shift', {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    )
    length = F.length(key)
    segments = F.transform(
        F.filter(
            F.expr(f"array({probe_specs})"),
            lambda spec: length - spec["longer"] > max_edits,
        ),
        lambda spec: _segment(
            key, length - spec["longer"], spec["number"], spec["shift"], max_edits
        ),
    )
    return F.concat(
        segments, F.when(length <= 2 * max_edits, F.split(key, "")).otherwise(F.array())
    )
