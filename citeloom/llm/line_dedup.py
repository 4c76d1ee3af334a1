"""Cross-document line deduplication using only DataFrame operations.

Texts are split on line feeds; a null or empty text counts as one empty line. A line's deduplication key is the line
with ASCII whitespace trimmed and A-Z lowercased. Only the keys' 128-bit hashes are sorted, never the lines.
"""

import string
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.corpus import deduplicate_by_id
from citeloom.operators.joins import broadcast_if_small
from citeloom.sources.scratch import discard, materialize_with_metrics

MIN_KEY_LENGTH = 10

_WORD_BITS = 64
_HASH_COLUMNS = ("high", "low")
# A hot key, one that fills about a tenth of a range partition, is spread across several partitions.
_SAMPLES_PER_PARTITION = 100
_HOT_KEY_SAMPLE_THRESHOLD = 10


def split_lines(text: Column) -> Column:
    """Split a text into an array of at least one line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(
        "doc_id", F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    )
    line = F.col("line")
    long_lines = lines.withColumn(
        "line", F.btrim(line, F.lit(string.whitespace))
    ).filter(F.length(line) >= min_length)
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return long_lines.withColumn("key", key).select(
        F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
        "doc_id",
        "position",
    )


def _find_hot_keys(occurrences: DataFrame, n_occurrences: int) -> DataFrame:
    """Return the keys that would skew a partition (at most about ten per partition) with their exact minimum ``doc_id``.

    Hot keys are detected from a sample, which affects only the partitioning and not the result.
    """
    sample_size = _SAMPLES_PER_PARTITION * int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = occurrences.filter(
        F.pmod(F.xxhash64("doc_id", "position"), F.lit(max(n_occurrences, 1)))
        < sample_size
    )
    hot_keys = (
        sample.groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    max_hot_keys = sample_size // _HOT_KEY_SAMPLE_THRESHOLD
    hot_rows = occurrences.join(
        broadcast_if_small(hot_keys, max_hot_keys), list(_HASH_COLUMNS), "left_semi"
    )
    return broadcast_if_small(
        hot_rows.groupBy(*_HASH_COLUMNS).agg(F.min("doc_id").alias("known_first")),
        max_hot_keys,
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, n_occurrences: int
) -> DataFrame:
    """Find duplicates in one range shuffle and sorted pass. Hot keys are also partitioned by document to avoid skew."""
    annotated = occurrences.join(
        _find_hot_keys(occurrences, n_occurrences), list(_HASH_COLUMNS), "left"
    )
    partition_cols = [*_HASH_COLUMNS, "stretch"]
    ordered = (
        annotated.withColumn(
            "stretch", F.when(F.col("known_first").isNotNull(), F.col("doc_id"))
        )
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, "doc_id", "position")
    )
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_doc_id = F.coalesce("known_first", F.first("doc_id").over(window))
    return (
        ordered.withColumn("first_doc", first_doc_id)
        .filter("doc_id != first_doc")
        .select("doc_id", "position")
    )


def build_keep_bitmaps(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return ``(doc_id, keep)`` for each document with lines to drop. ``docs`` must have one row per id.

    Lines whose key has at least ``min_length`` code points are kept only in the smallest ``doc_id`` with that key,
    including repeats within that document. ``keep`` is a sparse bitmap mapping word index w to 64 bits, where bit i
    is set if line ``64 * w + i`` is kept. Words with no dropped lines are omitted. Empty input returns no rows.
    """
    occurrences, occurrence_metrics = materialize_with_metrics(
        _line_occurrences(docs, min_length), rows=F.count("*")
    )
    words = (
        _find_duplicate_occurrences(occurrences, occurrence_metrics["rows"])
        .groupBy("doc_id", F.expr(f"int(position div {_WORD_BITS})").alias("word"))
        .agg(F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("bits"))
    )
    keep = F.map_from_entries(F.array_sort(F.collect_list(F.struct("word", "bits"))))
    bitmaps, metrics = materialize_with_metrics(
        words.groupBy("doc_id").agg(keep.alias("keep")), words=F.sum(F.size("keep"))
    )
    discard(occurrences)
    return broadcast_if_small(bitmaps, metrics["words"] or 0)


def count_dropped_lines(bitmap: Column) -> Column:
    """Count the lines that a keep bitmap drops, returning 0 for a null bitmap."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(
            F.map_values(bitmap),
            zero,
            lambda acc, bits: acc + F.bit_count(F.bitwise_not(bits)),
        ),
        zero,
    )


def apply_keep_bitmap(text: Column, bitmap: Column) -> Column:
    """Filter the lines of ``text`` by a keep bitmap and rejoin them. A null bitmap leaves the text unchanged."""

    def filter_lines(lines: Column) -> Column:
        def apply_word_mask(bits: Column, word: Column) -> Column:
            return F.filter(
                F.slice(lines, word * _WORD_BITS + 1, _WORD_BITS),
                lambda _, i: F.getbit(bits, i) == 1,
            )

        word_indices = F.sequence(
            F.lit(0), ((F.size(lines) - 1) / _WORD_BITS).cast("int")
        )
        dense_bitmap = F.transform(
            word_indices,
            lambda word: F.coalesce(F.try_element_at(bitmap, word), F.lit(-1)),
        )
        return F.flatten(F.transform(dense_bitmap, apply_word_mask))

    # The single-element array makes Spark split the text once instead of once per bitmap word.
    kept_lines = F.transform(F.array(split_lines(text)), filter_lines)[0]
    return F.when(bitmap.isNull(), text).otherwise(F.concat_ws("\n", kept_lines))


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Remove lines from ``text`` that appear in an earlier document, leaving all other columns unchanged.

    A null text stays null, and a text with every line removed becomes empty. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the row with the greatest text.
    """
    docs = deduplicate_by_id(docs)
    id_col, keep_col = (f"{name}_{uuid.uuid4().hex}" for name in ("owner", "keep"))
    joined = docs.join(
        build_keep_bitmaps(docs, min_length).toDF(id_col, keep_col),
        F.col("doc_id") == F.col(id_col),
        "left",
    )
    return joined.withColumn(
        "text", apply_keep_bitmap(F.col("text"), F.col(keep_col))
    ).drop(id_col, keep_col)
