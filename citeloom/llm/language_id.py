"""Language identification using prediction by partial matching (PPM): select the model that compresses a text best.

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest context in which it
was observed, with an escape cost for each longer context (Moffat's method C, with exclusion). The statistics are
frozen after training, so a text's code length is a sum over its n-grams and is computed exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import concat_utf8, run_starts, iter_text_slices
from citeloom.operators.joins import broadcast_if_small

UNDETERMINED = "und"
ORDER = 4
SAMPLE_BYTES = 16 << 20
MIN_SCORE = 0.5
MAX_BITS_PER_BYTE = 8.0

_LETTER_PATTERN = r"\p{L}"
_SLICE_BYTES = 2 << 20
# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_START_MARKER = b"\xff"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the preceding ``order`` bytes into an integer. Return these n-grams and per-text offsets."""
    data, offsets = concat_utf8(texts, _START_MARKER * order)
    windows = np.ndarray(len(data), dtype=">i8", buffer=bytes(7) + data, strides=1)
    ngrams = windows[np.frombuffer(data, dtype=np.uint8) != _START_MARKER[0]].astype(
        np.int64
    ) & _low_byte_mask(order + 1)
    return ngrams, offsets - order * np.arange(len(offsets))


def _low_byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys


@dataclass(frozen=True)
class _TreeLevel:
    """Context tree nodes at one depth and the bytes observed after them, stored as sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    # Total count of the node's symbols in its parent context, excluded after an escape from the node.
    excluded: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        ngrams, counts = ngrams[sort_indices], counts[sort_indices]
        self.levels: dict[int, _TreeLevel] = {}
        for depth in range(order, -1, -1):
            suffixes, parent = np.unique(
                ngrams & _low_byte_mask(depth), return_inverse=True
            )
            suffix_counts = np.bincount(parent, counts).astype(np.int64)
            node_starts = run_starts(ngrams >> 8)
            totals, excluded = (
                np.add.reduceat(values, node_starts)
                for values in (counts, suffix_counts[parent])
            )
            n_symbols = np.diff(node_starts, append=len(ngrams))
            self.levels[depth] = _TreeLevel(
                ngrams, counts, ngrams[node_starts] >> 8, totals, n_symbols, excluded
            )
            ngrams, counts = suffixes, suffix_counts

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probabilities = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams), dtype=np.int64)
        uncoded = np.ones(len(ngrams), dtype=bool)
        for depth, level in self.levels.items():
            rows = np.flatnonzero(uncoded)
            node, context_found = _search_sorted(
                level.contexts, (ngrams[rows] >> 8) & _low_byte_mask(depth)
            )
            rows = rows[context_found]
            node = node[context_found]
            ngram_indices, ngram_found = _search_sorted(
                level.grams, ngrams[rows] & _low_byte_mask(depth + 1)
            )
            escapes = level.n_symbols[node]
            mass = level.totals[node] - excluded[rows] + escapes
            probabilities[rows] *= (
                np.where(ngram_found, level.counts[ngram_indices], escapes) / mass
            )
            excluded[rows] = level.excluded[node]
            uncoded[rows[ngram_found]] = False
        probabilities[uncoded] /= 256 - len(self.levels[0].grams)
        return -np.log2(probabilities)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (row) under each language model (column)."""
        ngrams, offsets = _byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        # Tree lookups are several times faster with sorted keys.
        distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            lengths[non_empty, column] = np.add.reduceat(
                tree.bits(distinct)[rank][indices], offsets[non_empty]
            )
        return lengths

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text. See `predict_language` for the output fields."""
        languages = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if self.trees and len(rows):
            valid_texts = texts.take(rows)
            lengths = self.code_lengths(valid_texts)
            min_lengths = lengths.min(axis=1)
            languages[rows] = np.array(list(self.trees), dtype=object)[
                lengths.argmin(axis=1)
            ]
            scores[rows] = 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1)
            bits_per_byte[rows] = min_lengths / pc.binary_length(valid_texts).to_numpy()
        fields = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct whole texts by hash, with an equal share of ``sample_bytes`` and at least one text per language."""
    rows = labelled.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL AND text != ''"
    )
    rows = rows.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    )
    n_languages = labelled.select("lang").dropna().distinct().count()
    rate = F.greatest(
        sample_bytes / max(1, n_languages) / F.sum(F.octet_length("text")),
        F.min("draw"),
    )
    rates = broadcast_if_small(
        rows.groupBy("lang").agg(rate.alias("rate")), n_languages
    )
    return (
        rows.join(rates, "lang")
        .filter("draw <= rate")
        .select("lang", "text")
        .distinct()
    )


def train_language_models(
    labelled: DataFrame, order: int = ORDER, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModels:
    """Train one model per language on deduplicated ``(text, lang)`` rows, ignoring rows missing either value.

    Training samples about ``sample_bytes`` of text, which bounds the size of the models sent to every task.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be between 1 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            for lang in batch["lang"].unique():
                ngrams, _ = _byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                distinct, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(distinct)),
                        "gram": distinct,
                        "n": counts,
                    }
                )

    partial_counts = _sample_per_language(labelled, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram bigint, n bigint"
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def predict_language(text: Column, models: LanguageModels) -> Column:
    """Return a struct column of ``lang_pred``, its ``score`` and the text's ``bits_per_byte`` under that model.

    The score is the posterior probability under a uniform prior. Ties are broken by language name. The result is
    ``und`` with score 0 if the text is null or has no letters, or if no models were trained.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def guess_language(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})], _SLICE_BYTES)
        return pa.concat_arrays([models.guess(batch["text"]) for batch in slices])

    return guess_language(text.cast("string"))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id`` and the `predict_language` fields for every row, including null or duplicate IDs."""
    return docs.select(
        "doc_id", predict_language(F.col("text"), models).alias("guess")
    ).select("doc_id", "guess.*")


def filter_known_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep rows whose text contains a letter and whose prediction meets the score and bits-per-byte thresholds.

    If no models were trained, only the letter check applies. All columns are unchanged.
    """
    if not models.trees:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prediction = predict_language(F.col("text"), models)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )
