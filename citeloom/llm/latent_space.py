"""TF-IDF passage vectors and latent semantic analysis using randomised singular value decomposition (SVD).

The passage-term matrix is never materialized. Each task multiplies its passages by a thin matrix, Spark sums the
products, and only the sums are factorised (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    hash_spans,
    concat_utf8,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    word_spans,
)

PASSAGE_WORDS = 32
STRIDE = 16
N_TERMS = 1 << 20
RANK = 192

_OVERSAMPLING = 16
_NO_TERM = N_TERMS
# Passages per multiplication, sized so that their rows of the thin matrix fit in the CPU cache.
_PRODUCT_ROWS = 64
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_UNSPACED_LETTER = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lower-cased alphanumeric run. Return the hashes and per-text offsets into them."""
    data, offsets = concat_utf8(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")
    )
    starts, ends = word_spans(data, _ASCII_SEPARATORS)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash tokens like `hash_words`, treating each character as a token in scripts written without spaces."""
    return hash_words(pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \1 "))


def normalised_byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text's words joined by single spaces."""
    normalised = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    return pc.binary_length(pc.utf8_trim(normalised, " ")).to_numpy()


def _to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(N_TERMS - 1)).astype(np.int32)


class Passages:
    """Sliding windows covering every word in a batch of texts. Terms are deduplicated within each passage."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self.words, self.offsets = hash_words(texts)
        n_words = np.diff(self.offsets)
        last_start = np.maximum(n_words - PASSAGE_WORDS, 0)
        counts = -(-last_start // STRIDE) + (n_words > 0)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.starts = self.offsets[self.text] + np.minimum(
            STRIDE * concat_ranges(0, counts), last_start[self.text]
        )
        self.lengths = np.minimum(n_words[self.text], PASSAGE_WORDS)
        terms = np.pad(_to_term_ids(self.words), (0, PASSAGE_WORDS))
        self.terms = np.lib.stride_tricks.sliding_window_view(terms, PASSAGE_WORDS)[
            self.starts
        ]
        self.terms[np.arange(PASSAGE_WORDS) >= self.lengths[:, None]] = _NO_TERM
        self.terms.sort(axis=1)
        self.terms[:, 1:][self.terms[:, 1:] == self.terms[:, :-1]] = _NO_TERM

    @cached_property
    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Token hashes and per-text offsets, as returned by `tokens_of`."""
        return tokens_of(self._texts)


def iter_passage_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Passages]]:
    """Yield each batch slice with its passages."""
    for batch in iter_text_slices(batches):
        yield batch, Passages(batch["text"])


def _aggregate_passages(
    texts: DataFrame,
    shape: tuple[int, ...],
    update: Callable[[np.ndarray, Passages], None],
) -> np.ndarray:
    """Sum over all passages into an array of ``shape``. ``update`` adds to each partition's accumulator in place."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, passages in iter_passage_batches(batches):
            update(total, passages)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_sums = texts.select("text").mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every hashed term, treating each passage as a document."""

    def count_terms(total: np.ndarray, passages: Passages) -> None:
        np.add.at(total, passages.terms.ravel(), 1.0)

    frequencies = _aggregate_passages(texts, (N_TERMS + 1,), count_terms)
    weights = 1 + np.log((1 + frequencies.sum() / PASSAGE_WORDS) / (1 + frequencies))
    weights[_NO_TERM] = 0
    return weights.astype(np.float32)


@dataclass(frozen=True)
class LatentSpace:
    """Term weights and a projection matrix. ``rows`` maps terms to ``directions`` rows, or -1 if out of vocabulary."""

    weights: np.ndarray
    rows: np.ndarray
    directions: np.ndarray

    def weights_of(self, word_hashes: np.ndarray) -> np.ndarray:
        return self.weights[_to_term_ids(word_hashes)]

    def entries(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the in-vocabulary entries of the L2-normalised TF-IDF vectors: counts per passage, rows and values."""
        terms = passages.terms.astype(np.intp)
        weights = self.weights.take(terms)
        rows = self.rows.take(terms)
        weights /= np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]
        in_vocab = np.flatnonzero(rows >= 0)
        return (
            np.bincount(in_vocab // PASSAGE_WORDS, minlength=len(terms)),
            rows.take(in_vocab),
            weights.take(in_vocab),
        )

    def project(self, passages: Passages) -> np.ndarray:
        """Project passages into the latent space, batching those with the same number of in-vocabulary terms."""
        counts, rows, values = self.entries(passages)
        starts = lengths_to_offsets(counts)
        latent = np.zeros((len(counts), self.directions.shape[1]), dtype=np.float32)
        for count in np.unique(counts[counts > 0]):
            group = np.flatnonzero(counts == count)
            entries = starts[group, None] + np.arange(count)
            group_values = values.take(entries)[:, None, :]
            group_rows = rows.take(entries)
            for chunk in (
                slice(start, start + _PRODUCT_ROWS)
                for start in range(0, len(group), _PRODUCT_ROWS)
            ):
                latent[group[chunk]] = (
                    group_values[chunk]
                    @ self.directions.take(group_rows[chunk], axis=0)
                )[:, 0]
        return latent


def _randomised_range_finder(
    targets: DataFrame, terms: np.ndarray, weights: np.ndarray, rank: int
) -> LatentSpace:
    """Find an orthonormal basis over ``terms`` that approximately spans the leading singular vectors of ``targets``."""
    rows = np.full(N_TERMS + 1, -1, dtype=np.int32)
    rows[terms] = np.arange(len(terms))
    rows[_NO_TERM] = -1
    shape = len(terms), min(rank + _OVERSAMPLING, len(terms))
    random_space = LatentSpace(
        weights, rows, np.random.default_rng(0).standard_normal(shape, dtype=np.float32)
    )

    def add_sketch(total: np.ndarray, passages: Passages) -> None:
        counts, entry_rows, values = random_space.entries(passages)
        for column, projected in enumerate(random_space.project(passages).T):
            total[:, column] += np.bincount(
                entry_rows, values * np.repeat(projected, counts), len(total)
            )

    return LatentSpace(
        weights,
        rows,
        np.linalg.qr(_aggregate_passages(targets, shape, add_sketch)).Q.astype(
            np.float32
        ),
    )


def _gram_matrices(texts: DataFrame, spaces: Sequence[LatentSpace]) -> list[np.ndarray]:
    """Compute each space's Gram matrix (summed outer products of latent vectors) in one pass over the texts."""
    dims = [space.directions.shape[1] for space in spaces]

    def add_outer_products(totals: np.ndarray, passages: Passages) -> None:
        for total, space, dim in zip(totals, spaces, dims):
            latent = space.project(passages)
            total[:dim, :dim] += latent.T @ latent

    totals = _aggregate_passages(
        texts, (len(spaces), max(dims), max(dims)), add_outer_products
    )
    return [total[:dim, :dim] for total, dim in zip(totals, dims)]


def fit_spaces(
    targets: Sequence[tuple[DataFrame, np.ndarray]],
    corpus: DataFrame,
    weights: np.ndarray,
    rank: int = RANK,
) -> list[LatentSpace]:
    """Fit one space per target from the leading right singular vectors of target and corpus passages, weighted equally.

    Each target is a pair of texts and their distinct terms. Only directions spanned by its passages contribute to
    cosine similarity with them, so the randomised basis is computed from the target, whose vocabulary bounds its
    size. Both target and corpus passages are then decomposed in that basis. The corpus is read once for all targets.
    """
    bases = [
        _randomised_range_finder(texts, terms, weights, rank)
        for texts, terms in targets
    ]
    spaces = []
    for (texts, _), basis, corpus_gram in zip(
        targets, bases, _gram_matrices(corpus, bases)
    ):
        gram_matrices = [*_gram_matrices(texts, [basis]), corpus_gram]
        _, eigenvectors = np.linalg.eigh(
            sum(gram / np.trace(gram) for gram in gram_matrices if gram.any())
        )
        directions = np.ascontiguousarray(
            basis.directions @ eigenvectors[:, ::-1][:, :rank], dtype=np.float32
        )
        spaces.append(LatentSpace(weights, basis.rows, directions))
    return spaces
