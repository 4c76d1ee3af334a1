"""Detect verbatim or paraphrased benchmark items in a corpus.

Corpus passages are compared with benchmark passages by cosine similarity in a latent semantic space. Each candidate
item is then aligned with the words around the matching passage. A document is contaminated if the weighted longest
common subsequence (LCS) covers most of the item, if it meets a lower threshold and the item's answer is nearby, or if
the two share a long word n-gram. Common words contribute little to cosine similarity, so n-grams are also looked up
by hash. Items too short to align are matched exactly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeloom.llm.arrays import run_starts
from citeloom.llm.corpus import (
    in_small_batches,
    deduplicate_by_id,
    select_texts,
    exclude_documents,
)
from citeloom.llm.latent_space import (
    PASSAGE_WORDS,
    RANK,
    LatentSpace,
    Passages,
    fit_spaces,
    compute_idf,
    normalised_byte_lengths,
    iter_passage_batches,
    tokens_of,
    hash_words,
)
from citeloom.llm.word_runs import NgramIndex
from citeloom.operators.joins import union_all
from citeloom.sources.scratch import discard, materialize, materialize_with_metrics

BLOCK_BYTES = 256 << 10
# Each block's latent space uses about 20 MB of memory per task.
BLOCKS_PER_PASS = 6

_COSINE_ROWS = 1024
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a leaked item. Shares are IDF-weighted fractions of the item's words."""

    min_cosine: float = 0.3
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    run_words: int = 13
    # Shorter items must match exactly, because partial matches occur by chance.
    min_item_words: int = 8
    # Number of trailing words used as the answer when an item has none.
    closing_words: int = 3
    # Minimum UTF-8 size of an item's words plus answer. Shorter exact matches, such as "of the", count as coincidence.
    min_copy_bytes: int = 12


DEFAULT_RULE = LeakRule()


def weighted_lcs(matches: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted LCS score, given a boolean word match matrix and one weight per row."""
    scores = np.zeros(matches.shape[1] + 1)
    for row in np.flatnonzero(matches.any(axis=1)):
        scores[1:] = np.maximum.accumulate(
            np.where(matches[row], scores[:-1] + weights[row], scores[1:])
        )
    return float(scores[-1])


def _has_common_ngram(matches: np.ndarray, length: int) -> bool:
    for _ in range(length - 1):
        matches = matches[:-1, :-1] & matches[1:, 1:]
        if not matches.any():
            break
    return bool(matches.any())


class _ExactMatchSearch:
    """Exact-match search for the items flagged by ``is_short``, requiring the answer to appear nearby.

    Items that are short only because they lack spaces, as in Chinese, match without their answer, like long items.
    """

    def __init__(self, items: pa.RecordBatch, is_short: np.ndarray, rule: LeakRule):
        self._rule = rule
        self._tokens, self._answers = (
            np.split(tokens, offsets[1:-1])
            for tokens, offsets in map(tokens_of, (items["text"], items["answer"]))
        )
        answer_sizes = normalised_byte_lengths(items["answer"])
        sizes = (
            normalised_byte_lengths(items["text"]) + (answer_sizes > 0) + answer_sizes
        )
        self._wanted = np.flatnonzero(
            is_short & (sizes >= rule.min_copy_bytes)
        ).tolist()
        self._openings = NgramIndex(
            {item: self._tokens[item][: rule.run_words] for item in self._wanted},
            rule.run_words,
        )

    def copies(self, passages: Passages) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(text index, item index, answer_found)`` for each exact match."""
        if not self._wanted:
            return
        tokens, offsets = passages.tokens
        starts, items = self._openings.find(tokens, offsets)
        for text_idx, start, item in zip(
            np.searchsorted(offsets, starts, "right") - 1, starts, items
        ):
            item_tokens, answer = self._tokens[item], self._answers[item]
            end = start + len(item_tokens)
            margin = PASSAGE_WORDS + len(answer)
            if end > offsets[text_idx + 1] or not np.array_equal(
                tokens[start:end], item_tokens
            ):
                continue
            contexts = (
                tokens[offsets[text_idx] : start][-margin:],
                tokens[end : offsets[text_idx + 1]][:margin],
            )
            answer_found = not len(answer) or any(
                _has_common_ngram(answer[:, None] == ctx, len(answer))
                for ctx in contexts
            )
            if answer_found or len(item_tokens) >= self._rule.min_item_words:
                yield text_idx, item, answer_found


class _ItemSearch:
    """Search index for matching one block of benchmark items against corpus passages."""

    def __init__(
        self,
        items: pa.RecordBatch,
        passages: Passages,
        space: LatentSpace,
        rule: LeakRule,
    ):
        self._space, self._rule = space, rule
        self._ids = items["item_id"].to_pylist()
        self._words = np.split(passages.words, passages.offsets[1:-1])
        answers, offsets = hash_words(items["answer"])
        self._answers = [
            answer if len(answer) else words[-rule.closing_words :]
            for answer, words in zip(np.split(answers, offsets[1:-1]), self._words)
        ]
        embeddings = space.project(passages)
        sq_norms = np.einsum("ij,ij->i", embeddings, embeddings)
        eligible = (np.diff(passages.offsets)[passages.text] >= rule.min_item_words) & (
            sq_norms > 0
        )
        # Scale so that an exact match scores about 1, regardless of projection loss or passage length.
        scale = (sq_norms * np.sqrt(passages.lengths / PASSAGE_WORDS))[eligible]
        self._targets = np.ascontiguousarray(
            (embeddings[eligible] / scale[:, None]).T, dtype=np.float32
        )
        self._target_item = passages.text[eligible]
        long_items = {
            item: words
            for item, words in enumerate(self._words)
            if len(words) >= rule.min_item_words
        }
        self._runs = NgramIndex(long_items, rule.run_words)
        self._short = _ExactMatchSearch(
            items, np.diff(passages.offsets) < rule.min_item_words, rule
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, item, cosine)`` for pairs that meet the cosine threshold or share an n-gram."""
        embeddings = self._space.project(passages)
        starts, items = self._runs.find(passages.words, passages.offsets)
        ngram_pairs = set(
            zip(
                (np.searchsorted(passages.starts, starts, "right") - 1).tolist(),
                items.tolist(),
            )
        )
        for passage, item, cosine in self._close_pairs(embeddings):
            ngram_pairs.discard((passage, item))
            yield passage, item, cosine
        for passage, item in ngram_pairs:
            start, end = np.searchsorted(self._target_item, [item, item + 1])
            yield passage, item, float(
                (embeddings[passage] @ self._targets[:, start:end]).max(initial=0)
            )

    def _close_pairs(self, embeddings: np.ndarray) -> Iterator[tuple[int, int, float]]:
        for start in range(0, len(embeddings), _COSINE_ROWS):
            cosines = embeddings[start : start + _COSINE_ROWS] @ self._targets
            candidate_rows = np.flatnonzero(
                cosines.max(axis=1, initial=0) >= self._rule.min_cosine
            )
            row, target = np.nonzero(cosines[candidate_rows] >= self._rule.min_cosine)
            row = candidate_rows[row]
            item = self._target_item[target]
            pair_starts = run_starts(row, item)
            max_cosines = np.maximum.reduceat(cosines[row, target], pair_starts)
            yield from zip(
                (start + row[pair_starts]).tolist(),
                item[pair_starts].tolist(),
                max_cosines.tolist(),
            )

    def _check(self, item: int, context: np.ndarray) -> tuple[float, bool] | None:
        words = self._words[item]
        answer = self._answers[item]
        rule = self._rule
        weights = self._space.weights_of(words)
        weights = weights / weights.sum(dtype=np.float64)
        matches = words[:, None] == context
        ngram_found = _has_common_ngram(matches, rule.run_words)
        if not ngram_found and weights[matches.any(axis=1)].sum() < min(
            rule.min_share, rule.min_share_with_answer
        ):
            return None
        lcs_share = round(weighted_lcs(matches, weights), 6)
        answer_found = _has_common_ngram(answer[:, None] == context, len(answer))
        threshold = rule.min_share_with_answer if answer_found else rule.min_share
        return (
            (lcs_share, answer_found) if ngram_found or lcs_share >= threshold else None
        )

    def leaks(self, doc_ids: list[int], passages: Passages) -> list[dict]:
        """Return the best match for each pair of document and leaked item."""
        best_matches: dict[tuple, tuple] = {}
        for passage, item, cosine in self._candidates(passages):
            text_idx = passages.text[passage]
            start = passages.starts[passage]
            margin = len(self._words[item]) + len(self._answers[item])
            context_start = max(start - margin, passages.offsets[text_idx])
            context_end = min(
                start + PASSAGE_WORDS + margin, passages.offsets[text_idx + 1]
            )
            if evidence := self._check(item, passages.words[context_start:context_end]):
                pair = doc_ids[text_idx], self._ids[item]
                best_matches[pair] = max(
                    best_matches.get(pair, ()), (*evidence, round(min(cosine, 1.0), 3))
                )
        for text_idx, item, answer_found in self._short.copies(passages):
            pair = doc_ids[text_idx], self._ids[item]
            if best_matches.get(pair, ()) < (1.0, answer_found):
                best_matches[pair] = 1.0, answer_found, None
        columns = "doc_id", "item_id", "lcs_share", "answer_found", "cosine"
        return [
            dict(zip(columns, pair + evidence))
            for pair, evidence in best_matches.items()
        ]


def _search_blocks(
    texts: DataFrame,
    blocks: Sequence[DataFrame],
    idf: np.ndarray,
    rule: LeakRule,
    rank: int,
) -> DataFrame:
    """Search for leaks with one latent space per block, sharing the corpus scan and passage splitting across blocks."""
    items = [pa.concat_batches(block.toArrow().to_batches()) for block in blocks]
    passages = [Passages(item_batch["text"]) for item_batch in items]
    spaces = fit_spaces(
        [(block, np.unique(p.terms)) for block, p in zip(blocks, passages)],
        texts,
        idf,
        rank,
    )
    searches = [
        _ItemSearch(*block_args, rule) for block_args in zip(items, passages, spaces)
    ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, doc_passages in iter_passage_batches(batches):
            doc_ids = batch["doc_id"].to_pylist()
            for search in searches:
                if leaks := search.leaks(doc_ids, doc_passages):
                    yield pa.RecordBatch.from_pylist(leaks, _LEAKS_SCHEMA)

    return materialize(
        texts.mapInArrow(scan_partition, from_arrow_schema(_LEAKS_SCHEMA))
    )


@in_small_batches
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    rule: LeakRule = DEFAULT_RULE,
    rank: int = RANK,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> DataFrame:
    """Return ``(doc_id, item_id, cosine, lcs_share, answer_found)`` for each benchmark item found in a document.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer_column``. It is processed in blocks of about
    ``block_bytes``, ``blocks_per_pass`` at a time, to limit the data sent to each task. Items with fewer than
    ``rule.min_item_words`` words must match exactly and have a null ``cosine``.

    Matching ignores case and punctuation, and null or empty texts never match. Items are deduplicated and may have
    a null id. Documents with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text.
    Empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    answer = (
        (F.col(answer_column) if answer_column else F.lit(None))
        .cast("string")
        .alias("answer")
    )
    valid_items = benchmark.filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    items, metrics = materialize_with_metrics(
        valid_items.select(F.col("item_id").cast("long"), "text", answer).distinct(),
        size=F.sum(F.octet_length("text")),
    )
    if not metrics["size"]:
        return docs.sparkSession.createDataFrame(_LEAKS_SCHEMA.empty_table())
    idf = compute_idf(texts.select("text").union(items.select("text")))
    block_expr = F.pmod(
        F.xxhash64("text"), F.lit(math.ceil(metrics["size"] / block_bytes))
    )
    block_ids = sorted(
        block_id for (block_id,) in items.select(block_expr).distinct().collect()
    )
    blocks = [items.filter(block_expr == block_id) for block_id in block_ids]
    block_groups = [
        blocks[start : start + blocks_per_pass]
        for start in range(0, len(blocks), blocks_per_pass)
    ]
    leaks = union_all(
        [_search_blocks(texts, group, idf, rule, rank) for group in block_groups]
    )
    discard(items)
    return leaks


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per document id with a ``contaminated`` flag, the leaked item count and the top leak.

    The top leak has the highest ``lcs_share``, with ties broken by the smallest ``item_id``.
    """
    evidence = F.struct("item_id", "cosine", "lcs_share", "answer_found")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.min_by(evidence, F.struct(-F.col("lcs_share"), "item_id")).alias("clearest"),
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    n_items = F.coalesce("n_items", F.lit(0))
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "clearest.*",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))
