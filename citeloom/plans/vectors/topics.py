"""Topic modelling of abstracts: latent Dirichlet allocation with batch variational Bayes (Blei, Ng and Jordan, 2003).

Each pass scans all abstracts. Feature hashing bounds the model size without truncating the vocabulary.
Expected counts are summed as fixed-point integers, so the result does not depend on the partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.values import is_present
from citeloom.operators.groups import first_row_per_group
from citeloom.operators.joins import broadcast_if_small
from citeloom.plans.catalog.abstracts import abstract_text_rebuild
from citeloom.sources.scratch import materialize_with_metrics, tidy
from citeloom.sources.workspace import Workspace

N_FEATURES = 1 << 18
N_PASSES = 10
N_TOP_WORDS = 15
WEIGHT_DECIMALS = 8
SEED = 1

# Words that appear in more than this fraction of abstracts are too common to distinguish topics.
MAX_DOCUMENT_FREQUENCY = 0.3

_PRIOR = 0.1
_INFERENCE_ITERATIONS = 8
_FIXED_POINT_SCALE = 1 << 16
_SLICE_ROWS = 200


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 2.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return unique_keys, np.add.reduceat(values[order], offsets)


@dataclass(frozen=True)
class Topics:
    """An LDA model: the active feature ids in ascending order, and a feature (row) by topic (column) weight matrix."""

    features: np.ndarray
    affinity: np.ndarray

    @classmethod
    def from_counts(cls, features: np.ndarray, counts: np.ndarray) -> "Topics":
        return cls(
            features,
            _exp_digamma(counts + _PRIOR)
            / _exp_digamma((counts + _PRIOR).sum(axis=0) + _PRIOR),
        )

    def explain(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the E-step, returning document topic weights and each token's feature row and topic responsibilities."""
        rows = (
            pc.index_in(pc.list_flatten(documents), value_set=pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        doc_indices = np.repeat(
            np.arange(len(documents)), pc.list_value_length(documents)
        )[rows >= 0]
        rows = rows[rows >= 0]
        non_empty_docs, offsets = np.unique(doc_indices, return_index=True)
        affinity = self.affinity[rows].T.copy()
        gamma = np.ones((len(affinity), len(documents)))
        for _ in range(_INFERENCE_ITERATIONS):
            responsibilities = affinity * _exp_digamma(gamma).take(doc_indices, axis=1)
            responsibilities /= responsibilities.sum(axis=0)
            gamma[:, non_empty_docs] = _PRIOR + np.add.reduceat(
                responsibilities, offsets, axis=1
            )
        return (gamma / gamma.sum(axis=0)).T, rows, responsibilities.T


def _feature_index(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(N_FEATURES))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _SLICE_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _SLICE_ROWS)
    )


def compute_expected_counts(documents: DataFrame, topics: Topics) -> np.ndarray:
    """Compute the expected feature-topic counts over the ``features`` of all documents."""
    topic_cols = [f"topic_{topic}" for topic in range(topics.affinity.shape[1])]

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(topics.affinity.shape, dtype=np.int64)
        for batch in _slice_batches(batches):
            _, rows, responsibilities = topics.explain(batch["features"])
            rows, sums = _sum_by(
                rows, np.rint(responsibilities * _FIXED_POINT_SCALE).astype(np.int64)
            )
            totals[rows] += sums
        rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch({"row": rows, **dict(zip(topic_cols, totals[rows].T))})

    partial = documents.select("features").mapInArrow(
        sum_counts, ", ".join(f"{c} bigint" for c in ["row", *topic_cols])
    )
    rows, *sums = partial.groupBy("row").sum(*topic_cols).toArrow().columns
    counts = np.zeros(topics.affinity.shape)
    counts[rows.to_numpy()] = np.column_stack(sums) / _FIXED_POINT_SCALE
    return counts


def _fit(documents: DataFrame, n_documents: int, n_topics: int, passes: int) -> Topics:
    doc_freqs = (
        documents.select(F.explode(F.array_distinct("features")).alias("feature"))
        .groupBy("feature")
        .count()
    )
    vocabulary = doc_freqs.filter(
        F.col("count") <= math.ceil(MAX_DOCUMENT_FREQUENCY * n_documents)
    )
    features = np.sort(vocabulary.toArrow()["feature"].to_numpy())
    topics = Topics.from_counts(
        features, np.random.default_rng(SEED).gamma(5, size=(len(features), n_topics))
    )
    for _ in range(passes):
        topics = Topics.from_counts(
            features, compute_expected_counts(documents, topics)
        )
    return topics


def _get_top_words(documents: DataFrame, topics: Topics) -> DataFrame:
    """Return each topic's highest-weighted features, each labelled with the most frequent word that hashes to it."""
    top_rows = [
        (topic, rank, int(topics.features[row]), float(affinity[row]))
        for topic, affinity in enumerate(topics.affinity.T)
        for rank, row in enumerate(
            np.argsort(-affinity, kind="stable")[:N_TOP_WORDS], start=1
        )
    ]
    top_df = documents.sparkSession.createDataFrame(
        top_rows, "topic int, position int, feature int, weight double"
    )
    words = documents.select(F.explode("words").alias("word")).withColumn(
        "feature", _feature_index(F.col("word"))
    )
    grouped = words.join(broadcast_if_small(top_df, len(top_rows)), "feature").groupBy(
        "topic", "position", "word", "weight"
    )
    return first_row_per_group(
        grouped.count(), ["topic", "position"], [F.desc("count"), "word"]
    ).drop("count")


@tidy
def abstract_topic_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_topics: int = 20,
    passes: int = N_PASSES,
) -> DataFrame:
    """Fit a topic model on the abstracts, and write each topic's top words and each paper's topic weights.

    An abstract whose words all exceed `MAX_DOCUMENT_FREQUENCY` gets uniform weights.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    words = F.regexp_extract_all(F.lower("abstract"), F.lit(r"[\p{L}\p{M}]+"), 0).alias(
        "words"
    )
    abstracts = (
        abstract_text_rebuild(spark, data_dir)
        .filter(is_present("abstract"))
        .select("paper_id", words)
    )
    hashed = abstracts.withColumn("features", F.transform("words", _feature_index))
    documents, metrics = materialize_with_metrics(hashed, documents=F.count("*"))
    topics = _fit(documents, metrics["documents"], n_topics, passes)

    def infer_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            weights = topics.explain(batch["features"])[0].round(WEIGHT_DECIMALS)
            top_topic = weights.argmax(axis=1).astype(np.int32)
            yield pa.record_batch(
                {
                    "paper_id": batch["paper_id"],
                    "top_topic": top_topic,
                    "weights": weights.tolist(),
                }
            )

    workspace.store("topic_words", _get_top_words(documents, topics))
    scored = documents.drop("words").mapInArrow(
        infer_topics, "paper_id bigint, top_topic int, weights array<double>"
    )
    return workspace.store("paper_topics", scored)
