"""Find pairs of similar documents and cluster them into connected components."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import mix64, lengths_to_offsets, iter_text_slices
from citeloom.llm.corpus import (
    in_small_batches,
    deduplicate_by_id,
    select_texts,
    exclude_documents,
)
from citeloom.llm.jaccard.probing import (
    STRIPE_SHINGLES,
    find_links_between_components,
    find_links_between_sets,
)
from citeloom.llm.jaccard.screening import count_shared_segments
from citeloom.llm.jaccard.segments import Segments, Similarity
from citeloom.operators.components import connected_components
from citeloom.operators.joins import skew_safe_join, broadcast_if_small
from citeloom.sources.scratch import (
    discard,
    materialize,
    materialize_with_metrics,
    tidy,
)

DEFAULT_SIMILARITY = Similarity()


class SimilarPairs(NamedTuple):
    """``links`` ``(a, b, n_shared, n_union)`` between sets, and their ``members`` ``(doc_id, n_shingles, set_id)``."""

    links: DataFrame
    members: DataFrame


def _materialise_sets(sets: DataFrame) -> tuple[DataFrame, int]:
    materialised, metrics = materialize_with_metrics(sets, shingles=F.sum("n_shingles"))
    return materialised, metrics["shingles"] or 0


def _assign_set_ids(texts: DataFrame, similarity: Similarity) -> tuple[DataFrame, int]:
    """Return ``(doc_id, n_shingles, slack, set_id)`` rows and the total shingle count.

    ``set_id`` is the smallest ``doc_id`` with an identical shingle set.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            segments = Segments(batch["text"], similarity)
            offsets = lengths_to_offsets(segments.sizes)
            halves = {"high": segments.hashes, "low": mix64(segments.hashes)}
            digest = {
                name: np.diff(lengths_to_offsets(half.view(np.int64))[offsets])
                for name, half in halves.items()
            }
            doc_stats = {
                "doc_id": batch["doc_id"],
                "n_shingles": segments.sizes,
                "slack": segments.slack(),
            }
            yield pa.record_batch(doc_stats | digest)

    schema = "doc_id bigint, n_shingles bigint, slack bigint, high bigint, low bigint"
    fingerprints = materialize(texts.mapInArrow(compute_fingerprints, schema))
    set_ids = fingerprints.groupBy("high", "low").agg(F.min("doc_id").alias("set_id"))
    members = _materialise_sets(
        skew_safe_join(fingerprints, set_ids, ["high", "low"]).drop("high", "low")
    )
    discard(fingerprints)
    return members


def _separate_empty_sets(members: DataFrame) -> DataFrame:
    return members.withColumn(
        "set_id",
        F.when(F.col("n_shingles") > 0, F.col("set_id")).otherwise(F.col("doc_id")),
    )


def _select_candidate_sets(
    sets: DataFrame, join_key: str, shared_counts: DataFrame
) -> DataFrame:
    """Keep the sets that share enough segments to have a match, each with a likely match in ``partner``."""
    joined = skew_safe_join(
        sets, shared_counts.withColumnRenamed("owner", join_key), [join_key], "left"
    )
    candidates = joined.filter(F.coalesce("n_shared", F.lit(0)) >= F.col("slack"))
    return candidates.withColumn("partner", F.coalesce("partner", join_key)).drop(
        "n_shared"
    )


def _run_initial_screening(
    texts: DataFrame, members: DataFrame, n_shingles: int, similarity: Similarity
) -> tuple[DataFrame, int]:
    """Return the distinct sets that may have a match, joined to their texts, and their total shingle count."""
    shared_counts = count_shared_segments(
        texts.withColumnRenamed("doc_id", "owner"), n_shingles, similarity
    )
    candidates = _select_candidate_sets(
        members.filter("doc_id = set_id").drop("doc_id"), "set_id", shared_counts
    )
    set_ids = members.select(
        F.col("doc_id").alias("partner"), F.col("set_id").alias("partner_set")
    )
    with_partner_set = skew_safe_join(candidates, set_ids, ["partner"]).drop("partner")
    materialised, metrics = materialize_with_metrics(
        with_partner_set, rows=F.count("*")
    )
    candidate_lookup = broadcast_if_small(materialised, metrics["rows"])
    return _materialise_sets(
        texts.withColumnRenamed("doc_id", "set_id").join(candidate_lookup, "set_id")
    )


def _verify_best_candidates(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify each set against its best candidate, which connects most near-duplicate clusters in linear time."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            left, right = (
                map(similarity.shingles, map(str, batch[name]))
                for name in ("text", "partner_text")
            )
            is_similar = [
                similarity.links(len(a & b), len(a), len(b))
                for a, b in zip(left, right)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar))

    pairs = sets.selectExpr("set_id AS a", "partner_set AS b", "text").filter("a != b")
    partners = sets.selectExpr("set_id AS b", "text AS partner_text")
    return skew_safe_join(pairs, partners, ["b"]).mapInArrow(
        verify_pairs, "a bigint, b bigint"
    )


def _with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    return skew_safe_join(df, labels, ["set_id"], "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )


@tidy
@in_small_batches
def similar_documents(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size, set_id)`` for every document.

    ``component_id`` is the smallest id in the document's connected component, and ``set_id`` is the smallest id with
    an identical shingle set. Components are exact, although already connected pairs are not compared. Texts that are
    null or contain no words have no shingles and never match. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the greatest text. Empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    members, n_shingles = _assign_set_ids(texts, similarity)
    candidates, n_shingles = _run_initial_screening(
        texts, members, n_shingles, similarity
    )
    links = materialize(_verify_best_candidates(candidates, similarity))

    # Screen again, this time only against other components.
    clustered_sets = materialize(_with_component(candidates.drop("partner_set"), links))
    discard(candidates)
    shared_counts = count_shared_segments(
        clustered_sets.selectExpr("component AS owner", "text"), n_shingles, similarity
    )
    remaining, n_shingles = _materialise_sets(
        _select_candidate_sets(clustered_sets, "component", shared_counts)
    )
    discard(clustered_sets)
    if n_shingles:
        links = links.union(
            find_links_between_components(
                remaining, n_shingles, similarity, stripe_shingles
            )
        )
    discard(remaining)

    clustered_docs = materialize(_with_component(_separate_empty_sets(members), links))
    discard(members)
    component_stats = clustered_docs.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    docs_with_stats = skew_safe_join(clustered_docs, component_stats, ["component"])
    return docs_with_stats.select(
        "doc_id", "n_shingles", "component_id", "component_size", "set_id"
    )


@in_small_batches
def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> SimilarPairs:
    """Return each similar pair of distinct shingle sets once, with ``a < b``, and each document's set membership.

    A set is identified by its smallest document id, so exact duplicates produce no pairs. A cluster of n distinct
    near-duplicates still produces up to n^2 / 2 pairs; use `similar_documents` if only the clusters are needed.
    Null or duplicate ids and null or empty texts are handled as in `similar_documents`.
    """
    texts = deduplicate_by_id(select_texts(docs))
    members, n_shingles = _assign_set_ids(texts, similarity)

    @tidy
    def find_verified_links() -> DataFrame:
        candidates, n_candidate_shingles = _run_initial_screening(
            texts, members, n_shingles, similarity
        )
        sets = candidates.withColumnRenamed("partner_set", "partner")
        return find_links_between_sets(
            sets, n_candidate_shingles, similarity, stripe_shingles
        )

    links = find_verified_links().withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    )
    return SimilarPairs(links, _separate_empty_sets(members).drop("slack"))


def count_links(pairs: SimilarPairs) -> DataFrame:
    """Return ``pairs.members`` with ``n_links``, the number of other similar documents, including exact duplicates."""
    member_counts = pairs.members.groupBy(F.col("set_id").alias("other")).agg(
        F.count("*").alias("n_links")
    )
    directed_edges = F.array(
        *(
            F.struct(F.col(x).alias("set_id"), F.col(y).alias("other"))
            for x, y in ("ab", "ba")
        )
    )
    cross_set = skew_safe_join(
        pairs.links.select(F.inline(directed_edges)), member_counts, ["other"]
    ).drop("other")
    within_set = member_counts.select("other", F.col("n_links") - 1)
    totals = (
        cross_set.union(within_set)
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    return skew_safe_join(pairs.members, totals, ["set_id"])


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each `similar_documents` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, similar_documents(docs, similarity).filter("doc_id != component_id")
    )
