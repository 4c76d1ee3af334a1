"""Cost-based allocation, probing and verification for the sets that screening could not prune.

Sets are partitioned into *stripes* of bounded size, with similar sets co-located, and each stripe has its own
inverted index. A key directory records which stripes index each key and the length of each posting list. Each set
selects its probe keys by these lengths and is routed to the stripes that index them. Candidate pairs therefore exist
only inside tasks, which emit only verified links: either all of them, or just those that merge two components.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from citeloom.llm.jaccard.blocks import (
    group_into_blocks,
    assign_buckets,
    choose_bucket_count,
    flatten_list_column,
    lookup_totals,
)
from citeloom.llm.jaccard.segments import Segments, Similarity
from citeloom.operators.groups import with_group_total
from citeloom.operators.joins import skew_safe_join, broadcast_if_small
from citeloom.sources.scratch import discard, materialize, materialize_with_metrics

STRIPE_SHINGLES = 100_000

_KEYS_PER_SHINGLE = 5
_BATCH_LINKS = 50_000


def _assign_stripes(
    sets: DataFrame, n_shingles: int, stripe_shingles: int
) -> DataFrame:
    """Add ``stripe`` and ``party`` columns. Stripes of a large component share a party and never probe each other."""
    weighted = with_group_total(sets, ["component"], "n_shingles", "component_weight")
    is_large = F.col("component_weight") >= stripe_shingles
    grouped = weighted.withColumn(
        "group", F.when(is_large, F.xxhash64("component")).otherwise(F.col("partner"))
    )
    n_parts = F.ceil(F.col("group_weight") / stripe_shingles)
    salted_key = F.xxhash64("group", F.pmod(F.xxhash64("set_id"), n_parts))
    stripe = F.when(is_large, salted_key).otherwise(
        F.pmod(salted_key, F.lit(1 + n_shingles // stripe_shingles))
    )
    party = F.when(is_large, F.col("group")).otherwise(stripe)
    return with_group_total(grouped, ["group"], "n_shingles", "group_weight").select(
        stripe.alias("stripe"), party.alias("party"), "set_id", "component", "text"
    )


def _with_stripe_columns(columns: dict[str, pa.Array], stripe: pa.Table) -> pa.Table:
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {name: pa.repeat(stripe[name][0], n_rows) for name in ("stripe", "party")}
        | columns
    )


def _build_key_directory(
    striped: DataFrame, n_shingles: int, similarity: Similarity
) -> DataFrame:
    """Return each stripe's distinct ``keys`` and their posting list lengths (0 for probe-only keys)."""
    n_buckets = choose_bucket_count(_KEYS_PER_SHINGLE * n_shingles)

    def list_keys(stripe: pa.Table) -> pa.Table:
        segments = Segments(stripe["text"].combine_chunks(), similarity)
        index_keys = segments.index()[0]
        keys = pc.unique(np.concatenate([index_keys, segments.lookups()[0]])).to_numpy()
        lengths = lookup_totals(keys, index_keys).astype(np.int32)
        return _with_stripe_columns(
            group_into_blocks(
                "bucket",
                assign_buckets(mix64(keys), n_buckets),
                keys=keys,
                lengths=lengths,
            ),
            stripe,
        )

    schema = "stripe bigint, party bigint, bucket bigint, keys array<bigint>, lengths array<int>"
    return striped.groupBy("stripe").applyInArrow(list_keys, schema)


def _count_external_postings(bucket: pa.Table) -> pa.Table:
    """Return each stripe's keys that are indexed in other parties, with their posting counts there."""
    keys = flatten_list_column(bucket, "keys")
    lengths = flatten_list_column(bucket, "lengths")
    n_keys = pc.list_value_length(bucket["keys"]).to_numpy()
    stripes, parties = (
        np.repeat(bucket[name].to_numpy(), n_keys) for name in ("stripe", "party")
    )
    party_keys = keys ^ mix64(parties).view(np.int64)
    external_counts = lookup_totals(keys, keys, lengths) - lookup_totals(
        party_keys, party_keys, lengths
    )
    found = external_counts > 0
    return pa.table(
        group_into_blocks(
            "stripe", stripes[found], keys=keys[found], lengths=external_counts[found]
        )
    )


def _build_probes(
    striped: DataFrame, directory: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the sets whose lowest-cost allocation still matches other components, with the matching ``keys``."""

    def allocate_probes(stripe: pa.Table, external_counts: pa.Table) -> pa.Table:
        segments = Segments(stripe["text"].combine_chunks(), similarity)
        index_keys, index_sets = segments.index()
        keys, slots, is_second_unit = segments.lookups()
        sets = segments.sets_of(slots)
        component_hashes = mix64(stripe["component"].to_numpy()).view(np.int64)
        costs = (
            lookup_totals(
                keys,
                flatten_list_column(external_counts, "keys"),
                flatten_list_column(external_counts, "lengths"),
            )
            + lookup_totals(keys, index_keys)
            - lookup_totals(
                keys ^ component_hashes[sets], index_keys ^ component_hashes[index_sets]
            )
        )
        should_probe = segments.allocate(slots, is_second_unit, costs) & (costs > 0)
        probes = group_into_blocks("row", sets[should_probe], keys=keys[should_probe])
        rows = stripe.take(probes["row"])
        return rows.append_column("keys", probes["keys"])

    external_postings = directory.groupBy("bucket").applyInArrow(
        _count_external_postings,
        "stripe bigint, keys array<bigint>, lengths array<bigint>",
    )
    schema = "stripe bigint, party bigint, set_id bigint, component bigint, text string, keys array<bigint>"
    return (
        striped.groupBy("stripe")
        .cogroup(external_postings.groupBy("stripe"))
        .applyInArrow(allocate_probes, schema)
    )


def _route_probes(probes: DataFrame, n_keys: int, directory: DataFrame) -> DataFrame:
    """Replicate each probe once per stripe that indexes any of its keys. Routing is computed per stripe, not per set."""
    probe_keys = probes.select(
        "stripe", "party", F.explode("keys").alias("key")
    ).distinct()
    index_keys = (
        directory.select("stripe", "party", F.inline(F.arrays_zip("keys", "lengths")))
        .toDF("target", "target_party", "key", "length")
        .filter("length > 0")
    )
    routes = (
        index_keys.join(broadcast_if_small(probe_keys, n_keys), "key")
        .filter("party != target_party OR stripe = target")
        .groupBy("stripe", "target")
        .agg(F.collect_list("key").alias("listed"))
    )
    routed = skew_safe_join(probes, routes, ["stripe"]).filter(
        F.arrays_overlap("keys", "listed")
    )
    return routed.select(
        F.col("target").alias("stripe"), "set_id", "component", "text", "keys"
    )


class _StripeIndex:
    """Inverted index over one stripe's sets, with their shingles and connected component labels."""

    def __init__(self, rows: list[dict], similarity: Similarity):
        self._similarity = similarity
        self._ids = np.array([row["set_id"] for row in rows])
        self._components = np.array([row["component"] for row in rows])
        self._labels = self._components.copy()
        keys, sets = Segments(
            pa.array([row["text"] for row in rows]), similarity
        ).index()
        order = np.argsort(keys)
        self._keys, self._lists = keys[order], sets[order]
        self._codes: dict[bytes, int] = {}
        encoded_sets = [
            np.array(
                [
                    self._codes.setdefault(shingle, len(self._codes))
                    for shingle in similarity.shingles(text)
                ]
            )
            for text in map(itemgetter("text"), rows)
        ]
        self._sizes = np.array([len(codes) for codes in encoded_sets])
        self._shingles, self._starts = np.concatenate(encoded_sets), lengths_to_offsets(
            self._sizes
        )

    def _candidates(self, probe: dict, size: int) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._keys, probe["keys"], side)
            for side in ("left", "right")
        )
        matched = np.zeros(len(self._ids), dtype=bool)
        matched[self._lists[concat_ranges(starts, ends - starts)]] = True
        smaller = (self._sizes < size) | (self._sizes == size) & (
            self._ids < probe["set_id"]
        )
        large_enough = self._similarity.links(self._sizes, self._sizes, size)
        connected = np.isin(
            self._labels, self._labels[self._components == probe["component"]][:1]
        )
        return np.flatnonzero(matched & smaller & large_enough & ~connected)

    def _held_by(self, probe: dict) -> tuple[np.ndarray, int]:
        """Return a mask of the stripe's shingles that occur in the probe, and the probe's total shingle count."""
        shingles = self._similarity.shingles(probe["text"])
        shingle_mask = np.zeros(len(self._codes), dtype=bool)
        shingle_mask[
            [self._codes[shingle] for shingle in shingles if shingle in self._codes]
        ] = True
        return shingle_mask, len(shingles)

    def _n_shared(self, shingle_mask: np.ndarray, sets: np.ndarray) -> np.ndarray:
        sizes = self._sizes[sets]
        hits = shingle_mask[self._shingles[concat_ranges(self._starts[sets], sizes)]]
        return np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)

    def all_links(self, probe: dict) -> list[dict]:
        """Return the probe's links to smaller sets in the stripe, with intersection and union sizes."""
        shingle_mask, size = self._held_by(probe)
        candidates = self._candidates(probe, size)
        overlaps = self._n_shared(shingle_mask, candidates)
        sizes = self._sizes[candidates]
        pair_stats = np.column_stack(
            [self._ids[candidates], overlaps, sizes + size - overlaps]
        )
        matches = pair_stats[self._similarity.links(overlaps, sizes, size)].tolist()
        return [
            {"a": probe["set_id"], "b": b, "n_shared": n_shared, "n_union": n_union}
            for b, n_shared, n_union in matches
        ]

    def connecting_links(self, probe: dict) -> list[dict]:
        """Return one link to each other component in the stripe that the probe matches, and merge their labels."""
        shingle_mask, size = self._held_by(probe)

        def verify_candidates(sets: np.ndarray) -> np.ndarray:
            return sets[
                self._similarity.links(
                    self._n_shared(shingle_mask, sets), self._sizes[sets], size
                )
            ]

        def deduplicate_by_label(sets: np.ndarray) -> np.ndarray:
            return sets[np.unique(self._labels[sets], return_index=True)[1]]

        candidates = self._candidates(probe, size)
        initial_matches = verify_candidates(deduplicate_by_label(candidates))
        remaining_matches = verify_candidates(
            candidates[
                ~np.isin(self._labels[candidates], self._labels[initial_matches])
            ]
        )
        matches = np.concatenate(
            [initial_matches, deduplicate_by_label(remaining_matches)]
        )
        if len(matches):
            labels_to_merge = self._labels[
                np.append(
                    matches, np.flatnonzero(self._components == probe["component"])[:1]
                )
            ]
            self._labels[np.isin(self._labels, labels_to_merge)] = labels_to_merge[0]
        return [
            {"a": probe["set_id"], "b": match_id}
            for match_id in self._ids[matches].tolist()
        ]


_LinkReporter = Callable[[_StripeIndex, dict], list[dict]]


def _verify(
    striped: DataFrame,
    probes: DataFrame,
    similarity: Similarity,
    report_links: _LinkReporter,
    schema: str,
) -> DataFrame:
    """Verify candidate pairs. Each task indexes one stripe at a time and streams its probes against the index."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        build_rows, index, current_stripe = [], None, None
        for batch in iter_text_slices(batches):
            links = []
            for stripe, rows in groupby(batch.to_pylist(), itemgetter("stripe")):
                if stripe != current_stripe:
                    build_rows = []
                    index = None
                    current_stripe = stripe
                for row in rows:
                    if row["keys"] is None:
                        build_rows.append(row)
                    else:
                        index = index or _StripeIndex(build_rows, similarity)
                        links += report_links(index, row)
                    if len(links) >= _BATCH_LINKS:
                        yield pa.RecordBatch.from_pylist(links)
                        links = []
            if links:
                yield pa.RecordBatch.from_pylist(links)

    combined = (
        striped.drop("party")
        .unionByName(probes, allowMissingColumns=True)
        .repartition("stripe")
    )
    build_rows_first = combined.sortWithinPartitions(
        "stripe", F.col("keys").isNotNull(), "set_id"
    )
    return build_rows_first.mapInArrow(verify_partition, schema)


def _search(
    sets: DataFrame,
    n_shingles: int,
    similarity: Similarity,
    stripe_shingles: int,
    report_links: _LinkReporter,
    schema: str,
) -> DataFrame:
    striped = materialize(_assign_stripes(sets, n_shingles, stripe_shingles))
    directory = materialize(_build_key_directory(striped, n_shingles, similarity))
    probes, metrics = materialize_with_metrics(
        _build_probes(striped, directory, similarity), keys=F.sum(F.size("keys"))
    )
    links = materialize(
        _verify(
            striped,
            _route_probes(probes, metrics["keys"] or 0, directory),
            similarity,
            report_links,
            schema,
        )
    )
    for table in striped, directory, probes:
        discard(table)
    return links


def find_links_between_components(
    sets: DataFrame,
    n_shingles: int,
    similarity: Similarity,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> DataFrame:
    """Return materialized links ``(a, b)`` that yield the same connected components as all links among the sets.

    ``sets`` is a materialized table of ``(set_id, text, n_shingles, component, partner)`` with ``n_shingles``
    shingles in total. Sets with the same ``component`` are known to be connected, and sets with the same
    ``partner`` are likely to be similar.
    """
    return _search(
        sets,
        n_shingles,
        similarity,
        stripe_shingles,
        _StripeIndex.connecting_links,
        "a bigint, b bigint",
    )


def find_links_between_sets(
    sets: DataFrame,
    n_shingles: int,
    similarity: Similarity,
    stripe_shingles: int = STRIPE_SHINGLES,
) -> DataFrame:
    """Return every link ``(a, b, n_shared, n_union)`` exactly once.

    Takes the same input as `find_links_between_components`, without the ``component`` column.
    """
    singletons = sets.withColumn("component", F.col("set_id"))
    schema = "a bigint, b bigint, n_shared bigint, n_union bigint"
    return _search(
        singletons,
        n_shingles,
        similarity,
        stripe_shingles,
        _StripeIndex.all_links,
        schema,
    )
