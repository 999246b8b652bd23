"""Near-duplicate detection with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance only if their Hamming balls of half that radius
overlap. Each distinct fingerprint therefore emits all variants in its ball (2,081 for distance 3),
equal variants are grouped, and the resulting candidate pairs are verified and deduplicated.

Variants are partitioned by *route*, a key computed by XOR-folding the variant to a few bits.
Flipping a fingerprint bit flips one route bit, so a whole ball spans only a few dozen routes. The
part of a ball on one route is a *sector*. Only one row per fingerprint and route is shuffled, and
the receiving task expands it into variants. The number of routes scales with the corpus, and since
every bit contributes to the key, near duplicates are spread across routes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, groupby
from operator import itemgetter, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)

from tickloom.llm.arrays import (
    lengths_to_offsets,
    distinct,
    chunk_ranges,
    concat_ranges,
    run_start_mask,
    hash_spans,
    segment_sums,
)
from tickloom.llm.components import EDGE_SCHEMA, find_component_roots, contract_edges
from tickloom.llm.documents import (
    document_key,
    broadcast_if_small,
    join_on_document_key,
)
from tickloom.llm.texts import apply_text_udf, split_words, append_terminator
from tickloom.sources.scratch import materialize, workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_MAX_RADIUS = 6
_VARIANTS_PER_ROUTE = 4_000_000
_MIN_ROUTE_BITS = 8
_VARIANTS_PER_CHUNK = 1 << 17
_PREFILTER_BITS = 22


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its smallest id. A text shorter than a shingle forms a single
    shingle. Null and blank texts get fingerprint zero, which is matched like any other. Long texts
    are not truncated.

    Duplicate rows are preserved. A row with a null id can connect other rows, but ``component_id``
    is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by text hash, and then arbitrarily.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    leader_counts = members.filter("key = leader").groupBy("key").count()
    duplicate_keys = materialize(
        leader_counts.filter("count > 1").select("key"), "repeated-rows"
    )
    excluded_keys = (
        members.filter("key != leader").select("key").unionByName(duplicate_keys)
    )
    unique_docs = join_on_document_key(
        docs, broadcast_if_small(excluded_keys), "left_anti"
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = join_on_document_key(
        docs, broadcast_if_small(duplicate_keys), "left_semi"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its word shingle hashes."""
    words = split_words(texts)
    word_bytes, word_offsets = append_terminator(words.values, b" ")
    n_words = np.diff(words.bounds)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    stops = word_offsets[first_words + np.repeat(width, n_shingles)] - 1
    hashes = hash_spans(word_bytes, word_offsets[first_words], stops)
    majority = (
        2 * _count_set_bits(hashes.view(np.uint64), lengths_to_offsets(n_shingles))
        > n_shingles[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def build_hamming_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The edges give the same connected components as the set of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= _MAX_RADIUS:
        raise ValueError(f"the distance must be from 0 to {_MAX_RADIUS} bits")
    bit_flips = [
        bits
        for n_flipped in range(math.ceil(max_distance / 2) + 1)
        for bits in combinations(range(_BITS), n_flipped)
    ]
    routes_needed = (
        distinct_fingerprints.count() * len(bit_flips) // _VARIANTS_PER_ROUTE
    )
    route_bits = max(_MIN_ROUTE_BITS, routes_needed.bit_length())
    masks_by_route_delta = defaultdict(list)
    for bits in bit_flips:
        route_delta = reduce(xor, (1 << bit % route_bits for bit in bits), 0)
        masks_by_route_delta[route_delta].append(sum(1 << bit for bit in bits))

    shifted = (
        shiftrightunsigned("fingerprint", shift)
        for shift in range(0, _BITS, route_bits)
    )
    base_route = reduce(lambda a, b: a.bitwiseXOR(b), shifted).bitwiseAND(
        (1 << route_bits) - 1
    )
    route_deltas = posexplode(lit(list(masks_by_route_delta))).alias("sector", "detour")
    return (
        distinct_fingerprints.select(
            "fingerprint", base_route.alias("home"), route_deltas
        )
        .select(expr("home ^ detour AS route"), "sector", "fingerprint")
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(
                _link_fingerprints_by_route,
                list(masks_by_route_delta.values()),
                max_distance,
            ),
            EDGE_SCHEMA,
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its component's canonical key)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    fingerprint = apply_text_udf(docs, partial(fingerprints, shingle_words), "BIGINT")
    with workspace(docs.sparkSession, "simhash") as store:
        doc_fingerprints = store(
            docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
        )
        # Deduplicate fingerprints before doing any per-fingerprint work.
        min_key = F.min(struct(isnull("key.doc_id").alias("unnamed"), "key")).alias(
            "first"
        )
        distinct_fingerprints = store(
            doc_fingerprints.groupBy("fingerprint").agg(min_key)
        )
        roots = find_component_roots(
            build_hamming_edges(distinct_fingerprints, max_distance), store
        )
        with_roots = distinct_fingerprints.join(
            roots, col("fingerprint") == col("node"), "left"
        )
        root = coalesce("parent", "fingerprint").alias("root")
        # Both sides of the final joins are plain scans, so AQE can split their skewed keys.
        with_roots = store(with_roots.select("fingerprint", "first", root))
        leaders = store(
            with_roots.groupBy("root").agg(F.min("first")["key"].alias("leader"))
        )
        with_leaders = store(
            with_roots.join(leaders, "root").select("fingerprint", "leader")
        )
        return materialize(
            doc_fingerprints.join(with_leaders, "fingerprint"), "near-duplicates"
        )


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how many hashes in each segment have each bit set.

    Summing up to 255 hashes masked to one bit per byte counts eight bit positions at once.
    """
    block_offsets = distinct(np.concatenate([offsets, np.arange(0, len(hashes), 255)]))
    low_bit_mask = np.uint64(0x0101010101010101)
    lanes = [
        segment_sums((hashes >> bit) & low_bit_mask, block_offsets, np.uint64)
        for bit in range(8)
    ]
    counts = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(
        -1, _BITS
    )
    return segment_sums(counts, np.searchsorted(block_offsets, offsets))


def _link_fingerprints_by_route(
    sectors: list[list[int]], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the edges within each route. ``sectors`` holds the bit-flip masks of each sector."""
    hub_masks = [
        [mask for mask in masks if mask.bit_count() <= max_distance // 2]
        for masks in sectors
    ]

    def iter_verified_pairs() -> Iterator[np.ndarray]:
        for _, route_slices in groupby(_split_batches_by_route(batches), itemgetter(0)):
            route_batch = pa.concat_batches([batch for _, batch in route_slices])
            for pairs in _find_collision_pairs(route_batch, hub_masks, sectors):
                distance = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
                yield pairs[(distance > 0) & (distance <= max_distance)].view(np.int64)

    return contract_edges(iter_verified_pairs())


def _split_batches_by_route(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        route = batch["route"].to_numpy()
        starts = np.flatnonzero(run_start_mask(route))
        for start, stop in zip(starts, [*starts[1:], len(route)]):
            yield route[start], batch[start:stop]


def _find_collision_pairs(
    batch: pa.RecordBatch, hub_masks: list[list[int]], sectors: list[list[int]]
) -> Iterator[np.ndarray]:
    """Pair the fingerprints that share a variant with a single hub to avoid emitting all pairs.

    A hub is a fingerprint within half the maximum distance (rounded down) of the variant, so it is
    close to every fingerprint sharing that variant. Any two close fingerprints share a variant that
    has a hub.
    """
    hub_variants, hubs = map(np.concatenate, zip(*_generate_variants(batch, hub_masks)))
    if not len(hub_variants):
        return
    order = np.argsort(hub_variants)
    hub_variants = hub_variants[order]
    hubs = hubs[order]
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_hash_to_filter_slots(hub_variants)] = True
    for variants, sources in _generate_variants(batch, sectors):
        candidates = np.flatnonzero(prefilter[_hash_to_filter_slots(variants)])
        hub_indices = np.minimum(
            np.searchsorted(hub_variants, variants[candidates]), len(hub_variants) - 1
        )
        is_match = hub_variants[hub_indices] == variants[candidates]
        yield np.column_stack(
            [sources[candidates[is_match]], hubs[hub_indices[is_match]]]
        )


def _generate_variants(
    batch: pa.RecordBatch, sectors: list[list[int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand rows into variants, yielding chunks of (variants, source fingerprints)."""
    masks = np.array([mask for sector in sectors for mask in sector], np.uint64)
    mask_offsets = lengths_to_offsets(np.array([len(sector) for sector in sectors]))
    sector = batch["sector"].to_numpy()
    fingerprint = batch["fingerprint"].to_numpy().view(np.uint64)
    counts = np.diff(mask_offsets)[sector]
    for start, stop in chunk_ranges(lengths_to_offsets(counts), _VARIANTS_PER_CHUNK):
        sources = np.repeat(fingerprint[start:stop], counts[start:stop])
        yield sources ^ masks[
            concat_ranges(mask_offsets[sector[start:stop]], counts[start:stop])
        ], sources


def _hash_to_filter_slots(variants: np.ndarray) -> np.ndarray:
    return (variants * np.uint64(0x9E3779B97F4A7C15) >> _BITS - _PREFILTER_BITS).view(
        np.int64
    )
