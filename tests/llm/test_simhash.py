"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    random_text,
    small_batches,
    split_on_whitespace,
)
from tickloom.llm import components, queries
from tickloom.llm.components import EDGE_SCHEMA, find_component_roots
from tickloom.llm.simhash import (
    build_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickloom.sources.datasets import create_local_df
from tickloom.sources.scratch import workspace

ORIGINAL = random_text(1, 1500)
ROWS = [
    *((doc_id, ORIGINAL) for doc_id in range(50, 70)),
    *((doc_id, f"{ORIGINAL.upper()} w{doc_id}") for doc_id in range(40, 50)),
    *((doc_id, random_text(doc_id, 50)) for doc_id in range(2, 20)),
    (20, "two\twords"),
    (21, " TWO words\n"),
    *edge_case_rows(),
]


def reference_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def reference_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component in the Hamming-distance graph."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in groups:
        for right in groups:
            if (
                (left ^ right) % 2**64
            ).bit_count() <= max_distance and right not in groups[left]:
                groups[left] |= groups[right]
                groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def expected_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_components([fp for _, fp in doc_fingerprints], 3)
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def test_groups_match_brute_force(spark):
    result = find_near_duplicate_groups(make_documents_df(spark, ROWS)).collect()
    assert row_multiset(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in result
    ) == row_multiset(expected_duplicate_groups(ROWS))
    assert {row.component_id for row in result if row.doc_id in range(40, 70)} == {40}


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_duplicate_groups(rows)
    ]
    assert row_multiset(queries.near_duplicates(spark, data_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_hamming_components_match_brute_force_on_random_walks(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint BIGINT"
    )
    with small_batches(spark, 50), workspace(spark, "test") as store:
        roots = dict(
            find_component_roots(
                build_hamming_edges(fingerprints_df, distance), store
            ).collect()
        )
    groups = reference_components(fingerprints, distance).items()
    assert roots == {
        fingerprint: min(group)
        for fingerprint, group in groups
        if fingerprint != min(group)
    }


@pytest.mark.parametrize("broadcast_rows", [components.BROADCAST_ROWS, 0])
def test_long_chain_forms_one_component(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(components, "BROADCAST_ROWS", broadcast_rows)
    nodes = random.Random(0).sample(range(400), 400)
    edges = create_local_df(
        spark, [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])], EDGE_SCHEMA
    )
    with small_batches(spark, 50), workspace(spark, "test") as store:
        assert row_multiset(find_component_roots(edges, store)) == row_multiset(
            (node, 0) for node in range(1, 400)
        )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(ROWS, expected_duplicate_groups(ROWS))
        if doc_id == component_id
    }
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "text") == row_multiset(representatives)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
