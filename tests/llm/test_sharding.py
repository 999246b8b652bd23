"""Test lookup table balance and stability, and shard assignment."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    physical_plan,
    with_edge_case_columns,
)
from tickloom.llm import queries
from tickloom.llm.sharding import (
    LookupTable,
    assign_shards,
    make_shard_names,
    write_shards,
)

TABLE = LookupTable.fill(make_shard_names(7), 701)


def expected_assignment(doc_id, table=TABLE):
    # Spark's hash function returns the seed for null input.
    digest = 42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
    slot = int(np.uint64(digest).view(np.int64)) % len(table.owners)
    return doc_id, slot, table.owners[slot]


def test_slots_are_assigned_round_robin_in_preference_order():
    names, size = ["a", "b", "c"], 13
    preferences = {}
    for name in names:
        offset, skip = (xxhash.xxh64_intdigest(name.encode(), seed) for seed in (1, 2))
        preferences[name] = [(offset + i * (skip % 12 + 1)) % size for i in range(size)]
    slot_owners = {}
    for i in range(size):
        name = names[i % 3]
        slot_owners[
            [slot for slot in preferences[name] if slot not in slot_owners][0]
        ] = name
    assert LookupTable.fill("cabba", size).owners == tuple(
        slot_owners[slot] for slot in range(size)
    )


def test_shards_are_balanced_and_adding_one_reassigns_few_slots():
    table, expanded_table = (
        LookupTable.fill(make_shard_names(n_shards)) for n_shards in (100, 101)
    )
    slot_counts = Counter(table.owners).values()
    assert len(slot_counts) == 100 and max(slot_counts) - min(slot_counts) == 1
    assert 1 / 102 < table.moved_share(expanded_table) < 2 / 101


@pytest.mark.parametrize(
    ("shards", "size"), [("ab", 9), ("", 7), ("abcd", 3), (["x" * 99], 7)]
)
def test_invalid_table_parameters_are_rejected(shards, size):
    with pytest.raises(ValueError):
        LookupTable.fill(shards, size)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_are_assigned_to_their_slot_owner(spark, rows):
    result = assign_shards(
        with_edge_case_columns(make_documents_df(spark, rows)), TABLE
    )
    assert {"meta.url", "Table_Shard", "tags"} <= set(result.columns)
    assert row_multiset(result, "doc_id", "slot", "shard") == row_multiset(
        expected_assignment(doc_id) for doc_id, _ in rows
    )
    assert row_multiset(result, "text", "table_slot") == row_multiset(
        (text, "extra") for _, text in rows
    )


def test_written_shards_contain_each_row_exactly_once(spark, tmp_path):
    write_shards(
        make_documents_df(spark, edge_case_rows()), TABLE, str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = (
        (*expected_assignment(doc_id), text) for doc_id, text in edge_case_rows()
    )
    assert row_multiset(written_df, "doc_id", "slot", "shard", "text") == row_multiset(
        expected
    )


def test_sample_corpus_is_assigned_to_shards_without_a_shuffle(spark, data_dir):
    result = queries.shard_placement(spark, data_dir)
    table = LookupTable.fill(make_shard_names(queries.NUM_SHARDS))
    ids = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id")
        .collect()
    )
    assert row_multiset(result, "doc_id", "slot", "shard") == row_multiset(
        expected_assignment(row.doc_id, table) for row in ids
    )
    assert "BroadcastHashJoin" in physical_plan(result)
    assert "hashpartitioning" not in physical_plan(result)
