"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

The lookup table has a prime number of slots. Each shard has its own permutation of the slots,
derived only from its name, and the shards claim their next free slot in round-robin order. Slot
counts therefore differ by at most one, and adding or removing a shard reassigns few other slots.
Assigning a row takes one hash and one lookup in the broadcast table.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tickloom.llm.documents import unique_column_name
from tickloom.sources.datasets import create_local_df

DEFAULT_TABLE_SIZE = 65_537
# Together these limits bound the size of the broadcast table.
MAX_TABLE_SIZE = 1 << 20
MAX_NAME_BYTES = 64


@dataclass(frozen=True)
class LookupTable:
    """Maglev lookup table that maps each slot to a shard name."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shards: Iterable[str], size: int = DEFAULT_TABLE_SIZE
    ) -> "LookupTable":
        """Build the table for ``shards``. Keep ``size`` fixed, at about 100x the shard count."""
        names = sorted(set(shards))
        if size < 2 or any(
            size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
        ):
            raise ValueError(
                "the table size must be prime, or preferences would skip slots"
            )
        if not 1 <= len(names) <= size <= MAX_TABLE_SIZE:
            raise ValueError(f"there must be 1 <= shards <= slots <= {MAX_TABLE_SIZE}")
        if any(len(name.encode()) > MAX_NAME_BYTES for name in names):
            raise ValueError(f"a shard's name may have {MAX_NAME_BYTES} bytes")
        preferences = {name: _slot_permutation(name, size) for name in names}
        owners: list[str | None] = [None] * size
        for name in islice(cycle(names), size):
            owners[next(slot for slot in preferences[name] if owners[slot] is None)] = (
                name
            )
        return cls(tuple(owners))

    def moved_share(self, other: "LookupTable") -> float:
        """Return the fraction of slots (and thus keys) reassigned in another table of this size."""
        pairs = zip(self.owners, other.owners, strict=True)
        return sum(shard != other_shard for shard, other_shard in pairs) / len(
            self.owners
        )


def make_shard_names(n_shards: int) -> list[str]:
    """Generate shard names that remain stable when more shards are added."""
    return [f"shard-{index:05}" for index in range(n_shards)]


def assign_shards(
    df: DataFrame, table: LookupTable, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key cast to a string, so its type and null, empty or long values
    in other columns do not matter. Rows with equal keys share a shard, as do all rows with a null
    key. Empty input returns no rows. No shuffle is required.
    """
    slot_col = unique_column_name(df, "table_slot")
    shard_col = unique_column_name(df, "table_shard")
    lookup_df = create_local_df(
        df.sparkSession,
        list(enumerate(table.owners)),
        f"{slot_col} BIGINT, {shard_col} STRING",
    )
    key_slot = pmod(xxhash64(col(key_col).cast("string")), lit(len(table.owners)))
    assigned = df.join(broadcast(lookup_df), key_slot == col(slot_col)).drop(
        "slot", "shard"
    )
    return assigned.withColumnsRenamed({slot_col: "slot", shard_col: "shard"})


def write_shards(
    df: DataFrame, table: LookupTable, path: str, key_col: str = "doc_id"
) -> None:
    """Write Parquet to a new directory, partitioned by shard. Large shards span multiple tasks."""
    assigned = assign_shards(df, table, key_col)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    offset = xxhash.xxh64_intdigest(name.encode(), 1) % size
    skip = xxhash.xxh64_intdigest(name.encode(), 2) % (size - 1) + 1
    return (slot % size for slot in count(offset, skip))
