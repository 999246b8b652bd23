"""Streaming writes to stored tables, and shared micro-batch helpers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import cached
from tickloom.sources.tables import KeyedTable

DownstreamUpdater = Callable[[DataFrame], None]

# Bound for open-ended range reads: exceeds the absolute epoch day of any date.
ANY_DAY = 2**31


@dataclass(frozen=True)
class StreamingTable:
    """A target table, its source stream and the function that processes each micro-batch.

    The checkpoint is stored in the table's directory, so a restart resumes from the previous run.
    """

    table: KeyedTable
    stream: DataFrame
    apply_batch: Callable[[DataFrame], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _batch_id: self.apply_batch(batch_df))
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table's contents."""
        self.start().awaitTermination()
        return self.table.read()


def upsert_if_preferred(
    ledger: KeyedTable,
    incoming_df: DataFrame,
    update_condition: str = "false",
    derive: DownstreamUpdater | None = None,
) -> None:
    """Upsert rows that have a new key or satisfy ``update_condition``, via ``commit_changes``.

    ``incoming_df`` must have one row per key. ``update_condition`` is a SQL predicate over the
    aliases ``new`` (the incoming row) and ``old`` (the existing row).
    """
    if not ledger.version():
        commit_changes(ledger, incoming_df, derive)
        return
    key_condition = " AND ".join(f"new.{name} = old.{name}" for name in ledger.key)
    skip_condition = f"{key_condition} AND NOT ({update_condition})"
    with cached(incoming_df):
        existing_df = ledger.read_around(incoming_df).alias("old")
        commit_changes(
            ledger,
            incoming_df.alias("new").join(existing_df, expr(skip_condition), "anti"),
            derive,
        )


def commit_changes(
    ledger: KeyedTable, changes: DataFrame, derive: DownstreamUpdater | None = None
) -> None:
    """Upsert changes into a ledger after ``derive``, if given, applies them to a downstream table.

    This write order makes replays safe: a batch interrupted between the two writes detects the
    same changes again, and a batch replayed after both writes detects none.
    """
    if derive is None:
        ledger.upsert(changes)
        return
    with cached(changes.selectExpr(*ledger.columns)) as changes:
        if not changes.isEmpty():
            derive(changes)
            ledger.upsert(changes)


def merge_with_stored(ledger: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return the affected ledger partitions with ``changes`` applied, without writing them."""
    return (
        ledger.read_around(changes)
        .join(changes, ledger.key, "anti")
        .unionByName(changes)
    )


def build_comparison_condition(columns: Sequence[str], operator: str) -> str:
    """Build an update condition comparing ``new`` with ``old`` lexicographically by ``columns``."""
    new_fields, old_fields = (
        ", ".join(f"{alias}.{name}" for name in columns) for alias in ("new", "old")
    )
    return f"struct({new_fields}) {operator} struct({old_fields})"
