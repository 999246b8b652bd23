"""Incremental updates to a stored indicator series from out-of-order data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_date

from tickloom.operators.indicators import DEFAULT_LOOKBACKS
from tickloom.operators.merging import compute_series_upserts
from tickloom.operators.rows import broadcast_if_small
from tickloom.session import cached
from tickloom.sources.tables import KeyedTable
from tickloom.streaming.live import ANY_DAY, DownstreamUpdater, commit_changes

# Fraction of a batch's coins that can have late data without widening the scan for the rest.
_LATE_FRACTION = 0.1


def upsert_and_recompute_series(
    table: KeyedTable,
    incoming_df: DataFrame,
    time_col: str,
    dedup_order: Sequence[str],
    lookback_days: int,
    derive: DownstreamUpdater | None = None,
) -> None:
    """Upsert one row per coin and ``time_col``, and recompute rows whose lookback includes it.

    ``lookback_days`` is the number of days that usually covers a full lookback window. It only
    affects how much of the table is read, never the result. For ``derive``, see ``commit_changes``.
    """
    if not table.version():
        commit_changes(
            table,
            compute_series_upserts(table.read(), incoming_df, time_col, dedup_order),
            derive,
        )
        return
    with cached(incoming_df):
        existing_df = _read_with_lookback(table, incoming_df, lookback_days)
        commit_changes(
            table,
            compute_series_upserts(existing_df, incoming_df, time_col, dedup_order),
            derive,
        )


def _read_with_lookback(
    table: KeyedTable, incoming_df: DataFrame, lookback_days: int
) -> DataFrame:
    """Read each incoming coin's history from at least a full lookback before its first new row.

    A recent date range is enough for most coins. Because windows are row-based and data can arrive
    late, no fixed range is guaranteed to suffice, so older rows are added for coins that need them.
    """
    coins = incoming_df.groupBy("coin_id").agg(
        F.min(unix_date("date")).alias("first_day")
    )
    start_day = coins.agg(percentile_approx("first_day", _LATE_FRACTION)).first()[0]
    if start_day is None:
        return table.scan([])
    covered_coins = (
        table.read_between(start_day - lookback_days, start_day - 1)
        .groupBy("coin_id")
        .count()
        .filter(col("count") >= DEFAULT_LOOKBACKS.reach)
        .join(coins.filter(col("first_day") >= start_day), "coin_id", "semi")
    )
    recent_df = table.read_between(start_day - lookback_days, ANY_DAY).join(
        coins, "coin_id", "semi"
    )
    uncovered_coins = broadcast_if_small(coins.join(covered_coins, "coin_id", "anti"))
    older_df = table.read_between(-ANY_DAY, start_day - lookback_days - 1).join(
        uncovered_coins, "coin_id", "semi"
    )
    return recent_df.unionByName(older_df)
