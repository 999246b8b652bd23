"""Streaming daily candles and price indicators. Both accept arbitrarily late data."""

from pyspark.sql import DataFrame

from tickloom.functions.measures import candle_range
from tickloom.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, volatility_rule
from tickloom.operators.bars import (
    to_partial_candles,
    drop_null_dates,
    get_latest_samples,
    merge_candles,
)
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.live import StreamingTable
from tickloom.streaming.series import upsert_and_recompute_series

_USUAL_LOOKBACK_DAYS = 60


def live_daily_candles(
    candles: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingTable:
    """Maintain one candle per coin and day, with a volatility flag, by upserting affected days.

    No day is ever final, so a state store could never evict one. The stored candle serves as the
    state instead, and merging rows into it is idempotent.
    """
    table = warehouse.daily_candles

    def apply_batch(batch_df: DataFrame) -> None:
        incoming_df = to_partial_candles(batch_df)
        affected_keys = incoming_df.select(*table.key).distinct()
        existing_df = table.read_around(affected_keys).join(
            affected_keys, table.key, "semi"
        )
        table.upsert(
            merge_candles(incoming_df.union(existing_df.select(*incoming_df.columns)))
            .withColumn("intraday_range_pct", candle_range())
            .withColumn("high_volatility", volatility_rule(thresholds).isNotNull())
        )

    return StreamingTable(table, candles, apply_batch)


def live_daily_indicators(samples: DataFrame, warehouse: Warehouse) -> StreamingTable:
    """Maintain daily price indicators per coin, recomputing days that depend on a late sample."""
    table = warehouse.daily_indicators

    def apply_batch(batch_df: DataFrame) -> None:
        incoming_df = get_latest_samples(batch_df, ["price"])
        upsert_and_recompute_series(
            table, incoming_df, "date", ["timestamp", "price"], _USUAL_LOOKBACK_DAYS
        )

    prices = drop_null_dates(samples).select("coin_id", "date", "timestamp", "price")
    return StreamingTable(table, prices, apply_batch)
