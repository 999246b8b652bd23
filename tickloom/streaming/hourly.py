"""Live alerts and forecast breaches from a stream with multiple versions of each hourly bar."""

from pyspark.sql import DataFrame

from tickloom import schemas
from tickloom.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    apply_rules,
    rsi_rule,
    trend_rule,
)
from tickloom.operators.bars import BAR_DEDUP_ORDER, deduplicate_bars
from tickloom.operators.forecast_log import find_band_breaches, get_effective_bands
from tickloom.operators.rows import broadcast_if_small
from tickloom.sources.tables import KeyedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.live import (
    StreamingTable,
    build_comparison_condition,
    upsert_if_preferred,
)
from tickloom.streaming.series import upsert_and_recompute_series

_BAR_KEY = ("date", *schemas.HOUR_KEY)
_USUAL_LOOKBACK_DAYS = 3


def live_hourly_alerts(
    bars: DataFrame, warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> StreamingTable:
    """Maintain hourly RSI and trend alerts; a late or revised bar may update or retract them."""
    indicators_table = warehouse.hourly_indicators
    alerts_table = warehouse.hourly_alerts

    def recompute_alerts(updated_indicators: DataFrame) -> None:
        alerts = apply_rules(
            updated_indicators, [rsi_rule(thresholds), trend_rule()], _BAR_KEY
        )
        _overwrite_hours(alerts_table, updated_indicators, alerts)

    def apply_batch(batch_df: DataFrame) -> None:
        incoming_df = _select_best_bars(batch_df)
        dedup_order = [*BAR_DEDUP_ORDER, "date"]
        upsert_and_recompute_series(
            indicators_table,
            incoming_df,
            "hour_ts",
            dedup_order,
            _USUAL_LOOKBACK_DAYS,
            recompute_alerts,
        )

    return StreamingTable(alerts_table, bars, apply_batch)


def live_forecast_breaches(
    bars: DataFrame, warehouse: Warehouse, forecast_log: DataFrame
) -> StreamingTable:
    """Track hourly price breaches of the effective forecast band; a revised bar may retract one."""
    bars_table = warehouse.watched_bars
    breaches_table = warehouse.forecast_breaches

    def recompute_breaches(new_bars: DataFrame) -> None:
        forecast_dates = broadcast_if_small(new_bars.select("forecast_date").distinct())
        bands = get_effective_bands(
            forecast_log.join(forecast_dates, "forecast_date", "semi")
        )
        _overwrite_hours(breaches_table, new_bars, find_band_breaches(new_bars, bands))

    def apply_batch(batch_df: DataFrame) -> None:
        upsert_if_preferred(
            bars_table,
            _select_best_bars(batch_df),
            build_comparison_condition(BAR_DEDUP_ORDER, ">"),
            recompute_breaches,
        )

    return StreamingTable(breaches_table, bars, apply_batch)


def _select_best_bars(batch_df: DataFrame) -> DataFrame:
    """Deduplicate bars, rename ``date`` to ``forecast_date`` and derive ``date`` from the hour."""
    bars = deduplicate_bars(batch_df).withColumnRenamed("date", "forecast_date")
    return bars.selectExpr("*", "to_date(hour_ts) AS date")


def _overwrite_hours(
    table: KeyedTable, affected_hours: DataFrame, replacement_df: DataFrame
) -> None:
    """Replace all rows for the (coin, hour) pairs in ``affected_hours`` with ``replacement_df``."""
    table.upsert(
        replacement_df,
        removed=table.read_around(affected_hours).join(
            affected_hours, list(_BAR_KEY), "semi"
        ),
    )
