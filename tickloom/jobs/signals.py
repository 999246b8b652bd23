"""Jobs that derive the forecast log, the alert log and watchlist alerts from indicator data."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.errors import NoIndicatorRowsError
from tickloom.functions.coins import Coins, filter_coins
from tickloom.functions.epoch import utc_literal
from tickloom.models.horizon import HORIZON_DAYS
from tickloom.models.trend import DEFAULT_TREND_SETTINGS, TrendSettings, trend_forecast
from tickloom.operators import watchlists
from tickloom.operators.alert_log import deduplicate_alerts
from tickloom.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    generate_daily_alerts,
)
from tickloom.operators.bars import drop_null_dates
from tickloom.operators.indicators import compute_latest_indicators
from tickloom.session import cached, run_concurrently
from tickloom.sources.warehouse import Warehouse


def append_forecasts(
    prices_df: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    coins: Coins = None,
    horizon: int = HORIZON_DAYS,
    settings: TrendSettings = DEFAULT_TREND_SETTINGS,
) -> None:
    """Forecast the selected coins from daily prices and append to the log, once per run.

    Coins with insufficient history are skipped.
    """
    forecast_df = trend_forecast(
        drop_null_dates(filter_coins(prices_df, coins)), horizon, settings
    )
    warehouse.forecasts.append(
        forecast_df.withColumn("forecast_run_ts", utc_literal(run_ts)), run_ts
    )


def append_alerts(
    indicators_df: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    coins: Coins = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Append alerts for the full history of the selected coins to the log, once per run.

    Raises ``NoIndicatorRowsError`` if those coins have no rows, so that missing data is not
    mistaken for an absence of alerts.
    """
    selected_df = drop_null_dates(filter_coins(indicators_df, coins))
    alerts_df = generate_daily_alerts(selected_df, thresholds).withColumn(
        "alert_run_ts", utc_literal(run_ts)
    )
    warehouse.alerts.append(alerts_df, run_ts)
    if not warehouse.alerts.holds(run_ts) and selected_df.isEmpty():
        raise NoIndicatorRowsError(f"no indicator rows for {coins or 'any coin'}")


def compact_alert_log(alert_log_df: DataFrame, warehouse: Warehouse) -> None:
    """Write a deduplicated copy of the alert log, leaving the original unchanged."""
    warehouse.compact_alerts.replace(deduplicate_alerts(alert_log_df))


def deliver_watchlist_alerts(
    watchlists_df: DataFrame,
    market_df: DataFrame,
    ohlc_df: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Write each alert watchlist's current alerts and report lists that can never receive any."""
    alert_lists_df = watchlists.filter_alert_watchlists(watchlists_df)
    with cached(compute_latest_indicators(market_df, ohlc_df)) as latest_df:
        alerts_df = watchlists.generate_watchlist_alerts(
            alert_lists_df, latest_df, thresholds
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.watchlist_alerts.replace(alerts_df),
            lambda: warehouse.unserved_lists.replace(
                watchlists.unserved_lists(alert_lists_df, latest_df)
            ),
        )
