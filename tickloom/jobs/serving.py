"""Dashboard datasets served from the tables written by the daily and hourly runs.

Each dataset is a read-only query filtered by coin and by an inclusive date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.coins import Coins, filter_coins
from tickloom.operators import alert_log, forecast_log
from tickloom.operators.bars import deduplicate_bars_with_tolerance
from tickloom.operators.dashboards import CHART_COLUMNS
from tickloom.schemas import DAY_KEY
from tickloom.sources.warehouse import Warehouse


def chart_series(
    warehouse: Warehouse,
    coins: Coins = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return daily prices, averages, RSI and candles, precomputed with their full lookback."""
    indicators_df = filter_coins(warehouse.indicators.read(), coins)
    return indicators_df.filter(_in_date_range("date", start, end)).select(
        *DAY_KEY, *CHART_COLUMNS
    )


def forecast_overlay(
    warehouse: Warehouse,
    coins: Coins = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return actual prices and each coin's latest forecast, selected before the date filter."""
    prices_df = filter_coins(warehouse.indicators.read(), coins)
    forecasts_df = filter_coins(warehouse.forecasts.read(), coins)
    return forecast_log.forecast_overlay(prices_df, forecasts_df).filter(
        _in_date_range("date", start, end)
    )


def alert_monitor(
    warehouse: Warehouse,
    coins: Coins = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Summarize in-range alerts from the log's overall latest run by coin, type and level."""
    latest_alerts_df = filter_coins(
        alert_log.get_latest_alerts(warehouse.alerts.read()), coins
    )
    return alert_log.summarize_alerts(
        latest_alerts_df.filter(_in_date_range("alert_date", start, end))
    )


def intraday_latest(
    warehouse: Warehouse,
    coins: Coins = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the most complete bar for each coin and hour."""
    hourly_df = filter_coins(warehouse.market_hourly.read(), coins)
    return deduplicate_bars_with_tolerance(
        hourly_df.filter(_in_date_range("date", start, end))
    )


DATASETS = {
    "chart_series": chart_series,
    "forecast_overlay": forecast_overlay,
    "alert_monitor": alert_monitor,
    "intraday_latest": intraday_latest,
}


def _in_date_range(column: str, start: date | None, end: date | None) -> Column:
    start_condition = lit(True) if start is None else col(column) >= start
    return start_condition if end is None else start_condition & (col(column) <= end)
