"""Named queries that stream an input table's files into a live table and return that table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.datasets import read_table, stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import daily, hourly, intraday, polling


def stream_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate intraday ticks across overlapping responses, keeping the first occurrence."""
    responses_df = stream_table(spark, data_dir, "intraday_payloads")
    return (
        intraday.live_ticks(responses_df, Warehouse.scratch(spark))
        .catch_up()
        .drop("fetch_id")
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated hourly bars from overlapping responses without double-counting volume."""
    responses_df = stream_table(spark, data_dir, "intraday_payloads")
    return intraday.live_hourly_bars(responses_df, Warehouse.scratch(spark)).catch_up()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each coin's latest price and 24-hour change."""
    responses_df = stream_table(spark, data_dir, "intraday_payloads")
    return intraday.live_quotes(responses_df, Warehouse.scratch(spark)).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the intraday feed's rate limits, errors, invalid bodies and missing coins per hour."""
    responses_df = stream_table(spark, data_dir, "intraday_payloads")
    return polling.live_feed_health(responses_df, Warehouse.scratch(spark)).catch_up()


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each coin's successful polls. Gaps between sessions indicate outages."""
    responses_df = stream_table(spark, data_dir, "intraday_payloads")
    return polling.live_poll_sessions(responses_df, Warehouse.scratch(spark)).catch_up()


def stream_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily candles and their volatility flag as finer-grained candles arrive."""
    candles_df = stream_table(spark, data_dir, "ohlc")
    daily_candles = daily.live_daily_candles(candles_df, Warehouse.scratch(spark))
    return daily_candles.catch_up().drop("opened_at", "closed_at")


def stream_daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily price indicators as samples arrive, with no cutoff for late data."""
    samples_df = stream_table(spark, data_dir, "market_daily")
    indicators = daily.live_daily_indicators(samples_df, Warehouse.scratch(spark))
    return indicators.catch_up().drop("timestamp")


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly RSI and trend alerts, updating them when late or more complete bars arrive."""
    bars_df = stream_table(spark, data_dir, "market_hourly")
    return (
        hourly.live_hourly_alerts(bars_df, Warehouse.scratch(spark))
        .catch_up()
        .drop("date")
    )


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly prices outside the prediction interval of that day's active forecast."""
    bars_df = stream_table(spark, data_dir, "market_hourly")
    forecast_log_df = read_table(spark, data_dir, "forecast_log")
    breaches = hourly.live_forecast_breaches(
        bars_df, Warehouse.scratch(spark), forecast_log_df
    )
    return breaches.catch_up().drop("date")
