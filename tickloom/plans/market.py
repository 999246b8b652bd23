"""Named queries for dashboard charts and cross-coin comparisons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.coins import Coins
from tickloom.models.clusters import cluster_coins
from tickloom.models.similarity import similar_coins
from tickloom.operators import dashboards, returns
from tickloom.operators.bars import deduplicate_bars, get_daily_samples
from tickloom.operators.indicators import compute_latest_indicators
from tickloom.plans.inputs import (
    BENCHMARK_COIN,
    build_fact_table,
    prices,
    read_raw_tables,
)
from tickloom.schemas import ALERT_KEY, DAY_KEY, FORECAST_KEY
from tickloom.sources.datasets import read_table

CHART_START = date(2025, 1, 1)
CHART_END = date(2025, 3, 31)
HEAT_MAP_COINS = 50


def chart_series(
    spark: SparkSession,
    data_dir: str,
    coins: Coins = None,
    start: date = CHART_START,
    end: date = CHART_END,
) -> DataFrame:
    """Return the price, moving average, RSI and candlestick chart data for a date range."""
    return dashboards.chart_series(*read_raw_tables(spark, data_dir), start, end, coins)


def preview_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the fact table for spot-checking a run."""
    return dashboards.preview(build_fact_table(spark, data_dir), DAY_KEY)


def preview_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the forecast log for spot-checking a run."""
    return dashboards.preview(read_table(spark, data_dir, "forecast_log"), FORECAST_KEY)


def preview_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of the alert log for spot-checking a run."""
    alert_log_df = read_table(spark, data_dir, "alert_log")
    return dashboards.preview(alert_log_df, [*ALERT_KEY, "alert_run_ts"])


def intraday_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hourly log by coin and hour, preferring complete bars."""
    return deduplicate_bars(read_table(spark, data_dir, "market_hourly"))


def coin_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per coin with its latest indicators and market cap rank."""
    return dashboards.build_coin_screener(
        compute_latest_indicators(*read_raw_tables(spark, data_dir))
    )


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily total market cap, volume, advancers, decliners and top-coin dominance."""
    return dashboards.build_market_overview(
        get_daily_samples(read_table(spark, data_dir, "market_daily"))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers by return over a seven-row lookback."""
    return dashboards.get_top_movers(prices(spark, data_dir))


def coin_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's volatility, best and worst day, and maximum drawdown."""
    return returns.compute_risk_profile(prices(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns for a heat map of the 50 largest coins."""
    market_df = read_table(spark, data_dir, "market_daily")
    return returns.compute_correlation_matrix(
        market_df, returns.get_largest_coins(market_df, HEAT_MAP_COINS)
    )


def market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_COIN
) -> DataFrame:
    """Compute the beta of each coin's daily returns against the benchmark coin."""
    return returns.compute_market_beta(prices(spark, data_dir), benchmark)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of daily returns across all coins, for setting alert thresholds."""
    return returns.estimate_monthly_quantiles(prices(spark, data_dir))


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbors by its last 30 daily returns."""
    return similar_coins(
        returns.build_return_vectors(read_table(spark, data_dir, "market_daily"))
    )


def coin_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coins into eight market segments by their last 30 daily returns."""
    return cluster_coins(
        returns.build_return_vectors(read_table(spark, data_dir, "market_daily"))
    )
