"""Named queries for the daily fact table and related time series."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import reports, transform
from tickloom.operators import bars, smoothing
from tickloom.operators.indicators import (
    daily_indicators,
    join_daily_inputs,
    with_returns,
)
from tickloom.plans.inputs import (
    BENCHMARK_COIN,
    iter_daily_loads,
    prices,
    read_raw_tables,
)
from tickloom.sources.datasets import read_table
from tickloom.sources.warehouse import Warehouse


def build_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the fact table of daily averages, RSI, range and momentum."""
    warehouse = Warehouse.scratch(spark)
    transform.rebuild_indicators(*read_raw_tables(spark, data_dir), warehouse)
    return warehouse.indicators.read()


def indicators_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table using only days that have both a price sample and a candle."""
    return daily_indicators(*read_raw_tables(spark, data_dir), how="inner")


def indicators_one_coin(
    spark: SparkSession, data_dir: str, coin: str = BENCHMARK_COIN
) -> DataFrame:
    """Build the fact table for one coin using predicate pushdown; ``"ALL"`` selects every coin."""
    return daily_indicators(*read_raw_tables(spark, data_dir), coins=coin)


def indicators_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fact table incrementally per load, tracking the run that last changed each row."""
    warehouse = Warehouse.scratch(spark)
    for run_ts, market_df, ohlc_df in iter_daily_loads(
        spark, data_dir, "market_loads", "ohlc_loads"
    ):
        transform.update_indicators(market_df, ohlc_df, warehouse, run_ts)
    return warehouse.tracked_indicators.read()


def build_check_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table validation, publish and snapshot results for each load."""
    warehouse = Warehouse.scratch(spark)
    checks_by_run = {
        run_ts: transform.build_validate_and_snapshot(
            market_df, ohlc_df, warehouse, run_ts
        )
        for run_ts, market_df, ohlc_df in iter_daily_loads(
            spark, data_dir, "market_loads", "ohlc_loads"
        )
    }
    return reports.transform_outcomes(warehouse, checks_by_run)


def latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample that the fact table uses for each coin and day, with its timestamp."""
    return bars.get_daily_samples(read_table(spark, data_dir, "market_daily"))


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one candle per coin and day, including coins missing from the fact table."""
    return bars.daily_candles(read_table(spark, data_dir, "ohlc"))


def join_market_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily market data to candles, giving the fact table before window functions."""
    market_df, ohlc_df = read_raw_tables(spark, data_dir)
    return join_daily_inputs(bars.drop_null_dates(market_df), ohlc_df)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's return, gain and loss between consecutive daily prices."""
    return with_returns(prices(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-period exponential moving averages over each coin's full history."""
    return smoothing.compute_exponential_averages(prices(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's RSI, as charting tools do; the fact table uses simple averages instead."""
    return smoothing.compute_wilder_rsi(prices(spark, data_dir))


def daily_panel_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled daily prices per coin, with moving averages over calendar days."""
    return smoothing.forward_fill_prices(prices(spark, data_dir))


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up raw candles by day, week and month."""
    return bars.candle_rollups(read_table(spark, data_dir, "ohlc"))


def candles_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly bars into daily candles to fill gaps in the candle feed."""
    hourly_df = read_table(spark, data_dir, "market_hourly")
    return bars.candles_from_hourly(hourly_df, read_table(spark, data_dir, "ohlc"))


def price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one price series per coin at the finest granularity available for each day."""
    hourly_df = read_table(spark, data_dir, "market_hourly")
    return bars.price_timeline(read_table(spark, data_dir, "market_daily"), hourly_df)
