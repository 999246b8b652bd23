"""Named queries that generate and evaluate price forecasts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.coins import Coins
from tickloom.jobs import signals
from tickloom.models import comparison, horizon, large_moves, linear, recurrent, trend
from tickloom.operators import forecast_log
from tickloom.operators.bars import deduplicate_bars, get_daily_prices
from tickloom.operators.rows import union_all
from tickloom.plans.inputs import RUN_TS, build_fact_table, prices, read_raw_tables
from tickloom.sources.datasets import read_table
from tickloom.sources.warehouse import Warehouse

CLASSIFIER_SPLIT_DATE = date(2025, 1, 1)


def forecast_prices(
    spark: SparkSession,
    data_dir: str,
    coins: Coins = None,
    horizon_days: int = horizon.HORIZON_DAYS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Run the piecewise trend model with weekly seasonality and return the forecast log."""
    warehouse = Warehouse.scratch(spark)
    signals.append_forecasts(
        prices(spark, data_dir), warehouse, run_ts, coins, horizon_days
    )
    return warehouse.forecasts.read()


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's forecast date range, or the reason it is skipped."""
    return horizon.forecast_eligibility(*read_raw_tables(spark, data_dir))


def forecast_trend_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the widening prediction interval with its noise and trend uncertainty components."""
    return trend.trend_forecast(prices(spark, data_dir))


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changepoints of each coin's fitted trend, with the slopes before and after."""
    return trend.changepoints(trend.fit_trends(prices(spark, data_dir)))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each coin's history and forecast into trend, weekly and yearly components."""
    market_dfs = [
        read_table(spark, data_dir, name) for name in ("market_daily", "market_trends")
    ]
    return trend.decompose_prices(get_daily_prices(union_all(market_dfs)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the production model, using each coin's last 14 days as the holdout set."""
    return trend.backtest(prices(spark, data_dir))


def forecast_linear_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible 14-day forecast from a linear trend with weekly seasonality."""
    return linear.weekly_line_forecast(prices(spark, data_dir))


def forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each coin's next 24 hours from a linear trend with time-of-day effects."""
    return linear.forecast_hourly_linear(
        deduplicate_bars(read_table(spark, data_dir, "market_hourly"))
    )


def forecast_autoregressive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 14-day challenger forecast from an autoregressive model of log returns."""
    return linear.autoregressive_forecast(prices(spark, data_dir))


def forecast_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a 14-day challenger forecast from one recurrent network trained on all coins."""
    return recurrent.forecast_recurrent(build_fact_table(spark, data_dir))


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the per-coin models and a last-price baseline by horizon on the same holdout set."""
    return comparison.build_leaderboard(prices(spark, data_dir))


def large_move_classifier(
    spark: SparkSession, data_dir: str, split: date = CLASSIFIER_SPLIT_DATE
) -> DataFrame:
    """Predict the probability of a next-day move above 5% for each day from ``split`` onward."""
    return large_moves.predict_large_moves(build_fact_table(spark, data_dir), split)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged forecasts against actual prices, per coin and horizon."""
    forecast_log_df = read_table(spark, data_dir, "forecast_log")
    return forecast_log.forecast_accuracy(forecast_log_df, prices(spark, data_dir))


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each coin's actual prices with its latest logged forecast."""
    forecast_log_df = read_table(spark, data_dir, "forecast_log")
    return forecast_log.forecast_overlay(prices(spark, data_dir), forecast_log_df)
