"""Named queries that generate alerts, summarize the alert log and evaluate alert rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.coins import Coins
from tickloom.jobs import signals
from tickloom.operators import alert_log, alerts, returns
from tickloom.plans.inputs import RUN_TS, build_fact_table, prices, read_raw_tables
from tickloom.sources.datasets import read_table
from tickloom.sources.warehouse import Warehouse


def raise_alerts(
    spark: SparkSession, data_dir: str, coins: Coins = None, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the RSI, trend and volatility alerts that one run appends to the alert log."""
    warehouse = Warehouse.scratch(spark)
    signals.append_alerts(build_fact_table(spark, data_dir), warehouse, run_ts, coins)
    return warehouse.alerts.added_by(run_ts)


def watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's alerts for each coin on each watchlist subscribed to alerts."""
    warehouse = Warehouse.scratch(spark)
    watchlists_df = read_table(spark, data_dir, "coin_lists")
    signals.deliver_watchlist_alerts(
        watchlists_df, *read_raw_tables(spark, data_dir), warehouse
    )
    return warehouse.watchlist_alerts.read()


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the short moving average crosses the long one."""
    return alerts.detect_trend_crossovers(prices(spark, data_dir))


def dynamic_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose price range exceeds the 95th percentile of the coin's last 90 ranges."""
    return alerts.dynamic_volatility_alerts(read_table(spark, data_dir, "ohlc"))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily price outliers against recent history: crashes, spikes and decimal errors."""
    return alerts.price_anomalies(prices(spark, data_dir))


def alert_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each alert rule by its 1-, 7- and 14-day forward returns."""
    return returns.alert_forward_returns(build_fact_table(spark, data_dir))


def alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count and latest alert date per coin, type and level in the latest run."""
    return alert_log.alert_monitor(read_table(spark, data_dir, "alert_log"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive daily alerts into episodes with a start, an end and a peak."""
    return alert_log.group_alert_episodes(read_table(spark, data_dir, "alert_log"))


def alert_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts added or removed by each run, to avoid resending historical alerts."""
    return alert_log.diff_alert_runs(read_table(spark, data_dir, "alert_log"))


def compact_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the alert log to one row per alert."""
    warehouse = Warehouse.scratch(spark)
    signals.compact_alert_log(read_table(spark, data_dir, "alert_log"), warehouse)
    return warehouse.compact_alerts.read()
