"""Named queries that track changes to the raw data across loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.epoch import utc_literal
from tickloom.jobs import transform
from tickloom.operators import history
from tickloom.operators.indicators import daily_indicators
from tickloom.operators.runs import filter_by_run, get_run_timestamps
from tickloom.plans.inputs import iter_daily_loads
from tickloom.sources.datasets import read_table
from tickloom.sources.warehouse import Warehouse

AUDIT_TS = datetime(2025, 3, 30, 12)


def snapshot_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the market loads into a history table in run order and return all row versions."""
    warehouse = Warehouse.scratch(spark)
    for run_ts, market_df in iter_daily_loads(spark, data_dir, "market_loads"):
        transform.snapshot_market(market_df, warehouse, run_ts)
    return warehouse.market_history.read()


def snapshot_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the candle loads into a history table in run order and return all row versions."""
    warehouse = Warehouse.scratch(spark)
    for run_ts, ohlc_df in iter_daily_loads(spark, data_dir, "ohlc_loads"):
        transform.snapshot_ohlc(ohlc_df, warehouse, run_ts)
    return warehouse.ohlc_history.read()


def indicators_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TS
) -> DataFrame:
    """Build a point-in-time fact table from the latest load at or before ``moment``."""
    market_df, ohlc_df = (
        read_table(spark, data_dir, name) for name in ("market_loads", "ohlc_loads")
    )
    prior_runs = get_run_timestamps(
        market_df.filter(col("run_ts") <= utc_literal(moment))
    )
    effective_ts = max(prior_runs, default=datetime.min)
    return daily_indicators(
        filter_by_run(market_df, effective_ts), filter_by_run(ohlc_df, effective_ts)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market rows each load inserted, updated or deleted, with old and new values."""
    return history.diff_loads(read_table(spark, data_dir, "market_loads"))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of source revisions to each coin's historical values."""
    return history.price_revisions(read_table(spark, data_dir, "market_loads"))


def alert_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged alert's price as known when it was raised and as currently known."""
    loads_df = read_table(spark, data_dir, "market_loads")
    return history.get_alert_prices_as_of(
        read_table(spark, data_dir, "alert_log"), loads_df
    )
