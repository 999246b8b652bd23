"""Named queries for raw data ingestion, upserts, retention and auditing."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import ingest, reports
from tickloom.jobs.refresh import refresh_daily_tables
from tickloom.operators import feeds, payloads
from tickloom.operators.retention import keep_latest
from tickloom.operators.rows import repartition_if_underparallelized, union_labelled
from tickloom.plans.inputs import get_daily_run_timestamps, landed, read_responses
from tickloom.sources.datasets import read_table
from tickloom.sources.landing import CANDLE, CHART, INTRADAY
from tickloom.sources.warehouse import Warehouse

_FEED_VALIDATORS = {
    CHART: payloads.screen_charts,
    CANDLE: payloads.screen_candles,
    INTRADAY: payloads.screen_charts,
}


def _read_validated_deliveries(
    spark: SparkSession, data_dir: str, feed: str
) -> DataFrame:
    return _FEED_VALIDATORS[feed](
        repartition_if_underparallelized(read_responses(spark, data_dir, feed))
    )


def _read_validated_calls(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return _FEED_VALIDATORS[feed](
        payloads.distinct_calls(read_responses(spark, data_dir, feed))
    )


def load_market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw market table with the last 730 samples of each coin's latest valid chart."""
    warehouse = Warehouse.scratch(spark)
    with landed(spark, data_dir, CHART) as landing:
        ingest.load_market_daily(landing.read(CHART), warehouse)
    return warehouse.market_daily.read()


def load_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw OHLC table with the last 730 candles of each coin's latest valid response."""
    warehouse = Warehouse.scratch(spark)
    with landed(spark, data_dir, CANDLE) as landing:
        ingest.load_ohlc(landing.read(CANDLE), warehouse)
    return warehouse.ohlc.read()


def load_market_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bars from every valid intraday response to the hourly log and return the log."""
    warehouse = Warehouse.scratch(spark)
    with landed(spark, data_dir, INTRADAY) as landing:
        ingest.load_market_hourly(landing.read(INTRADAY), warehouse)
    return warehouse.market_hourly.read()


def daily_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily runs in order, including outages, and summarize both raw tables per run."""
    warehouse = Warehouse.scratch(spark)
    run_timestamps = get_daily_run_timestamps(spark, data_dir)
    with landed(spark, data_dir, CHART, CANDLE) as landing:
        for run_ts in run_timestamps:
            ingest.ingest_daily_run(landing, warehouse, run_ts)
    return reports.ingest_outcomes(warehouse, run_timestamps)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from responses to alerts and report table sizes after each run."""
    warehouse = Warehouse.scratch(spark)
    run_timestamps = get_daily_run_timestamps(spark, data_dir)
    with landed(spark, data_dir, CHART, CANDLE) as landing:
        for run_ts in run_timestamps:
            refresh_daily_tables(spark, landing.path, warehouse.root, run_ts)
    return reports.table_sizes(warehouse, run_timestamps)


def upsert_market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid charts into the market table, preserving older history."""
    warehouse = Warehouse.scratch(spark)
    market_df = read_table(spark, data_dir, "market_daily")
    ingest.upsert_market_daily(
        read_responses(spark, data_dir, CHART), warehouse, market_df
    )
    return warehouse.merged_daily.read()


def upsert_market_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the hourly log by coin and hour, and upsert new intraday responses."""
    warehouse = Warehouse.scratch(spark)
    hourly_df = read_table(spark, data_dir, "market_hourly")
    ingest.upsert_market_hourly(
        read_responses(spark, data_dir, INTRADAY), warehouse, hourly_df
    )
    return warehouse.merged_hourly.read()


def retain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 730 rows per coin from the market table."""
    return keep_latest(read_table(spark, data_dir, "market_daily"))


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result per API call for all three feeds, quarantining invalid calls."""
    warehouse = Warehouse.scratch(spark)
    validated_by_feed = {
        feed: _read_validated_deliveries(spark, data_dir, feed)
        for feed in _FEED_VALIDATORS
    }
    ingest.audit_calls(validated_by_feed, warehouse)
    return warehouse.call_verdicts.read()


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples from every valid daily chart, per API call, for tracing data lineage."""
    return payloads.chart_samples(_read_validated_calls(spark, data_dir, CHART))


def unnest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles from every valid response, per API call, for tracing data lineage."""
    return payloads.explode_candles(_read_validated_calls(spark, data_dir, CANDLE))


def series_alignment_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples dropped because their timestamp is missing from one or two chart series."""
    unaligned_by_feed = {
        feed: payloads.find_unaligned_timestamps(
            _read_validated_deliveries(spark, data_dir, feed)
        )
        for feed in (CHART, INTRADAY)
    }
    return union_labelled("feed", **unaligned_by_feed)


def tick_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first arrivals and corrections of ticks, bucketed by whole hours of delay."""
    return feeds.summarize_arrival_delays(
        payloads.chart_samples(_read_validated_calls(spark, data_dir, INTRADAY))
    )
