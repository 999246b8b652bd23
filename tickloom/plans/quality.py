"""Named queries for data quality checks and completeness metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feeds, quality, watchlists
from tickloom.operators.bars import get_latest_samples
from tickloom.operators.rows import union_labelled
from tickloom.plans.inputs import prices, read_raw_tables
from tickloom.schemas import CANDLE_MEASURES, MARKET_MEASURES, SAMPLE_KEY
from tickloom.sources.datasets import read_table


def _build_unfiltered_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, timestamp and price of each fact row, including rows with a null date."""
    return get_latest_samples(read_table(spark, data_dir, "market_daily"), ["price"])


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each quality check on the fact rows and both raw tables' keys."""
    market_df, ohlc_df = read_raw_tables(spark, data_dir)
    return quality.check_summary(
        _build_unfiltered_fact_rows(spark, data_dir),
        unique_market_key=quality.repeated_keys(market_df, SAMPLE_KEY),
        unique_ohlc_key=quality.repeated_keys(ohlc_df, SAMPLE_KEY),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a null date or price, with one output row per null column."""
    fact_df = _build_unfiltered_fact_rows(spark, data_dir)
    return quality.find_null_values(fact_df, ["date", "price"]).drop("price")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in both raw tables, distinguishing exact duplicates from conflicts."""
    market_df, ohlc_df = read_raw_tables(spark, data_dir)
    return union_labelled(
        "table_name",
        market_daily=quality.find_duplicate_keys(
            market_df, SAMPLE_KEY, MARKET_MEASURES
        ),
        ohlc=quality.find_duplicate_keys(ohlc_df, SAMPLE_KEY, CANDLE_MEASURES),
    )


def check_unique_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that appear in more than one fact row."""
    return quality.find_duplicate_values(
        _build_unfiltered_fact_rows(spark, data_dir), "date"
    )


def check_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid candles by violation type. They would distort ranges and volatility alerts."""
    return quality.count_candle_faults(read_table(spark, data_dir, "ohlc"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing days in each coin's prices. Gaps widen rolling windows and need a backfill."""
    return feeds.find_series_gaps(prices(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's lag in each raw table, including tables where the coin is missing."""
    tables = {name: read_table(spark, data_dir, name) for name in feeds.SCHEDULE_MS}
    return feeds.feed_freshness(**tables)


def reconcile_candle_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candle's close with the previous day's last price sample."""
    market_df, ohlc_df = read_raw_tables(spark, data_dir)
    return feeds.reconcile_closes(ohlc_df, market_df)


def coin_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured coin list entries, flagging those without prices or candles."""
    coin_lists_df = read_table(spark, data_dir, "coin_lists")
    return watchlists.compute_watchlist_coverage(
        coin_lists_df, *read_raw_tables(spark, data_dir)
    )


def approx_log_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly log row counts with approximate coin and bar counts to guide compaction."""
    return feeds.estimate_log_redundancy(read_table(spark, data_dir, "market_hourly"))
