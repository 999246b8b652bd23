"""Shared inputs and default arguments for the named queries."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import get_daily_prices
from tickloom.operators.indicators import daily_indicators
from tickloom.operators.runs import filter_by_run, get_run_timestamps
from tickloom.session import run_concurrently
from tickloom.sources.datasets import read_table
from tickloom.sources.landing import CANDLE, CHART, LandingZone
from tickloom.sources.scratch import partitioned_copy, temporary_folder

# Default benchmark coin and run timestamp, used when the caller does not specify them.
BENCHMARK_COIN = "zorvaquin"
RUN_TS = datetime(2025, 4, 1, 3)


def read_responses(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the raw API responses for a feed."""
    return read_table(spark, data_dir, f"{feed}_payloads")


def get_daily_run_timestamps(spark: SparkSession, data_dir: str) -> list[datetime]:
    """Return the sorted, distinct run timestamps across both daily feeds."""
    return get_run_timestamps(
        read_responses(spark, data_dir, CHART), read_responses(spark, data_dir, CANDLE)
    )


@contextmanager
def landed(spark: SparkSession, data_dir: str, *feeds: str) -> Iterator[LandingZone]:
    """Yield a temporary landing zone populated with the responses of the given feeds."""
    with temporary_folder(spark, "landing") as landing_dir:
        landing = LandingZone(spark, landing_dir)
        tasks = [
            partial(landing.land, feed, read_responses(spark, data_dir, feed))
            for feed in feeds
        ]
        run_concurrently(spark, *tasks)
        yield landing


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw daily market and OHLC tables."""
    return read_table(spark, data_dir, "market_daily"), read_table(
        spark, data_dir, "ohlc"
    )


def iter_daily_loads(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Iterator[tuple[datetime, *tuple[DataFrame, ...]]]:
    """Yield each run timestamp of the first table, in order, with every table's rows for that run.

    The tables are partitioned by run up front to avoid a full scan per run. The partitioned copies
    are temporary, so the yielded DataFrames are valid only until iteration ends.
    """
    with ExitStack() as stack:
        partitioned_dfs = [
            stack.enter_context(
                partitioned_copy(read_table(spark, data_dir, name), "run_ts")
            )
            for name in table_names
        ]
        for run_ts in get_run_timestamps(partitioned_dfs[0]):
            yield run_ts, *(filter_by_run(df, run_ts) for df in partitioned_dfs)


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per coin and day."""
    return get_daily_prices(read_table(spark, data_dir, "market_daily"))


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily indicators lazily, so Spark can prune unused columns."""
    return daily_indicators(*read_raw_tables(spark, data_dir))
