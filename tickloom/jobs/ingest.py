"""Ingest API responses into the raw tables.

Every job parses its responses once and quarantines the unusable ones before updating a table.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.coins import Coins, filter_coins
from tickloom.functions.epoch import HOUR_MS
from tickloom.operators import merging, payloads
from tickloom.operators.bars import deduplicate_bars, hourly_bars
from tickloom.operators.payloads import distinct_calls
from tickloom.operators.retention import RETENTION_ROWS
from tickloom.operators.rows import (
    get_max_row_per_key,
    repartition_if_underparallelized,
    union_labelled,
)
from tickloom.schemas import MARKET_MEASURES, SAMPLE_KEY
from tickloom.session import cached, cached_in_blocks, run_concurrently
from tickloom.sources.landing import CANDLE, CHART, INTRADAY, LandingZone
from tickloom.sources.tables import KeyedTable
from tickloom.sources.warehouse import Warehouse

_NEIGHBOURING_CALLS_MS = 6 * HOUR_MS


@contextmanager
def screened_calls(
    responses: DataFrame,
    quarantine: KeyedTable,
    screen: Callable[[DataFrame], DataFrame] = payloads.screen_charts,
) -> Iterator[DataFrame]:
    """Validate and cache the responses, quarantine unusable ones, and yield the cached DataFrame.

    Parsed calls are much larger than their files, so the cache is not partitioned by input split.
    Partitioning by coin and time bucket co-locates nearby calls, so a task can deduplicate points.
    """
    validated_df = payloads.drop_series_columns(screen(responses))
    time_bucket = expr(f"fetched_at DIV {_NEIGHBOURING_CALLS_MS}")
    with cached_in_blocks(validated_df, "coin_id", time_bucket) as calls:
        quarantine.upsert(payloads.get_unusable_calls(calls))
        yield calls


def audit_calls(calls_by_feed: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Store the verdict of each validated call in the given feeds and quarantine unusable calls."""
    verdicts_by_feed = {
        feed: payloads.verdicts(calls) for feed, calls in calls_by_feed.items()
    }
    with cached(union_labelled("feed", **verdicts_by_feed)) as verdicts:
        warehouse.rejected_by_audit.replace(verdicts.filter("row_count IS NULL"))
        warehouse.call_verdicts.replace(verdicts)


def load_market_daily(
    responses: DataFrame,
    warehouse: Warehouse,
    rows_kept: int = RETENTION_ROWS,
    run_ts: datetime | None = None,
) -> None:
    """Overwrite the market table with each coin's latest usable chart, unless there are no rows."""
    if warehouse.market_daily.has_reached(run_ts):
        return
    with screened_calls(responses, warehouse.rejected_charts) as calls:
        samples = payloads.chart_samples(
            payloads.get_latest_usable_calls(calls), rows_kept
        )
        warehouse.market_daily.replace(samples, run_ts, unless_empty=True)


def load_ohlc(
    responses: DataFrame,
    warehouse: Warehouse,
    rows_kept: int = RETENTION_ROWS,
    run_ts: datetime | None = None,
) -> None:
    """Overwrite the OHLC table with each coin's latest usable candles, unless there are none."""
    if warehouse.ohlc.has_reached(run_ts):
        return
    with screened_calls(
        responses, warehouse.rejected_candles, payloads.screen_candles
    ) as calls:
        candles = payloads.explode_candles(
            payloads.get_latest_usable_calls(calls), rows_kept
        )
        warehouse.ohlc.replace(candles, run_ts, unless_empty=True)


def load_market_hourly(
    responses: DataFrame, warehouse: Warehouse, run_ts: datetime | None = None
) -> None:
    """Append the hourly bars of every usable intraday call to the log.

    Calls already loaded by this run are skipped, so a rerun picks up late-arriving responses
    without appending the same bars twice.
    """
    loaded_ids = warehouse.market_hourly.added_by(run_ts).select("fetch_id").distinct()
    new_responses = responses.join(loaded_ids, "fetch_id", "anti")
    with screened_calls(new_responses, warehouse.rejected_intraday) as calls:
        # Deduplicate after parsing, since a parsed call is a third of the size of its raw body.
        ticks = payloads.chart_samples(distinct_calls(calls))
        bars = hourly_bars(ticks, per=["fetch_id", "coin_id"])
        warehouse.market_hourly.append(bars, run_ts, once=False)


def ingest_daily_run(
    landing: LandingZone,
    warehouse: Warehouse,
    run_ts: datetime,
    *,
    chart_coins: Coins = None,
    candle_coins: Coins = None,
    rows_kept: int = RETENTION_ROWS,
) -> None:
    """Load the raw market and OHLC tables concurrently from one run's landing files."""
    landing.require_run(run_ts, CHART, CANDLE)
    charts = filter_coins(landing.read(CHART, run_ts), chart_coins)
    candles = filter_coins(landing.read(CANDLE, run_ts), candle_coins)
    run_concurrently(
        warehouse.spark,
        lambda: load_market_daily(charts, warehouse, rows_kept, run_ts),
        lambda: load_ohlc(candles, warehouse, rows_kept, run_ts),
    )


def ingest_hourly_run(
    landing: LandingZone, warehouse: Warehouse, run_ts: datetime, coins: Coins = None
) -> None:
    """Append the bars from one run's landing files to the hourly log."""
    landing.require_run(run_ts, INTRADAY)
    load_market_hourly(
        filter_coins(landing.read(INTRADAY, run_ts), coins), warehouse, run_ts
    )


def upsert_market_daily(
    responses: DataFrame,
    warehouse: Warehouse,
    market: DataFrame,
    run_ts: datetime | None = None,
) -> None:
    """Upsert every usable chart into the merged daily table, preserving older history.

    The table is seeded with the deduplicated samples of ``market``, which is never modified. If
    ``run_ts`` is given, a run no newer than the table is skipped, since it would undo revisions.
    """
    seed_df = get_max_row_per_key(market, SAMPLE_KEY, MARKET_MEASURES)
    with screened_calls(
        repartition_if_underparallelized(responses), warehouse.rejected_by_daily_merge
    ) as calls:
        incoming_df = merging.deduplicate_samples(payloads.chart_samples(calls))
        _merge_into(
            warehouse.merged_daily, seed_df, incoming_df, merging.merge_samples, run_ts
        )


def upsert_market_hourly(
    responses: DataFrame, warehouse: Warehouse, hourly_log: DataFrame
) -> None:
    """Upsert the bars of every usable intraday call into a table with one bar per coin and hour.

    The table is seeded with the deduplicated bars of ``hourly_log``, which is never modified.
    """
    with screened_calls(
        distinct_calls(responses), warehouse.rejected_by_hourly_merge
    ) as calls:
        incoming_df = merging.select_most_complete_bars(payloads.chart_samples(calls))
        _merge_into(
            warehouse.merged_hourly,
            deduplicate_bars(hourly_log),
            incoming_df,
            merging.merge_bars,
        )


def merge_run(
    landing: LandingZone,
    warehouse: Warehouse,
    feed: str,
    run_ts: datetime,
    coins: Coins = None,
) -> None:
    """Upsert one chart or intraday run into the feed's merged table, seeded from its raw table."""
    upsert_fn, raw_table = {
        CHART: (partial(upsert_market_daily, run_ts=run_ts), warehouse.market_daily),
        INTRADAY: (upsert_market_hourly, warehouse.market_hourly),
    }[feed]
    landing.require_run(run_ts, feed)
    upsert_fn(
        filter_coins(landing.read(feed, run_ts), coins), warehouse, raw_table.read()
    )


def _merge_into(
    table: KeyedTable,
    start: DataFrame,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    run_ts: datetime | None = None,
) -> None:
    """Merge into ``table``, writing all rows initially and only changed partitions afterwards."""
    if not table.version():
        table.replace(merge_fn(start, incoming_df), run_ts)
        return
    with cached(incoming_df):
        merged_df = merge_fn(table.read_around(incoming_df), incoming_df)
        table.upsert(merged_df.filter("outcome != 'kept'"), run_ts)
