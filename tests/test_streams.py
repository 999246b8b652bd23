"""Streaming results must match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    T0,
    assert_same_rows,
    bar,
    chart_body,
    daily_series,
    day,
    read_latest_write,
    make_market_df,
    millis_to_datetime,
    response,
    sample,
    run_reference_sql,
    stopping_before_publishing,
    values,
)
from tickloom import schemas
from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.operators.bars import get_daily_prices
from tickloom.operators.indicators import with_price_indicators
from tickloom.sources.datasets import (
    INPUT_SCHEMAS,
    create_local_df,
    read_table,
    stream_table,
)
from tickloom.sources.tables import DAYS_PER_MONTH
from tickloom.streaming import daily, hourly, intraday, polling

STREAMS = {
    "stream_ticks": (intraday.live_ticks, "intraday_payloads"),
    "stream_hourly_bars": (intraday.live_hourly_bars, "intraday_payloads"),
    "stream_latest_quotes": (intraday.live_quotes, "intraday_payloads"),
    "stream_feed_health": (polling.live_feed_health, "intraday_payloads"),
    "stream_poll_sessions": (polling.live_poll_sessions, "intraday_payloads"),
    "stream_daily_candles": (daily.live_daily_candles, "ohlc"),
    "stream_daily_indicators": (daily.live_daily_indicators, "market_daily"),
    "stream_hourly_alerts": (hourly.live_hourly_alerts, "market_hourly"),
    "stream_forecast_breaches": (hourly.live_forecast_breaches, "market_hourly"),
}
STATE_TABLES = {
    "stream_hourly_bars": "bar_ticks",
    "stream_feed_health": "call_outcomes",
    "stream_poll_sessions": "polls",
    "stream_hourly_alerts": "hourly_indicators",
    "stream_forecast_breaches": "watched_bars",
}


class StreamInput:
    """A streaming source table that tests append to one file at a time."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.spark = spark
        self.schema = INPUT_SCHEMAS[table]
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = stream_table(spark, str(folder), table, files_per_batch=1)

    def deliver(self, rows: pa.Table | list[tuple]) -> None:
        if isinstance(rows, list):
            rows = create_local_df(self.spark, rows, self.schema).toArrow()
        pq.write_table(
            rows, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_duplicates_and_restarts(
    spark, data_dir, tmp_path, warehouse, name
):
    build_stream, table = STREAMS[name]
    source = StreamInput(spark, tmp_path, table)
    static_dfs = [read_table(spark, data_dir, "forecast_log")] * (
        name == "stream_forecast_breaches"
    )
    live = build_stream(source.stream, warehouse, *static_dfs)
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    first, second, third = np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 3
    )

    source.deliver(rows.take(first))
    live.catch_up()

    source.deliver(rows.take(second))
    with stopping_before_publishing(live.table), pytest.raises(StreamingQueryException):
        live.catch_up()

    if name in STATE_TABLES:
        state_table = warehouse.table(STATE_TABLES[name])
        with stopping_before_publishing(state_table), pytest.raises(
            StreamingQueryException
        ):
            live.catch_up()

    def apply_batch_then_fail(batch_df):
        live.apply_batch(batch_df)
        raise RuntimeError("stopped before Spark recorded the batch")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        type(live)(live.table, live.stream, apply_batch_then_fail).catch_up()

    source.deliver(rows.take(np.concatenate([third, first[:50]])))
    expected = run_reference_sql(name, data_dir)
    assert_same_rows(live.catch_up().select(*expected.column_names), expected)


def test_in_order_ticks_are_written_once_and_malformed_calls_are_quarantined(
    spark, tmp_path, warehouse
):
    source = StreamInput(spark, tmp_path, "intraday_payloads")
    live = intraday.live_ticks(source.stream, warehouse)
    source.deliver([response(1, "a", chart_body([(0, 1), (1, 2)]), at=1)])
    live.catch_up()
    # Call 2 simulates a truncated response body.
    source.deliver([response(2, "a", '{"pri', at=2)])
    source.deliver([response(3, "a", chart_body([(1, 9), (2, 3)]), at=3)])
    assert values(live.catch_up(), "price") == [1, 2, 3]
    assert values(read_latest_write(live.table), "price") == [3]
    assert values(warehouse.rejected_by_tick_stream.read(), "verdict") == ["malformed"]


def test_late_call_merges_two_sessions(spark, tmp_path, warehouse):
    source = StreamInput(spark, tmp_path, "intraday_payloads")
    live = polling.live_poll_sessions(source.stream, warehouse)
    source.deliver(
        [response(hours, "a", None, at=hours * HOUR_MS) for hours in (0, 2, 9)]
    )
    assert values(live.catch_up(), "call_count") == [1, 1, 1]
    source.deliver([response(hours, "a", None, at=hours * HOUR_MS) for hours in (1, 2)])
    assert values(live.catch_up(), "first_fetched_at", "call_count") == [
        (T0, 3),
        (T0 + 9 * HOUR_MS, 1),
    ]


def test_new_day_uses_full_lookback_for_dense_and_sparse_histories(
    spark, tmp_path, warehouse
):
    source = StreamInput(spark, tmp_path, "market_daily")
    live = daily.live_daily_indicators(source.stream, warehouse)
    prices = np.random.default_rng(0).uniform(1, 2, 400).tolist()
    history = daily_series("dense", prices) + daily_series("sparse", prices)[::10]
    new_rows = [sample(coin, 400 * DAY_MS, 3.0) for coin in ("dense", "sparse", "new")]
    source.deliver(history)
    live.catch_up()
    source.deliver(new_rows)
    expected_df = with_price_indicators(
        get_daily_prices(make_market_df(spark, *history, *new_rows))
    )
    assert_same_rows(live.catch_up().drop("timestamp"), expected_df)
    assert values(read_latest_write(live.table), "date") == [day(400)] * 3


def test_late_data_for_one_coin_recomputes_indicators_from_history(
    spark, tmp_path, warehouse
):
    source = StreamInput(spark, tmp_path, "market_daily")
    live = daily.live_daily_indicators(source.stream, warehouse)
    coins = "abcdefghijklmnopqrst"
    prices = np.random.default_rng(0).uniform(1, 2, 150).tolist()
    history = [row for coin in coins for row in daily_series(coin, prices)]
    new_rows = [sample(coin, 150 * DAY_MS, 3.0) for coin in coins]
    new_rows.append(sample("a", 40 * DAY_MS + 1, 9.0))
    for rows in (history, new_rows, []):
        source.deliver(rows)
        actual_df = live.catch_up()
    expected_df = with_price_indicators(
        get_daily_prices(make_market_df(spark, *history, *new_rows))
    )
    assert_same_rows(actual_df.drop("timestamp"), expected_df)
    # The 30 recomputed days span two partitions, and the new day's rows are appended to a third.
    assert read_latest_write(live.table).count() == (2 * DAYS_PER_MONTH + 1) * len(
        coins
    )


def test_updated_bar_retracts_alert(spark, tmp_path, warehouse):
    source = StreamInput(spark, tmp_path, "market_hourly")
    live = hourly.live_hourly_alerts(source.stream, warehouse)
    source.deliver([bar("a", 0, 10.0), bar("a", HOUR_MS, 5.0)])
    assert values(live.catch_up(), "alert_type") == ["RSI_OVERSOLD"]
    source.deliver([bar("a", 1, 5.0)])
    assert live.catch_up().isEmpty()


def test_breach_uses_forecast_as_of_bar_time_and_can_be_retracted(
    spark, tmp_path, warehouse
):
    runs = [(0, 1.0, 2.0), (HOUR_MS + 1, 8.0, 9.0), (3 * HOUR_MS, None, 1.0)]
    forecasts = [
        ("a", day(0), 1.0, low, high, millis_to_datetime(T0 + offset_ms))
        for offset_ms, low, high in runs
    ]
    source = StreamInput(spark, tmp_path, "market_hourly")
    forecast_log = create_local_df(spark, forecasts, schemas.FORECASTS)
    live = hourly.live_forecast_breaches(source.stream, warehouse, forecast_log)
    source.deliver([bar("a", hours * HOUR_MS, 3.0 + hours) for hours in range(4)])
    assert values(live.catch_up(), "price", "side") == [
        (3, "above"),
        (4, "above"),
        (5, "below"),
    ]
    source.deliver([bar("a", 1, 2.0)])
    assert values(live.catch_up(), "price") == [4, 5]
