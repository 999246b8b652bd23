"""Test named queries against hand-calculated results on small input tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.support import (
    NAN,
    T0,
    assert_same_rows,
    bar,
    candle,
    chart_body,
    daily_series,
    day,
    millis_to_datetime,
    response,
    run,
    sample,
    values,
)
from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.operators.indicators import daily_indicators
from tickloom.plans import history, discover_queries
from tickloom.plans.inputs import iter_daily_loads
from tickloom.sources.datasets import INPUT_SCHEMAS, create_local_df


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a named query on the given tables and returns sorted rows."""

    def run_query(name, **tables):
        for table, rows in tables.items():
            arrow_table = create_local_df(spark, rows, INPUT_SCHEMAS[table]).toArrow()
            pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
        result_df = discover_queries()[name](spark, str(tmp_path))
        return values(result_df, *result_df.columns)

    return run_query


def approx_rows(*rows):
    return [
        tuple(approx(x) if isinstance(x, float) else x for x in row) for row in rows
    ]


def with_null_date(row):
    return (*row[:-1], None)


def alert(coin, value, day_offset, run_number, alert_type="RSI_OVERSOLD"):
    return coin, alert_type, value, "info", day(day_offset), run(run_number)


def forecast(coin, day_offset, price, lower, upper, run_number):
    return coin, day(day_offset), price, lower, upper, run(run_number)


def make_load_rows(*snapshots):
    return [
        (run(run_number), *row)
        for run_number, rows in enumerate(snapshots)
        for row in rows
    ]


ALERT_LOG = [
    alert("a", 1.0, 0, 0),
    alert("gone", 2.0, 0, 0),
    *[alert("a", 9.0, 0, 1)] * 2,
    alert("a", 4.0, 5, 1),
]
LOADS = make_load_rows(
    [sample("a", 0, 4.0), sample("a", 1, None), sample("b", 0, 1.0)],
    [sample("a", 0, 5.0), sample("a", 0, 3.0), sample("a", 1, NAN)],
    [sample("a", 0, 5.0, cap=2.0), sample("a", 1, None), sample("b", 0, 7.0)],
)


def test_price_anomaly_requires_thirty_prior_returns(result_of):
    # Alternating returns of 1 and -0.5 have a mean of 0.25, and each deviates from it by 0.75.
    prices = [1.0, 2.0] * 15 + [1.0]
    rows = daily_series("a", [*prices, 5.0]) + daily_series("mild", [*prices, 4.3])
    rows += daily_series("young", [*prices[1:], 50.0]) + daily_series(
        "flat", [1.0] * 31 + [9.0]
    )
    z_score = (4 - 0.25) / (0.75 * (30 / 29) ** 0.5)
    assert result_of("price_anomalies", market_daily=rows) == approx_rows(
        ("a", day(31), 5, 4, z_score)
    )


def test_volatility_alert_requires_range_above_29th_smallest_of_prior_30(result_of):
    def make_candles(coin, ranges):
        highs = enumerate(1.0 + size for size in ranges)
        return [candle(coin, n * DAY_MS, 1.0, high, 1.0, 1.0) for n, high in highs]

    rows = make_candles("a", [*range(1, 31), 29.5]) + make_candles(
        "tied", [*range(1, 31), 29]
    )
    assert result_of("dynamic_volatility_alerts", ohlc=rows) == [
        ("a", day(30), 29.5, 29)
    ]


def test_forward_returns_use_calendar_days(result_of):
    # Days 1, 2 and 3 are oversold. Days 1 and 2 have a 1-day return; only day 1 has a 7-day return.
    rows = [*daily_series("a", [16.0, 8.0, 4.0, 3.0]), sample("a", 8 * DAY_MS, 12.0)]
    assert result_of("alert_forward_returns", market_daily=rows, ohlc=[]) == [
        ("RSI_OVERSOLD", 1, 2, -0.375, -0.375, 0),
        ("RSI_OVERSOLD", 7, 1, 0.5, 0.5, 1),
    ]


def test_alert_monitor_shows_only_latest_run(result_of):
    expected = [("a", "RSI_OVERSOLD", "info", 2, day(5), 4, run(1))]
    assert result_of("alert_monitor", alert_log=ALERT_LOG) == expected


def test_compacted_log_keeps_retracted_alerts(result_of):
    assert result_of("compact_alert_log", alert_log=ALERT_LOG) == [
        ("a", day(0), "RSI_OVERSOLD", 9, "info", run(0), run(1), 2, True),
        ("a", day(5), "RSI_OVERSOLD", 4, "info", run(1), run(1), 1, True),
        ("gone", day(0), "RSI_OVERSOLD", 2, "info", run(0), run(0), 1, False),
    ]


def test_forecast_accuracy_groups_by_horizon_from_first_date_of_each_run(result_of):
    log = [forecast("a", 0, 12.0, 10.0, 13.0, 0)] * 2 + [
        forecast("a", 1, 15.0, NAN, 30.0, 0)
    ]
    log += [forecast("a", 1, 26.0, 21.0, 30.0, 1), forecast("a", 2, 1.0, 0.0, 2.0, 1)]
    prices = daily_series("a", [10.0, 20.0, 0.0])
    assert result_of(
        "forecast_accuracy", forecast_log=log, market_daily=prices
    ) == approx_rows(("a", 1, 2, 4.0, 0.25, 0.5), ("a", 2, 1, 5.0, 0.25, None))


def test_forecast_overlay_uses_latest_run_per_coin(result_of):
    log = [forecast("a", 5, 1.0, 1.0, 1.0, 0), forecast("b", 5, 2.0, 1.0, 3.0, 0)]
    log += [forecast("a", 0, NAN, 1.0, 3.0, 1)] * 2
    prices = daily_series("a", [7.0, None])
    assert result_of("forecast_overlay", forecast_log=log, market_daily=prices) == [
        ("a", day(0), "actual", 7, None, None, None),
        ("a", day(0), "forecast", None, 1, 3, run(1)),
        ("b", day(5), "forecast", 2, 1, 3, run(0)),
    ]


def test_forecast_eligibility_requires_ten_days_with_prices(result_of):
    rows = daily_series("a", [0.0] * 10 + [None]) + daily_series("b", [1.0] * 9 + [NAN])
    rows.append(with_null_date(sample("c", 0, 1.0)))
    candles = [candle("d", 0, 1.0, 1.0, 1.0, 1.0)]
    assert result_of("forecast_eligibility", market_daily=rows, ohlc=candles) == [
        ("a", "eligible", 10, day(9), day(10), day(23)),
        ("b", "too_short", 9, day(8), None, None),
        ("c", "no_rows", 0, None, None, None),
        ("d", "no_rows", 0, None, None, None),
    ]


def test_hourly_forecast_extrapolates_linear_trend_with_noon_peak(result_of):
    def price(hour):
        return 10.0 + hour + 5 * (hour % 24 == 12)

    # These leave the fit unchanged, with a residual sum of squares of 4 on 23 degrees of freedom.
    residuals = {0: 1, 24: -1, 1: -1, 25: 1}
    rows = [
        bar("a", hour * HOUR_MS, price(hour) + residuals.get(hour, 0))
        for hour in range(48)
    ]
    rows += [bar("short", hour * HOUR_MS, 1.0) for hour in range(47)]
    margin = 1.2816 * (4 / 23) ** 0.5
    expected = [
        (
            "a",
            millis_to_datetime(T0 + hour * HOUR_MS),
            price(hour),
            price(hour) - margin,
            price(hour) + margin,
        )
        for hour in range(48, 72)
    ]
    assert result_of("forecast_hourly", market_hourly=rows) == approx_rows(*expected)


def test_risk_profile_measures_drawdown_from_running_peak(result_of):
    rows = daily_series("a", [2.0, 4.0, 1.0, None, 8.0]) + daily_series(
        "zero", [0.0, 0.0]
    )
    assert result_of("coin_risk_profile", market_daily=rows) == approx_rows(
        ("a", 2, 1.75 / 2**0.5, 1.0, -0.75, 0.75), ("zero", 0, None, None, None, None)
    )


def test_weekly_candle_rollup_can_span_two_months(result_of):
    rows = [
        candle("a", 30 * DAY_MS, 2.0, 5.0, 1.0, 3.0),
        candle("a", 30 * DAY_MS, 4.0, NAN, 2.0, None),
        candle("a", 31 * DAY_MS, 0.0, 9.0, 3.0, 6.0),
        with_null_date(candle("a", 31 * DAY_MS, 7.0, 99.0, 0.0, 7.0)),
    ]
    last_of_january = (4, 5, 1, 3, 1, 1)
    first_of_february = (0, 9, 3, 6, None, 1)
    assert result_of("candle_rollups", ohlc=rows) == [
        ("a", "day", date(2024, 1, 31), *last_of_january),
        ("a", "day", date(2024, 2, 1), *first_of_february),
        ("a", "month", date(2024, 1, 1), *last_of_january),
        ("a", "month", date(2024, 2, 1), *first_of_february),
        ("a", "week", date(2024, 1, 29), 4, 9, 1, 6, 2, 2),
    ]


def test_candles_from_hourly_use_deduplicated_bars(result_of):
    rows = [
        bar("a", 0, 99.0),
        bar("a", 1, 4.0),
        bar("a", HOUR_MS, 6.0),
        bar("a", 2 * HOUR_MS, 3.0),
    ]
    rows += [
        bar("a", 3 * HOUR_MS, 1.0),
        bar("a", 3 * HOUR_MS + 1, None),
        bar("a", DAY_MS, 0.0),
    ]
    candles = [candle("a", DAY_MS, None, None, None, None)]
    assert result_of("candles_from_hourly", market_hourly=rows, ohlc=candles) == [
        ("a", day(0), 4, 6, 3, 3, 0.75, 3, False),
        ("a", day(1), 0, 0, 0, 0, None, 1, True),
    ]


def test_price_timeline_prefers_any_hourly_bar_over_daily_sample(result_of):
    bars = [bar("a", DAY_MS, 5.0), bar("a", DAY_MS + 1, None)]
    samples = daily_series("a", [1.0, 2.0])
    assert result_of("price_timeline", market_daily=samples, market_hourly=bars) == [
        ("a", T0, day(0), "daily", 1, 1),
        ("a", T0 + DAY_MS + 1, day(1), "hourly", None, 1),
    ]


def test_feed_freshness_is_relative_to_latest_row_per_table(result_of):
    samples = [sample("a", 0, 1.0), with_null_date(sample("b", 2 * DAY_MS - 1, None))]
    bars = [bar("a", 3 * HOUR_MS, 1.0), bar("b", 0, 1.0)]
    assert result_of(
        "feed_freshness", market_daily=samples, ohlc=[], market_hourly=bars
    ) == [
        ("a", "market_daily", T0, 2 * DAY_MS - 1, 1),
        ("a", "market_hourly", T0 + 3 * HOUR_MS, 0, 0),
        ("a", "ohlc", None, None, None),
        ("b", "market_daily", T0 + 2 * DAY_MS - 1, 0, 0),
        ("b", "market_hourly", T0, 3 * HOUR_MS, 3),
        ("b", "ohlc", None, None, None),
    ]


def test_arrival_delays_are_rounded_down_and_corrections_are_counted(result_of):
    calls = [response(1, "a", chart_body([(0, 1), (HOUR_MS + 1, 2)]), at=HOUR_MS)] * 2
    calls.append(
        response(2, "a", chart_body([(0, None), (HOUR_MS + 1, 2)]), at=5 * HOUR_MS)
    )
    calls.append(response(3, "a", chart_body([(0, 1)]), status=503))
    actual = result_of("tick_arrival_delays", intraday_payloads=calls)
    assert actual == [(-1, 1, 2, 0), (1, 1, 2, 1)]


def test_snapshot_changes_compare_consecutive_loads(result_of):
    nulls = None, None, None
    assert result_of("snapshot_changes", market_loads=LOADS) == [
        (run(0), f"a|{T0}", "insert", *nulls, 4, 1, 1),
        (run(0), f"a|{T0 + 1}", "insert", *nulls, None, 1, 1),
        (run(0), f"b|{T0}", "insert", *nulls, 1, 1, 1),
        (run(1), f"a|{T0}", "update", 4, 1, 1, 5, 1, 1),
        (run(1), f"b|{T0}", "delete", 1, 1, 1, *nulls),
        (run(2), f"a|{T0}", "update", 5, 1, 1, 5, 2, 1),
        (run(2), f"b|{T0}", "insert", *nulls, 7, 1, 1),
    ]


def test_reinserted_sample_with_new_price_is_not_a_revision(result_of):
    expected = [("a", 2, 1, 2, 0.25), ("b", 1, 0, 0, None)]
    assert result_of("price_revisions", market_loads=LOADS) == expected


def test_coin_list_entries_are_trimmed_and_matched_exactly(result_of):
    actual = result_of(
        "coin_list_coverage",
        coin_lists=[(1, "coin_ids", " a,\ta\n,,A"), (2, "coin_ids", None)],
        market_daily=[*daily_series("a", [None, 1.0]), sample("a", 1, 1.0)],
        ohlc=[with_null_date(candle("a", 0, 1.0, 1.0, 1.0, 1.0))],
    )
    assert actual == [(1, "A", "coin_ids", 1, 0, 0), (1, "a", "coin_ids", 2, 2, 0)]


def test_not_null_check_does_not_fall_back_to_earlier_price(result_of):
    rows = [
        sample("a", 0, 1.0),
        sample("a", 1, NAN),
        sample("b", 0, None),
        sample("b", 1, 1.0),
    ]
    rows += [
        with_null_date(sample("c", 0, 1.0)),
        with_null_date(sample("c", DAY_MS, None)),
    ]
    assert result_of("check_not_null", market_daily=rows) == [
        ("date", "c", None, T0 + DAY_MS),
        ("price", "a", day(0), T0 + 1),
        ("price", "c", None, T0 + DAY_MS),
    ]


def test_unique_key_check_distinguishes_exact_duplicates_from_conflicts(result_of):
    samples = [
        sample("a", 0, NAN),
        with_null_date(sample("a", 0, None)),
        sample("A", 0, 1.0),
    ]
    candles = [candle("a", 0, 1.0, 1.0, 1.0, close) for close in (1.0, 1.0, 2.0)]
    assert result_of("check_unique_key", market_daily=samples, ohlc=candles) == [
        ("market_daily", "a", T0, 2, 1),
        ("ohlc", "a", T0, 3, 2),
    ]


def test_feed_health_counts_coin_as_missed_only_without_usable_calls(result_of):
    # Call 4 simulates a truncated response body.
    calls = [response(1, "a", "{}", status=429), *[response(2, "a", "{}")] * 2]
    calls += [
        response(3, "b", None, status=None),
        response(4, "b", "{", at=HOUR_MS - 1),
    ]
    calls.append(response(5, "b", "{}", at=HOUR_MS))
    assert result_of("stream_feed_health", intraday_payloads=calls) == [
        (millis_to_datetime(T0), 4, 1, 1, 1, 1, 1),
        (millis_to_datetime(T0 + HOUR_MS), 1, 1, 0, 0, 0, 0),
    ]


def test_previews_return_fifty_rows_sorted_uppercase_first(result_of):
    expected_keys = [("Z", day(offset)) for offset in range(30)] + [
        ("a", day(offset)) for offset in range(20)
    ]
    coin_days = [(coin, offset) for coin in "aZ" for offset in reversed(range(30))]

    samples = [
        sample(coin, offset * DAY_MS, float(offset)) for coin, offset in coin_days
    ]
    rows = result_of("preview_indicators", market_daily=samples, ohlc=[])
    assert [row[:2] for row in rows] == expected_keys and rows[-1][9:11] == (16, 9.5)
    log = [forecast(coin, offset, NAN, 1.0, 2.0, 0) for coin, offset in coin_days]
    rows = result_of("preview_forecasts", forecast_log=log)
    assert rows == [(*key, None, 1, 2, run(0)) for key in expected_keys]
    rows = result_of(
        "preview_alerts",
        alert_log=[alert(coin, 1.0, offset, 0) for coin, offset in coin_days],
    )
    assert [(row[0], row[4]) for row in rows] == expected_keys


def test_indicators_as_of_match_fact_table_of_each_load(spark, data_dir):
    for run_ts, market, ohlc in iter_daily_loads(
        spark, data_dir, "market_loads", "ohlc_loads"
    ):
        as_of_df = history.indicators_as_of(spark, data_dir, run_ts)
        assert_same_rows(as_of_df, daily_indicators(market, ohlc))
    assert history.indicators_as_of(spark, data_dir, run(0)).isEmpty()
