"""Tests for bars, the indicator fact table and alerts, using hand-calculated expected values."""

import pytest
from pytest import approx

from tests.support import (
    NAN,
    T0,
    assert_same_rows,
    bar,
    candle,
    daily_series,
    day,
    make_market_df,
    ohlc,
    make_prices_df,
    sample,
    values,
)
from tickloom import schemas
from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.operators import alerts, bars, smoothing
from tickloom.operators.dashboards import chart_series
from tickloom.operators.indicators import (
    Lookbacks,
    daily_indicators,
    with_price_indicators,
)
from tickloom.plans.inputs import read_raw_tables
from tickloom.sources.datasets import create_local_df

PRICES = [100.0, 102.0, 101.0, 105.0, 105.0, 103.0, 108.0, 110.0]


def collect_sorted_by_date(df, column):
    return [value for _, value in values(df, "date", column)]


def test_hourly_bars_skip_nulls_and_sum_volume(spark):
    ticks_df = make_market_df(
        spark,
        sample("a", HOUR_MS - 1, None, 1020.0, 30.0),
        sample("a", 0, 100.0, 1000.0, 10.0),
        sample("a", HOUR_MS // 2, 101.0, 1010.0, 20.0),
        sample("a", HOUR_MS, 103.0, NAN, None),
    )
    assert values(
        bars.hourly_bars(ticks_df), "timestamp", *schemas.MARKET_MEASURES
    ) == [
        (T0 + HOUR_MS - 1, 101, 1020, 60),
        (T0 + HOUR_MS, 103, None, 0),
    ]


def test_deduplicate_bars_keeps_top_ranked_row_without_merging_columns(spark):
    duplicates = [
        bar("a", 1, 9.0, volume=9.0),
        bar("a", 2, None, volume=5.0),
        bar("a", 2, 8.0, volume=NAN),
    ]
    deduplicated_df = bars.deduplicate_bars(
        create_local_df(spark, duplicates, schemas.MARKET_HOURLY)
    )
    assert values(deduplicated_df, "price", "volume") == [(None, 5.0)]


def test_daily_price_uses_last_sample_even_if_null(spark):
    samples_df = make_market_df(
        spark,
        *(
            sample("late_null", offset_ms, price)
            for offset_ms, price in [(0, 100.0), (1, None)]
        ),
        *(sample("tie", 0, price) for price in (1.0, NAN, 2.0, None)),
        (T0, 5.0, 1.0, 1.0, "undated", None),
    )
    prices = values(bars.get_daily_prices(samples_df), "coin_id", "price")
    assert prices == [("late_null", None), ("tie", 2)]


def test_daily_candle_aggregates_intraday_candles(spark):
    candles_df = ohlc(
        spark,
        candle("a", 2, 107.0, 107.0, 98.0, 101.0),
        candle("a", 0, 100.0, 104.0, 99.0, 103.0),
        candle("a", 0, NAN, NAN, None, 200.0),
        candle("a", 1, 103.0, 108.0, 102.0, 107.0),
    )
    fact_df = daily_indicators(make_market_df(spark, sample("a", 0, 1.0)), candles_df)
    assert values(fact_df, *schemas.CANDLE_MEASURES) == [(100, 108, 98, 101)]
    assert values(fact_df, "intraday_range_pct") == [0.1]


@pytest.mark.parametrize("days_apart", [1, 5])
def test_indicators_use_row_based_lookbacks_and_allow_partial_windows(
    spark, days_apart
):
    samples = [
        sample("a", n * days_apart * DAY_MS, price) for n, price in enumerate(PRICES)
    ]
    fact_df = daily_indicators(make_market_df(spark, *samples), ohlc(spark))
    indicators = fact_df.orderBy("date").toArrow().to_pydict()
    first_week = [100, 101, 101, 102, 102.6, 102.666667, 103.428571]
    assert indicators["avg_price_7d"] == approx([*first_week, 104.857143])
    assert indicators["avg_price_30d"] == approx([*first_week, 104.25])
    assert indicators["rsi_strength_14d"] == approx(
        [None, None, 66.666667, 85.714286, 85.714286, 66.666667, 78.571429, 81.25]
    )
    assert indicators["price_momentum_7d"] == [None] * 7 + [10]
    assert indicators["price_return_7d_pct"] == approx([None] * 7 + [0.1])


def test_rsi_is_null_without_losses_and_zero_without_gains(spark):
    df = with_price_indicators(make_prices_df(spark, up=[1, 2, 2], down=[3, 2, 1]))
    assert (
        collect_sorted_by_date(df.filter("coin_id = 'up'"), "rsi_strength_14d")
        == [None] * 3
    )
    assert collect_sorted_by_date(
        df.filter("coin_id = 'down'"), "rsi_strength_14d"
    ) == [None, 0, 0]


def test_lookbacks_are_configurable_and_division_by_zero_returns_null(spark):
    df = with_price_indicators(
        make_prices_df(spark, a=[0, 2, 6]), lookbacks=Lookbacks(2, 3, 2, 1)
    )
    assert collect_sorted_by_date(df, "avg_price_7d") == [0, 1, 4]
    assert collect_sorted_by_date(df, "price_return_7d_pct") == [None, None, 2]


@pytest.mark.parametrize(
    ("how", "averages"), [("left", [100, 105, 120]), ("inner", [100, 125])]
)
def test_join_type_determines_days_included_in_windows(spark, how, averages):
    samples_df = make_market_df(spark, *daily_series("a", [100.0, 110.0, 150.0]))
    candles_df = ohlc(
        spark, *(candle("a", n * DAY_MS, 1.0, 1.0, 1.0, 1.0) for n in (0, 2, 3))
    )
    assert (
        collect_sorted_by_date(
            daily_indicators(samples_df, candles_df, how=how), "avg_price_7d"
        )
        == averages
    )


def test_chart_lookback_includes_rows_before_start_date(spark):
    samples_df = make_market_df(
        spark, *daily_series("a", PRICES), *daily_series("b", PRICES)
    )
    chart_df = chart_series(samples_df, ohlc(spark), day(3), day(4), coins=["a"])
    assert collect_sorted_by_date(chart_df, "avg_price_7d") == [102, 102.6]


def test_indicators_are_unaffected_by_row_order_duplicates_and_other_coins(
    spark, data_dir
):
    samples_df, candles_df = read_raw_tables(spark, data_dir)
    shuffled_df = daily_indicators(
        samples_df.union(samples_df).repartition(5), candles_df, coins="zorvaquin"
    )
    assert_same_rows(
        shuffled_df,
        daily_indicators(samples_df, candles_df).filter("coin_id = 'zorvaquin'"),
    )


def test_fact_table_plan_uses_predicate_pushdown_partial_aggregation_and_three_shuffles(
    spark, data_dir, capsys
):
    daily_indicators(*read_raw_tables(spark, data_dir), coins="zorvaquin").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("EqualTo(coin_id,zorvaquin)") == 2
    assert plan.count("[partial_max(") == 2
    assert plan.count("hashpartitioning(") == 3
    assert "Broadcast" not in plan


def test_alert_thresholds_are_exclusive(spark):
    fact_df = create_local_df(
        spark,
        [
            ("falling", day(0), 20.0, 90.0, 100.0, 0.06),
            ("rising", day(0), 71.0, 101.0, 100.0, 0.01),
            ("upper_edge", day(0), 70.0, 0.1 + 0.2, 0.3, 0.05),
            ("lower_edge", day(0), 30.0, 1.0, 1.0, None),
            ("missing", day(0), NAN, NAN, 1.0, NAN),
            ("undated", None, 99.0, 2.0, 1.0, 1.0),
        ],
        "coin_id STRING, date DATE, rsi_strength_14d DOUBLE, avg_price_7d DOUBLE, "
        "avg_price_30d DOUBLE, intraday_range_pct DOUBLE",
    )
    columns = ("coin_id", "alert_type", "alert_value", "alert_level")
    assert values(alerts.generate_daily_alerts(fact_df), *columns) == [
        ("falling", "BEARISH_TREND", 10, "warning"),
        ("falling", "HIGH_VOLATILITY", 0.06, "warning"),
        ("falling", "RSI_OVERSOLD", 20, "info"),
        ("rising", "BULLISH_TREND", 1, "info"),
        ("rising", "RSI_OVERBOUGHT", 71, "warning"),
    ]
    lenient_alerts_df = alerts.generate_daily_alerts(
        fact_df, alerts.Thresholds(80, 10, 0.1)
    )
    assert values(lenient_alerts_df, "alert_type") == ["BEARISH_TREND", "BULLISH_TREND"]


def test_initial_trend_is_not_a_crossover(spark):
    crossovers_df = alerts.detect_trend_crossovers(
        make_prices_df(spark, a=[10] * 7 + [11, 11, 2, 2, 90])
    )
    assert values(crossovers_df, "date", "direction") == [
        (day(9), "bearish"),
        (day(11), "bullish"),
    ]


def test_ema_is_exact_for_long_series_and_constant_prices(spark):
    long_series = [1 + n % 17 for n in range(4000)]
    ema_df = smoothing.compute_exponential_averages(
        make_prices_df(spark, long=long_series, frozen=[0.1] * 40)
    )
    expected = [1.0]
    for price in long_series[1:]:
        expected.append(expected[-1] + 2 / 31 * (price - expected[-1]))
    assert (
        collect_sorted_by_date(ema_df.filter("coin_id = 'long'"), "ema_30") == expected
    )
    assert set(
        collect_sorted_by_date(ema_df.filter("coin_id = 'frozen'"), "ema_30")
    ) == {0.1}


def test_wilder_rsi_starts_on_fifteenth_row(spark):
    rsi_df = smoothing.compute_wilder_rsi(
        make_prices_df(spark, a=[1, 2] * 8, short=[1])
    )
    assert collect_sorted_by_date(rsi_df.filter("coin_id = 'a'"), "rsi") == approx(
        [None] * 14 + [50, 750 / 14]
    )
    assert collect_sorted_by_date(rsi_df.filter("coin_id = 'short'"), "rsi") == [None]


def test_forward_fill_applies_only_between_first_and_last_non_null_price(spark):
    filled_df = smoothing.forward_fill_prices(
        make_prices_df(spark, a=[None, 4, None, None, 0, None])
    )
    assert values(filled_df, "date", "price", "age_days", "avg_price_7d") == [
        (day(1), 4, 0, 4),
        (day(2), 4, 1, 4),
        (day(3), 4, 2, 4),
        (day(4), 0, 0, 3),
    ]
