"""Tests for per-coin forecasts, using synthetic series and holdout periods of the sample data."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import assert_same_rows, day, make_prices_df, values
from tickloom.models import comparison, linear, trend
from tickloom.plans import forecasts, inputs
from tickloom.sources.datasets import read_table

WEEKDAY_OFFSETS = np.array([0, 3, -2, 0, 1, 5, -4])


def linear_trend_with_seasonality(days):
    days = np.asarray(days)
    return 100 + 2 * days + WEEKDAY_OFFSETS[days % 7]


def piecewise_trend(days):
    days = np.asarray(days)
    return 200 + days - 2.5 * np.maximum(days - 120, 0)


def collect_by_coin(df, sort_column):
    return dict(list(df.toPandas().sort_values(sort_column).groupby("coin_id")))


@pytest.fixture(scope="module")
def sample_prices(spark, data_dir):
    prices_df = inputs.prices(spark, data_dir).where("price IS NOT NULL")
    return collect_by_coin(prices_df.selectExpr("*", "unix_date(date) AS t"), "date")


def linear_forecast(history: pd.DataFrame, t):
    last_t = history["t"].iloc[-1]
    return np.polyval(
        np.polyfit(history["t"] - last_t, history["price"], 1), t - last_t
    )


@pytest.mark.parametrize("model", [trend.trend_forecast, linear.weekly_line_forecast])
def test_extrapolates_linear_trend_with_weekly_seasonality_at_any_scale(spark, model):
    cases = {"month": (28, 1), "tiny": (90, 1e-12), "years": (800, 1e3)}
    series = {
        name: linear_trend_with_seasonality(range(n)) * scale
        for name, (n, scale) in cases.items()
    }
    with_gaps_df = make_prices_df(spark, **series).where(
        "coin_id = 'month' OR day(date) NOT IN (4, 5)"
    )
    predictions = collect_by_coin(model(with_gaps_df), "forecast_date")
    for name, (n, scale) in cases.items():
        assert list(predictions[name]["forecast_date"]) == [
            day(t) for t in range(n, n + 14)
        ]
        for column in ("price_pred", "price_pred_lower", "price_pred_upper"):
            expected = linear_trend_with_seasonality(range(n, n + 14))
            np.testing.assert_allclose(
                predictions[name][column] / scale, expected, rtol=1e-4
            )


def test_prediction_intervals_are_finite_and_ordered_for_degenerate_series(spark):
    prices_df = make_prices_df(
        spark,
        zero=[0] * 40,
        frozen=[0.1] * 40,
        collapsed=[5] * 30 + [0] * 10,
        spike=[1] * 9 + [1e5],
        one_weekday=[1 + n / 10 if n % 7 == 0 else None for n in range(70)],
        long_gap=[1, 2, 1, 2, 1] + [None] * 500 + [3, 4, 3, 4, 3],
        wide=np.geomspace(1e5, 1e-10, 300),
    )
    forecast_pdf = trend.trend_forecast(prices_df).toPandas()
    intervals = forecast_pdf[
        ["price_pred_lower", "price_pred", "price_pred_upper"]
    ].to_numpy()
    assert (
        intervals.shape == (7 * 14, 3)
        and np.isfinite(intervals).all()
        and (np.diff(intervals) >= 0).all()
    )
    assert set(intervals[forecast_pdf["coin_id"] == "frozen"].flat) == {0.1}
    assert set(intervals[forecast_pdf["coin_id"] == "zero"].flat) == {0}


def test_trend_model_adapts_to_changepoint_and_ignores_noise(spark):
    noise = np.random.default_rng(0).normal(0, 1, 200)
    prices_df = make_prices_df(
        spark,
        bent=piecewise_trend(range(200)) + noise,
        straight=np.arange(200, 400) + noise,
    )

    changepoints = collect_by_coin(
        trend.changepoints(trend.fit_trends(prices_df)), "changepoint_date"
    )
    assert list(changepoints) == ["bent"]
    assert all(
        day(110) <= date <= day(130)
        for date in changepoints["bent"]["changepoint_date"]
    )
    assert changepoints["bent"]["slope_before"].iloc[0] == approx(1, abs=0.05)
    assert changepoints["bent"]["slope_after"].iloc[-1] == approx(-1.5, abs=0.05)

    predictions = collect_by_coin(trend.trend_forecast(prices_df), "forecast_date")
    np.testing.assert_allclose(
        predictions["bent"]["price_pred"], piecewise_trend(range(200, 214)), rtol=0.02
    )
    assert predictions["bent"]["trend_sd"].is_monotonic_increasing
    assert (
        predictions["bent"]["trend_sd"].iloc[-1]
        > 10 * predictions["straight"]["trend_sd"].iloc[-1]
    )


def test_trend_model_detects_and_adapts_to_late_changepoints(spark):
    days = np.arange(744)
    noise = np.random.default_rng(0).normal(0, 1, 730)
    true_trends = {
        str(knot): 1000 + days - 4 * np.maximum(days - knot, 0)
        for knot in (620, 657, 701)
    }
    prices_df = make_prices_df(
        spark,
        **{knot: true_trend[:730] + noise for knot, true_trend in true_trends.items()},
    )
    changepoints = collect_by_coin(
        trend.changepoints(trend.fit_trends(prices_df)), "changepoint_date"
    )
    predictions = collect_by_coin(trend.trend_forecast(prices_df), "forecast_date")
    for knot, true_trend in true_trends.items():
        (detected,) = changepoints[knot].itertuples()
        assert abs((detected.changepoint_date - day(knot)).days) <= 10
        assert (detected.slope_before, detected.slope_after) == approx((1, -3), abs=0.2)
        np.testing.assert_allclose(
            predictions[knot]["price_pred"], true_trend[730:], atol=5
        )


def test_old_noise_widens_prediction_interval_less_than_recent_noise(spark):
    noise = np.random.default_rng(0).normal(0, 3, 150)
    zeros = np.zeros(150)
    signal = linear_trend_with_seasonality(range(300))
    prices_df = make_prices_df(
        spark, old=signal + np.r_[noise, zeros], recent=signal + np.r_[zeros, noise]
    )
    noise_sd = dict(
        values(trend.trend_forecast(prices_df, horizon=1), "coin_id", "noise_sd")
    )
    assert 0.4 < noise_sd["old"] < 1 and noise_sd["recent"] == approx(3, rel=0.2)


def test_yearly_seasonality_requires_two_years_of_history(spark):
    days = np.arange(745)
    yearly = 30 * np.sin(2 * np.pi * days / 365.25 + 1)
    series = linear_trend_with_seasonality(days) + yearly
    prices_df = make_prices_df(
        spark, long=series[:731], short=series[:730], skipped=series[:9]
    )
    components = collect_by_coin(trend.decompose_prices(prices_df), "date")
    assert list(components) == ["long", "short"]
    assert (
        not components["short"]["has_yearly"].any()
        and not components["short"]["yearly"].any()
    )

    long_pdf = components["long"]
    weekly = WEEKDAY_OFFSETS[days % 7] - WEEKDAY_OFFSETS.mean()
    assert (
        list(long_pdf["date"]) == [day(n) for n in days]
        and long_pdf["has_yearly"].all()
    )
    np.testing.assert_allclose(long_pdf["price"], np.where(days < 731, series, np.nan))
    for column, expected in {
        "yearly": yearly,
        "weekly": weekly,
        "price_pred": series,
    }.items():
        np.testing.assert_allclose(long_pdf[column], expected, atol=0.01)


def test_decomposition_fits_trending_sample_coins(spark, data_dir):
    trending_df = (
        read_table(spark, data_dir, "market_trends").select("coin_id").distinct()
    )
    components_df = forecasts.forecast_components(spark, data_dir).join(
        trending_df, "coin_id"
    )
    is_close = []
    for coin_pdf in collect_by_coin(components_df, "date").values():
        component_sum = coin_pdf["trend"] + coin_pdf["weekly"] + coin_pdf["yearly"]
        np.testing.assert_allclose(component_sum, coin_pdf["price_pred"])
        assert coin_pdf["weekly"].iloc[-7:].sum() == approx(
            0, abs=1e-9 * coin_pdf["price"].max()
        )
        if coin_pdf["price"].count() >= 100:
            error = (coin_pdf["price_pred"] - coin_pdf["price"]).abs().median()
            is_close.append(error < coin_pdf["price"].diff().abs().median())
    assert len(is_close) >= 30 and np.mean(is_close) >= 0.95


@pytest.mark.parametrize("persistence", [0.0, 0.7, 1.0])
def test_prediction_interval_covers_about_80_percent_of_holdout_prices(
    spark, persistence
):
    ar_noise = np.random.default_rng(0).normal(0, 1, (150, 300))
    for t in range(1, 300):
        ar_noise[:, t] += persistence * ar_noise[:, t - 1]
    series = {
        f"coin{n}": linear_trend_with_seasonality(range(300)) + noise
        for n, noise in enumerate(ar_noise)
    }
    backtest_pdf = trend.backtest(make_prices_df(spark, **series)).toPandas()
    in_interval = backtest_pdf["price"].between(
        backtest_pdf["price_pred_lower"], backtest_pdf["price_pred_upper"]
    )
    assert in_interval.mean() == approx(0.8, abs=0.07)


def test_forecast_is_independent_of_other_coins_and_holdout_prices(spark):
    random_walks = 100 + np.random.default_rng(0).normal(0, 1, (3, 120)).cumsum(axis=1)
    single_coin_df = trend.backtest(make_prices_df(spark, a=random_walks[0]))
    modified_series = np.concatenate([random_walks[0, :-14], random_walks[1, -14:]])
    prices_df = make_prices_df(
        spark, z=random_walks[2], a=modified_series, b=random_walks[1, :50]
    )
    multi_coin_df = trend.backtest(prices_df.repartition(3))
    columns = [name for name in single_coin_df.columns if name != "price"]
    assert values(multi_coin_df.where("coin_id = 'a'"), *columns) == values(
        single_coin_df, *columns
    )


def test_forecast_starts_closer_to_last_price_than_linear_baseline(
    spark, data_dir, sample_prices
):
    forecast_df = forecasts.forecast_prices(spark, data_dir)
    expected_keys_df = forecasts.forecast_linear_weekly(spark, data_dir).select(
        "coin_id", "forecast_date"
    )
    assert_same_rows(forecast_df.select(*expected_keys_df.columns), expected_keys_df)

    predictions = collect_by_coin(forecast_df, "forecast_date")
    model_deviations = []
    baseline_deviations = []
    for coin, history in sample_prices.items():
        last_row = history.iloc[-1]
        if len(history) >= 100 and last_row["price"] > 0:
            model_deviations.append(
                abs(predictions[coin]["price_pred"].iloc[0] / last_row["price"] - 1)
            )
            baseline_deviations.append(
                abs(linear_forecast(history, last_row["t"] + 1) / last_row["price"] - 1)
            )
    assert len(model_deviations) >= 30 and np.median(
        model_deviations
    ) < 0.25 * np.median(baseline_deviations)


def test_backtest_covers_every_holdout_day_and_beats_linear_baseline(
    spark, data_dir, sample_prices
):
    results = collect_by_coin(forecasts.forecast_backtest(spark, data_dir), "date")
    model_errors = []
    baseline_errors = []
    for coin, history in sample_prices.items():
        cutoff = history["t"].iloc[-1] - 14
        train_pdf = history[history["t"] <= cutoff]
        holdout_pdf = history[history["t"] > cutoff]
        if len(train_pdf) < 10:
            assert coin not in results
            continue
        assert list(results[coin]["horizon_days"]) == list(holdout_pdf["t"] - cutoff)
        assert set(results[coin]["naive_pred"]) == {train_pdf["price"].iloc[-1]}
        if len(train_pdf) >= 100 and (holdout_pdf["price"] > 0).all():
            model_errors.extend(
                abs(results[coin]["price_pred"] / results[coin]["price"] - 1)
            )
            baseline_errors.extend(
                abs(
                    linear_forecast(train_pdf, holdout_pdf["t"]) / holdout_pdf["price"]
                    - 1
                )
            )
    assert np.median(model_errors) < 0.5 * np.median(baseline_errors)


def test_prediction_intervals_never_narrow_with_horizon(spark, data_dir):
    uncertainty = collect_by_coin(
        forecasts.forecast_trend_uncertainty(spark, data_dir), "horizon_days"
    )
    for coin_pdf in uncertainty.values():
        assert np.hypot(
            coin_pdf["noise_sd"], coin_pdf["trend_sd"]
        ).is_monotonic_increasing


def test_slopes_match_between_consecutive_changepoints(spark, data_dir):
    changepoints = collect_by_coin(
        forecasts.trend_changepoints(spark, data_dir), "changepoint_date"
    )
    assert len(changepoints) > 10
    for coin_pdf in changepoints.values():
        np.testing.assert_allclose(
            coin_pdf["slope_before"][1:], coin_pdf["slope_after"][:-1], rtol=1e-6
        )


def test_autoregression_extrapolates_steady_growth_and_clips_phi_for_oscillations(
    spark,
):
    prices_df = make_prices_df(
        spark, steady=2.0 ** np.arange(10), swinging=[1, 2] * 6, zero=[0] * 12
    )
    predictions = collect_by_coin(
        linear.autoregressive_forecast(prices_df, horizon=2), "forecast_date"
    )
    assert list(predictions) == ["steady", "swinging"]
    assert list(predictions["steady"]["price_pred"]) == approx([1024, 2048])
    assert (set(predictions["steady"]["phi"]), set(predictions["swinging"]["phi"])) == (
        {0},
        {-0.99},
    )


def test_leaderboard_scores_all_models_on_same_days(spark):
    prices_df = make_prices_df(
        spark, a=linear_trend_with_seasonality(range(70)), short=range(1, 20)
    )
    leaderboard_df = comparison.build_leaderboard(prices_df)
    assert values(leaderboard_df, "scored_count") == [1] * len(comparison.MODELS) * 14
    errors = dict(
        values(leaderboard_df.where("horizon_days = 14"), "model", "median_error")
    )
    assert (errors["trend"], errors["weekly_line"]) == approx((0, 0), abs=1e-6)
    assert errors["last_price"] == approx(28 / linear_trend_with_seasonality(69))


def test_sample_leaderboard_ranks_trend_model_above_linear_baseline(spark, data_dir):
    leaderboard_pdf = forecasts.forecast_leaderboard(spark, data_dir).toPandas()
    counts, errors = (
        leaderboard_pdf.pivot(index="horizon_days", columns="model", values=name)
        for name in ("scored_count", "median_error")
    )
    assert errors.shape == (14, len(comparison.MODELS))
    assert (counts.nunique(axis=1) == 1).all() and counts.min(axis=None) > 50
    assert (errors["trend"] < errors["weekly_line"]).all()


@pytest.mark.parametrize(
    ("name", "scans"), [("forecast_backtest", 1), ("forecast_leaderboard", 0)]
)
def test_holdout_split_does_not_rescan_prices(spark, data_dir, capsys, name, scans):
    getattr(forecasts, name)(spark, data_dir).explain()
    assert capsys.readouterr().out.count("market_daily.parquet") == scans
