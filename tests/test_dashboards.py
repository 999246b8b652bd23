"""Test rankings, coin comparisons and log summaries with ties and missing data."""

import pytest
from pytest import approx

from tests.support import (
    daily_series,
    day,
    make_market_df,
    ohlc,
    make_prices_df,
    run,
    sample,
    values,
)
from tickloom import schemas
from tickloom.functions.epoch import DAY_MS
from tickloom.operators import alert_log, dashboards, history, returns
from tickloom.operators.bars import get_daily_samples
from tickloom.operators.indicators import compute_latest_indicators
from tickloom.sources.datasets import create_local_df

OSCILLATING_PRICES = [100.0, 110.0, 99.0, 120.0] * 4


def make_alert_log_df(spark, *alerts):
    """Build an alert log from (coin, day, value, run) tuples."""
    rows = [
        (coin, "RSI_OVERSOLD", value, "info", day(day_offset), run(n))
        for coin, day_offset, value, n in alerts
    ]
    return create_local_df(spark, rows, schemas.ALERTS)


def test_only_current_coins_with_market_cap_are_ranked_and_ties_share_a_rank(spark):
    market_caps = {"a": 9.0, "b": 9.0, "c": 5.0, "unknown": 0.0}
    current_rows = [sample(coin, DAY_MS, 1.0, cap) for coin, cap in market_caps.items()]
    latest_indicators = compute_latest_indicators(
        make_market_df(spark, *current_rows, sample("stale", 0, 1.0, 9.0)), ohlc(spark)
    )
    assert values(
        dashboards.build_coin_screener(latest_indicators),
        "coin_id",
        "days_behind",
        "cap_rank",
    ) == [
        ("a", 0, 1),
        ("b", 0, 1),
        ("c", 0, 3),
        ("stale", 1, None),
        ("unknown", 0, None),
    ]


def test_leader_requires_market_cap_and_ties_break_by_code_point(spark):
    samples = make_market_df(
        spark,
        sample("a", 0, 1.0, 4.0),
        sample("Z", 0, 1.0, 4.0),
        sample("a", DAY_MS, 2.0, 0.0),
    )
    overview = dashboards.build_market_overview(get_daily_samples(samples))
    assert values(overview, "date", "leader", "leader_share", "rising") == [
        (day(0), "Z", 0.5, 0),
        (day(1), None, None, 1),
    ]


def test_top_movers_are_ranked_by_largest_price_change(spark):
    last_prices = {"b": 3, "a": 3, "small": 2.1, "flat": 2, "down": 1}
    prices = make_prices_df(
        spark,
        **{coin: [2] * 7 + [last_price] for coin, last_price in last_prices.items()}
    )
    movers = values(
        dashboards.get_top_movers(prices, places=2), "side", "place", "coin_id"
    )
    assert movers == [("gainer", 1, "a"), ("gainer", 2, "b"), ("loser", 1, "down")]


def test_correlation_matrix_includes_pairs_with_undefined_correlation(spark):
    prices_by_coin = {
        "a": OSCILLATING_PRICES,
        "b": [2 * price for price in OSCILLATING_PRICES],
        "new": [1.0],
        "pegged": [1.0] * 16,
    }
    samples = make_market_df(
        spark, *(row for item in prices_by_coin.items() for row in daily_series(*item))
    )
    correlations = returns.compute_correlation_matrix(samples, list(prices_by_coin))
    assert correlations.count() == 6
    assert values(
        correlations.filter("coin_a = 'a'"), "coin_b", "shared_days", "correlation"
    ) == [
        ("b", 15, approx(1)),
        ("new", 0, None),
        ("pegged", 15, None),
    ]
    with pytest.raises(ValueError, match="at most"):
        returns.compute_correlation_matrix(samples, [str(i) for i in range(1000)])


def test_beta_is_null_against_a_pegged_benchmark(spark):
    prices = make_prices_df(spark, a=OSCILLATING_PRICES, pegged=[1] * 16)
    assert values(returns.compute_market_beta(prices, "pegged"), "beta") == [None, None]
    assert values(returns.compute_market_beta(prices, "a"), "beta", "correlation") == [
        (0, None),
        (approx(1), approx(1)),
    ]


def test_alert_diff_tracks_withdrawn_and_reraised_alerts_but_ignores_value_changes(
    spark,
):
    log = make_alert_log_df(spark, *(("steady", 0, 20.0 + n, n) for n in range(3)))
    log = log.union(
        make_alert_log_df(
            spark, ("back", 0, 5.0, 0), ("back", 0, 6.0, 2), ("back", 0, 6.0, 2)
        )
    )
    columns = ("coin_id", "alert_run_ts", "change_type", "alert_value")
    assert values(alert_log.diff_alert_runs(log), *columns) == [
        ("back", run(0), "raised", 5),
        ("back", run(1), "withdrawn", 5),
        ("back", run(2), "raised", 6),
        ("steady", run(0), "raised", 20),
    ]


def test_day_missing_from_latest_run_splits_an_episode(spark):
    log = make_alert_log_df(
        spark, ("a", 0, 20.0, 1), ("a", 1, 10.0, 1), ("a", 2, 1.0, 0), ("a", 3, 25.0, 1)
    )
    episodes = values(
        alert_log.group_alert_episodes(log), "start_date", "day_count", "peak_value"
    )
    assert episodes == [(day(0), 2, 10), (day(3), 1, 25)]


def test_as_of_price_lookup_does_not_fall_back_to_older_loads(spark):
    loads = [(1, "a", 1.0), (2, "other", 1.0), (4, "a", 1.0)]
    rows = [
        (run(day_offset), *sample(coin, 0, price)) for day_offset, coin, price in loads
    ]
    alerts = make_alert_log_df(
        spark, *(("a", 0, 20.0, day_offset) for day_offset in (0, 1, 3))
    )
    as_of_prices = history.get_alert_prices_as_of(
        alerts, create_local_df(spark, rows, schemas.MARKET_LOADS)
    )
    assert values(
        as_of_prices, "alert_run_ts", "known_run_ts", "price_then", "restated"
    ) == [
        (run(0), None, None, True),
        (run(1), run(1), 1, False),
        (run(3), run(2), None, True),
    ]
