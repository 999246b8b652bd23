"""Tests for data quality checks and feed metrics, using deliberately invalid data."""

from tests.support import (
    NAN,
    T0,
    candle,
    day,
    make_market_df,
    ohlc,
    make_prices_df,
    sample,
    values,
)
from tickloom import schemas
from tickloom.functions.epoch import DAY_MS
from tickloom.operators import feeds, quality
from tickloom.sources.datasets import create_local_df


def make_invalid_fact_df(spark):
    rows = [
        *[("a", day(0), 1.0)] * 3,
        ("a", day(1), None),
        ("b", day(1), 1.0),
        ("b", day(2), 1.0),
        *[("b", None, 1.0)] * 2,
    ]
    return create_local_df(spark, rows, "coin_id STRING, date DATE, price DOUBLE")


def test_summary_counts_each_duplicate_key_once(spark):
    fact_df = make_invalid_fact_df(spark)
    summary_df = quality.check_summary(
        fact_df, positive_price=fact_df.filter("price <= 0")
    )
    assert values(summary_df, "check_name", "failures", "should_error") == [
        ("not_null_date", 2, True),
        ("not_null_price", 1, True),
        ("positive_price", 0, False),
        ("unique_coin_date", 2, True),
        ("unique_date", 2, True),
    ]


def test_nulls_count_as_duplicates_in_composite_key_but_not_single_column(spark):
    fact_df = make_invalid_fact_df(spark)
    duplicate_keys_df = quality.repeated_keys(fact_df, schemas.DAY_KEY)
    assert values(duplicate_keys_df, "coin_id", "date", "cnt") == [
        ("a", day(0), 3),
        ("b", None, 2),
    ]
    duplicate_dates_df = quality.find_duplicate_values(fact_df, "date")
    assert values(duplicate_dates_df, "unique_field", "n_records") == [
        (day(0), 3),
        (day(1), 2),
    ]


def test_missing_value_does_not_mask_other_candle_faults(spark):
    candles_df = ohlc(
        spark,
        candle("flat", 0, 1.0, 1.0, 1.0, 1.0),
        *[candle("bad", 0, NAN, 1.0, 2.0, 0.0)] * 2
    )
    assert values(
        quality.count_candle_faults(candles_df), "coin_id", "fault", "row_count"
    ) == [("bad", fault, 2) for fault in sorted(quality.CANDLE_FAULTS)]


def test_gaps_are_bounded_by_days_with_non_null_prices(spark):
    prices_df = make_prices_df(spark, a=[None, 0, None, 5, None, 1, None]).filter(
        "NOT price <=> 5"
    )
    columns = ("gap_start", "gap_end", "missing_days", "null_price_days")
    gaps = values(feeds.find_series_gaps(prices_df), *columns)
    assert gaps == [(day(2), day(4), 3, 2)]


def test_close_is_matched_to_latest_valid_price_within_24_hours_inclusive(spark):
    samples_df = make_market_df(
        spark, sample("a", 5, 2.0), sample("a", 5, 4.0), sample("a", 6, NAN)
    )
    offsets_ms = (4, 5, DAY_MS + 5, DAY_MS + 6)
    candles_df = ohlc(
        spark, *(candle("a", offset, 1.0, 1.0, 1.0, 5.0) for offset in offsets_ms)
    )
    assert values(
        feeds.reconcile_closes(candles_df, samples_df), "timestamp", "deviation"
    ) == [
        (T0 + offset, deviation)
        for offset, deviation in zip(offsets_ms, [None, 0.25, 0.25, None])
    ]


def test_new_session_starts_at_exact_gap_threshold(spark):
    gap_ms = feeds.SESSION_GAP_MS
    timestamps = [0, 0, gap_ms - 1, 2 * gap_ms - 2, 3 * gap_ms - 2]
    polls_df = create_local_df(
        spark, [(n, "a", ts) for n, ts in enumerate(timestamps)], schemas.POLLS
    )
    sessions_df = feeds.sessionize_spans(feeds.aggregate_call_spans(polls_df))
    assert values(sessions_df, "last_fetched_at", "call_count") == [
        (timestamps[3], 4),
        (timestamps[4], 1),
    ]
