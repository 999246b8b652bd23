"""Tests for time conversions, floating-point comparisons and coin lists."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.support import NAN, make_market_df, sample, values
from tickloom.functions.coins import filter_coins, parse_coin_list, split_coin_list
from tickloom.functions.epoch import epoch_hours, utc_date, utc_hour, utc_literal
from tickloom.functions.measures import exceeds, nan_to_null
from tickloom.sources.datasets import create_local_df

# 02:30 UTC on a day when the European DST transition skips 02:30 local time.
DST_GAP_MS = 1_743_301_800_000


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "Asia/Kolkata", "America/Los_Angeles"]
)
def test_dates_and_hours_are_utc_in_any_session_timezone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    df = create_local_df(session, [(-1,), (0,), (DST_GAP_MS,)], "at BIGINT")
    converted_df = df.select(utc_date("at").alias("day"), utc_hour("at").alias("hour"))
    assert values(
        converted_df.withColumn("number", epoch_hours("hour")), "day", "hour", "number"
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23), -1),
        (date(1970, 1, 1), datetime(1970, 1, 1), 0),
        (date(2025, 3, 30), datetime(2025, 3, 30, 2), DST_GAP_MS // 3_600_000),
    ]


def test_timezone_aware_run_timestamp_is_stored_as_utc(spark):
    local_ts = datetime(2025, 3, 30, 4, 30, 0, 7, timezone(timedelta(hours=2)))
    stored_ts = spark.range(1).select(utc_literal(local_ts)).first()[0]
    assert stored_ts == datetime(2025, 3, 30, 2, 30, 0, 7)


def test_exceeds_ignores_rounding_error_at_any_scale(spark):
    pairs = [
        (0.1 + 0.2, 0.3),
        (1e5 + 1e-5, 1e5),
        (2e-12, 1e-12),
        (0.0, 0.0),
        (None, 1.0),
    ]
    df = create_local_df(spark, pairs, "a DOUBLE, b DOUBLE")
    results = [row[0] for row in df.select(exceeds(col("a"), col("b"))).collect()]
    assert results == [False, False, True, False, None]


def test_nan_becomes_null(spark):
    df = nan_to_null(make_market_df(spark, sample("a", 0, NAN, 2.0, NAN)))
    assert values(df, "price", "market_cap", "volume") == [(None, 2.0, None)]


def test_coin_lists_parse_identically_in_settings_and_tables(spark):
    text = " a ,\tB\r\n,, o'c ,a,\xa0d"
    entries = (
        create_local_df(spark, [(text,)], "csv STRING")
        .select(split_coin_list("csv"))
        .first()[0]
    )
    assert entries == parse_coin_list(text) == ["a", "B", "o'c", "a", "\xa0d"]
    assert parse_coin_list(" ALL ") is None
    assert parse_coin_list(" , ") == []


@pytest.mark.parametrize(
    ("coins", "kept"),
    [
        (None, ["A", "a", "o'c"]),
        ("ALL", ["A", "a", "o'c"]),
        ("a", ["a"]),
        (["o'c"], ["o'c"]),
        ([], []),
    ],
)
def test_filter_coins_matches_exact_ids(spark, coins, kept):
    df = make_market_df(spark, *(sample(coin, 0, 1.0) for coin in ("a", "A", "o'c")))
    assert values(filter_coins(df, coins), "coin_id") == kept
