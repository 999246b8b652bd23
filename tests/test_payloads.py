"""Tests for validating response bodies and parsing them into rows."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import T0, chart_body, response, make_responses_df, values
from tickloom.functions.epoch import DAY_MS
from tickloom.jobs.ingest import audit_calls
from tickloom.operators import payloads
from tickloom.operators.bars import hourly_bars
from tickloom.operators.ticks import (
    MAX_TICK_AGE_MS,
    deduplicate_ticks,
    get_latest_quotes,
)

# All response bodies below, including the malformed ones, are synthetic test data.
CHART_VALIDATION_CASES = {
    chart_body([(0, 1.5), (1, None)]): "ok",
    '\n{"x": "]}", "prices": [[1, 1e-9]], "market_caps": [[1,2]], "total_volumes": [[1,3]]} ': "ok",
    '{"error": "try later"}': "no_rows",
    '{"prices": [[1, 1]], "market_caps": null, "total_volumes": [[1, 1]]}': "no_rows",
    '{"prices": [[1, 1]], "market_caps": [[2, 1]], "total_volumes": [[1, 1]]}': "no_rows",
    '{"market_caps": [[1, 1], [2, 1], [1, 1]]}': "repeated_timestamp",
    '{"prices": [[1, 1], [1, 1]], "total_volumes": [[1]]}': "malformed",
    chart_body([(999 * T0, 1)]): "ok",
    **dict.fromkeys(
        [
            '{}],"x":[1',
            '{}],"documents":[{}',
            '{}],"documents":[{},{}',
            "{},{}]}",
            '{},{}],"x":[1',
        ],
        "malformed",
    ),
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "[]",
            "[{}]",
            "7",
            "<html>",
            "{} x",
            "{},{}",
            "{}]}",
            "{'prices': []}",
        ],
        "malformed",
    ),
    **dict.fromkeys(
        (
            f'{{"prices": {series}}}'
            for series in (
                *(
                    '""',
                    "{}",
                    "[1]",
                    "[null]",
                    "[[]]",
                    "[[1]]",
                    "[[1, 2, 3]]",
                    "[[1, 2]",
                ),
                *("[[null, 1]]", "[[1.5, 1]]", '[["1", 1]]', "[[1e300, 1]]"),
                *(
                    '[[1, "2"]]',
                    '[[1, "NaN"]]',
                    "[[1, NaN]]",
                    "[[1, true]]",
                    "[[1, [2]]]",
                ),
            )
        ),
        "malformed",
    ),
}
CANDLE_VALIDATION_CASES = {
    "[[1, 2, 3, 1, null]]": "ok",
    "[]": "no_rows",
    '[[1, 2, 3, 1, 2]]],"x":[1': "malformed",
    "[[1, 2, 3, 1, 2], [1, 2, 3, 1, 2]]": "repeated_timestamp",
    **dict.fromkeys(
        [
            "null",
            "{}",
            "[[1, 2, 3, 1]]",
            '[[1, 2, 3, 1, "n/a"]]',
            "[1, 2, 3, 1, 2]",
            "[][]",
        ],
        "malformed",
    ),
}


def get_verdicts(spark, validator, bodies):
    responses_df = make_responses_df(
        spark, *(response(n, "a", body) for n, body in enumerate(bodies))
    )
    verdicts_df = payloads.verdicts(validator(responses_df))
    return dict(
        zip(
            bodies,
            (verdict for _, verdict in values(verdicts_df, "fetch_id", "verdict")),
        )
    )


def validate_chart_rows(spark, *rows):
    return payloads.screen_charts(
        payloads.distinct_calls(make_responses_df(spark, *rows))
    )


def test_chart_validation_returns_first_matching_verdict(spark):
    assert (
        get_verdicts(spark, payloads.screen_charts, CHART_VALIDATION_CASES)
        == CHART_VALIDATION_CASES
    )


def test_candle_validation_returns_first_matching_verdict(spark):
    assert (
        get_verdicts(spark, payloads.screen_candles, CANDLE_VALIDATION_CASES)
        == CANDLE_VALIDATION_CASES
    )


def test_failed_call_with_valid_body_is_rejected_and_retains_body(spark):
    body = chart_body([(0, 1)])
    calls_df = validate_chart_rows(
        spark, response(1, "a", body, status=429), response(2, "a", body, status=None)
    )
    assert (
        values(payloads.get_unusable_calls(calls_df), "verdict", "body")
        == [("failed_call", body)] * 2
    )
    assert payloads.chart_samples(calls_df).isEmpty()


def test_far_future_timestamp_is_kept_and_double_overflow_becomes_null(spark):
    body = chart_body([(0, 3), (999 * T0, 7.5)]).replace("7.5", "-1e400")
    calls_df = validate_chart_rows(spark, response(1, "a", body))
    samples_df = payloads.chart_samples(calls_df)
    assert values(samples_df, "timestamp", "price") == [(T0, 3), (1000 * T0, None)]
    assert hourly_bars(samples_df).filter("year(hour_ts) > 50000").count() == 1
    assert values(get_latest_quotes(calls_df), "price") == [3]
    candles_df = payloads.screen_candles(
        make_responses_df(spark, response(1, "a", "[[1, 2, 1e400, 1, 2]]"))
    )
    assert values(payloads.explode_candles(candles_df), "open", "high") == [(2, None)]


def test_audit_quarantines_each_unusable_call_once_with_body(spark, warehouse):
    duplicate_ts_body = '{"prices": [[1, 1], [1, 1]]}'
    responses = [response(1, "a", "{}"), response(2, "a", "{}", status=429)]
    responses += [response(3, "a", duplicate_ts_body)] * 2
    feeds = {
        "chart": payloads.screen_charts(make_responses_df(spark, *responses)),
        "candle": payloads.screen_candles(make_responses_df(spark, responses[0])),
    }
    audit_calls(feeds, warehouse)
    assert values(
        warehouse.rejected_by_audit.read(), "feed", "fetch_id", "verdict", "body"
    ) == [
        ("candle", 1, "malformed", "{}"),
        ("chart", 2, "failed_call", "{}"),
        ("chart", 3, "repeated_timestamp", duplicate_ts_body),
    ]


SERIES = st.dictionaries(
    st.integers(T0, T0 + 12),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(charts=st.lists(st.tuples(SERIES, SERIES, SERIES), min_size=15, max_size=25))
def test_series_are_joined_on_timestamp_without_precision_loss(spark, charts):
    bodies = [
        json.dumps(
            dict(zip(payloads.CHART_SERIES, (list(points.items()) for points in chart)))
        )
        for chart in charts
    ]
    calls_df = validate_chart_rows(
        spark, *(response(n, "a", body) for n, body in enumerate(bodies))
    )
    expected_samples, expected_unaligned = [], []
    for fetch_id, chart in enumerate(charts):
        for ts in sorted(set().union(*chart)):
            if all(ts in series for series in chart):
                expected_samples.append(
                    (fetch_id, ts, *(series[ts] for series in chart))
                )
            else:
                expected_unaligned.append(
                    (fetch_id, ts, *(ts in series for series in chart))
                )

    key = ("fetch_id", "timestamp")
    measures = payloads.CHART_SERIES.values()
    assert values(payloads.chart_samples(calls_df), *key, *measures) == expected_samples
    assert (
        values(
            payloads.find_unaligned_timestamps(calls_df),
            *key,
            *(f"has_{m}" for m in measures),
        )
        == expected_unaligned
    )


def test_retention_counts_aligned_samples_regardless_of_point_order(spark):
    chart = json.loads(chart_body([(3, 3), (0, 0), (4, 4), (1, 1), (2, 2)]))
    del chart["market_caps"][2]
    calls_df = validate_chart_rows(spark, response(1, "a", json.dumps(chart)))
    assert values(payloads.chart_samples(calls_df, rows_kept=2), "price") == [2, 3]
    assert values(payloads.chart_samples(calls_df, rows_kept=4), "price") == [
        0,
        1,
        2,
        3,
    ]


def test_latest_usable_call_is_selected_even_if_empty(spark):
    responses_df = make_responses_df(
        spark,
        response(9, "a", chart_body([(0, 1)]), at=1),
        response(2, "a", chart_body([(0, 2)]), at=2),
        *[response(3, "a", chart_body([(0, 3)]), at=2)] * 2,
        response(4, "a", "{", at=3),
        response(5, "b", chart_body([(0, 5)]), at=1),
        response(6, "b", "{}", at=2),
    )
    calls_df = payloads.screen_charts(responses_df)
    assert values(
        payloads.chart_samples(payloads.get_latest_usable_calls(calls_df)), "price"
    ) == [3]


def test_tick_deduplication_keeps_first_call_within_max_age(spark):
    calls_df = validate_chart_rows(
        spark,
        response(2, "a", chart_body([(0, 1), (1, None)]), at=MAX_TICK_AGE_MS + 1),
        response(3, "a", chart_body([(1, 7), (2, 7)]), at=MAX_TICK_AGE_MS + 1),
    )
    ticks_df = deduplicate_ticks(payloads.chart_samples(calls_df))
    assert values(ticks_df, "timestamp", "price") == [(T0 + 1, None), (T0 + 2, 7)]


def test_quote_change_uses_earliest_non_null_price_in_trailing_24_hours(spark):
    points = [(DAY_MS + 2, None), (DAY_MS + 1, 150), (0, 1), (1, 100), (2, 120)]
    calls_df = validate_chart_rows(
        spark,
        response(1, "a", chart_body(points)),
        response(2, "zero", chart_body([(0, 0)])),
        response(3, "unpriced", chart_body([(0, None)])),
    )
    quotes = values(get_latest_quotes(calls_df), "coin_id", "price", "change_24h")
    assert quotes == [("a", 150, 0.5), ("zero", 0, None)]
