"""Tests for batch job outputs, failure recovery and idempotency."""

from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    NAN,
    T0,
    SimulatedCrash,
    assert_same_rows,
    bar,
    candle,
    chart_body,
    daily_series,
    day,
    read_latest_write,
    make_market_df,
    ohlc,
    make_prices_df,
    remove_superseded,
    response,
    make_responses_df,
    run,
    sample,
    stopping_before_publishing,
    values,
)
from tickloom import schemas
from tickloom.errors import NoIndicatorRowsError
from tickloom.functions.epoch import DAY_MS, HOUR_MS
from tickloom.jobs import ingest, signals, transform
from tickloom.operators.history import get_versions_as_of
from tickloom.operators.indicators import daily_indicators, join_daily_inputs
from tickloom.operators.merging import (
    find_changed_coins,
    compute_fact_changes,
    compute_input_checksums,
)
from tickloom.sources.datasets import create_local_df
from tickloom.sources.tables import DAYS_PER_MONTH

NULL_DATE_ROW = (T0, 1.0, 1.0, 1.0, "undated", None)


def make_fact_df(spark, **series):
    rows = [
        row for coin, prices in series.items() for row in daily_series(coin, prices)
    ]
    return daily_indicators(make_market_df(spark, *rows), ohlc(spark))


def test_full_load_overwrites_table_except_during_outage(spark, warehouse):
    body = chart_body([(0, 1)])
    loads = [
        ([response(1, "a", body), response(2, "b", body)], ["a", "b"]),
        ([response(3, "a", body, status=503), response(4, "b", "{}")], ["a", "b"]),
        ([response(5, "b", body), *[response(6, "a", "{")] * 2], ["b"]),
    ]
    for responses, expected_coins in loads:
        ingest.load_market_daily(make_responses_df(spark, *responses), warehouse)
        assert values(warehouse.market_daily.read(), "coin_id") == expected_coins
    rejected = values(warehouse.rejected_charts.read(), "fetch_id", "verdict", "body")
    assert rejected == [(3, "failed_call", body), (6, "malformed", "{")]


def test_hourly_load_is_idempotent_across_retries(spark, warehouse):
    body = chart_body([(0, 1), (1, 2), (HOUR_MS, 3)])
    ingest.load_market_hourly(
        make_responses_df(spark, response(1, "a", body)), warehouse, run(0)
    )
    second_batch_df = make_responses_df(
        spark, *[response(2, "a", body)] * 2, response(3, "a", None)
    )
    with stopping_before_publishing(warehouse.market_hourly), pytest.raises(
        SimulatedCrash
    ):
        ingest.load_market_hourly(second_batch_df, warehouse, run(1))
    for _ in range(2):
        ingest.load_market_hourly(second_batch_df, warehouse, run(1))
    hourly_df = warehouse.market_hourly.read()
    expected = [(1, 2, 2), (1, 3, 1), (2, 2, 2), (2, 3, 1)]
    assert values(hourly_df, "fetch_id", "price", "volume") == expected
    assert values(warehouse.rejected_intraday.read(), "fetch_id") == [3]


def test_hourly_rerun_ingests_late_arriving_response(spark, warehouse):
    on_time, late = (
        response(fetch_id, "a", chart_body([(0, fetch_id)])) for fetch_id in (1, 2)
    )
    ingest.load_market_hourly(make_responses_df(spark, on_time), warehouse, run(0))
    ingest.load_market_hourly(
        make_responses_df(spark, on_time, late), warehouse, run(0)
    )
    assert values(warehouse.market_hourly.read(), "fetch_id") == [1, 2]


def test_hourly_load_can_be_retried_after_removing_superseded_files(spark, warehouse):
    batches = [
        make_responses_df(spark, response(n, "a", chart_body([(0, n)])))
        for n in range(3)
    ]
    for run_index in (0, 2, 1, 0):
        ingest.load_market_hourly(batches[run_index], warehouse, run(run_index))
        remove_superseded(warehouse.market_hourly)
    assert values(warehouse.market_hourly.read(), "fetch_id") == [0, 1, 2]


def test_daily_upsert_preserves_history_and_rerun_is_noop(spark, warehouse):
    table = warehouse.merged_daily
    existing_df = make_market_df(
        spark, *(sample("a", offset_ms, 1.0, 10.0) for offset_ms in range(3))
    )
    first_batch_df = make_responses_df(
        spark, response(1, "a", chart_body([(1, 1), (2, None), (3, 4)]))
    )
    expected = [
        (0, 1, "kept"),
        (1, 1, "kept"),
        (2, None, "updated"),
        (3, 4, "inserted"),
    ]

    def read_merged_rows():
        rows = values(table.read(), "timestamp", "price", "outcome")
        return [(timestamp - T0, price, outcome) for timestamp, price, outcome in rows]

    for _ in range(2):
        ingest.upsert_market_daily(first_batch_df, warehouse, existing_df)
    assert (read_merged_rows(), table.version()) == (expected, 1)

    second_batch_df = make_responses_df(
        spark, response(2, "a", chart_body([(3, 5)]), at=1)
    )
    with stopping_before_publishing(table), pytest.raises(SimulatedCrash):
        ingest.upsert_market_daily(second_batch_df, warehouse, existing_df)
    assert read_merged_rows() == expected
    ingest.upsert_market_daily(second_batch_df, warehouse, existing_df)
    assert read_merged_rows() == [*expected[:3], (3, 5, "updated")]


def test_hourly_upsert_replaces_bar_only_if_incoming_tick_is_newer(spark, warehouse):
    existing_df = create_local_df(
        spark, [bar("a", 5, 1.0), bar("a", DAY_MS + 5, 1.0)], schemas.MARKET_HOURLY
    )
    first_batch_df = make_responses_df(
        spark, response(1, "a", chart_body([(5, 2), (DAY_MS + 6, 2)]))
    )
    second_batch_df = make_responses_df(
        spark, response(2, "a", chart_body([(DAY_MS + 7, 3), (2 * DAY_MS, 4)]))
    )
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        ingest.upsert_market_hourly(batch_df, warehouse, existing_df)
    merged = values(warehouse.merged_hourly.read(), "price", "outcome")
    assert merged == [(1, "kept"), (3, "updated"), (4, "inserted")]
    assert warehouse.merged_hourly.version() == 2


def test_rebuild_quarantines_null_dates_and_allows_empty_fact_table(spark, warehouse):
    samples_df = make_market_df(spark, sample("a", 0, 1.0), NULL_DATE_ROW)
    transform.rebuild_indicators(samples_df, ohlc(spark), warehouse)
    assert values(warehouse.indicators.read(), "coin_id") == ["a"]
    assert values(warehouse.undated_market.read(), "coin_id") == ["undated"]
    transform.rebuild_indicators(make_market_df(spark), ohlc(spark), warehouse)
    assert warehouse.indicators.read().isEmpty()


def test_fact_table_with_duplicate_keys_is_not_published(spark, warehouse):
    assert transform.publish_if_valid(
        make_fact_df(spark, a=[1.0]), warehouse.indicators
    ).passed
    duplicates_df = make_fact_df(spark, b=[1.0]).union(make_fact_df(spark, b=[2.0]))
    assert transform.publish_if_valid(
        duplicates_df, warehouse.indicators
    ) == transform.FactCheckResult(2, 0, 1)
    assert values(warehouse.indicators.read(), "coin_id") == ["a"]


def test_failed_validation_skips_history_snapshots(spark, warehouse):
    candles_df = ohlc(spark, candle("a", 0, 1.0, 1.0, 1.0, 1.0))
    result = transform.build_validate_and_snapshot(
        make_market_df(spark, NULL_DATE_ROW), candles_df, warehouse, run(0)
    )
    assert (result.null_dates, result.passed) == (1, False)
    assert warehouse.market_history.version() == warehouse.ohlc_history.version() == 0


def test_scd2_history_records_updates_deletes_and_reinserts(spark, warehouse):
    second_state = {"a": 1.0, "b": 5.0, "d": 4.0, "e": NAN}
    states = [
        {"a": 1.0, "b": 2.0, "c": 3.0, "d": None},
        second_state,
        second_state | {"e": None},
    ]
    states += [second_state | {"c": 3.0}, {}]
    for run_index, state in enumerate(states):
        source_df = make_market_df(
            spark, *(sample(coin, 0, price) for coin, price in state.items())
        )
        transform.snapshot_market(source_df, warehouse, run(run_index))

    history_df = warehouse.market_history.read()
    validity_intervals = [
        ("a", 0, 4),
        ("b", 0, 1),
        ("b", 1, 4),
        ("c", 0, 1),
        ("c", 3, 4),
    ]
    validity_intervals += [("d", 0, 1), ("d", 1, 4), ("e", 1, 4)]
    assert values(history_df, "business_key", "valid_from", "valid_to") == [
        (f"{coin}|{T0}", run(start_run), run(end_run))
        for coin, start_run, end_run in validity_intervals
    ]
    assert len(set(values(history_df, "scd_id"))) == len(validity_intervals)
    assert values(get_versions_as_of(history_df, run(1)), "price") == [None, 1, 4, 5]


def test_snapshot_recovers_from_crash_is_idempotent_and_reports_duplicate_keys(
    spark, warehouse
):
    history = warehouse.market_history
    transform.snapshot_market(
        make_market_df(spark, sample("a", 0, 1.0)), warehouse, run(0)
    )
    duplicates_df = make_market_df(spark, sample("a", 0, 2.0), sample("a", 0, 3.0))
    with stopping_before_publishing(history), pytest.raises(SimulatedCrash):
        transform.snapshot_market(duplicates_df, warehouse, run(1))
    assert values(history.read(), "price", "valid_to") == [(1, None)]
    for _ in range(2):
        transform.snapshot_market(duplicates_df, warehouse, run(1))
    assert values(history.read(), "price", "valid_to") == [(1, run(1)), (3, None)]
    assert values(warehouse.repeated_market_keys.read(), "run_ts", "cnt") == [
        (run(1), 2)
    ]


def test_history_merge_rewrites_only_changed_month_partitions(spark, warehouse):
    history = warehouse.market_history
    rows = daily_series("a", [1.0] * 300)
    for run_index in (0, 1):
        transform.snapshot_market(
            make_market_df(spark, *rows), warehouse, run(run_index)
        )
    assert (
        history.holds(run(1)) and len(list(Path(history.path, "data").iterdir())) == 1
    )

    rows[100] = sample("a", 100 * DAY_MS, 2.0)
    transform.snapshot_market(make_market_df(spark, *rows), warehouse, run(2))
    assert read_latest_write(history).count() == DAYS_PER_MONTH + 1
    assert len(history.superseded_folders()) == 1
    remove_superseded(history)
    on_disk_df = spark.read.parquet(f"{history.path}/data", recursiveFileLookup=True)
    assert on_disk_df.count() == history.read().count() == 301
    assert history.open_versions().count() == 300


def test_incremental_run_recomputes_only_rows_with_changes_in_lookback_window(
    spark, warehouse
):
    table = warehouse.tracked_indicators
    prices = np.random.default_rng(0).uniform(1, 2, 100).tolist()
    initial_rows = daily_series("a", prices)
    unchanged_rows = daily_series("b", prices)
    after_update = [
        *initial_rows[:10],
        sample("a", 10 * DAY_MS, 9.0),
        *initial_rows[11:],
    ]
    after_delete = after_update[:50] + after_update[53:99]
    steps = [
        (initial_rows, range(100)),
        (after_update, range(10, 40)),
        (after_delete, range(53, 82)),
        ([], []),
    ]

    for run_index, (rows, recomputed_days) in enumerate(steps):
        source_df = make_market_df(spark, *rows, *unchanged_rows)
        version = table.version()
        changes_df = compute_fact_changes(
            table.read(), join_daily_inputs(source_df, ohlc(spark)), run(run_index)
        )
        for _ in range(2):
            transform.update_indicators(
                source_df, ohlc(spark), warehouse, run(run_index)
            )
        assert table.version() == version + 1
        rebuilt_df = daily_indicators(source_df, ohlc(spark))
        assert_same_rows(table.read().drop("inputs_changed_ts"), rebuilt_df)
        if run_index:
            upserted_keys = values(changes_df.filter("NOT removed"), "coin_id", "date")
            assert upserted_keys == [("a", day(n)) for n in recomputed_days]
        if run_index and recomputed_days:
            written_partitions = values(
                read_latest_write(table).select(table.partition).distinct(), "part"
            )
            changed_days = [
                *recomputed_days,
                *([50, 99] if rows is after_delete else []),
            ]
            assert written_partitions == sorted(
                {(T0 // DAY_MS + n) // DAYS_PER_MONTH for n in changed_days}
            )


def test_checksums_identify_coins_with_changed_rows(spark):
    unchanged_rows = [sample("same", 0, 1.0), sample("same", 1, NAN)]
    previous_rows = [
        *unchanged_rows,
        sample("moved", 0, 1.0, None),
        sample("copied", 0, 1.0),
    ]
    previous_rows.append(sample("gone", 0, 1.0))
    current_rows = [
        sample("moved", 0, None, 1.0),
        *[sample("copied", 0, 1.0)] * 3,
        *unchanged_rows[::-1],
    ]
    checksums = (
        compute_input_checksums(make_market_df(spark, *previous_rows), ohlc(spark)),
        compute_input_checksums(
            make_market_df(spark, *current_rows),
            ohlc(spark, candle("new", 0, 1.0, 1.0, 1.0, 1.0)),
        ),
    )
    assert values(find_changed_coins(*checksums), "coin_id") == [
        "copied",
        "gone",
        "moved",
        "new",
    ]


def test_incremental_run_detects_change_reverted_after_crash(spark, warehouse):
    def run_update(run_index, *rows):
        transform.update_indicators(
            make_market_df(spark, *rows), ohlc(spark), warehouse, run(run_index)
        )

    run_update(0, sample("a", 0, 1.0))
    with stopping_before_publishing(warehouse.tracked_inputs), pytest.raises(
        SimulatedCrash
    ):
        run_update(1, sample("a", 0, 2.0), sample("b", 0, 2.0))
    run_update(2, sample("a", 0, 1.0))
    assert values(warehouse.tracked_indicators.read(), "coin_id", "price") == [("a", 1)]


def test_incremental_run_matches_full_rebuild_after_random_changes(spark, warehouse):
    rng = np.random.default_rng(0)
    prices, is_present = rng.uniform(1, 2, (40, 120)), rng.random((40, 120)) < 0.8
    for run_index in range(4):
        is_present ^= rng.random(prices.shape) < 0.01
        is_updated = rng.random(prices.shape) < 0.005
        prices[is_updated] = rng.choice([NAN, 0.0, 3.0], is_updated.sum())
        rows = [
            sample(
                f"coin{coin_index}", day_index * DAY_MS, prices[coin_index, day_index]
            )
            for coin_index, day_index in np.argwhere(is_present).tolist()
        ]
        transform.update_indicators(
            make_market_df(spark, *rows), ohlc(spark), warehouse, run(run_index)
        )
        incremental_df = warehouse.tracked_indicators.read().drop("inputs_changed_ts")
        assert_same_rows(
            incremental_df, daily_indicators(make_market_df(spark, *rows), ohlc(spark))
        )


def test_append_forecasts_writes_each_run_once_and_skips_short_histories(
    spark, warehouse
):
    prices_df = make_prices_df(
        spark, a=range(10), other=range(10), short=[None, *range(9)]
    )
    signals.append_forecasts(prices_df, warehouse, run(0), coins=["short"])
    assert warehouse.forecasts.version() == 0
    for run_index in (1, 2, 2):
        signals.append_forecasts(
            prices_df, warehouse, run(run_index), ["a", "short"], horizon=2
        )
    assert values(
        warehouse.forecasts.read(), "coin_id", "forecast_run_ts", "forecast_date"
    ) == [
        ("a", run(run_index), day(day_index))
        for run_index in (1, 2)
        for day_index in (10, 11)
    ]


def test_append_alerts_raises_for_unknown_coins_but_not_coins_without_alerts(
    spark, warehouse
):
    fact_df = make_fact_df(spark, calm=[1.0, 1.0], falling=[2.0, 1.0])
    with pytest.raises(NoIndicatorRowsError):
        signals.append_alerts(fact_df, warehouse, run(0), coins=["unknown"])
    signals.append_alerts(fact_df, warehouse, run(0), coins=["calm"])
    assert warehouse.alerts.version() == 0
    for run_index in (1, 2, 2):
        signals.append_alerts(fact_df, warehouse, run(run_index))
    assert values(warehouse.alerts.read(), "alert_run_ts") == [run(1), run(2)]


def test_watchlists_receive_only_current_alerts_and_unmatched_lists_are_reported(
    spark, warehouse
):
    samples = daily_series("recovered", [2.0, 1.0, 2.0]) + daily_series(
        "falling", [2.0, 1.0]
    )
    coin_csvs = ["falling, falling,nobody", "recovered", "FALLING,nobody", None]
    watchlist_rows = [
        (list_id, "coin_ids_ohlc", coin_csv)
        for list_id, coin_csv in enumerate(coin_csvs)
    ]
    watchlist_rows.append((9, "coin_ids", "falling"))
    watchlists_df = create_local_df(spark, watchlist_rows, schemas.COIN_LISTS)
    signals.deliver_watchlist_alerts(
        watchlists_df, make_market_df(spark, *samples), ohlc(spark), warehouse
    )
    assert values(warehouse.watchlist_alerts.read(), "list_id", "coin_id") == [
        (0, "falling")
    ]
    assert values(warehouse.unserved_lists.read(), "list_id", "listed_coins") == [
        (2, 2),
        (3, 0),
    ]
