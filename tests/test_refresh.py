"""End-to-end tests for the daily refresh and its CLI, from landing files to warehouse tables."""

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    T0,
    SimulatedCrash,
    assert_same_rows,
    bar,
    chart_body,
    day,
    response,
    make_responses_df,
    run,
    run_reference_sql,
    stopping_before_publishing,
    values,
)
from tickloom import cli, schemas
from tickloom.errors import DataQualityError, RunOutOfOrderError
from tickloom.functions.epoch import DAY_MS
from tickloom.jobs import refresh, reports, serving
from tickloom.jobs.ingest import ingest_daily_run
from tickloom.jobs.refresh import refresh_daily_tables
from tickloom.operators.indicators import fact_rows
from tickloom.plans import discover_queries
from tickloom.sources.datasets import create_local_df
from tickloom.sources.landing import CANDLE, CHART, INTRADAY, LandingZone


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Land three runs: a chart outage, 12 days of falling prices for two coins, then a revision to one."""
    falling_prices = [(n * DAY_MS, 100 - n) for n in range(12)]
    charts_df = make_responses_df(
        spark,
        response(0, "a", None, status=None, run_ts=run(0)),
        response(1, "a", chart_body(falling_prices), run_ts=run(1)),
        response(2, "b", chart_body(falling_prices), run_ts=run(1)),
        response(3, "a", chart_body([(0, 200), *falling_prices[1:]]), run_ts=run(2)),
    )
    candles_df = make_responses_df(
        spark, response(1, "a", json.dumps([[T0, 10, 12, 9, 11]]), run_ts=run(0))
    )
    landing_zone = LandingZone(spark, str(tmp_path_factory.mktemp("landing")))
    for feed, df in [(CHART, charts_df), (CANDLE, candles_df), (INTRADAY, charts_df)]:
        landing_zone.land(feed, df)
    return landing_zone.path


@pytest.fixture(scope="module")
def undisturbed(spark, landing, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("undisturbed"))
    return [
        refresh_daily_tables(spark, landing, root, run(run_index))
        for run_index in range(3)
    ][-1]


def test_each_run_produces_expected_row_counts(undisturbed):
    sizes_df = reports.table_sizes(undisturbed, [run(0), run(1), run(2)])
    counts_by_table = {}
    for name, _, row_count in values(sizes_df, "table_name", "run_ts", "row_count"):
        counts_by_table.setdefault(name, []).append(row_count)
    alerts_per_coin = 11 + 5
    assert counts_by_table == {
        "market_daily": [0, 24, 12],
        "ohlc": [1, 1, 1],
        "indicators": [0, 24, 12],
        "market_history": [0, 24, 25],
        "ohlc_history": [1, 1, 1],
        "forecasts": [0, 28, 42],
        "alerts": [0, 2 * alerts_per_coin + 1, 3 * alerts_per_coin + 2],
    }
    layers = {folder.name for folder in Path(undisturbed.root).iterdir()}
    assert layers >= {"raw", "analytics", "snapshot", "quarantine"}


def test_retry_after_crash_at_each_table_matches_uninterrupted_run(
    spark, landing, undisturbed, warehouse
):
    refresh_daily_tables(spark, landing, warehouse.root, run(0))
    pending_tables = [
        warehouse.table(name) for name in reports.DAILY_TABLES if name != "ohlc"
    ]
    while pending_tables:
        with stopping_before_publishing(*pending_tables), pytest.raises(SimulatedCrash):
            refresh_daily_tables(spark, landing, warehouse.root, run(1))
        pending_tables.pop(0)
    for run_index in (1, 2, 0, 1):
        refresh_daily_tables(spark, landing, warehouse.root, run(run_index))
    for name in (*reports.DAILY_TABLES, "rejected_charts"):
        assert_same_rows(warehouse.table(name).read(), undisturbed.table(name).read())


def test_out_of_order_run_is_rejected(spark, landing, undisturbed):
    with pytest.raises(RunOutOfOrderError):
        refresh_daily_tables(spark, landing, undisturbed.root, run(-1))


def test_failed_quality_check_blocks_downstream_stages(spark, landing, warehouse):
    with (
        mock.patch.object(refresh, "fact_rows", lambda df: fact_rows(df.union(df))),
        pytest.raises(DataQualityError),
    ):
        refresh_daily_tables(spark, landing, warehouse.root, run(1))
    written_tables = [
        name for name in reports.DAILY_TABLES if warehouse.table(name).version()
    ]
    assert written_tables == ["market_daily"]


def test_cli_refresh_applies_options(landing, warehouse, capsys):
    path_args = ["--warehouse", warehouse.root]
    config_args = ["--candle-coins", " b, ", "--rows-kept", "10", "--horizon", "3"]
    run_args = ["--landing", landing, "--run-ts", "2024-01-02T03:00+01:00"]
    cli.main(["refresh", *path_args, *run_args, *config_args])
    assert values(warehouse.market_daily.read(), "coin_id") == ["a"] * 10 + ["b"] * 10
    assert values(warehouse.forecasts.read(), "coin_id") == ["b"] * 3
    cli.main(["show", "alerts", *path_args])
    assert "RSI_OVERSOLD" in capsys.readouterr().out


def test_dashboards_are_served_from_warehouse_tables(
    spark, landing, warehouse, tmp_path
):
    path_args = ["--warehouse", warehouse.root]
    for run_index in (1, 2):
        for command in ("refresh", "hourly"):
            cli.main(
                [
                    command,
                    *path_args,
                    "--landing",
                    landing,
                    "--run-ts",
                    run(run_index).isoformat(),
                ]
            )

    def query_dashboard(name, coins, *columns):
        date_args = ["--start", day(10).isoformat(), "--end", day(12).isoformat()]
        output_path = str(tmp_path / f"{name}-{coins}")
        cli.main(
            [
                "dashboard",
                name,
                *path_args,
                "--coins",
                coins,
                *date_args,
                "--output",
                output_path,
            ]
        )
        return values(spark.read.parquet(output_path), *columns)

    assert query_dashboard("chart_series", "a", "date", "avg_price_7d") == [
        (day(10), 93),
        (day(11), 92),
    ]
    first_forecast = warehouse.forecasts.added_by(run(2)).sort("forecast_date").first()
    assert query_dashboard(
        "forecast_overlay", "a", "date", "kind", "price", "forecast_run_ts"
    ) == [
        (day(10), "actual", 90, None),
        (day(11), "actual", 89, None),
        (day(12), "forecast", first_forecast.price_pred, run(2)),
    ]
    assert query_dashboard("forecast_overlay", "b", "kind", "forecast_run_ts") == [
        ("forecast", run(1))
    ]
    alerts = query_dashboard(
        "alert_monitor", "a", "alert_type", "alert_count", "alert_run_ts"
    )
    assert alerts == [("BEARISH_TREND", 2, run(2)), ("RSI_OVERSOLD", 2, run(2))]
    assert query_dashboard("alert_monitor", "b", "alert_type") == []
    assert query_dashboard("intraday_latest", "a", "date", "price") == [
        (day(10), 90),
        (day(11), 89),
    ]


def test_intraday_latest_breaks_ties_by_price_when_volumes_differ_by_rounding(
    spark, warehouse
):
    price_volume_pairs = [(1.0, 0.1 + 0.2), (2.0, 0.3), (3.0, 0.2), (4.0, None)]
    bars = [
        (1, *bar("a", 0, price, volume=volume)) for price, volume in price_volume_pairs
    ]
    warehouse.market_hourly.append(create_local_df(spark, bars, schemas.HOURLY_LOG))
    assert values(serving.intraday_latest(warehouse), "price") == [2]


def test_sample_dashboards_match_loaded_data(spark, data_dir):
    points_df = discover_queries()["warehouse_dashboards"](spark, data_dir)
    dedup_query = """
        SELECT DISTINCT ON (coin_id, hour_ts) coin_id, hour_ts AS point_ts, price, volume
        FROM result
        ORDER BY timestamp DESC, volume::FLOAT DESC, price DESC NULLS LAST
    """
    expected = run_reference_sql("load_market_hourly", data_dir, dedup_query)
    assert_same_rows(
        points_df.filter("series = 'hourly'").select(*expected.column_names), expected
    )
    non_null_price_df = points_df.filter("price IS NOT NULL")
    daily_df, actuals_df = (
        non_null_price_df.filter(f"series = '{name}'").select(
            "coin_id", "point_ts", "price"
        )
        for name in ("daily", "actual")
    )
    assert_same_rows(daily_df, actuals_df)
    assert min(values(daily_df, "point_ts")) == datetime(2025, 1, 1)
    assert set(
        values(points_df.filter("run_ts IS NOT NULL AND price IS NULL"), "dataset")
    ) == {
        "forecast_overlay",
        "alert_monitor",
    }


def test_each_stage_runs_without_triggering_other_stages(spark, landing, warehouse):
    def run_stage(stage, run_index, *options):
        run_ts = run(run_index).isoformat()
        cli.main(
            [
                "stage",
                stage,
                "--warehouse",
                warehouse.root,
                "--run-ts",
                run_ts,
                *options,
            ]
        )
        return [
            name for name in reports.DAILY_TABLES[2:] if warehouse.table(name).version()
        ]

    ingest_daily_run(LandingZone(spark, landing), warehouse, run(1))
    with pytest.raises(SystemExit, match="no indicator rows"):
        run_stage("alerts", 1)
    transform_tables = ["indicators", "market_history", "ohlc_history"]
    assert run_stage("transform", 2) == transform_tables
    assert run_stage("alerts", 3, "--coins", "a") == [*transform_tables, "alerts"]
    assert run_stage("forecast", 3, "--coins", "b") == [
        *transform_tables,
        "forecasts",
        "alerts",
    ]
    assert values(warehouse.alerts.read(), "coin_id") == ["a"] * 16
    assert values(warehouse.forecasts.read(), "coin_id") == ["b"] * 14
    with pytest.raises(SystemExit, match="later than"):
        run_stage("transform", 1)


@pytest.mark.parametrize("command", ["refresh", "hourly"])
def test_missing_landing_path_is_not_treated_as_outage(landing, warehouse, command):
    path_args = ["--warehouse", warehouse.root, "--landing", f"{landing}-mistyped"]
    with pytest.raises(SystemExit, match="there is no"):
        cli.main([command, *path_args, "--run-ts", run(1).isoformat()])
    assert not Path(warehouse.root).exists()


def test_cli_loads_and_streams_hourly_data(landing, warehouse, capsys):
    path_args = ["--warehouse", warehouse.root, "--landing", landing]
    for run_index in (1, 2):
        cli.main(
            [
                "hourly",
                *path_args,
                "--run-ts",
                run(run_index).isoformat(),
                "--coins",
                "a",
            ]
        )
    cli.main(["superseded", "market_hourly", "--warehouse", warehouse.root])
    assert not capsys.readouterr().out
    assert warehouse.market_hourly.read().count() == 24
    cli.main(["stream", "quotes", *path_args])
    assert values(warehouse.quotes.read(), "coin_id", "price") == [("a", 89), ("b", 89)]


def test_cli_lists_superseded_folders(undisturbed, capsys):
    cli.main(["superseded", "market_daily", "--warehouse", undisturbed.root])
    (folder,) = capsys.readouterr().out.splitlines()
    assert all(
        folder in file for file in undisturbed.market_daily.read(run(1)).inputFiles()
    )


def test_cli_merge_of_older_run_does_not_overwrite_newer_revision(landing, warehouse):
    path_args = ["--warehouse", warehouse.root, "--landing", landing]
    for feed, run_index in [(CHART, 1), (CHART, 2), (CHART, 1), (INTRADAY, 1)]:
        cli.main(["merge", feed, *path_args, "--run-ts", run(run_index).isoformat()])
    first_day_df = warehouse.merged_daily.read().filter(f"timestamp = {T0}")
    assert values(first_day_df, "coin_id", "price") == [("a", 200), ("b", 100)]
    assert warehouse.merged_hourly.read().count() == 24


def test_cli_lists_and_runs_named_queries(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *discover_queries()
    ]
    cli.main(
        [
            "query",
            "check_summary",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


def test_cli_passes_coin_and_date_filters_to_query(spark, data_dir, tmp_path):
    query_args = ["--data", data_dir, "--coins", "zorvaquin", "--end", "2025-01-02"]
    cli.main(["query", "chart_series", *query_args, "--output", str(tmp_path / "out")])
    assert (
        values(spark.read.parquet(str(tmp_path / "out")), "coin_id")
        == ["zorvaquin"] * 2
    )
    with pytest.raises(SystemExit, match="takes no --coins"):
        cli.main(["query", "check_summary", *query_args])
