"""Command-line interface with one subcommand per scheduled or manual task."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.errors import JobError
from tickloom.functions.coins import ALL_COINS, parse_coin_list
from tickloom.jobs import ingest, reports
from tickloom.jobs.refresh import refresh_daily_tables
from tickloom.jobs.serving import DATASETS
from tickloom.jobs.stages import STAGES
from tickloom.models.horizon import HORIZON_DAYS
from tickloom.operators.retention import RETENTION_ROWS
from tickloom.plans import discover_queries
from tickloom.session import build_session
from tickloom.sources.datasets import read_table, stream_table
from tickloom.sources.landing import CHART, INTRADAY, LandingZone
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import daily, hourly, intraday, polling

# Maps each stream name to its builder function and source table.
STREAMS = {
    "ticks": (intraday.live_ticks, "intraday_payloads"),
    "hourly_bars": (intraday.live_hourly_bars, "intraday_payloads"),
    "quotes": (intraday.live_quotes, "intraday_payloads"),
    "feed_health": (polling.live_feed_health, "intraday_payloads"),
    "poll_sessions": (polling.live_poll_sessions, "intraday_payloads"),
    "daily_candles": (daily.live_daily_candles, "ohlc"),
    "daily_indicators": (daily.live_daily_indicators, "market_daily"),
    "hourly_alerts": (hourly.live_hourly_alerts, "market_hourly"),
    "forecast_breaches": (hourly.live_forecast_breaches, "market_hourly"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except JobError as error:
        raise SystemExit(f"tickloom {options.command}: {error}") from error


def _spark(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        f"tickloom {options.command}"
    )


def _run_refresh(options: argparse.Namespace) -> None:
    warehouse = refresh_daily_tables(
        _spark(options),
        options.landing,
        options.warehouse,
        options.run_ts,
        chart_coins=options.coins,
        candle_coins=options.candle_coins,
        rows_kept=options.rows_kept,
        horizon=options.horizon,
    )
    reports.table_sizes(warehouse, [options.run_ts]).show()


def _run_stage(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_spark(options), options.warehouse)
    STAGES[options.name](warehouse, options.run_ts, options.coins)


def _run_dashboard(options: argparse.Namespace) -> None:
    warehouse = Warehouse(_spark(options), options.warehouse)
    _output_result(
        DATASETS[options.name](warehouse, options.coins, options.start, options.end),
        options,
    )


def _run_hourly(options: argparse.Namespace) -> None:
    spark = _spark(options)
    landing = LandingZone(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    ingest.ingest_hourly_run(landing, warehouse, options.run_ts, options.coins)


def _run_merge(options: argparse.Namespace) -> None:
    spark = _spark(options)
    landing = LandingZone(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    ingest.merge_run(landing, warehouse, options.feed, options.run_ts, options.coins)


def _run_stream(options: argparse.Namespace) -> None:
    build_stream, source_table = STREAMS[options.name]
    if options.landing and source_table != "intraday_payloads":
        raise SystemExit(
            f"{options.name} reads the table {source_table}, so it needs --data"
        )
    spark = _spark(options)
    if options.landing:
        stream_df = LandingZone(spark, options.landing).stream(INTRADAY)
    else:
        stream_df = stream_table(spark, options.data, source_table)
    stream_args = [stream_df, Warehouse(spark, options.warehouse)]
    if build_stream is hourly.live_forecast_breaches:
        stream_args.append(read_table(spark, options.data, "forecast_log"))
    build_stream(*stream_args).start(options.every).awaitTermination()


def _show_table(options: argparse.Namespace) -> None:
    table = Warehouse(_spark(options), options.warehouse).table(options.table)
    table.read(options.as_of).show(options.rows, truncate=False)


def _list_superseded(options: argparse.Namespace) -> None:
    table = Warehouse(_spark(options), options.warehouse).table(options.table)
    for folder in table.superseded_folders():
        print(folder)


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    filters = {name: vars(options)[name] for name in ("coins", "start", "end")}
    filters = {name: value for name, value in filters.items() if value is not None}
    if unsupported := sorted(
        filters.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(f"{options.name} takes no --{unsupported[0]}")
    _output_result(query(_spark(options), options.data, **filters), options)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28}{query.__doc__}")


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )

    coins_parser = argparse.ArgumentParser(add_help=False)
    coins_parser.add_argument(
        "--coins",
        default=ALL_COINS,
        type=parse_coin_list,
        help="coin ids, separated by commas",
    )

    run_parser = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_parser, coins_parser]
    )
    run_parser.add_argument(
        "--run-ts",
        required=True,
        type=datetime.fromisoformat,
        help="the run's time, in UTC",
    )

    ingest_parser = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    ingest_parser.add_argument(
        "--landing", required=True, help="folder of the landed responses"
    )

    result_parser = argparse.ArgumentParser(add_help=False, parents=[coins_parser])
    result_parser.add_argument("--start", type=date.fromisoformat, help="the first day")
    result_parser.add_argument("--end", type=date.fromisoformat, help="the last day")
    result_parser.add_argument(
        "--output", help="new folder for the result, which is otherwise printed"
    )
    result_parser.add_argument("--rows", default=50, type=_positive_int)

    trigger_parser = argparse.ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--every", help='for example "1 minute"; without it, catch up and end'
    )

    table_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    table_parser.add_argument("table", choices=Warehouse.table_names(), metavar="table")

    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market time series on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "refresh", parents=[ingest_parser], help="do or finish a daily run"
    )
    command.add_argument(
        "--candle-coins",
        default=ALL_COINS,
        type=parse_coin_list,
        help="coins that get candles, forecasts and alerts",
    )
    command.add_argument(
        "--rows-kept",
        default=RETENTION_ROWS,
        type=_positive_int,
        help="raw rows per coin",
    )
    command.add_argument(
        "--horizon", default=HORIZON_DAYS, type=_positive_int, help="days to forecast"
    )
    command.set_defaults(run=_run_refresh)

    command = commands.add_parser(
        "stage", parents=[run_parser], help="run one daily stage alone"
    )
    command.add_argument("name", choices=STAGES)
    command.set_defaults(run=_run_stage)

    command = commands.add_parser(
        "dashboard",
        parents=[warehouse_parser, result_parser],
        help="serve a dataset from the stored tables",
    )
    command.add_argument("name", choices=DATASETS)
    command.set_defaults(run=_run_dashboard)

    command = commands.add_parser(
        "hourly", parents=[ingest_parser], help="append an hourly run's bars"
    )
    command.set_defaults(run=_run_hourly)

    command = commands.add_parser(
        "merge",
        parents=[ingest_parser],
        help="merge a run into a table that keeps all history",
    )
    command.add_argument("feed", choices=(CHART, INTRADAY))
    command.set_defaults(run=_run_merge)

    command = commands.add_parser(
        "stream",
        parents=[warehouse_parser, trigger_parser],
        help="keep a live table current",
    )
    command.add_argument("name", choices=STREAMS)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the input tables")
    source_group.add_argument("--landing", help="folder of the landed responses")
    command.set_defaults(run=_run_stream)

    command = commands.add_parser(
        "show", parents=[table_parser], help="print rows of a stored table"
    )
    command.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the state after that run"
    )
    command.add_argument("--rows", default=50, type=_positive_int)
    command.set_defaults(run=_show_table)

    command = commands.add_parser(
        "superseded",
        parents=[table_parser],
        help="list the folders that only past states read",
    )
    command.set_defaults(run=_list_superseded)

    command = commands.add_parser(
        "query", parents=[result_parser], help="run a named query"
    )
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument("--data", required=True, help="folder of the input tables")
    command.set_defaults(run=_run_query)

    commands.add_parser("list", help="describe the named queries").set_defaults(
        run=_list_queries
    )
    return parser
