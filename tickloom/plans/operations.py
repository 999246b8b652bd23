"""Named queries that run individual pipeline stages and serve dashboards from a warehouse."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.errors import JobError
from tickloom.functions.coins import Coins
from tickloom.jobs import ingest, reports, serving
from tickloom.jobs.refresh import refresh_daily_tables
from tickloom.jobs.stages import STAGES
from tickloom.operators.rows import union_labelled
from tickloom.plans.inputs import get_daily_run_timestamps, landed
from tickloom.session import run_concurrently
from tickloom.sources.datasets import no_rows, read_table
from tickloom.sources.landing import CANDLE, CHART, INTRADAY
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("alerts", "transform", "alerts", "forecast")
STEPS_START_TS = datetime(2025, 4, 1)
DASHBOARD_START = date(2025, 1, 1)
DASHBOARD_END = date(2025, 4, 30)

# Select expressions that map each dataset's columns to the dashboard point schema.
_POINT_PROJECTIONS = {
    "chart_series": [
        "*",
        "'daily' AS series",
        "CAST(date AS TIMESTAMP_NTZ) AS point_ts",
    ],
    "forecast_overlay": [
        "coin_id",
        "kind AS series",
        "CAST(date AS TIMESTAMP_NTZ) AS point_ts",
        "IF(kind = 'actual', price, NULL) AS price",
        "IF(kind = 'forecast', price, NULL) AS price_pred",
        "price_lower AS price_pred_lower",
        "price_upper AS price_pred_upper",
        "forecast_run_ts AS run_ts",
    ],
    "alert_monitor": [
        "*",
        "alert_type AS series",
        "CAST(latest_alert_date AS TIMESTAMP_NTZ) AS point_ts",
        "alert_run_ts AS run_ts",
    ],
    "intraday_latest": ["*", "'hourly' AS series", "hour_ts AS point_ts"],
}


def standalone_stages(
    spark: SparkSession, data_dir: str, coins: Coins = None
) -> DataFrame:
    """Run the transform, forecast and alert stages individually and report each outcome."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.market_daily.replace(
            read_table(spark, data_dir, "market_daily")
        ),
        lambda: warehouse.ohlc.replace(read_table(spark, data_dir, "ohlc")),
        lambda: warehouse.forecasts.append(read_table(spark, data_dir, "forecast_log")),
        lambda: warehouse.alerts.append(read_table(spark, data_dir, "alert_log")),
    )
    outcomes = {}
    for step, stage in enumerate(STEPS, start=1):
        run_ts = STEPS_START_TS + timedelta(hours=step)
        succeeded = True
        try:
            STAGES[stage](warehouse, run_ts, coins)
        except JobError as error:
            log.warning("step %d, %s, failed: %s", step, stage, error)
            succeeded = False
        outcomes[run_ts] = step, stage, succeeded
    return reports.stage_outcomes(warehouse, outcomes)


def warehouse_dashboards(
    spark: SparkSession,
    data_dir: str,
    coins: Coins = None,
    start: date = DASHBOARD_START,
    end: date = DASHBOARD_END,
) -> DataFrame:
    """Run the daily and hourly jobs, then return all four dashboard datasets from the warehouse."""
    warehouse = Warehouse.scratch(spark)
    with landed(spark, data_dir, CHART, CANDLE, INTRADAY) as landing:

        def refresh_daily() -> None:
            for run_ts in get_daily_run_timestamps(spark, data_dir):
                refresh_daily_tables(spark, landing.path, warehouse.root, run_ts)

        intraday_df = landing.read(INTRADAY)
        run_concurrently(
            spark,
            refresh_daily,
            lambda: ingest.load_market_hourly(intraday_df, warehouse),
        )

    empty_df = no_rows(spark, schemas.DASHBOARD_POINTS)

    def build_points(name: str) -> DataFrame:
        dataset_df = serving.DATASETS[name](warehouse, coins, start, end).selectExpr(
            *_POINT_PROJECTIONS[name]
        )
        return empty_df.unionByName(dataset_df, allowMissingColumns=True).select(
            *empty_df.columns
        )

    return union_labelled(
        "dataset", **{name: build_points(name) for name in serving.DATASETS}
    )
