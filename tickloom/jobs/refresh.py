"""Daily pipeline that refreshes every daily table from the responses in the landing zone."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.errors import NoIndicatorRowsError, RunOutOfOrderError
from tickloom.functions.coins import Coins
from tickloom.jobs import signals, transform
from tickloom.jobs.ingest import ingest_daily_run
from tickloom.models.horizon import HORIZON_DAYS
from tickloom.operators.indicators import join_daily_inputs, fact_rows
from tickloom.operators.retention import RETENTION_ROWS
from tickloom.schemas import CANDLE_MEASURES, MARKET_MEASURES
from tickloom.session import run_concurrently
from tickloom.sources.landing import LandingZone
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_daily_tables(
    spark: SparkSession,
    landing_folder: str,
    output_root: str,
    run_ts: datetime,
    *,
    chart_coins: Coins = None,
    candle_coins: Coins = None,
    rows_kept: int = RETENTION_ROWS,
    horizon: int = HORIZON_DAYS,
) -> Warehouse:
    """Ingest one run, rebuild and validate indicators, then update history, forecasts and alerts.

    ``candle_coins`` also selects the coins that get forecasts and alerts. Every table tracks its
    committed runs, so retrying after a failure performs only the remaining work. Runs must be
    processed in order. A failed check raises ``DataQualityError`` before any later stage starts.
    """
    warehouse = Warehouse(spark, output_root)
    if not warehouse.indicators.holds(run_ts):
        tables_to_overwrite = (
            warehouse.market_daily,
            warehouse.ohlc,
            warehouse.indicators,
        )
        if any(table.has_passed(run_ts) for table in tables_to_overwrite):
            raise RunOutOfOrderError(
                f"{output_root} already holds a run later than {run_ts}"
            )
        ingest_daily_run(
            LandingZone(spark, landing_folder),
            warehouse,
            run_ts,
            chart_coins=chart_coins,
            candle_coins=candle_coins,
            rows_kept=rows_kept,
        )
        inputs = join_daily_inputs(
            warehouse.market_daily.read(run_ts), warehouse.ohlc.read(run_ts)
        )
        transform.publish_if_valid(
            fact_rows(inputs), warehouse.indicators, run_ts
        ).require_passed()

    # Ingestion guarantees unique keys, so the history merges need no duplicate-key report.
    market = warehouse.market_daily.read(run_ts)
    ohlc = warehouse.ohlc.read(run_ts)
    indicators = warehouse.indicators.read(run_ts)
    run_concurrently(
        spark,
        lambda: transform.merge_history(
            market, MARKET_MEASURES, warehouse.market_history, run_ts
        ),
        lambda: transform.merge_history(
            ohlc, CANDLE_MEASURES, warehouse.ohlc_history, run_ts
        ),
        lambda: signals.append_forecasts(
            indicators, warehouse, run_ts, candle_coins, horizon
        ),
        lambda: _append_alerts_if_available(
            indicators, warehouse, run_ts, candle_coins
        ),
    )
    return warehouse


def _append_alerts_if_available(
    indicators: DataFrame, warehouse: Warehouse, run_ts: datetime, coins: Coins
) -> None:
    """Append alerts, or log a warning if there are no indicator rows for the coins.

    An outage before the first successful run leaves no indicators and must not block later runs.
    """
    try:
        signals.append_alerts(indicators, warehouse, run_ts, coins)
    except NoIndicatorRowsError as error:
        log.warning("run %s raises no alerts: %s", run_ts, error)
