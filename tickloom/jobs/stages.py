"""Post-ingestion stages of the daily pipeline, each of which can be run independently.

Stages exchange data only through stored tables, which they read as of the run timestamp. They are
idempotent: rerunning a stage for the same run has no effect.
"""

from datetime import datetime

from tickloom.errors import RunOutOfOrderError
from tickloom.functions.coins import Coins
from tickloom.jobs import signals, transform
from tickloom.session import run_concurrently
from tickloom.sources.warehouse import Warehouse


def run_transform(warehouse: Warehouse, run_ts: datetime, coins: Coins = None) -> None:
    """Rebuild and validate the selected coins' indicators, then merge all raw rows into history."""
    if warehouse.indicators.has_passed(run_ts) and not warehouse.indicators.holds(
        run_ts
    ):
        raise RunOutOfOrderError(
            f"{warehouse.root} already holds a run later than {run_ts}"
        )
    market_df = warehouse.market_daily.read(run_ts)
    ohlc_df = warehouse.ohlc.read(run_ts)
    transform.rebuild_indicators(market_df, ohlc_df, warehouse, coins, run_ts)
    run_concurrently(
        warehouse.spark,
        lambda: transform.snapshot_market(market_df, warehouse, run_ts),
        lambda: transform.snapshot_ohlc(ohlc_df, warehouse, run_ts),
    )


def run_forecast(warehouse: Warehouse, run_ts: datetime, coins: Coins = None) -> None:
    """Forecast the selected coins from the stored indicators and append to the forecast log."""
    signals.append_forecasts(
        warehouse.indicators.read(run_ts), warehouse, run_ts, coins
    )


def run_alerts(warehouse: Warehouse, run_ts: datetime, coins: Coins = None) -> None:
    """Append the selected coins' alerts; raise ``NoIndicatorRowsError`` if they have no rows."""
    signals.append_alerts(warehouse.indicators.read(run_ts), warehouse, run_ts, coins)


STAGES = {"transform": run_transform, "forecast": run_forecast, "alerts": run_alerts}
