"""Table catalog: the location, schema and key of each table under an output root."""

from collections.abc import Sequence
from functools import partial
from typing import Any, Generic, TypeVar

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.functions.epoch import DAY_MS
from tickloom.schemas import DAY_KEY, HOUR_KEY, SAMPLE_KEY
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import (
    DAYS_PER_MONTH,
    HistoryTable,
    KeyedTable,
    LogTable,
    StoredTable,
)

Kind = TypeVar("Kind", bound=StoredTable)


class _TableDescriptor(Generic[Kind]):
    """Descriptor that resolves a warehouse attribute to the table at ``<root>/<layer>/<name>``."""

    def __init__(
        self, table_cls: type[Kind], layer: str, schema: str, **options: Any
    ) -> None:
        self._layer = layer
        self._open = partial(table_cls, schema=schema, **options)

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, warehouse: "Warehouse", owner: type) -> Kind:
        return self._open(
            warehouse.spark, f"{warehouse.root}/{self._layer}/{self._name}"
        )


def _overwrite_table(layer: str, schema: str) -> _TableDescriptor[StoredTable]:
    """Declare a table that is fully overwritten on each write."""
    return _TableDescriptor(StoredTable, layer, schema)


def _log_table(layer: str, schema: str) -> _TableDescriptor[LogTable]:
    """Declare a table that each run appends to."""
    return _TableDescriptor(LogTable, layer, schema)


def _keyed_table(
    layer: str,
    schema: str,
    key: Sequence[str],
    day: str = "unix_date(date)",
    days: int = 1,
) -> _TableDescriptor[KeyedTable]:
    """Declare a table with one row per key, in partitions spanning ``days`` days."""
    return _TableDescriptor(KeyedTable, layer, schema, key=key, day=day, days=days)


def _epoch_day_sql(epoch_ms_col: str) -> str:
    return f"floor({epoch_ms_col} / {DAY_MS})"


def _call_table(layer: str, schema: str) -> _TableDescriptor[KeyedTable]:
    """Declare a table with one row per API call, partitioned by fetch date."""
    return _keyed_table(
        layer, schema, ["fetched_at", "fetch_id"], _epoch_day_sql("fetched_at")
    )


class Warehouse:
    """The tables stored under one output root, with one directory per layer."""

    # Raw source data.
    market_daily = _overwrite_table("raw", schemas.MARKET_DAILY)
    ohlc = _overwrite_table("raw", schemas.OHLC)
    market_hourly = _log_table("raw", schemas.HOURLY_LOG)
    merged_daily = _keyed_table(
        "raw",
        schemas.MERGED_DAILY,
        SAMPLE_KEY,
        _epoch_day_sql("timestamp"),
        DAYS_PER_MONTH,
    )
    merged_hourly = _keyed_table("raw", schemas.MERGED_HOURLY, HOUR_KEY)

    # Batch job outputs derived from the raw data.
    indicators = _overwrite_table("analytics", schemas.INDICATORS)
    tracked_indicators = _keyed_table(
        "analytics", schemas.TRACKED_INDICATORS, DAY_KEY, days=DAYS_PER_MONTH
    )
    forecasts = _log_table("analytics", schemas.FORECASTS)
    alerts = _log_table("analytics", schemas.ALERTS)
    compact_alerts = _overwrite_table("analytics", schemas.COMPACT_ALERTS)
    watchlist_alerts = _overwrite_table("analytics", schemas.WATCHLIST_ALERTS)

    # Full version history of the raw rows.
    market_history = _TableDescriptor(HistoryTable, "snapshot", schemas.MARKET_HISTORY)
    ohlc_history = _TableDescriptor(HistoryTable, "snapshot", schemas.OHLC_HISTORY)

    # Tables maintained by streaming queries.
    ticks = _keyed_table("live", schemas.TICKS, SAMPLE_KEY, _epoch_day_sql("timestamp"))
    hourly_bars = _keyed_table("live", schemas.TICK_BARS, HOUR_KEY)
    quotes = _keyed_table("live", schemas.QUOTES, ["coin_id"], day="0")
    feed_health = _keyed_table(
        "live",
        schemas.FEED_HEALTH,
        ["hour_ts"],
        "unix_date(to_date(hour_ts))",
        DAYS_PER_MONTH,
    )
    poll_sessions = _keyed_table(
        "live",
        schemas.POLL_SESSIONS,
        ["coin_id", "last_fetched_at"],
        _epoch_day_sql("last_fetched_at"),
    )
    daily_candles = _keyed_table(
        "live", schemas.LIVE_CANDLES, DAY_KEY, days=DAYS_PER_MONTH
    )
    daily_indicators = _keyed_table(
        "live", schemas.LIVE_INDICATORS, DAY_KEY, days=DAYS_PER_MONTH
    )
    hourly_alerts = _keyed_table(
        "live", schemas.HOURLY_ALERTS, [*HOUR_KEY, "alert_type"]
    )
    forecast_breaches = _keyed_table("live", schemas.BREACHES, HOUR_KEY)

    # Processing state that jobs and streams cannot recover from their output tables.
    tracked_inputs = _overwrite_table("ledger", schemas.INPUT_CHECKSUMS)
    bar_ticks = _keyed_table(
        "ledger", schemas.TICKS, SAMPLE_KEY, _epoch_day_sql("timestamp")
    )
    call_outcomes = _call_table("ledger", schemas.CALL_OUTCOMES)
    polls = _call_table("ledger", schemas.POLLS)
    hourly_indicators = _keyed_table("ledger", schemas.HOURLY_INDICATORS, HOUR_KEY)
    watched_bars = _keyed_table("ledger", schemas.WATCHED_BARS, HOUR_KEY)

    # Rejected responses, with one quarantine table per job.
    rejected_charts = _call_table("quarantine", schemas.QUARANTINE)
    rejected_candles = _call_table("quarantine", schemas.QUARANTINE)
    rejected_intraday = _call_table("quarantine", schemas.QUARANTINE)
    rejected_by_daily_merge = _call_table("quarantine", schemas.QUARANTINE)
    rejected_by_hourly_merge = _call_table("quarantine", schemas.QUARANTINE)
    rejected_by_tick_stream = _call_table("quarantine", schemas.QUARANTINE)
    rejected_by_bar_stream = _call_table("quarantine", schemas.QUARANTINE)
    rejected_by_audit = _overwrite_table(
        "quarantine", f"feed STRING, {schemas.QUARANTINE}"
    )

    # Other data quality findings.
    call_verdicts = _overwrite_table("audit", schemas.CALL_VALIDATION_RESULTS)
    undated_market = _overwrite_table("audit", schemas.MARKET_DAILY)
    undated_ohlc = _overwrite_table("audit", schemas.OHLC)
    repeated_market_keys = _log_table("audit", schemas.DUPLICATE_KEYS)
    repeated_ohlc_keys = _log_table("audit", schemas.DUPLICATE_KEYS)
    unserved_lists = _overwrite_table("audit", schemas.UNSERVED_LISTS)

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of all tables."""
        return [
            name
            for name, value in vars(cls).items()
            if isinstance(value, _TableDescriptor)
        ]

    def table(self, name: str) -> StoredTable:
        """Look up a table by name."""
        return getattr(self, name)
