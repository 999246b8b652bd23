"""Spark DDL schemas for all input and stored tables.

``timestamp`` and ``fetched_at`` are epoch milliseconds. Dates and ``*_ts`` columns are UTC.
"""

MARKET_MEASURES = ("price", "market_cap", "volume")
CANDLE_MEASURES = ("open", "high", "low", "close")

SAMPLE_KEY = ("coin_id", "timestamp")
DAY_KEY = ("coin_id", "date")
HOUR_KEY = ("coin_id", "hour_ts")
FORECAST_KEY = ("coin_id", "forecast_date", "forecast_run_ts")
ALERT_KEY = ("coin_id", "alert_date", "alert_type")

_HOUR_FIELDS_DDL = "coin_id STRING, date DATE, hour_ts TIMESTAMP_NTZ"
_MARKET_FIELDS = "price DOUBLE, market_cap DOUBLE, volume DOUBLE"
_OHLC_FIELDS = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE"
_ROLLING_INDICATOR_FIELDS = (
    "avg_price_7d DOUBLE, avg_price_30d DOUBLE, rsi_strength_14d DOUBLE"
)
_MOMENTUM_FIELDS = "price_momentum_7d DOUBLE, price_return_7d_pct DOUBLE"
_ALERT_FIELDS = "alert_type STRING, alert_value DOUBLE, alert_level STRING"
_FORECAST_BAND_FIELDS = (
    "price_pred_lower DOUBLE, price_pred_upper DOUBLE, forecast_run_ts TIMESTAMP_NTZ"
)
_SCD_FIELDS = (
    "business_key STRING, updated_at TIMESTAMP_NTZ, valid_from TIMESTAMP_NTZ, "
    "valid_to TIMESTAMP_NTZ, scd_id STRING"
)

# Price API responses and configuration.
RESPONSES = (
    "fetch_id BIGINT, run_ts TIMESTAMP_NTZ, coin_id STRING, fetched_at BIGINT, "
    "http_status INT, body STRING"
)
COIN_LISTS = "list_id BIGINT, setting STRING, coin_csv STRING"

# Raw layer.
MARKET_DAILY = f"timestamp BIGINT, {_MARKET_FIELDS}, coin_id STRING, date DATE"
OHLC = f"timestamp BIGINT, {_OHLC_FIELDS}, coin_id STRING, date DATE"
MARKET_HOURLY = f"hour_ts TIMESTAMP_NTZ, {MARKET_DAILY}"
HOURLY_LOG = f"fetch_id BIGINT, {MARKET_HOURLY}"
MARKET_LOADS = f"run_ts TIMESTAMP_NTZ, {MARKET_DAILY}"
OHLC_LOADS = f"run_ts TIMESTAMP_NTZ, {OHLC}"
MERGED_DAILY = f"{MARKET_DAILY}, outcome STRING"
MERGED_HOURLY = f"{MARKET_HOURLY}, outcome STRING"

# Analytics layer.
INDICATORS = (
    f"coin_id STRING, date DATE, {_MARKET_FIELDS}, {_OHLC_FIELDS}, {_ROLLING_INDICATOR_FIELDS}, "
    f"intraday_range_pct DOUBLE, {_MOMENTUM_FIELDS}"
)
TRACKED_INDICATORS = f"{INDICATORS}, inputs_changed_ts TIMESTAMP_NTZ"
INPUT_CHECKSUMS = "coin_id STRING, low_bits BIGINT, high_bits BIGINT"
FORECASTS = (
    f"coin_id STRING, forecast_date DATE, price_pred DOUBLE, {_FORECAST_BAND_FIELDS}"
)
ALERTS = f"coin_id STRING, {_ALERT_FIELDS}, alert_date DATE, alert_run_ts TIMESTAMP_NTZ"
COMPACT_ALERTS = (
    f"coin_id STRING, alert_date DATE, {_ALERT_FIELDS}, first_run_ts TIMESTAMP_NTZ, "
    "last_run_ts TIMESTAMP_NTZ, run_count BIGINT, is_current BOOLEAN"
)
WATCHLIST_ALERTS = (
    "list_id BIGINT, coin_id STRING, alert_type STRING, alert_date DATE, "
    "alert_value DOUBLE, alert_level STRING"
)
DASHBOARD_POINTS = (
    f"coin_id STRING, series STRING, point_ts TIMESTAMP_NTZ, {_MARKET_FIELDS}, {_ROLLING_INDICATOR_FIELDS}, {_OHLC_FIELDS}, "
    "price_pred DOUBLE, price_pred_lower DOUBLE, price_pred_upper DOUBLE, alert_level STRING, "
    "alert_count BIGINT, latest_alert_value DOUBLE, run_ts TIMESTAMP_NTZ"
)

# Snapshot layer.
MARKET_HISTORY = f"{MARKET_DAILY}, {_SCD_FIELDS}"
OHLC_HISTORY = f"{OHLC}, {_SCD_FIELDS}"

# Audit layer.
QUARANTINE = f"{RESPONSES}, verdict STRING"
CALL_VALIDATION_RESULTS = (
    "feed STRING, fetch_id BIGINT, coin_id STRING, deliveries BIGINT, verdict STRING, "
    "row_count BIGINT"
)
DUPLICATE_KEYS = "run_ts TIMESTAMP_NTZ, coin_id STRING, timestamp BIGINT, cnt BIGINT"
UNSERVED_LISTS = "list_id BIGINT, listed_coins BIGINT"

# Live layer, maintained by the streaming queries.
TICKS = f"coin_id STRING, timestamp BIGINT, {_MARKET_FIELDS}, fetched_at BIGINT, fetch_id BIGINT"
TICK_BARS = f"{MARKET_HOURLY}, tick_count BIGINT"
QUOTES = f"coin_id STRING, timestamp BIGINT, {_MARKET_FIELDS}, change_24h DOUBLE"
LIVE_CANDLES = (
    f"coin_id STRING, date DATE, {_OHLC_FIELDS}, intraday_range_pct DOUBLE, high_volatility BOOLEAN, "
    "opened_at BIGINT, closed_at BIGINT"
)
LIVE_INDICATORS = f"coin_id STRING, date DATE, timestamp BIGINT, price DOUBLE, {_ROLLING_INDICATOR_FIELDS}, {_MOMENTUM_FIELDS}"
HOURLY_INDICATORS = f"{MARKET_HOURLY}, {_ROLLING_INDICATOR_FIELDS}"
HOURLY_ALERTS = f"{_HOUR_FIELDS_DDL}, {_ALERT_FIELDS}"
WATCHED_BARS = f"{MARKET_HOURLY}, forecast_date DATE"
BREACHES = f"{_HOUR_FIELDS_DDL}, price DOUBLE, side STRING, {_FORECAST_BAND_FIELDS}"
POLLS = "fetch_id BIGINT, coin_id STRING, fetched_at BIGINT"
CALL_OUTCOMES = f"{POLLS}, outcome STRING"
FEED_HEALTH = (
    "hour_ts TIMESTAMP_NTZ, call_count BIGINT, usable_count BIGINT, rate_limited_count BIGINT, "
    "failed_count BIGINT, bad_body_count BIGINT, coins_missed BIGINT"
)
POLL_SESSIONS = (
    "coin_id STRING, first_fetched_at BIGINT, last_fetched_at BIGINT, call_count BIGINT"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return [column.split()[0] for column in schema.split(",")]
