"""Market time series on Spark: from raw price responses to indicators, forecasts and alerts."""

__version__ = "0.1.0"
