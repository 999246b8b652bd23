"""Forecasting and machine learning models, fitted for all coins at once."""
