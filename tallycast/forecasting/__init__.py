"""Transforms, models and backtests for DataFrames with one time series per row."""
