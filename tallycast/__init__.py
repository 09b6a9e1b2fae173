"""Build regional panels, forecasts and reports from cumulative daily counts with Spark."""

__version__ = "0.1.0"
