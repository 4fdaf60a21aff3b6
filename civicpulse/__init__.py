"""Spark jobs for city service requests: extract parsing, cleaning, table maintenance, report
aggregates, monthly series and forecasts."""

__version__ = "0.1.0"
