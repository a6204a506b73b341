"""Spark pipelines that turn daily share prices and company news into features, sentiment, forecasts and picks."""

__version__ = "0.1.0"
