"""Lanetide: feature engineering, forecasting and audits for spatiotemporal demand data on Spark."""

__version__ = "0.1.0"
