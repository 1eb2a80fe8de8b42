"""Ebbcast builds and evaluates one-step-ahead forecasts from raw traffic logs on Spark."""

__version__ = "0.1.0"
