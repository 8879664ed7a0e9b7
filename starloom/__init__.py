"""Starloom: load a retail sales warehouse from CSV extracts with Spark, and report on it."""

__version__ = "0.1.0"
