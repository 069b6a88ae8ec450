"""Debt-collection analytics on Spark: golden tables, quality checks, recovery metrics and pilots."""

__version__ = "0.1.0"
