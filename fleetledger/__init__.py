"""Airline fleet analytics on Spark: data cleaning, a dimensional warehouse, KPIs and related jobs."""

__version__ = "0.1.0"
